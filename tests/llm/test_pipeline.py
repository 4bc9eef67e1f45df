"""The stages' effects on a small table folder, and their columns."""

import os
import random

from conftest import tables_dir


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = tables_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert kept.columns == docs.columns
        before, after = {r.doc_id for r in docs.collect()}, {r.doc_id for r in kept.collect()}
        assert after <= before
        if name == "quality":
            gone = [labels[i] for i in before - after if i in labels]
            assert gone and sum(gone) <= 0.1 * len(gone)
        if name == "shared lines":
            assert after == before
        docs = kept
    tokens = corpus_pipeline.to_tokens(spark, docs, folder)
    assert tokens.count() == docs.count()


def test_shared_lines_outlive_near_copies(spark):
    """Made-up groups of near copies that share a line: it stays in the copy that is kept."""
    import corpus_pipeline

    rng = random.Random(5)
    texts, shared = [], [f"a line that all near copies of group {group} share" for group in range(4)]
    for line in shared:
        body = " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(150))
        texts += [f"{body} {ending}\n{line}" for ending in ("one", "two", "three", "four")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.keep_one_of_each):
        docs = corpus_pipeline.materialize(stage(spark, docs, ""))
    kept = [r.text.split("\n") for r in docs.collect()]
    assert len(kept) == len(shared)
    assert sorted(line for lines in kept for line in lines[1:]) == shared


def test_emptied_copies_are_reduced(spark):
    """Exact copies that line dedup leaves without words don't all stay; rows without an id do."""
    import corpus_pipeline

    text = "a first long line of the copied text\nand a second long line of the same text"
    docs = spark.createDataFrame([*((i, text) for i in range(9)), (None, ""), (None, "...")], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.keep_one_of_each):
        docs = corpus_pipeline.materialize(stage(spark, docs, ""))
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(8, text), (7, ""), (None, ""), (None, "...")}


def test_repeated_rows_are_reduced(spark):
    """Of equal rows with one id one stays; columns with other names come through."""
    import corpus_pipeline

    rows = [(1, "some words of a text", 5), (1, "some words of a text", 5), (2, "quite another short text", 6), (None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rows int")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:], key=str)


def test_stages_run_on_empty_tables(spark, scratch):
    import corpus_pipeline

    for name, columns in {"documents": "doc_id long, text string, lang string, source string, n_chars long",
                          "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id string, text string"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
