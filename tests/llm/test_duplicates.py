"""Line dedup and the similarity join against plain loops over small made-up corpora."""

import hashlib
import random
import re

import numpy as np
import pandas as pd
from rollcall.llm import line_dedup, near_duplicates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)


def test_line_dedup_matches_plain_loop(spark):
    rng = random.Random(2)
    shared = [f"Shared line number {i} of the corpus {'é' * i}" for i in range(9)] + ["short", "", "é" * 19, "é" * 20]
    texts = [None, "", "\n", "only here, and long enough to count\nonly here, and long enough to count"]
    for i in range(60):
        lines = [f"own line of document {i}, part {k}" for k in range(2)]
        lines += [rng.choice(["", " ", "\t"]) + (x.upper() if i % 3 else x) + "\r" for x in rng.sample(shared, 4)]
        rng.shuffle(lines)
        texts.append("\n".join(lines + lines[:1]))
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, shared[0], "x")],
                                 "doc_id long, text string, line string")
    got = {r.doc_id: r for r in line_dedup.line_report(docs).collect()}
    assert len(got) == len(texts) + 1 and got[None].n_dropped == 0
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (got[i].n_lines, got[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert got[i].kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert line_dedup.line_report(docs.limit(0)).collect() == []


def test_line_runs_hold_every_line_once(spark):
    """Batches that repeat lines of earlier ones, of themselves, or nothing at all."""
    rng = random.Random(8)
    runs = line_dedup.LineRuns(spark, fanout=2)
    holders = {}
    for batch in range(7):
        rows = {(rng.randrange(40) * 7 + batch, b"%d" % rng.randrange(60)) for _ in range(0 if batch == 2 else 30)}
        for doc, line in rows:
            holders.setdefault(line, []).append(doc)
        runs.add(spark.createDataFrame(list(rows), "doc_id long, line binary"))
    left = [path for level in runs.levels.values() for path in level]
    assert len(left) == 3
    new = [bytes(r.line) for r in spark.read.parquet(*left).filter("first IS NULL").collect()]
    assert sorted(new) == sorted(holders)
    assert {bytes(r.line): r.keeper for r in runs.shared().collect()} == {
        line: max(docs) for line, docs in holders.items() if len(docs) >= 3}


def grams(text):
    w = WORD.findall(lower(text or ""))
    n = min(5, len(w))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()


def near_corpus():
    """Made-up texts: a large group whose members differ from each other, copies, pairs, and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    base = [word() for _ in range(150)]
    texts = [None, "", "...", "one", "One!", "two words", "a b c d e", "A b, c d e"]
    for _ in range(60):
        w = list(base)
        for _ in range(rng.randint(0, 4)):
            w[rng.randrange(len(w))] = word()
        texts.append(" ".join(w))
    for _ in range(15):
        w = [word() for _ in range(rng.randint(20, 300))]
        texts += [" ".join(w), " ".join(w).upper(), " ".join(w[:-1] + [word()])]
    return texts + [" ".join(base)] * 3


def brute_force(texts):
    sets = [grams(t) for t in texts]
    linked = lambda a, b: bool(a) and bool(b) and 10 * len(a & b) >= 8 * len(a | b)
    n = len(texts)
    near = [[j for j in range(n) if j != i and linked(sets[i], sets[j])] for i in range(n)]
    label = list(range(n))
    for _ in range(n):
        new = [min([label[i], *(label[j] for j in near[i])]) for i in range(n)]
        if new == label:
            break
        label = new
    return {i: (label[i], len(near[i])) for i in range(n)}


def test_similarity_join_matches_all_pairs(spark):
    texts = near_corpus()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, same int")
    expected = brute_force(texts)
    for block in (400, 7):
        got = near_duplicates.near_duplicates(docs, block=block).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in got} == expected
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    last = {c if grams(texts[i]) else None: i for i, (c, _) in sorted(expected.items())}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(last.values())


def test_similarity_join_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == {(None, None, 0), (1, 1, 0)}
    assert near_duplicates.near_duplicates(docs.limit(0)).collect() == []


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.9999, 80)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and bands * rows <= 80


def test_overlaps():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 9000, size=n).astype(np.uint64)) for n in (5, 4000, 6000, 0, 7000)]
    got = near_duplicates.overlaps(sets)
    for i in range(5):
        for j in range(5):
            if i != j:
                assert got[i, j] == len(np.intersect1d(sets[i], sets[j]))


def test_exact_ties_are_linked_in_any_company():
    sets = [np.arange(44), np.arange(55), np.arange(100, 150)]
    unit = pd.DataFrame({"key": 1, "left": 0, "right": 0, "block": 0, "node": range(3), "copies": 1,
                         "keys": [[1]] * 3, "grams": [s.astype(np.uint64).tobytes() for s in sets]})
    for classes in (2, 3):
        got = near_duplicates.compare_unit(unit[:classes], 0.8)
        assert got.to_numpy().tolist() == [[0, 0, 1], [1, 0, 1]]
