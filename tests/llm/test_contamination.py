"""Passage search against a plain comparison of every window of words."""

import hashlib
import random
import re

from rollcall.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == w[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(item_id)
    ids = sorted(str(x) for x in found if x is not None)
    return len(doc), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


def sample():
    rng = random.Random(5)
    vocabulary = ["the", "a", "naïve", "Öl", "x1", "of", "tion", "extraordinary"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([10, 14, 30]))) for i in range(12)]
    items += [(20, "short one"), (21, "é"), (22, None), (23, "..."), (24, items[0][1]), (None, "no id here"), (25, items[1][1])]
    docs = [None, "", "...", "A Short-One, é!", "no id here", text(3000)]
    docs += [f"{text(20)}, {items[i][1].upper() if i % 2 else items[i][1]}! {text(5)}" for i in range(12)]
    return items, docs


def check(spark, **options):
    items, docs = sample()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, passages int")
    got = {r[0]: tuple(r)[1:] for r in contamination.contamination_report(documents, benchmark).collect()}
    assert got == {i: brute_force(t, items) for i, t in enumerate(docs)}


def test_matches_plain_search(spark):
    check(spark)


def test_blocks_give_the_same_result(spark, monkeypatch):
    items, docs = sample()
    whole = list(contamination.passage_blocks(items, 10**9))
    assert len(whole) == 1
    monkeypatch.setattr(contamination.find_passages, "__defaults__", (4000,))
    assert len(list(contamination.passage_blocks(items, 4000))) > 1
    check(spark)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [tuple(r)[1:4] for r in contamination.contamination_report(docs, none).collect()] == [(2, 0, 0)]
    assert contamination.without_benchmark(docs, none).collect() == docs.collect()
    assert contamination.contamination_report(docs.limit(0), none).collect() == []
