"""Groups of near copies equal those of comparing all pairs of small made-up texts."""

import random
import re

import numpy as np
import pytest

from rollcall.llm import copy_groups


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        n = min(4, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    group = {d: d for d in sets if d is not None}

    def lead(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in group:
        for b in group:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, other = sorted((lead(a), lead(b)))
                group[other] = one
    return {d: (len(sets[d]), lead(d), lead(d) == d) for d in group}


def made_up_rows():
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(20, 300))]
        for _ in range(rng.choice([1, 2, 25])):
            copy = base.copy()
            for _ in range(rng.randrange(len(base) // 25 + 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    # Sets of 44 and 55 runs that share 44 are just similar enough; a third one is in their bucket.
    line = [f"w{i}" for i in range(58)]
    rows += [" ".join(line), " ".join(line[:47]), " ".join(line[:56])]
    rows += ["Two words", "two  WORDS\n", "one", "", None, " \n\t", "a a a a a a", "a a a a", "x " * 30_000]
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


@pytest.mark.parametrize("block", [1000, 3])
def test_equals_all_pairs(spark, block):
    rows = made_up_rows()
    table = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, node string").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in copy_groups.near_copies(table, block=block).collect()}
    assert got == brute_force(rows)


def test_missing_ids_and_repeated_rows(spark):
    rows = [(None, "the same four words"), (None, "the same four words"), (5, "the same four words"),
            (5, "the same four words"), (9, "the same four words")]
    got = copy_groups.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (0, 0, True), (5, 5, True), (5, 5, True), (9, 5, False)]


def test_bits_estimate_the_similarity(spark):
    a, b = " ".join(f"w{i}" for i in range(1000)), " ".join(f"w{i}" for i in range(100, 1100))
    rows = spark.createDataFrame([(1, a, b)], "doc_id long, a string, b string")
    signed = rows.select(copy_groups.signatures("a").alias("a"), copy_groups.signatures("b").alias("b"))
    signed = signed.select(signed.a.bits.alias("x"), signed.b.bits.alias("y"))
    differ = signed.select(copy_groups.mismatches("x", "y")).first()[0] / copy_groups.VALUES
    assert abs(1 - differ / 0.75 - 897 / 1097) < 0.15
    assert np.isclose(copy_groups.least_mismatches(80), 40, atol=1)


def test_empty_table(spark):
    assert copy_groups.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_filter_of_ids_misses_none(spark):
    texts = spark.range(-20000, 20000).selectExpr("id AS node", "'x' AS text")
    nodes = texts.filter("node % 7 = 0").select("node")
    got = {r.node for r in copy_groups.possibly_among(texts, nodes).collect()}
    wanted = {n for n in range(-20000, 20000) if n % 7 == 0}
    assert wanted <= got and len(got - wanted) < 100
    assert copy_groups.possibly_among(texts, nodes.limit(0)).isEmpty()
