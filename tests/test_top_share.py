"""Top share from the frequency table against a brute-force sort of raw scores."""

import random

import pytest
from pyspark.sql import functions as F

from rollcall.operators.stats import score_statistics


def brute(scores, p, floor):
    s = sorted(scores, reverse=True)
    k = max(floor, (len(s) * p + 50) // 100)
    if k == 0 or not s:
        return None, None
    best = s[:k]
    total = sum(best)
    mean = (2 * total + k) // (2 * k)
    return best[-1], mean


def _cases(seed):
    rng = random.Random(seed)
    cases = {}
    for e in range(60):
        n = rng.choice([0, 1, 2, 3, 7, 14, 19, 20, 21, 50, 137])
        pool = rng.choice([[1000, 950, 949], list(range(100, 1001)), [500] * 3 + [700]])
        cases[e] = [rng.choice(pool) for _ in range(n)]
    cases[99] = list(range(100, 1500, 100))  # scores 1 to 14
    return cases


@pytest.mark.parametrize("floor", [0, 1])
@pytest.mark.parametrize("partitions", [1, 7])
def test_top_share_matches_brute_force(spark, floor, partitions):
    cases = _cases(7)
    rows = [(e, c, 1) for e, scores in cases.items() for c in scores]
    rows += [(e, None, 1) for e in cases]  # one absentee per entity
    raw = spark.createDataFrame(rows, "e int, cents long, one long").repartition(partitions)
    freq = raw.groupBy("e", "cents").agg(F.sum("one").alias("cnt"))
    got = {r["e"]: r for r in score_statistics(freq, ["e"], min_rows=floor).collect()}
    for e, scores in cases.items():
        assert got[e]["present"] == len(scores)
        assert got[e]["absent"] == 1
        for p in (10, 25, 50):
            want_n, want_m = brute(scores, p, floor)
            assert got[e][f"n{p}_c"] == want_n, (e, p)
            assert got[e][f"m{p}_c"] == want_m, (e, p)
    assert got[99]["n10_c"] == 1400  # not a percentile: the single best of 14


def test_bins_partition_present(spark):
    cases = _cases(11)
    rows = [(e, c, 1) for e, scores in cases.items() for c in scores if c <= 1000]
    freq = (spark.createDataFrame(rows, "e int, cents long, one long")
            .groupBy("e", "cents").agg(F.sum("one").alias("cnt")))
    for r in score_statistics(freq, ["e"]).collect():
        assert sum(r[f"p{b}"] for b in range(100, 5, -5)) == r["present"]
