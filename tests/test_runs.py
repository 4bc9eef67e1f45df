"""Stored micro-batches are merged in levels and survive a replay."""

from pyspark.sql import functions as F
from rollcall.streaming.runs import BatchRuns


def test_few_runs_cover_all_batches(spark, scratch):
    fold = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    runs = BatchRuns(spark, scratch, "k int, n long", fold, fanout=3)
    for batch in range(11):
        if batch == 4:
            continue  # a number without a batch
        rows = spark.createDataFrame([(0, 1), (batch, 10)], "k int, n long")
        runs.write(batch, rows)
        if batch in (5, 8):  # stopped after writing, and replayed
            runs.write(batch, rows)
        earlier = [b for b in range(batch) if b != 4]
        assert fold(runs.before(batch)).agg(F.sum("n")).first()[0] == (11 * len(earlier) or None)
    assert runs.runs_before(11) == [(0, 9), (0, 10), (2, 0)]
    assert {r["k"]: r["n"] for r in fold(runs.all()).collect()}[0] == 20
