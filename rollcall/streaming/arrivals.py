"""Monitor county file arrivals by publication day, from a stream of records.

Per (year, source_file, day): records (repeats included), distinct candidate
names, first and last publication time.  ``day`` is the UTC calendar date.
Rows arriving late update their own day: nothing is dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import exact_div
from rollcall.streaming.runs import BatchRuns
from rollcall.streaming.source import CANDIDATE_SCHEMA, candidate_stream, run_available

KEY = ["year", "source_file", "day"]


def utc_day(ts: str = "published_at") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(exact_div(F.unix_seconds(F.col(ts)), F.lit(86400)).cast("int"))


def arrival_partials(records: DataFrame) -> DataFrame:
    """Per (year, file, day, name): records and first/last time (a partial aggregate)."""
    return (records.groupBy("year", "source_file", utc_day().alias("day"), "name")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("published_at").alias("first_at"),
                 F.max("published_at").alias("last_at")))


def merge_partials(partials: DataFrame) -> DataFrame:
    """The partials of several batches as those of one."""
    return partials.groupBy(*KEY, "name").agg(
        F.sum("records").alias("records"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def fold_arrivals(partials: DataFrame) -> DataFrame:
    """The arrival table from any set of partials (batches may overlap in keys)."""
    return (partials.groupBy(*KEY)
            .agg(F.sum("records").alias("records"),
                 F.count_distinct("name").alias("candidates"),
                 F.min("first_at").alias("first_at"),
                 F.max("last_at").alias("last_at")))


class FileArrivals:
    """A restartable stream of candidate files folded into the arrival table."""

    def __init__(self, spark: SparkSession, source: str, work_dir: str,
                 max_files_per_trigger: int | None = None, file_glob: str = "*.parquet"):
        self.spark = spark
        self.source = source
        partial = arrival_partials(spark.createDataFrame([], CANDIDATE_SCHEMA))
        self.partials = BatchRuns(spark, os.path.join(work_dir, "partials"), partial.schema, merge_partials)
        self.checkpoint = os.path.join(work_dir, "checkpoint")
        self.max_files = max_files_per_trigger
        self.file_glob = file_glob

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.partials.write(batch_id, arrival_partials(batch))

    def run(self) -> None:
        stream = candidate_stream(self.spark, self.source, self.file_glob, self.max_files)
        run_available(stream.writeStream.foreachBatch(self._write_batch), self.checkpoint)

    def result(self) -> DataFrame:
        return fold_arrivals(self.partials.all())


# Reference SQL (DuckDB) of the arrival table over the whole candidates table.
FILE_ARRIVALS_SQL = """
SELECT year, source_file, CAST(published_at AS DATE) AS day, count(*) AS records,
  count(DISTINCT name) AS candidates, min(published_at) AS first_at, max(published_at) AS last_at
FROM candidates GROUP BY year, source_file, CAST(published_at AS DATE)"""
