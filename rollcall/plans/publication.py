"""Publish an edition's report only if it passes its checks.

Every table of the edition is written first, and the report is checked as it is
stored.  Each year without violations is then exported to a new folder.  The commit
marker that ends this export is what publishes it: readers take the latest folder that
has one.  So a year that fails, or a run that stops anywhere, leaves the earlier
publication as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans.analysis import CHECK_REPORT_INVARIANTS_SQL, check_report_invariants
from rollcall.plans.edition import Edition
from rollcall.plans.hierarchy import HIERARCHY_CTES, REPORT_COLUMNS
from rollcall.sources.reports import REPORT_SCHEMA
from rollcall.sources.store import committed, folder_names

COUNTS = ("records", "quarantined", "candidates", "schools", "entities", "violations")


class Publications:
    """The published reports of a folder: ``<year>/<number>/``, the highest committed number counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _numbers(self, year: int) -> list[int]:
        return sorted(int(n) for n in folder_names(self.spark, f"{self.folder}/{year}") if n.isdigit())

    def current(self, year: int) -> str | None:
        """The folder of a year's publication."""
        paths = [f"{self.folder}/{year}/{n}" for n in self._numbers(year)]
        return next((p for p in reversed(paths) if committed(self.spark, p)), None)

    def publish(self, report: DataFrame, year: int) -> None:
        """Export one year of a report as JSON lines, and make it the year's publication."""
        number = max(self._numbers(year), default=0) + 1
        (report.where(F.col("year") == year).select(*REPORT_COLUMNS)
         .write.option("ignoreNullFields", "false").option("encoding", "UTF-8").json(f"{self.folder}/{year}/{number}"))

    def read(self, year: int) -> DataFrame:
        """A year's published report; empty if there is none."""
        path = self.current(year)
        if path is None:
            return self.spark.createDataFrame([], REPORT_SCHEMA).select(*REPORT_COLUMNS)
        return self.spark.read.schema(REPORT_SCHEMA).json(path).select(*REPORT_COLUMNS)


def publish_edition(edition: Edition, publications: Publications, check=check_report_invariants) -> DataFrame:
    """Write all tables of an edition and publish the years whose report has no violations.

    Returns one row for each year with candidate records: the rows of each table, the
    violations that ``check`` lists, and whether the year was published.
    """
    data = edition.data
    schools = edition.ingest_year()
    report = edition.hierarchy_report()
    tables = {
        "records": data.raw_candidates, "quarantined": edition.written["candidate_quarantine"],
        "candidates": data.clean, "schools": schools, "entities": report, "violations": check(report),
    }
    summary = None
    for name, table in tables.items():
        counted = table.groupBy("year").agg(F.count("*").alias(name))
        summary = counted if summary is None else summary.join(counted, "year", "left")
    rows = summary.select("year", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS]).withColumn(
        "published", F.col("violations") == 0)
    found = rows.collect()  # one row for each year
    for row in found:
        if row["published"]:
            publications.publish(report, row["year"])
    return data.spark.createDataFrame(found, rows.schema)


# Reference SQL (DuckDB): the counts of every year and the verdict on it.
PUBLISH_EDITION_SQL = "WITH " + HIERARCHY_CTES + """,
violations AS (""" + CHECK_REPORT_INVARIANTS_SQL + """)
SELECT y.year, y.records,
  y.records - (SELECT count(*) FROM candidates c JOIN clean_candidates k ON c.year = k.year AND c.name = k.candidate_id
               WHERE c.year = y.year) AS quarantined,
  (SELECT count(*) FROM clean_candidates t WHERE t.year = y.year) AS candidates,
  (SELECT count(*) FROM schools t WHERE t.year = y.year) AS schools,
  (SELECT count(*) FROM hierarchy_report t WHERE t.year = y.year) AS entities,
  (SELECT count(*) FROM violations t WHERE t.year = y.year) AS violations,
  (SELECT count(*) FROM violations t WHERE t.year = y.year) = 0 AS published
FROM (SELECT year, count(*) AS records FROM candidates GROUP BY year) y"""
