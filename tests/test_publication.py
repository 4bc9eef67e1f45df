"""Publishing behind a check, on the smallest tables."""

import os

from conftest import tables_dir
from pyspark.sql import functions as F
from rollcall.plans.analysis import check_report_invariants
from rollcall.plans.edition import Edition
from rollcall.plans.exam import ExamData
from rollcall.plans.publication import Publications, publish_edition


def contents(folder):
    return {os.path.join(d, f): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(folder) for f in names}


def test_year_with_violations_keeps_its_publication(spark, scratch):
    edition = Edition(ExamData(spark, tables_dir("sf0.001")), os.path.join(scratch, "tables"))
    published = Publications(spark, os.path.join(scratch, "published"))
    assert [r["published"] for r in publish_edition(edition, published).collect()] == [True, True]
    first = {year: contents(published.current(year)) for year in (2023, 2024)}
    rows = sorted(map(str, published.read(2024).collect()))
    assert rows == sorted(map(str, edition.hierarchy_report().where("year = 2024").collect()))

    # A check that finds a violation in 2024 only.
    def failing(report):
        return check_report_invariants(report.withColumn("present", F.when(F.col("year") == 2024, -1).otherwise(F.col("present"))))

    found = {r["year"]: r for r in publish_edition(edition, published, failing).collect()}
    assert found[2023]["published"] and not found[2024]["published"] and found[2024]["violations"] > 0
    assert contents(published.current(2024)) == first[2024]
    assert published.current(2023).endswith("/2023/2")


def test_export_that_stopped_is_not_published(spark, scratch):
    published = Publications(spark, scratch)
    assert published.read(2024).count() == 0
    report = published.read(2024)
    published.publish(report, 2024)
    os.makedirs(os.path.join(scratch, "2024", "2"))  # begun, without its commit marker
    assert published.current(2024).endswith("/2024/1")
    published.publish(report, 2024)
    assert published.current(2024).endswith("/2024/3")
