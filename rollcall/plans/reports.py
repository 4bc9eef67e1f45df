"""Queries over the hierarchy: attendance, means, frequencies, histograms, shares.

All of them read the expanded frequency table (entity, cents, count), never the
candidate rows, so their cost is bounded by entities times distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import conventions as C
from rollcall.functions import score_bin
from rollcall.operators.entities import ENTITY, per_entity
from rollcall.operators.stats import (
    bin_aggregates,
    count_aggregates,
    mean_of,
    score_statistics,
    to_score_double,
)
from rollcall.plans.hierarchy import (
    BIN_COLUMNS,
    HIERARCHY_CTES,
    SHARE_COLUMNS,
    seeded_frequencies,
)


def hierarchy_attendance(expanded: DataFrame, years: DataFrame) -> DataFrame:
    """Present and absent candidates of every entity (country rows always)."""
    return (seeded_frequencies(expanded, years).groupBy(*ENTITY)
            .agg(*count_aggregates()).select(*ENTITY, "present", "absent"))


def hierarchy_means(expanded: DataFrame) -> DataFrame:
    """Present count and mean score of every entity with someone present."""
    return (expanded.groupBy(*ENTITY).agg(*count_aggregates())
            .where(F.col("present") > 0)
            .select(*ENTITY, "present", mean_of("sum_cents", "present").alias("mean")))


def score_frequencies(expanded: DataFrame) -> DataFrame:
    """Present candidates per entity and exact score."""
    counts = per_entity(expanded.where(F.col("cents").isNotNull()),
                        lambda rows, entity: rows.groupBy(*entity, "cents").agg(F.sum("cnt").alias("cnt")))
    return counts.select(
        *ENTITY, (F.col("cents").cast("decimal(6,0)") / 100).cast("decimal(4,2)").alias("score"),
        F.col("cnt").alias("candidates"))


def score_histogram(expanded: DataFrame) -> DataFrame:
    """Long-form half-point histogram; scores outside 1..10 keep their own bin."""
    return (expanded.where(F.col("cents").isNotNull())
            .groupBy(*ENTITY, score_bin("cents").alias("bin"))
            .agg(F.sum("cnt").alias("candidates")))


def pivot_histogram(expanded: DataFrame, years: DataFrame) -> DataFrame:
    """The 19 fixed bin columns of every entity, zero-filled."""
    return (seeded_frequencies(expanded, years).groupBy(*ENTITY)
            .agg(*bin_aggregates()).select(*ENTITY, *BIN_COLUMNS))


def top_share(expanded: DataFrame, shares=C.TOP_SHARES, min_rows: int = 1) -> DataFrame:
    """Cutoff and mean of the best p percent of every entity with someone present."""
    stats = per_entity(expanded, lambda rows, entity: score_statistics(
        rows, entity, shares=shares, min_rows=min_rows, with_bins=False))
    cols = []
    for p in shares:
        cols += [to_score_double(f"n{p}_c").alias(f"n{p}"), to_score_double(f"m{p}_c").alias(f"m{p}")]
    return stats.where(F.col("present") > 0).select(*ENTITY, *cols)


def entity_counts(labels: DataFrame) -> DataFrame:
    """Number of report entities per year."""
    return labels.groupBy("year").agg(F.count(F.lit(1)).alias("entities"))


def _with(*ctes: str) -> str:
    return "WITH " + HIERARCHY_CTES + "".join("," + c for c in ctes) + "\n"


# Reference SQL (DuckDB) of the queries above, over the report's expressions.
LABEL_ENTITIES_SQL = _with() + "SELECT year, level, key, label, environment FROM entity_labels"
HIERARCHY_ATTENDANCE_SQL = _with() + "SELECT year, level, key, present, absent FROM hierarchy_report"
HIERARCHY_MEANS_SQL = _with() + (
    "SELECT year, level, key, present, mean FROM hierarchy_report WHERE present > 0")
SCORE_FREQUENCIES_SQL = _with() + """
SELECT year, level, key, score, count(*) AS candidates
FROM entity_rows WHERE score > 0 GROUP BY year, level, key, score"""
SCORE_HISTOGRAM_SQL = _with() + """
SELECT year, level, key, CAST(floor(score * 2) * 5 AS INTEGER) AS bin, count(*) AS candidates
FROM entity_rows WHERE score > 0 GROUP BY ALL"""
PIVOT_HISTOGRAM_SQL = _with() + (
    "SELECT year, level, key, " + ", ".join(BIN_COLUMNS) + " FROM hierarchy_report")
TOP_SHARE_SQL = _with() + (
    "SELECT year, level, key, " + ", ".join(SHARE_COLUMNS)
    + " FROM hierarchy_report WHERE present > 0")
ENTITY_COUNTS_SQL = _with() + "SELECT year, count(*) AS entities FROM hierarchy_report GROUP BY year"
