"""The hierarchy report: one row per entity with attendance, mean, top shares, bins.

Entities are the country, its urban and rural halves, counties, their urban
and rural halves, localities and schools (levels 0 to 3).  The country rows
always exist; an entity with nobody present has zero statistics.

Plan: score counts per (year, county, school, cents) -> join schools ->
GROUPING SETS over the levels above the school -> one window per entity over at most ~1,000
score values -> one aggregate per entity -> broadcast county names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import conventions as C
from rollcall.operators.candidates import CLEAN_CANDIDATES_SQL
from rollcall.operators.entities import ENRICHED_SQL, ENTITY, country_seeds, per_entity
from rollcall.operators.registry import REGISTRY_SCHOOLS_SQL
from rollcall.operators.schools import SCHOOLS_SQL
from rollcall.operators.stats import mean_of, score_statistics, to_score_double

SHARE_COLUMNS = [f"{x}{p}" for p in C.TOP_SHARES for x in ("n", "m")]
BIN_COLUMNS = [f"p{b}" for b in C.BINS]
REPORT_COLUMNS = (["year", "level", "key", "label", "environment", "present", "absent", "mean"]
                  + SHARE_COLUMNS + BIN_COLUMNS)


def seeded_frequencies(expanded: DataFrame, years: DataFrame) -> DataFrame:
    """The expanded frequency table plus empty country rows for every year."""
    seeds = country_seeds(years).select(
        "year", "level", "key", F.lit(None).cast("long").alias("cents"),
        F.lit(0).cast("long").alias("cnt"), F.lit(None).cast("long").alias("school_id"), F.lit(False).alias("of_school"))
    return expanded.unionByName(seeds)


def _zero_if_empty(c: Column) -> Column:
    return F.when(F.col("present") == 0, F.lit(0.0)).otherwise(c)


def hierarchy_report(expanded: DataFrame, years: DataFrame, labels: DataFrame) -> DataFrame:
    """The full report with the columns of ``REPORT_COLUMNS``.

    ``labels`` is :func:`rollcall.operators.entities.entity_labels`, one row per
    entity; it is joined after the statistics, which stay numeric.
    """
    stats = per_entity(seeded_frequencies(expanded, years), score_statistics)
    measures = {"mean": _zero_if_empty(mean_of("sum_cents", "present"))}
    for p in C.TOP_SHARES:
        measures[f"n{p}"] = _zero_if_empty(to_score_double(f"n{p}_c"))
        measures[f"m{p}"] = _zero_if_empty(to_score_double(f"m{p}_c"))
    return stats.withColumns(measures).join(labels, ENTITY, "left").select(
        F.col("year").cast("int"), F.col("level").cast("int"), "key", "label", "environment",
        F.col("present").cast("long"), F.col("absent").cast("long"), "mean",
        *SHARE_COLUMNS, *[F.col(c).cast("long") for c in BIN_COLUMNS])


def _sql_half_up(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN NULL ELSE sign({a}) * ((2 * abs({a}) + ({b})) // (2 * ({b}))) END"


def _sql_share(p: int, floor: int) -> str:
    k = f"greatest({floor}, (n * {p} + 50) // 100)"
    return (f"min(cents) FILTER (WHERE rn <= {k}) AS n{p}_c,\n"
            f"    {_sql_half_up(f'sum(cents) FILTER (WHERE rn <= {k})', k)} AS m{p}_c")


# Reference SQL (DuckDB) of the per-entity statistics over ``entity_rows``:
# top shares by row_number() <= k over each entity's sorted scores, bins by
# conditional counts.  Needs the CTEs of the candidate, school and entity SQL.
ENTITY_STATISTICS_SQL = r"""
present_rows AS (
  SELECT year, level, key, CAST(score * 100 AS BIGINT) AS cents FROM entity_rows WHERE score > 0
),
ranked_rows AS (
  SELECT *, row_number() OVER (PARTITION BY year, level, key ORDER BY cents DESC) AS rn,
         count(*) OVER (PARTITION BY year, level, key) AS n
  FROM present_rows
),
entity_shares AS (
  SELECT year, level, key,
    """ + ",\n    ".join(_sql_share(p, 1) for p in C.TOP_SHARES) + """
  FROM ranked_rows GROUP BY year, level, key, n
),
entity_counts AS (
  SELECT year, level, key,
    count(*) FILTER (WHERE score > 0) AS present,
    count(*) FILTER (WHERE NOT coalesce(score > 0, false)) AS absent,
    sum(CAST(score * 100 AS BIGINT)) FILTER (WHERE score > 0) AS sum_cents,
    """ + ",\n    ".join(
        f"count(*) FILTER (WHERE score > 0 AND CAST(score * 100 AS BIGINT) // 50 * 5 = {b}) AS p{b}"
        for b in C.BINS) + """
  FROM entity_rows GROUP BY year, level, key
)"""


def _sql_zero(expr: str) -> str:
    return f"CASE WHEN coalesce(c.present, 0) = 0 THEN 0.0 ELSE CAST({expr} AS DOUBLE) / 100 END"


# Reference SQL (DuckDB): the common table expressions behind the report,
# ending with ``hierarchy_report``.
HIERARCHY_CTES = ",".join([
    CLEAN_CANDIDATES_SQL, REGISTRY_SCHOOLS_SQL, SCHOOLS_SQL, ENRICHED_SQL, ENTITY_STATISTICS_SQL,
    """
hierarchy_report AS (
SELECT e.year, e.level, e.key, e.label, e.environment,
  coalesce(c.present, 0) AS present, coalesce(c.absent, 0) AS absent,
  """ + _sql_zero(_sql_half_up("c.sum_cents", "c.present")) + """ AS mean,
  """ + ",\n  ".join(f"{_sql_zero(f's.{x}{p}_c')} AS {x}{p}"
                     for p in C.TOP_SHARES for x in ("n", "m")) + """,
  """ + ",\n  ".join(f"coalesce(c.p{b}, 0) AS p{b}" for b in C.BINS) + """
FROM entity_labels e
LEFT JOIN entity_counts c ON e.year = c.year AND e.level = c.level AND e.key = c.key
LEFT JOIN entity_shares s ON e.year = s.year AND e.level = s.level AND e.key = s.key
)"""])

# Reference SQL (DuckDB) of the hierarchy report.
HIERARCHY_REPORT_SQL = "WITH " + HIERARCHY_CTES + "\nSELECT * FROM hierarchy_report"

# Reference SQL (DuckDB) of one year of the report, as the dashboard loads it.
HIERARCHY_REPORT_2024_SQL = "WITH " + HIERARCHY_CTES + "\nSELECT * FROM hierarchy_report WHERE year = 2024"
