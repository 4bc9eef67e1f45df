"""Results from country to school without figures that give away a pupil's score.

A group of few present candidates is hidden.  A single hidden group could still be
worked out by subtracting its siblings from their parent, so where the hidden children
of a group are few candidates together, its smallest other child is hidden as well.
Whatever lies below a hidden group is hidden too.

Both rules look only at a group and its siblings.  So each group is judged by itself,
and then takes over the verdicts on the groups above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.schools import KEY
from rollcall.operators.stats import mean_of
from rollcall.plans.hierarchy import HIERARCHY_CTES

# Groups of fewer present candidates are hidden.
LEAST_PRESENT = 10
PLACES = ["county", "locality", "school_id"]


def _few(present: str, limit: int) -> Column:
    return F.col(present).between(1, limit - 1)


def _with_siblings(groups: DataFrame, parent: list[str], own: str, limit: int) -> DataFrame:
    """``groups`` with ``exposed``: whether they are too small, or the sibling that covers those that are."""
    siblings = groups.groupBy(*[F.col(c).alias(f"_{c}") for c in parent]).agg(
        F.sum(F.when(_few("present", limit), F.col("present"))).alias("few"),
        F.min(F.when(F.col("present") >= limit, F.struct("present", own))).alias("cover"))
    # Parents whose hidden children are enough together need no cover.
    siblings = siblings.where(_few("few", limit)).drop("few")
    covers = F.col("cover").isNotNull() & F.col(f"cover.{own}").eqNullSafe(F.col(own))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parent]
    return groups.join(siblings, same, "left").select(
        *groups.columns, (_few("present", limit) | covers).alias("exposed"))


def safe_report(counts: DataFrame, schools: DataFrame, limit: int = LEAST_PRESENT) -> DataFrame:
    """Present candidates and mean of every group, null where ``hidden``.

    ``counts`` are the candidates' score counts.  Groups are the country, counties,
    localities and schools (levels 0 to 3) by the school's own place; null is a place of
    its own.  A shown group's hidden children have nobody present, or ``limit`` and more.
    """
    figures = counts.groupBy(*KEY).agg(
        F.coalesce(F.sum(F.when(F.col("cents").isNotNull(), F.col("cnt"))), F.lit(0)).alias("present"),
        F.coalesce(F.sum(F.col("cents") * F.col("cnt")), F.lit(0)).alias("sum_cents"))
    groups = figures.join(schools.select(*KEY, "county", "locality"), KEY)
    report = above = None
    for level in range(len(PLACES) + 1):
        place = ["year", *PLACES[:level]]
        rows = groups.groupBy(*place).agg(F.sum("present").alias("present"), F.sum("sum_cents").alias("sum_cents"))
        if above is None:
            rows = rows.withColumn("hidden", _few("present", limit))
        else:
            parent = place[:-1]
            upper = above.select(*[F.col(c).alias(f"_{c}") for c in parent], F.col("hidden").alias("below_hidden"))
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parent]
            rows = _with_siblings(rows, parent, place[-1], limit).join(upper, same).select(
                *rows.columns, (F.col("exposed") | F.col("below_hidden")).alias("hidden"))
        above = rows
        rows = rows.withColumn("level", F.lit(level))
        report = rows if report is None else report.unionByName(rows, allowMissingColumns=True)
    shown = ~F.col("hidden")
    return report.select("year", "level", *PLACES, "hidden", F.when(shown, F.col("present")).alias("present"),
                         F.when(shown, mean_of("sum_cents", "present")).alias("mean"))


def _sql_level(level: int) -> str:
    """One level of the recursive definition: hidden groups are found below their parents."""
    place = ["year", *PLACES[:level]]
    nulls = "".join(f", NULL AS {c}" for c in PLACES[level:])
    rows = f"""rows_{level} AS (
  SELECT {", ".join(place)}, count(*) FILTER (WHERE score > 0) AS present,
         coalesce(sum(CAST(score * 100 AS BIGINT)) FILTER (WHERE score > 0), 0) AS sum_cents
  FROM placed GROUP BY ALL)"""
    if not level:
        return rows + f""",
safe_0 AS (SELECT *{nulls}, present BETWEEN 1 AND {LEAST_PRESENT - 1} AS hidden FROM rows_0)"""
    parent = ", ".join(f"r.{c}" for c in place[:-1])
    same = " AND ".join(f"r.{c} IS NOT DISTINCT FROM p.{c}" for c in place[:-1])
    return rows + f""",
ranked_{level} AS (
  SELECT r.*, p.hidden AS below, r.present BETWEEN 1 AND {LEAST_PRESENT - 1} AS few,
    sum(CASE WHEN r.present BETWEEN 1 AND {LEAST_PRESENT - 1} THEN r.present END) OVER (PARTITION BY {parent}) AS together,
    row_number() OVER (PARTITION BY {parent}, r.present >= {LEAST_PRESENT}
                       ORDER BY r.present, r.{place[-1]} NULLS FIRST) AS place
  FROM rows_{level} r JOIN safe_{level - 1} p ON {same}),
safe_{level} AS (
  SELECT {", ".join(place)}, present, sum_cents{nulls},
    below OR few OR (present >= {LEAST_PRESENT} AND place = 1 AND coalesce(together BETWEEN 1 AND {LEAST_PRESENT - 1}, false)) AS hidden
  FROM ranked_{level})"""


# Reference SQL (DuckDB): the levels one after another, siblings ranked by window functions.
SAFE_REPORT_SQL = "WITH " + HIERARCHY_CTES + """,
placed AS (SELECT year, school_county AS county, locality, school_id, score FROM enriched),
""" + ",\n".join(_sql_level(level) for level in range(4)) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT year, {level} AS level, county, locality, school_id, hidden, CASE WHEN NOT hidden THEN present END AS present,
  CASE WHEN NOT hidden AND present > 0 THEN CAST((2 * sum_cents + present) // (2 * present) AS DOUBLE) / 100 END AS mean
FROM safe_{level}""" for level in range(4))
