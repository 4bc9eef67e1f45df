"""How country and county figures changed day by day while files and corrections arrived.

A candidate's state on a day follows from the records of the last day that had any,
so each candidate is a few intervals of days.  Where one starts or ends, figures
change: these changes are added up by day and county, and only their sums, a small
table, are accumulated over the days.  No day is loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall import conventions as C
from rollcall.functions import cents_of, half_up, to_score
from rollcall.operators.candidates import CLEAN_CANDIDATES_SQL, candidate_state, state_conflict
from rollcall.streaming.arrivals import utc_day

FIGURES = ("candidates", "present", "cents")


def daily_states(raw: DataFrame) -> DataFrame:
    """What each named candidate counts for from each day that had records of theirs.

    Columns year, name, day, county and the figures; all figures are 0 while the latest
    records disagree.
    """
    states = candidate_state(raw.withColumn("day", utc_day()), "day")
    score = to_score("hi.mev")
    counts = F.when(state_conflict(), 0).otherwise(1)
    present = F.when(score > 0, counts).otherwise(0)
    return states.select("year", "name", "day", F.col("hi.county").alias("county"),
                         counts.alias("candidates"), present.alias("present"),
                         F.when(present == 1, cents_of(score)).otherwise(0).alias("cents"))


def daily_changes(states: DataFrame) -> DataFrame:
    """Sums of the changes that a day makes to the figures of a county."""
    before = Window.partitionBy("year", "name").orderBy("day")  # a candidate's few days
    new = F.struct("county", *FIGURES)
    gone = F.lag(F.struct("county", *[(-F.col(c)).alias(c) for c in FIGURES])).over(before)
    return (states.select("year", "day", F.array(new, gone).alias("changes"))
            .select("year", "day", F.explode("changes").alias("change"))
            .where("change IS NOT NULL").groupBy("year", "day", "change.county")
            .agg(*[F.sum(f"change.{c}").alias(c) for c in FIGURES]))


def publication_history(raw: DataFrame) -> DataFrame:
    """Candidates, present candidates and mean of the country and each county at each day's end.

    A day is a UTC date on which any record of that year was published.  A county is
    listed while it has candidates; the country always is.
    """
    changes = daily_changes(daily_states(raw))
    of_country = changes.groupBy("year", "day").agg(*[F.sum(c).alias(c) for c in FIGURES]).select(
        "year", "day", F.lit(C.LEVEL_COUNTRY).alias("level"), F.lit(C.COUNTRY_KEY).alias("key"), *FIGURES)
    of_counties = changes.where("county IS NOT NULL").select(
        "year", "day", F.lit(C.LEVEL_COUNTY).alias("level"), F.col("county").alias("key"), *FIGURES)
    changes = of_country.unionByName(of_counties)

    days = raw.select("year", utc_day().alias("day")).distinct()
    keys = changes.select("year", "level", "key").union(
        days.select("year", F.lit(C.LEVEL_COUNTRY), F.lit(C.COUNTRY_KEY))).distinct()
    at = ["year", "level", "key", "day"]
    so_far = Window.partitionBy("year", "level", "key").orderBy("day")
    sums = keys.join(days, "year").join(changes, at, "left").select(
        *at, *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in FIGURES])
    return sums.where((F.col("level") == C.LEVEL_COUNTRY) | (F.col("candidates") > 0)).select(
        "year", "day", "level", "key", F.col("candidates").cast("long").alias("candidates"),
        F.col("present").cast("long").alias("present"), (half_up("cents", "present").cast("double") / 100).alias("mean"))


# Reference SQL (DuckDB): the whole candidate load, made again for the records published
# by the end of every day.
_LOADS = CLEAN_CANDIDATES_SQL
for _old, _new in (("name, max(published_at)", "day, name, max(published_at)"),
                   ("GROUP BY year, name\n", "GROUP BY year, day, name\n"),
                   ("DISTINCT c.year, ", "DISTINCT c.year, c.day, "),
                   ("ON c.year = l.year", "ON c.year = l.year AND c.day = l.day"),
                   ("PARTITION BY year, name", "PARTITION BY year, day, name"),
                   ("SELECT year, name AS candidate_id", "SELECT year, day, name AS candidate_id"),
                   ("FROM candidates", "FROM published"), ("JOIN candidates", "JOIN published"),):
    _LOADS = _LOADS.replace(_old, _new)
PUBLICATION_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT year, CAST(published_at AS DATE) AS day FROM candidates),
published AS (
  SELECT d.day, c.* FROM days d JOIN candidates c ON c.year = d.year AND CAST(c.published_at AS DATE) <= d.day
),""" + _LOADS + """,
figures AS (
  SELECT d.year, d.day, 0 AS level, 'RO' AS key, c.candidate_id, c.score
  FROM days d LEFT JOIN clean_candidates c ON c.year = d.year AND c.day = d.day
  UNION ALL
  SELECT year, day, 1, county, candidate_id, score FROM clean_candidates WHERE county IS NOT NULL
)
SELECT year, day, level, key, count(candidate_id) AS candidates, count(*) FILTER (WHERE score > 0) AS present,
       CAST((2 * sum(CAST(score * 100 AS BIGINT)) FILTER (WHERE score > 0) + count(*) FILTER (WHERE score > 0))
            // nullif(2 * count(*) FILTER (WHERE score > 0), 0) AS DOUBLE) / 100 AS mean
FROM figures GROUP BY ALL"""
