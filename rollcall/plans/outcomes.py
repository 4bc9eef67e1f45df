"""Appeals by school, localities ranked in their county, and scores that don't fit their marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall import conventions as C
from rollcall.functions import cents_of, half_up, mark, percent_half_up
from rollcall.operators.candidates import CLEAN_CANDIDATES_SQL, clean_from_state
from rollcall.operators.schools import KEY
from rollcall.plans.hierarchy import HIERARCHY_CTES

SUBJECT_NAMES = tuple(subject for subject, *_ in C.SUBJECTS)
OUTCOMES = ("filed", "changed", "raised")


def appeal_outcomes_by_school(state: DataFrame, schools: DataFrame) -> DataFrame:
    """Appeals filed, and marks changed and raised by them, per school and subject.

    ``state`` is the candidate state.  ``z`` tells how far a school's raised marks are from
    what the year's and subject's pooled rate lets expect, in standard deviations.
    """
    sums = []
    for subject, initial, appeal, final in C.SUBJECTS:
        initial, appeal, final = (mark(f"hi.{c}") for c in (initial, appeal, final))
        filed = appeal != 0
        sums += [F.count_if(test).alias(f"{subject}_{name}") for name, test in zip(
            OUTCOMES, (filed, filed & (final != 0) & (final != initial), filed & (final != 0) & (final > initial)),
            strict=True)]
    appealed = F.coalesce(*[F.col(f"hi.{appeal}") for _, _, appeal, _ in C.SUBJECTS]).isNotNull()  # few candidates
    by_school = clean_from_state(state.where(appealed), "hi").where("school_id IS NOT NULL").groupBy(*KEY).agg(*sums)
    subjects = F.array(*[F.struct(F.lit(s).alias("subject"), *[F.col(f"{s}_{o}").alias(o) for o in OUTCOMES])
                         for s in SUBJECT_NAMES])
    rows = by_school.join(schools.select(*KEY, "name"), KEY).select(*KEY, "name", F.explode(subjects).alias("s")).select(
        *KEY, "s.subject", "name", *[f"s.{o}" for o in OUTCOMES]).where("filed > 0")
    # One row for each year and subject.
    pooled = rows.groupBy("year", "subject").agg((F.sum("raised") / F.sum("filed")).alias("q"))
    expected, q = F.col("filed") * F.col("q"), F.col("q")
    z = F.when((q > 0) & (q < 1), (F.col("raised") - expected) / F.sqrt(expected * (1 - q)))
    return rows.join(F.broadcast(pooled), ["year", "subject"]).select(
        *KEY, "subject", "name", *OUTCOMES, percent_half_up("raised", "filed").alias("raised_pct"), F.round(z, 2).alias("z"))


def locality_league_table(report: DataFrame) -> DataFrame:
    """Localities ranked within their county by mean score, with attendance.

    Localities with nobody present stay, without mean and rank.
    """
    present = F.col("present") >= 1
    county = F.substring_index("key", ":", 1)
    place = Window.partitionBy("year", "county", present).orderBy(F.desc("mean"))
    rows = report.where(F.col("level") == C.LEVEL_LOCALITY).withColumn("county", county)
    return rows.select("year", "key", "county", "label", "present", "absent",
                       percent_half_up("present", F.col("present") + F.col("absent")).alias("attendance_pct"),
                       F.when(present, F.col("mean")).alias("mean"), F.when(present, F.rank().over(place)).alias("rank"))


def check_scores(clean: DataFrame) -> DataFrame:
    """Present candidates whose score is 0.01 or more away from the mean of their marks.

    Candidates without marks are listed too.  A score may be rounded or cut to two decimals.
    """
    marks = F.array_compact(F.array(*[cents_of(s) for s in SUBJECT_NAMES]))
    rows = clean.where("score > 0").select("year", "candidate_id", "county", "score", F.size(marks).alias("marks"),
                                           F.aggregate(marks, F.lit(0).cast("long"), lambda a, b: a + b).alias("total"))
    off = F.abs(cents_of("score") * F.col("marks") - F.col("total")) >= F.col("marks")
    expected = (half_up("total", "marks").cast("decimal(6,0)") / 100).cast("decimal(4,2)")
    return rows.where(off).select("year", "candidate_id", "county", "score", "marks", expected.alias("expected"))


def _sql_outcomes(subject: str, initial: str, appeal: str, final: str) -> str:
    i, a, f = (f"TRY_CAST({c} AS DECIMAL(4,2))" for c in (initial, appeal, final))
    return f"""SELECT k.year, s.school_id, '{subject}' AS subject, s.name, count(*) AS filed,
    count(*) FILTER (WHERE {f} <> 0 AND {f} <> {i}) AS changed, count(*) FILTER (WHERE {f} <> 0 AND {f} > {i}) AS raised
  FROM kept_records k JOIN clean_candidates c ON k.year = c.year AND k.name = c.candidate_id
  JOIN schools s ON s.year = c.year AND s.school_id = c.school_id
  WHERE {a} <> 0 GROUP BY ALL"""


# Reference SQL (DuckDB) of the queries above.
APPEAL_OUTCOMES_BY_SCHOOL_SQL = "WITH " + HIERARCHY_CTES + ", outcomes AS (" + "\nUNION ALL\n".join(
    _sql_outcomes(*s) for s in C.SUBJECTS) + """),
pooled AS (SELECT year, subject, sum(raised) / sum(filed) AS q FROM outcomes GROUP BY ALL)
SELECT year, school_id, subject, name, filed, changed, raised,
       CAST((20000 * raised + filed) // (2 * filed) AS DOUBLE) / 100 AS raised_pct,
       CASE WHEN q > 0 AND q < 1 THEN round((raised - filed * q) / sqrt(filed * q * (1 - q)), 2) END AS z
FROM outcomes JOIN pooled USING (year, subject)"""

LOCALITY_LEAGUE_TABLE_SQL = "WITH " + HIERARCHY_CTES + """
SELECT year, key, split_part(key, ':', 1) AS county, label, present, absent,
       CAST((20000 * present + present + absent) // (2 * (present + absent)) AS DOUBLE) / 100 AS attendance_pct,
       CASE WHEN present > 0 THEN mean END AS mean,
       CASE WHEN present > 0 THEN (
         SELECT count(*) + 1 FROM hierarchy_report b WHERE b.level = 2 AND b.year = a.year AND b.present > 0
           AND split_part(b.key, ':', 1) = split_part(a.key, ':', 1) AND b.mean > a.mean) END AS rank
FROM hierarchy_report a WHERE level = 2"""

CHECK_SCORES_SQL = "WITH " + CLEAN_CANDIDATES_SQL + """,
marked AS (
  SELECT year, candidate_id, county, score, list_filter([romanian, maths, mother_tongue], lambda m: m IS NOT NULL) AS m
  FROM clean_candidates WHERE score > 0
)
SELECT year, candidate_id, county, score, len(m) AS marks,
       CASE WHEN len(m) > 0 THEN CAST(list_sum(m) * 200 + len(m) AS BIGINT) // (2 * len(m)) / 100 END AS expected
FROM marked WHERE len(m) = 0 OR abs(score * len(m) - list_sum(m)) * 100 >= len(m)"""
