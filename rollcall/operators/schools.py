"""The corrected school table of an edition.

Order matters: stale registry codes are rewritten first, hand-entered schools
are added, and only then are schools without candidates pruned and attendance
attached, so corrected and added schools get their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import cents_of

SCHOOL_COLUMNS = ("year", "school_id", "county", "locality", "village",
                  "environment", "school_type", "name")
KEY = ["year", "school_id"]
COUNT_KEY = ["year", "county", "school_id", "cents"]


def score_cents(clean: DataFrame, *more: str) -> DataFrame:
    """The columns candidates are counted by; cents is NULL for absentees."""
    cents = F.when(F.col("score") > 0, cents_of("score"))
    return clean.select("year", "county", "school_id", cents.alias("cents"), *more)


def score_counts(clean: DataFrame) -> DataFrame:
    """Candidates per (year, county, school_id, cents); cents is NULL for absentees.

    This small table carries everything the reports need from the candidates,
    so the large table is aggregated once, with map-side partial aggregation,
    before any join.
    """
    return score_cents(clean).groupBy(*COUNT_KEY).agg(F.count(F.lit(1)).alias("cnt"))


def school_attendance(counts: DataFrame) -> DataFrame:
    """Present (score > 0) and absent candidates per named (year, school_id)."""
    return (
        counts.where(F.col("school_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.sum(F.when(F.col("cents").isNotNull(), F.col("cnt")).otherwise(0)).alias("present"),
             F.sum(F.when(F.col("cents").isNull(), F.col("cnt")).otherwise(0)).alias("absent"))
    )


def remap_school_codes(schools: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rewrite stale registry codes; ``registry_id`` keeps the code as listed.

    A mapping applies once and never chains.  The mapping is small but grows
    with the data, so the join strategy is left to adaptive execution.
    """
    m = mapping.select("year", F.col("old_id").alias("registry_id"), "new_id").distinct()
    return (
        schools.withColumnRenamed("school_id", "registry_id")
        .join(m, ["year", "registry_id"], "left")
        .withColumn("school_id", F.coalesce("new_id", "registry_id"))
        .drop("new_id")
    )


def _by_claim(remapped: DataFrame) -> DataFrame:
    """Registry schools with ``_claim``: 1 for the school that keeps a corrected code.

    A code is shared by the few schools that corrections give it to.
    """
    claim = Window.partitionBy(*KEY).orderBy(F.col("registry_id") != F.col("school_id"), "registry_id")
    return remapped.withColumn("_claim", F.row_number().over(claim))


def find_displaced_schools(remapped: DataFrame) -> DataFrame:
    """Registry schools left out because another one holds their corrected code."""
    return _by_claim(remapped).where("_claim > 1").drop("_claim")


def append_schools(remapped: DataFrame, additions: DataFrame) -> DataFrame:
    """Add hand-entered schools the registry lacks; a registry row wins a tie.

    Of registry schools that share a code after the correction, the one listed
    under that code stays, else the one of the least listed code.
    """
    reg = _by_claim(remapped).where("_claim = 1").select(*SCHOOL_COLUMNS).withColumn("source", F.lit("registry"))
    add = (
        additions.select(*SCHOOL_COLUMNS).dropDuplicates(KEY)
        .join(reg.select(*KEY), KEY, "left_anti")
        .withColumn("source", F.lit("additions"))
    )
    return reg.unionByName(add)


def attach_attendance(schools: DataFrame, attendance: DataFrame) -> DataFrame:
    """Present and absent counts on every school; NULL when nobody names it."""
    return schools.join(attendance, KEY, "left")


def find_orphan_schools(schools: DataFrame, attendance: DataFrame) -> DataFrame:
    """Schools that no candidate of the same year names."""
    return schools.join(attendance.select(*KEY), KEY, "left_anti")


def prune_orphan_schools(schools: DataFrame, attendance: DataFrame) -> DataFrame:
    """Schools named by at least one candidate of the same year (absentees count)."""
    return schools.join(attendance.select(*KEY), KEY, "left_semi")


def corrected_schools(schools: DataFrame, mapping: DataFrame, additions: DataFrame) -> DataFrame:
    """Registry schools with codes rewritten, plus the hand-entered additions."""
    return append_schools(remap_school_codes(schools, mapping), additions)


def ingest_year(schools: DataFrame, mapping: DataFrame, additions: DataFrame,
                attendance: DataFrame) -> DataFrame:
    """The edition's school table: corrected, completed, pruned, with attendance.

    Pruning and attaching attendance are one inner join with the attendance
    table, which has a row exactly for the schools candidates name.
    """
    corrected = corrected_schools(schools, mapping, additions)
    return corrected.select(*SCHOOL_COLUMNS).join(attendance, KEY, "inner")


# Reference SQL (DuckDB) of the school table, as common table expressions over
# ``registry_schools`` and ``clean_candidates``: attendance per named school,
# codes remapped, additions appended, orphans pruned.
SCHOOLS_SQL = r"""
school_attendance AS (
  SELECT year, school_id,
         count(*) FILTER (WHERE score > 0) AS present,
         count(*) FILTER (WHERE NOT coalesce(score > 0, false)) AS absent
  FROM clean_candidates WHERE school_id IS NOT NULL GROUP BY year, school_id
),
remapped_schools AS (
  SELECT r.year, r.school_id AS registry_id, coalesce(m.new_id, r.school_id) AS school_id,
         r.county, r.locality, r.village, r.environment, r.school_type, r.name
  FROM registry_schools r
  LEFT JOIN (SELECT DISTINCT year, old_id, new_id FROM code_mapping) m
    ON r.year = m.year AND r.school_id = m.old_id
),
appended_schools AS (
  SELECT year, school_id, county, locality, village, environment, school_type, name,
         'registry' AS source
  FROM remapped_schools
  QUALIFY row_number() OVER (PARTITION BY year, school_id
                             ORDER BY registry_id <> school_id, registry_id) = 1
  UNION ALL
  SELECT year, school_id, county, locality, village, environment, school_type, name,
         'additions' AS source
  FROM (SELECT DISTINCT year, school_id, county, locality, village, environment, school_type, name
        FROM additions) a
  WHERE NOT EXISTS (SELECT 1 FROM remapped_schools r
                    WHERE r.year = a.year AND r.school_id = a.school_id)
),
schools AS (
  SELECT s.year, s.school_id, s.county, s.locality, s.village, s.environment, s.school_type,
         s.name, a.present, a.absent
  FROM appended_schools s JOIN school_attendance a
    ON s.year = a.year AND s.school_id = a.school_id
)"""
