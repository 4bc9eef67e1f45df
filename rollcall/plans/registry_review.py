"""Help with the hand-kept side of the registry: stale codes, missing schools, and what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.schools import KEY
from rollcall.plans.hierarchy import HIERARCHY_CTES

CODE_DIGITS = 10
DETAILS = ("county", "locality", "village", "environment", "school_type", "name")


def named_codes(counts: DataFrame) -> DataFrame:
    """School codes that candidates name, absent ones included, and how many do."""
    return counts.where("school_id IS NOT NULL").groupBy(*KEY).agg(F.sum("cnt").alias("candidates"))


def _masked(codes: DataFrame) -> DataFrame:
    """A row for each digit of each code, with that digit masked."""
    text = F.col("school_id").cast("string")
    text = F.when(F.length(text) < CODE_DIGITS, F.lpad(text, CODE_DIGITS, "0")).otherwise(text)
    places = F.sequence(F.lit(1), F.length(text))
    masks = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.lit("*"),
                                                   F.substring(text, i + 1, F.length(text))))
    return codes.withColumn("mask", F.explode(masks))


def suggest_code_corrections(registry_schools: DataFrame, named: DataFrame, mapping: DataFrame,
                             additions: DataFrame) -> DataFrame:
    """Registry schools nobody names beside the unlisted codes that differ from theirs in one digit.

    Codes that differ in one digit are equal once that digit is masked, so an equality join
    finds them.  ``listed`` tells whether the correction is in the mapping already.
    """
    unused = registry_schools.join(named.select(*KEY), KEY, "left_anti")
    missing = named.join(registry_schools.select(*KEY).union(additions.select(*KEY)), KEY, "left_anti")
    found = _masked(unused.select("year", "school_id", "county", "name")).withColumnRenamed("school_id", "old_id").join(
        _masked(missing).withColumnRenamed("school_id", "new_id"), ["year", "mask"])
    known = mapping.select("year", "old_id", "new_id", F.lit(True).alias("listed")).distinct()
    return found.join(known, ["year", "old_id", "new_id"], "left").select(
        "year", "old_id", "new_id", "county", "name", "candidates", F.coalesce("listed", F.lit(False)).alias("listed"))


def suggest_additions(remapped: DataFrame, corrected: DataFrame, named: DataFrame, additions: DataFrame) -> DataFrame:
    """Schools that candidates name and the year's registry lacks, as the nearest other year has them.

    Of two equally near years the earlier one counts.
    """
    missing = named.join(remapped.select(*KEY), KEY, "left_anti")
    other = corrected.select("school_id", F.col("year").alias("source_year"), *DETAILS)
    nearest = F.min(F.struct(F.abs(F.col("source_year") - F.col("year")).alias("distance"), "source_year", *DETAILS))
    found = (missing.join(other, "school_id").where("source_year <> year")
             .groupBy(*KEY, "candidates").agg(nearest.alias("school")))
    known = additions.select(*KEY, F.lit(True).alias("listed")).distinct()
    return found.join(known, KEY, "left").select(
        *KEY, *[f"school.{c}" for c in DETAILS], "school.source_year", "candidates",
        F.coalesce("listed", F.lit(False)).alias("listed"))


def continued_schools(corrected: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each school of an edition in the next one: ``year`` and ``code`` there, and whether it ``continues``.

    A school goes on under its code or the one the next edition's mapping gives it.  If
    several would go on under one code, the one that had it does, else the least code.
    """
    years = corrected.select("year").distinct()  # one row for each edition
    following = years.select("year", F.lead("year").over(Window.orderBy("year")).alias("next"))
    earlier = corrected.join(F.broadcast(following.where("next IS NOT NULL")), "year").drop("year").withColumnRenamed(
        "next", "year")
    renamed = mapping.select("year", F.col("old_id").alias("school_id"), "new_id").distinct()
    earlier = earlier.join(renamed, KEY, "left").withColumn("code", F.coalesce("new_id", "school_id"))
    claim = Window.partitionBy("year", "code").orderBy(F.col("school_id") != F.col("code"), "school_id")
    return earlier.withColumn("continues", F.row_number().over(claim) == 1).select(
        *KEY, "code", "continues", *DETAILS)


def registry_changes(corrected: DataFrame, mapping: DataFrame) -> DataFrame:
    """What changed in the school table since the edition before: one row for each difference.

    ``change`` is ``opened``, ``closed`` or the column whose value differs; the first
    edition gives no rows.
    """
    earlier = continued_schools(corrected, mapping)
    old = earlier.where("continues").select("year", "code", F.struct("school_id", *DETAILS).alias("old"))
    compared = earlier.select("year").distinct()
    new = corrected.join(F.broadcast(compared), "year", "left_semi").select(
        "year", F.col("school_id").alias("code"), F.struct("school_id", *DETAILS).alias("new"))
    both = old.join(new, ["year", "code"], "full")

    def change(name: str, old_value=None, new_value=None):
        value = lambda v: F.lit(None).cast("string") if v is None else v.cast("string")
        return F.struct(F.lit(name).alias("change"), value(old_value).alias("old_value"), value(new_value).alias("new_value"))

    differences = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), change(c, F.col(f"old.{c}"), F.col(f"new.{c}")))
        for c in ("school_id", *DETAILS)]))
    changes = (F.when(F.col("old").isNull(), F.array(change("opened")))
               .when(F.col("new").isNull(), F.array(change("closed"))).otherwise(differences))
    found = both.select("year", F.coalesce("new.school_id", "old.school_id").alias("school_id"),
                        F.explode(changes).alias("c")).select(*KEY, "c.*")
    displaced = earlier.where("NOT continues").select(*KEY, change("closed").alias("c")).select(*KEY, "c.*")
    return found.unionByName(displaced)


_WITH = "WITH " + HIERARCHY_CTES + """,
named AS (SELECT year, school_id, count(*) AS candidates FROM clean_candidates
          WHERE school_id IS NOT NULL GROUP BY year, school_id)"""

# Reference SQL (DuckDB): every unused school is compared with every missing code, digit by digit.
SUGGEST_CODE_CORRECTIONS_SQL = _WITH + """,
unused AS (SELECT *, lpad(CAST(school_id AS VARCHAR), CAST(greatest(10, length(CAST(school_id AS VARCHAR))) AS INTEGER), '0') AS code
           FROM registry_schools ANTI JOIN named USING (year, school_id)),
missing AS (SELECT *, lpad(CAST(school_id AS VARCHAR), CAST(greatest(10, length(CAST(school_id AS VARCHAR))) AS INTEGER), '0') AS code
            FROM named ANTI JOIN registry_schools USING (year, school_id) ANTI JOIN additions USING (year, school_id))
SELECT u.year, u.school_id AS old_id, m.school_id AS new_id, u.county, u.name, m.candidates,
       EXISTS (SELECT 1 FROM code_mapping c
               WHERE c.year = u.year AND c.old_id = u.school_id AND c.new_id = m.school_id) AS listed
FROM unused u JOIN missing m ON u.year = m.year AND length(u.code) = length(m.code) AND hamming(u.code, m.code) = 1"""

SUGGEST_ADDITIONS_SQL = _WITH + """
SELECT n.year, n.school_id, a.county, a.locality, a.village, a.environment, a.school_type, a.name,
       a.year AS source_year, n.candidates,
       EXISTS (SELECT 1 FROM additions x WHERE x.year = n.year AND x.school_id = n.school_id) AS listed
FROM named n ANTI JOIN remapped_schools r ON n.year = r.year AND n.school_id = r.school_id
JOIN appended_schools a ON a.school_id = n.school_id AND a.year <> n.year
QUALIFY row_number() OVER (PARTITION BY n.year, n.school_id ORDER BY abs(a.year - n.year), a.year) = 1"""

REGISTRY_CHANGES_SQL = "WITH " + HIERARCHY_CTES + """,
editions AS (SELECT year AS before, lead(year) OVER (ORDER BY year) AS year FROM (SELECT DISTINCT year FROM appended_schools)),
earlier AS (
  SELECT e.year, s.* EXCLUDE (year, source), coalesce(m.new_id, s.school_id) AS code,
         row_number() OVER (PARTITION BY e.year, coalesce(m.new_id, s.school_id)
                            ORDER BY s.school_id <> coalesce(m.new_id, s.school_id), s.school_id) AS claim
  FROM editions e JOIN appended_schools s ON s.year = e.before
  LEFT JOIN (SELECT DISTINCT * FROM code_mapping) m ON m.year = e.year AND m.old_id = s.school_id
  WHERE e.year IS NOT NULL
),
later AS (SELECT * FROM appended_schools WHERE year IN (SELECT year FROM earlier)),
pairs AS (SELECT o, n FROM (SELECT * FROM earlier WHERE claim = 1) o JOIN later n ON o.year = n.year AND o.code = n.school_id)
SELECT year, school_id, 'opened' AS change, NULL AS old_value, NULL AS new_value FROM later l
WHERE NOT EXISTS (SELECT 1 FROM earlier e WHERE e.year = l.year AND e.code = l.school_id)
UNION ALL
SELECT year, school_id, 'closed', NULL, NULL FROM earlier e
WHERE claim > 1 OR NOT EXISTS (SELECT 1 FROM later l WHERE e.year = l.year AND e.code = l.school_id)
""" + "\n".join(f"""UNION ALL
SELECT n.year, n.school_id, '{c}', CAST(o.{c} AS VARCHAR), CAST(n.{c} AS VARCHAR) FROM pairs WHERE o.{c} IS DISTINCT FROM n.{c}"""
               for c in ("school_id", *DETAILS))
