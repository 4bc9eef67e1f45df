"""School registry: positional lines of a spreadsheet export -> typed schools.

The registry holds one row per physical line of each year's export.  The first
lines are a preamble; codes may have lost leading zeros, carry spaces or be no
number at all; schools may be listed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import conventions as C
from rollcall.functions import digits_to_long, is_digit_run, strip_space

# Registry fields other than the year and line number.
LINE_FIELDS = ("county", "locality", "village", "environment", "school_code", "name", "address")
SCHOOL_FIELDS = ("county", "locality", "village", "environment", "name")


def _blank_line() -> Column:
    """True when every field besides year and line_no is NULL."""
    return F.coalesce(*[F.col(c) for c in LINE_FIELDS]).isNull()


def _after_preamble(registry: DataFrame, preamble: int) -> DataFrame:
    return registry.where(F.col("line_no") > preamble)


def read_registry(registry: DataFrame, preamble: int = C.PREAMBLE_LINES) -> DataFrame:
    """Lines after the preamble whose code is a number, typed, otherwise untouched.

    Repeated codes and repeated lines are all kept.
    """
    return (
        _after_preamble(registry, preamble)
        .where(is_digit_run(strip_space("school_code")))
        .select(
            "year", "line_no",
            digits_to_long("school_code").alias("school_id"),
            *SCHOOL_FIELDS,
        )
    )


def rejected_registry_lines(registry: DataFrame, preamble: int = C.PREAMBLE_LINES) -> DataFrame:
    """Lines after the preamble that are not blank and carry no numeric code."""
    return (
        _after_preamble(registry, preamble)
        .where(~_blank_line())
        .where(~F.coalesce(is_digit_run(strip_space("school_code")), F.lit(False)))
        .select("year", "line_no", F.col("school_code").alias("raw_code"))
    )


def normalize_localities(schools: DataFrame, prefix: str = C.CAPITAL_PREFIX) -> DataFrame:
    """Capital sectors: 'PREFIX SECTORUL 3' -> locality and village 'SECTORUL 3'.

    The prefix test is exact and case-sensitive; one separator character after
    the prefix is dropped.  Other rows are unchanged.
    """
    hit = F.coalesce(F.col("locality").startswith(prefix), F.lit(False))
    rest = F.substring(F.col("locality"), len(prefix) + 2, 1 << 30)
    return schools.withColumns({
        "locality": F.when(hit, rest).otherwise(F.col("locality")),
        "village": F.when(hit, rest).otherwise(F.col("village")),
    })


def school_type(name: Column | str = "name",
                prefixes: tuple[str, ...] = C.HIGH_SCHOOL_PREFIXES) -> Column:
    """'liceu' when the name starts with one of the prefixes (any case), else 'scoala'."""
    name = F.col(name) if isinstance(name, str) else name
    test = None
    for p in prefixes:
        t = name.ilike(p.replace("%", "\\%").replace("_", "\\_") + "%")
        test = t if test is None else (test | t)
    return F.when(F.coalesce(test, F.lit(False)), C.HIGH_SCHOOL).otherwise(C.OTHER_SCHOOL)


def classify_schools(schools: DataFrame,
                     prefixes: tuple[str, ...] = C.HIGH_SCHOOL_PREFIXES) -> DataFrame:
    """Add ``school_type`` from the start of the name (nothing is trimmed)."""
    return schools.withColumn("school_type", school_type("name", prefixes))


def first_lines(lines: DataFrame) -> DataFrame:
    """Per (year, school_id), the line with the smallest line_no.

    An aggregate rather than a window: partial aggregation keeps a code listed
    on very many lines from landing in one task.
    """
    first = F.min(F.struct("line_no", *SCHOOL_FIELDS)).alias("first")
    return (
        lines.groupBy("year", "school_id").agg(first)
        .select("year", "school_id", "first.*")
    )


def load_registry(registry: DataFrame, prefix: str = C.CAPITAL_PREFIX,
                  preamble: int = C.PREAMBLE_LINES) -> DataFrame:
    """One typed school per (year, school_id): first line kept, sectors normalized, typed."""
    kept = first_lines(read_registry(registry, preamble))
    schools = classify_schools(normalize_localities(kept, prefix))
    return schools.select("year", "school_id", "county", "locality", "village",
                          "environment", "school_type", "name")


def quarantine_registry(registry: DataFrame, preamble: int = C.PREAMBLE_LINES) -> DataFrame:
    """Lines the school load rejects: 'bad_code', or 'repeated_code' for later copies."""
    bad = rejected_registry_lines(registry, preamble).withColumn("reason", F.lit("bad_code"))
    lines = _after_preamble(registry, preamble).where(is_digit_run(strip_space("school_code")))
    lines = lines.select("year", "line_no", F.col("school_code").alias("raw_code"),
                         digits_to_long("school_code").alias("school_id"))
    firsts = lines.groupBy("year", "school_id").agg(F.min("line_no").alias("first_line"))
    repeated = (
        lines.join(firsts, ["year", "school_id"])
        .where(F.col("line_no") != F.col("first_line"))
        .select("year", "line_no", "raw_code", F.lit("repeated_code").alias("reason"))
    )
    return bad.unionByName(repeated)


def check_school_keys(registry: DataFrame, preamble: int = C.PREAMBLE_LINES) -> DataFrame:
    """School codes on more than one line of a year, with line counts and range."""
    return (
        read_registry(registry, preamble)
        .groupBy("year", "school_id")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.min("line_no").alias("first_line"),
             F.max("line_no").alias("last_line"))
        .where(F.col("lines") > 1)
    )


# Reference SQL (DuckDB) of the school load, as common table expressions over
# the ``registry`` table: numeric-code lines, then the first line per code,
# sectors normalized and types set.
REGISTRY_SCHOOLS_SQL = r"""
registry_lines AS (
  SELECT year, line_no,
         TRY_CAST(regexp_replace(school_code, '^\s+|\s+$', '', 'g') AS BIGINT) AS school_id,
         county, locality, village, environment, name
  FROM registry
  WHERE line_no > 4
    AND regexp_full_match(regexp_replace(school_code, '^\s+|\s+$', '', 'g'), '[0-9]+')
),
registry_schools AS (
  SELECT year, school_id, county,
         CASE WHEN starts_with(locality, 'ŞERBĂNEŞTI') THEN substring(locality, 12) ELSE locality END AS locality,
         CASE WHEN starts_with(locality, 'ŞERBĂNEŞTI') THEN substring(locality, 12) ELSE village END AS village,
         environment,
         CASE WHEN name ILIKE 'liceul%' OR name ILIKE 'colegiul%' THEN 'liceu' ELSE 'scoala' END AS school_type,
         name
  FROM registry_lines
  QUALIFY row_number() OVER (PARTITION BY year, school_id ORDER BY line_no) = 1
)"""
