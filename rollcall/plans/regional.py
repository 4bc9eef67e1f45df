"""The regional report: country and county levels over all present candidates.

It differs from the hierarchy report on purpose: candidates of unknown schools
count (as urban), absences come from the school table grouped by the school's
own county and environment, and a top share has no one-row minimum (k = 0
gives NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import conventions as C
from rollcall.operators.entities import (
    ENTITY,
    country_seeds,
    entity_labels,
    without_null_keys,
)
from rollcall.operators.schools import KEY
from rollcall.operators.stats import mean_of, score_statistics, to_score_double
from rollcall.plans.hierarchy import (
    BIN_COLUMNS,
    HIERARCHY_CTES,
    SHARE_COLUMNS,
    _sql_half_up,
)


def tagged_counts(counts: DataFrame, schools: DataFrame) -> DataFrame:
    """Score counts with the candidate's environment: RURAL if its school is rural."""
    s = schools.select(*KEY, F.col("environment").alias("_school_env"))
    env = F.when(F.col("_school_env") == C.RURAL, C.RURAL).otherwise(C.URBAN)
    return counts.join(s, KEY, "left").withColumn("environment", env).drop("_school_env")


REGIONAL_COLUMNS = ("year", "county", "environment")


def _regional_sets(by: list[str]) -> list[list[str]]:
    return [["year", *by], ["year", "environment", *by], ["year", "county", *by],
            ["year", "county", "environment", *by]]


def _regional_entity_columns() -> list[Column]:
    """level, key and _set of a GROUPING SETS row over REGIONAL_COLUMNS."""
    has_c, has_e = F.grouping("county") == 0, F.grouping("environment") == 0

    def part(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    key = (F.when(has_c & has_e, F.concat(part("county"), F.lit(":"), part("environment")))
           .when(has_c, part("county"))
           .when(has_e, F.concat(F.lit(C.COUNTRY_KEY + ":"), part("environment")))
           .otherwise(F.lit(C.COUNTRY_KEY)))
    which = F.when(has_c & has_e, 3).when(has_c, 2).when(has_e, 1).otherwise(0)
    level = F.when(has_c, C.LEVEL_COUNTY).otherwise(C.LEVEL_COUNTRY)
    return [level.alias("level"), key.alias("key"), which.alias("_set")]


def expand_regional(df: DataFrame, measures: dict[str, Column],
                    by: tuple[str, ...] = ()) -> DataFrame:
    """GROUPING SETS (), (environment), (county), (county, environment) per year.

    Returns year, level, key, the ``by`` columns and the (numeric) measures.
    """
    by = list(by)
    g = without_null_keys(df, REGIONAL_COLUMNS).groupingSets(_regional_sets(by), *REGIONAL_COLUMNS, *by).agg(
        *[v.alias(k) for k, v in measures.items()], *_regional_entity_columns())
    return g.select("year", "level", "key", *by, *measures.keys())


def regional_frequencies(counts: DataFrame, schools: DataFrame) -> DataFrame:
    """(entity, cents, cnt) of present candidates over the four sets."""
    present = tagged_counts(counts, schools).where(F.col("cents").isNotNull())
    return expand_regional(present, {"cnt": F.sum("cnt")}, by=("cents",))


def regional_absences(schools: DataFrame) -> DataFrame:
    """Absences summed from the school table by the school's own county and environment."""
    return expand_regional(schools, {"absent": F.sum("absent")})


_COUNTRY_KEYS = (C.COUNTRY_KEY, f"{C.COUNTRY_KEY}:{C.URBAN}", f"{C.COUNTRY_KEY}:{C.RURAL}")


def regional_labels(counts: DataFrame, schools: DataFrame, years: DataFrame,
                    counties: DataFrame, capital: str = C.CAPITAL_COUNTY) -> DataFrame:
    """The regional entities with labels: the three country rows of every year, and
    every county and county half with a present candidate or a school.

    Built from distinct (year, county, environment) triples, a small table.
    """
    present = (tagged_counts(counts, schools).where(F.col("cents").isNotNull())
               .select(*REGIONAL_COLUMNS))
    triples = present.unionByName(schools.select(*REGIONAL_COLUMNS)).distinct()
    g = triples.groupingSets(_regional_sets([]), *REGIONAL_COLUMNS).agg(
        *_regional_entity_columns(),
        F.max("environment").alias("_env"), F.max("county").alias("_county"))
    attrs = g.where(F.col("level") == C.LEVEL_COUNTY).select(*ENTITY, "_set", "_env", "_county")
    attrs = attrs.groupBy(*ENTITY).agg(*[F.max(c).alias(c) for c in ("_set", "_env", "_county")])
    seeds = country_seeds(years).select(*ENTITY, "_set", "_env")
    attrs = attrs.unionByName(seeds, allowMissingColumns=True).withColumns({
        "_school_name": F.lit(None).cast("string"), "_locality": F.lit(None).cast("string")})
    return entity_labels(attrs, counties, capital)


def regional_report(counts: DataFrame, schools: DataFrame, years: DataFrame,
                    counties: DataFrame, capital: str = C.CAPITAL_COUNTY) -> DataFrame:
    """Country and county report; columns as the hierarchy report."""
    labels = regional_labels(counts, schools, years, counties, capital)
    freq = regional_frequencies(counts, schools).unionByName(
        labels.select(*ENTITY, F.lit(None).cast("long").alias("cents"),
                      F.lit(0).cast("long").alias("cnt")))
    stats = score_statistics(freq, ENTITY, min_rows=0)
    absences = regional_absences(schools).select(*ENTITY, F.col("absent").alias("_absent"))
    cols = {"mean": mean_of("sum_cents", "present"),
            "absent": F.coalesce(F.col("_absent"), F.lit(0)).cast("long")}
    for p in C.TOP_SHARES:
        cols[f"n{p}"] = to_score_double(f"n{p}_c")
        cols[f"m{p}"] = to_score_double(f"m{p}_c")
    return (labels.join(stats.drop("absent"), ENTITY, "left")
            .join(absences, ENTITY, "left")
            .withColumns(cols)
            .select(F.col("year").cast("int"), F.col("level").cast("int"), "key", "label",
                    "environment", F.col("present").cast("long"), "absent", "mean",
                    *SHARE_COLUMNS, *[F.col(c).cast("long") for c in BIN_COLUMNS]))


def regional_means(counts: DataFrame, schools: DataFrame) -> DataFrame:
    """Present count and mean per group of the four sets with someone present."""
    freq = regional_frequencies(counts, schools)
    return (freq.groupBy(*ENTITY)
            .agg(F.sum("cnt").alias("present"), F.sum(F.col("cnt") * F.col("cents")).alias("s"))
            .select(*ENTITY, "present", mean_of("s", "present").alias("mean")))


def regional_top_share(report: DataFrame) -> DataFrame:
    return report.select(*ENTITY, *SHARE_COLUMNS)


def reconcile_reports(regional: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Regional rows whose present, absent or mean differ from the hierarchy row."""
    r = regional.select(*ENTITY, F.col("present").alias("present_regional"),
                        F.col("absent").alias("absent_regional"),
                        F.col("mean").alias("mean_regional"))
    h = hierarchy.where(F.col("level") <= C.LEVEL_COUNTY).select(
        *ENTITY, F.col("present").alias("present_hierarchy"),
        F.col("absent").alias("absent_hierarchy"), F.col("mean").alias("mean_hierarchy"))
    j = r.join(h, ENTITY, "left")
    same = (F.col("present_hierarchy").eqNullSafe(F.col("present_regional"))
            & F.col("absent_hierarchy").eqNullSafe(F.col("absent_regional"))
            & F.col("mean_hierarchy").eqNullSafe(F.col("mean_regional")))
    return j.where(~same | F.col("present_hierarchy").isNull()).select(
        *ENTITY, "present_hierarchy", "present_regional", "absent_hierarchy", "absent_regional",
        "mean_hierarchy", "mean_regional")


def _sql_share(p: int) -> str:
    k = f"((n * {p} + 50) // 100)"
    return (f"min(cents) FILTER (WHERE rn <= {k}) AS n{p}_c,\n"
            f"    {_sql_half_up(f'sum(cents) FILTER (WHERE rn <= {k})', k)} AS m{p}_c")


def _sql_div100(x: str) -> str:
    return f"CAST({x} AS DOUBLE) / 100"


# Reference SQL (DuckDB) of the regional report, written per set with UNION ALL
# and top shares by row_number() <= k.
REGIONAL_CTES = HIERARCHY_CTES + r""",
tagged AS (
  SELECT c.year, c.county, CASE WHEN s.environment = 'RURAL' THEN 'RURAL' ELSE 'URBAN' END AS env,
         CAST(c.score * 100 AS BIGINT) AS cents
  FROM clean_candidates c LEFT JOIN schools s ON c.year = s.year AND c.school_id = s.school_id
  WHERE c.score > 0
),
regional_rows AS (
  SELECT year, 0 AS level, 'RO' AS key, cents FROM tagged
  UNION ALL SELECT year, 0, 'RO:' || env, cents FROM tagged
  UNION ALL SELECT year, 1, coalesce(county, ''), cents FROM tagged
  UNION ALL SELECT year, 1, coalesce(county, '') || ':' || env, cents FROM tagged
),
school_absences AS (
  SELECT year, 0 AS level, 'RO' AS key, sum(absent) AS absent FROM schools GROUP BY ALL
  UNION ALL SELECT year, 0, 'RO:' || coalesce(environment, ''), sum(absent) FROM schools GROUP BY ALL
  UNION ALL SELECT year, 1, coalesce(county, ''), sum(absent) FROM schools GROUP BY ALL
  UNION ALL SELECT year, 1, coalesce(county, '') || ':' || coalesce(environment, ''), sum(absent)
  FROM schools GROUP BY ALL
),
regional_entities AS (
  SELECT DISTINCT year, level, key FROM (
    SELECT year, level, key FROM regional_rows WHERE level = 1
    UNION ALL SELECT year, level, key FROM school_absences WHERE level = 1
    UNION ALL SELECT y.year, 0, k.key FROM (SELECT DISTINCT year FROM clean_candidates) y
      CROSS JOIN (VALUES ('RO'), ('RO:URBAN'), ('RO:RURAL')) AS k(key))
),
regional_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, level, key ORDER BY cents DESC) AS rn,
         count(*) OVER (PARTITION BY year, level, key) AS n
  FROM regional_rows
),
regional_shares AS (
  SELECT year, level, key, n AS present, sum(cents) AS sum_cents,
    """ + ",\n    ".join(_sql_share(p) for p in C.TOP_SHARES) + """,
    """ + ",\n    ".join(f"count(*) FILTER (WHERE cents // 50 * 5 = {b}) AS p{b}" for b in C.BINS) + """
  FROM regional_ranked GROUP BY year, level, key, n
),
regional_report AS (
  SELECT e.year, e.level, e.key,
    CASE WHEN e.level = 0 AND e.key = 'RO' THEN 'ROMÂNIA'
         WHEN e.level = 0 THEN 'ROMÂNIA (' || substring(e.key, 4) || ')'
         WHEN position(':' IN e.key) = 0 THEN coalesce(n.county_name, e.key)
         ELSE coalesce(n.county_name, split_part(e.key, ':', 1)) || ' ('
              || substring(e.key, position(':' IN e.key) + 1) || ')' END AS label,
    CASE WHEN e.key = 'RO' OR (e.level = 1 AND position(':' IN e.key) = 0) THEN 'GLOBAL'
         WHEN e.level = 0 THEN substring(e.key, 4)
         ELSE nullif(substring(e.key, position(':' IN e.key) + 1), '') END AS environment,
    coalesce(s.present, 0) AS present, coalesce(a.absent, 0) AS absent,
    """ + _sql_div100(_sql_half_up("s.sum_cents", "s.present")) + """ AS mean,
    """ + ",\n    ".join(f"{_sql_div100(f's.{x}{p}_c')} AS {x}{p}"
                         for p in C.TOP_SHARES for x in ("n", "m")) + """,
    """ + ",\n    ".join(f"coalesce(s.p{b}, 0) AS p{b}" for b in C.BINS) + """
  FROM regional_entities e
  LEFT JOIN regional_shares s ON e.year = s.year AND e.level = s.level AND e.key = s.key
  LEFT JOIN school_absences a ON e.year = a.year AND e.level = a.level AND e.key = a.key
  LEFT JOIN counties n ON n.county = CASE WHEN e.level = 1 THEN split_part(e.key, ':', 1) END
)"""

REGIONAL_REPORT_SQL = "WITH " + REGIONAL_CTES + "\nSELECT * FROM regional_report"
REGIONAL_ABSENCES_SQL = "WITH " + REGIONAL_CTES + "\nSELECT * FROM school_absences"
REGIONAL_MEANS_SQL = "WITH " + REGIONAL_CTES + "\nSELECT year, level, key, count(*) AS present, " + \
    _sql_div100(_sql_half_up("sum(cents)", "count(*)")) + " AS mean FROM regional_rows GROUP BY ALL"
REGIONAL_TOP_SHARE_SQL = "WITH " + REGIONAL_CTES + (
    "\nSELECT year, level, key, " + ", ".join(SHARE_COLUMNS) + " FROM regional_report")
RECONCILE_REPORTS_SQL = "WITH " + REGIONAL_CTES + """
SELECT r.year, r.level, r.key, h.present AS present_hierarchy, r.present AS present_regional,
  h.absent AS absent_hierarchy, r.absent AS absent_regional,
  h.mean AS mean_hierarchy, r.mean AS mean_regional
FROM regional_report r LEFT JOIN hierarchy_report h
  ON r.year = h.year AND r.level = h.level AND r.key = h.key
WHERE h.key IS NULL OR h.present IS DISTINCT FROM r.present
   OR h.absent IS DISTINCT FROM r.absent OR h.mean IS DISTINCT FROM r.mean"""
