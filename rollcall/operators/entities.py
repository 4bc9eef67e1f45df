"""Candidates joined to schools, and the six-level entity hierarchy.

Each candidate belongs to six entities: the country, the country's urban or
rural half, its county, the county's urban or rural half, its locality and its
school.  County comes from the candidate; locality and environment from the
school.  The levels above the school are one GROUPING SETS aggregate over score counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import conventions as C
from rollcall.operators.schools import KEY

ENTITY = ["year", "level", "key"]


def tag_environment(clean: DataFrame, schools: DataFrame) -> DataFrame:
    """RURAL when the candidate's school is rural, else URBAN (unknown schools too)."""
    s = schools.select(*KEY, F.col("environment").alias("_env"))
    env = F.when(F.col("_env") == C.RURAL, C.RURAL).otherwise(C.URBAN)
    return clean.join(s, KEY, "left").withColumn("environment", env).drop("_env")


def enrich_candidates(clean: DataFrame, schools: DataFrame) -> DataFrame:
    """Candidates of known schools with the school's county, locality, environment, name."""
    s = schools.select(*KEY, F.col("county").alias("school_county"), "locality",
                       "environment", F.col("name").alias("school_name"))
    return clean.join(s, KEY, "inner").select(
        "year", "candidate_id", "county", "school_id", "score",
        "school_county", "locality", "environment", "school_name")


def enrich_counts(counts: DataFrame, schools: DataFrame) -> DataFrame:
    """Score counts of known schools with the school's locality, environment and name."""
    s = schools.select(*KEY, "locality", "environment", F.col("name").alias("school_name"))
    return counts.join(s, KEY, "inner")


def _key_part(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


HIERARCHY_COLUMNS = ("year", "county", "environment", "locality", "school_id")


def _hierarchy_sets(by: list[str]) -> list[list[str]]:
    return [
        ["year", *by],
        ["year", "environment", *by],
        ["year", "county", *by],
        ["year", "county", "environment", *by],
        ["year", "county", "locality", *by],
        ["year", "school_id", *by],
    ]


def _entity_columns(columns: tuple[str, ...] = HIERARCHY_COLUMNS) -> list[Column]:
    """year, level, key and _set of a GROUPING SETS row over ``columns``."""

    def has(c: str) -> Column:
        return F.grouping(c) == 0 if c in columns else F.lit(False)

    level = (F.when(has("school_id"), C.LEVEL_SCHOOL)
             .when(has("locality"), C.LEVEL_LOCALITY)
             .when(has("county"), C.LEVEL_COUNTY)
             .otherwise(C.LEVEL_COUNTRY))
    code = _key_part("school_id") if "school_id" in columns else F.lit(None)
    key = (F.when(has("school_id"), code)
           .when(has("locality"), F.concat(_key_part("county"), F.lit(":"), _key_part("locality")))
           .when(has("county") & has("environment"),
                 F.concat(_key_part("county"), F.lit(":"), _key_part("environment")))
           .when(has("county"), _key_part("county"))
           .when(has("environment"), F.concat(F.lit(C.COUNTRY_KEY + ":"), _key_part("environment")))
           .otherwise(F.lit(C.COUNTRY_KEY)))
    # Which of the six sets: 0 country, 1 country split, 2 county, 3 county split,
    # 4 locality, 5 school.
    which = (F.when(has("school_id"), 5).when(has("locality"), 4)
             .when(has("county") & has("environment"), 3).when(has("county"), 2)
             .when(has("environment"), 1).otherwise(0))
    return [level.cast("int").alias("level"), key.alias("key"), which.alias("_set")]


def without_null_keys(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Null text in key columns as empty text, since both give an entity the same key."""
    text = [c for c, kind in df.dtypes if c in columns and kind == "string"]
    return df.withColumns({c: F.coalesce(c, F.lit("")) for c in text})


def expand_hierarchy(enriched: DataFrame, sums: tuple[str, ...] = ("cnt",),
                     by: tuple[str, ...] = ("cents",)) -> DataFrame:
    """Rows of the six entity levels, with the ``by`` columns and the numeric ``sums``.

    ``enriched`` has year, county, locality, environment and school_id.  It has about as
    many rows as its schools have together, so only the levels above are aggregated here.
    A school keeps its rows: they have its code as ``school_id``, which is null in those of
    other entities, and ``of_school`` tells them apart.  See :func:`per_entity`.
    """
    by = list(by)
    columns = tuple(c for c in HIERARCHY_COLUMNS if c != "school_id")
    above = without_null_keys(enriched, columns).groupingSets(_hierarchy_sets(by)[:-1], *columns, *by).agg(
        *[F.sum(c).alias(c) for c in sums], *_entity_columns(columns)).select(
        "year", "level", "key", F.lit(None).cast("long").alias("school_id"), F.lit(False).alias("of_school"), *by, *sums)
    schools = enriched.select("year", F.lit(C.LEVEL_SCHOOL).cast("int").alias("level"),
                              F.col("school_id").cast("string").alias("key"), "school_id",
                              F.lit(True).alias("of_school"), *by, *sums)
    return above.unionByName(schools)


def per_entity(expanded: DataFrame, compute: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """``compute(rows, entity_columns)`` for each entity of an expanded hierarchy.

    Schools are told by their code alone: their rows, most of all, are then shuffled
    without text, or not at all if they come from a join by school.
    """
    above = compute(expanded.where(~F.col("of_school")), ENTITY)
    schools = compute(expanded.where("of_school"), KEY)
    return above.unionByName(schools.withColumns({
        "level": F.lit(C.LEVEL_SCHOOL).cast("int"), "key": F.col("school_id").cast("string")}).drop("school_id"))


def hierarchy_attributes(counts: DataFrame, schools: DataFrame, years: DataFrame) -> DataFrame:
    """Per entity the attributes its label needs: _set, _env, _school_name, _county, _locality.

    Computed from the distinct (year, county, school) triples, so the string
    aggregates run over a table the size of the school list.  Country rows
    exist for every year.
    """
    s = schools.select(*KEY, "locality", "environment", F.col("name").alias("school_name"))
    pairs = counts.select("year", "county", "school_id").distinct().join(s, KEY)
    g = pairs.groupingSets(_hierarchy_sets([]), *HIERARCHY_COLUMNS).agg(
        *_entity_columns(),
        F.max("environment").alias("_env"),
        F.max("school_name").alias("_school_name"),
        F.max("county").alias("_county"),
        F.max("locality").alias("_locality"))
    attrs = g.select(*ENTITY, "_set", "_env", "_school_name", "_county", "_locality")
    seeds = country_seeds(years).select(*ENTITY, "_set", "_env")
    return (attrs.unionByName(seeds, allowMissingColumns=True)
            .groupBy(*ENTITY)
            .agg(*[F.max(c).alias(c) for c in ("_set", "_env", "_school_name", "_county",
                                               "_locality")]))


def entity_labels(attributes: DataFrame, counties: DataFrame,
                  capital: str = C.CAPITAL_COUNTY) -> DataFrame:
    """Key, level, label and environment of every entity.

    ``counties`` is the fixed 42-row county list, so it is broadcast.
    """
    names = F.broadcast(counties.select(F.col("county").alias("_county"),
                                        F.col("county_name").alias("_cname")))
    return (attributes.join(names, "_county", "left")
            .select(*ENTITY, *entity_label_columns(capital)))


def entity_label_columns(capital: str = C.CAPITAL_COUNTY) -> list[Column]:
    """label and environment from _set, _env, _county, _cname, _locality, _school_name."""
    s = F.col("_set")
    env = F.coalesce(F.col("_env"), F.lit(""))
    cname = F.coalesce(F.col("_cname"), F.col("_county"), F.lit(""))
    loc = F.coalesce(F.col("_locality"), F.lit(""))
    label = (F.when(s == 0, F.lit(C.COUNTRY_LABEL))
             .when(s == 1, F.concat(F.lit(C.COUNTRY_LABEL + " ("), env, F.lit(")")))
             .when(s == 2, cname)
             .when(s == 3, F.concat(cname, F.lit(" ("), env, F.lit(")")))
             .when(s == 4, F.when(F.col("_county") == capital, loc)
                   .otherwise(F.concat(loc, F.lit(", "), F.coalesce(F.col("_county"), F.lit("")))))
             .otherwise(F.col("_school_name")))
    environment = F.when(s.isin(0, 2), F.lit(C.GLOBAL)).otherwise(F.col("_env"))
    return [label.alias("label"), environment.alias("environment")]


def country_seeds(years: DataFrame, by_null: tuple[str, ...] = ("cents",)) -> DataFrame:
    """RO, RO:URBAN and RO:RURAL per year, so the country rows always exist."""
    seeds = F.array(
        F.struct(F.lit(C.COUNTRY_KEY).alias("key"), F.lit(None).cast("string").alias("_env"),
                 F.lit(0).alias("_set")),
        F.struct(F.lit(f"{C.COUNTRY_KEY}:{C.URBAN}").alias("key"), F.lit(C.URBAN).alias("_env"),
                 F.lit(1).alias("_set")),
        F.struct(F.lit(f"{C.COUNTRY_KEY}:{C.RURAL}").alias("key"), F.lit(C.RURAL).alias("_env"),
                 F.lit(1).alias("_set")),
    )
    return (years.select("year", F.inline(seeds))
            .withColumn("level", F.lit(C.LEVEL_COUNTRY)))


# Reference SQL (DuckDB): candidates of known schools, then one row per
# candidate and entity (six per candidate), written as a UNION ALL so that it
# is independent of the GROUPING SETS plan.
ENRICHED_SQL = r"""
enriched AS (
  SELECT c.year, c.candidate_id, c.county, c.school_id, c.score,
         s.county AS school_county, s.locality, s.environment, s.name AS school_name
  FROM clean_candidates c JOIN schools s ON c.year = s.year AND c.school_id = s.school_id
),
entity_rows AS (
  SELECT year, 0 AS level, 'RO' AS key, 0 AS set_no, score, environment AS env,
         NULL AS county, NULL AS locality, NULL AS school_name FROM enriched
  UNION ALL
  SELECT year, 0, 'RO:' || coalesce(environment, ''), 1, score, environment,
         NULL, NULL, NULL FROM enriched
  UNION ALL
  SELECT year, 1, coalesce(county, ''), 2, score, environment, county, NULL, NULL FROM enriched
  UNION ALL
  SELECT year, 1, coalesce(county, '') || ':' || coalesce(environment, ''), 3, score, environment,
         county, NULL, NULL FROM enriched
  UNION ALL
  SELECT year, 2, coalesce(county, '') || ':' || coalesce(locality, ''), 4, score, environment,
         county, locality, NULL FROM enriched
  UNION ALL
  SELECT year, 3, CAST(school_id AS VARCHAR), 5, score, environment, NULL, NULL, school_name
  FROM enriched
),
entity_info AS (
  SELECT year, level, key, max(set_no) AS set_no, max(env) AS env, max(county) AS county,
         max(locality) AS locality, max(school_name) AS school_name
  FROM entity_rows GROUP BY year, level, key
  UNION ALL
  SELECT y.year, 0, s.key, s.set_no, s.env, NULL, NULL, NULL
  FROM (SELECT DISTINCT year FROM clean_candidates) y
  CROSS JOIN (VALUES ('RO', 0, NULL), ('RO:URBAN', 1, 'URBAN'), ('RO:RURAL', 1, 'RURAL'))
       AS s(key, set_no, env)
  WHERE NOT EXISTS (SELECT 1 FROM entity_rows e
                    WHERE e.year = y.year AND e.level = 0 AND e.key = s.key)
),
entity_labels AS (
  SELECT e.year, e.level, e.key,
    CASE e.set_no
      WHEN 0 THEN 'ROMÂNIA'
      WHEN 1 THEN 'ROMÂNIA (' || coalesce(e.env, '') || ')'
      WHEN 2 THEN coalesce(n.county_name, e.county, '')
      WHEN 3 THEN coalesce(n.county_name, e.county, '') || ' (' || coalesce(e.env, '') || ')'
      WHEN 4 THEN CASE WHEN e.county = 'S' THEN coalesce(e.locality, '')
                       ELSE coalesce(e.locality, '') || ', ' || coalesce(e.county, '') END
      ELSE e.school_name END AS label,
    CASE WHEN e.set_no IN (0, 2) THEN 'GLOBAL' ELSE e.env END AS environment
  FROM entity_info e LEFT JOIN counties n ON e.county = n.county
)"""
