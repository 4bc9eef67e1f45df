"""Analyses built on the cleaned tables and the reports.

Rankings, gaps between environments and editions, subject statistics, appeal
and registry-gap summaries, and the report's own consistency checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall import conventions as C
from rollcall.functions import cents_of, half_up, score_bin
from rollcall.operators.entities import ENTITY, expand_hierarchy, per_entity
from rollcall.operators.schools import KEY
from rollcall.operators.stats import mean_of, score_statistics, to_score_double
from rollcall.plans.dashboard import attendance_pct
from rollcall.plans.hierarchy import BIN_COLUMNS, HIERARCHY_CTES
from rollcall.session import materialize

SUBJECT_NAMES = tuple(s for s, _i, _a, _f in C.SUBJECTS)


def _county_rows(report: DataFrame) -> DataFrame:
    return report.where((F.col("level") == C.LEVEL_COUNTY) & ~F.col("key").contains(":"))


def county_ranking(report: DataFrame) -> DataFrame:
    """Counties ranked per year by mean and by attendance (equal values share a rank).

    The window per year holds one row per county, a short fixed list.
    """
    rows = _county_rows(report).select("year", "key", "label", "mean",
                                       attendance_pct().alias("attendance_pct"))
    w = Window.partitionBy("year")
    return rows.select(
        "year", "key", "label", "mean", "attendance_pct",
        F.rank().over(w.orderBy(F.col("mean").desc())).alias("mean_rank"),
        F.rank().over(w.orderBy(F.col("attendance_pct").desc_nulls_last())).alias("attendance_rank"))


def environment_gap(report: DataFrame) -> DataFrame:
    """Urban minus rural mean per county (and the country) and year."""
    base = report.where(((F.col("level") == C.LEVEL_COUNTY) & ~F.col("key").contains(":"))
                        | ((F.col("level") == C.LEVEL_COUNTRY) & (F.col("key") == C.COUNTRY_KEY)))
    split = report.where(F.col("level") <= C.LEVEL_COUNTY).where(F.col("key").contains(":"))
    split = split.select(
        "year", "level",
        F.regexp_extract("key", r"^(.*):([^:]*)$", 1).alias("key"),
        F.regexp_extract("key", r"^(.*):([^:]*)$", 2).alias("env"),
        F.when(F.col("present") > 0, F.col("mean")).alias("m"))
    wide = split.groupBy("year", "level", "key").agg(
        F.max(F.when(F.col("env") == C.URBAN, F.col("m"))).alias("urban_mean"),
        F.max(F.when(F.col("env") == C.RURAL, F.col("m"))).alias("rural_mean"))
    return (base.select("year", "level", "key").join(wide, ["year", "level", "key"], "left")
            .select("year", "key", "urban_mean", "rural_mean",
                    (F.col("urban_mean") - F.col("rural_mean")).alias("gap")))


def year_over_year(report: DataFrame, first: int = 2023, second: int = 2024) -> DataFrame:
    """Entities present in both editions with their attendance and means."""
    a = report.where(F.col("year") == first).select(
        "level", "key", F.col("present").alias(f"present_{first}"), F.col("mean").alias(f"mean_{first}"))
    b = report.where(F.col("year") == second).select(
        "level", "key", F.col("present").alias(f"present_{second}"), F.col("mean").alias(f"mean_{second}"))
    return a.join(b, ["level", "key"]).select(
        "level", "key", f"present_{first}", f"present_{second}", f"mean_{first}", f"mean_{second}",
        (F.col(f"mean_{second}") - F.col(f"mean_{first}")).alias("change"))


def school_league_table(report: DataFrame, schools: DataFrame) -> DataFrame:
    """Schools ranked within their county by mean of present candidates.

    The window holds one row per school of a county.
    """
    rows = report.where((F.col("level") == C.LEVEL_SCHOOL) & (F.col("present") >= 1)).select(
        "year", F.col("key").cast("long").alias("school_id"), "present", "mean")
    s = schools.select(*KEY, "county", "name")
    w = Window.partitionBy("year", "county").orderBy(F.col("mean").desc())
    return rows.join(s, KEY).select("year", "county", "school_id", "name", "present", "mean",
                                    F.rank().over(w).alias("rank"))


def check_report_invariants(report: DataFrame) -> DataFrame:
    """Every (year, level, key, rule) the report breaks; empty when consistent."""
    bins_sum = sum((F.col(c) for c in BIN_COLUMNS[1:]), F.col(BIN_COLUMNS[0]))
    order = ((F.col("m10") >= F.col("m25")) & (F.col("m25") >= F.col("m50"))
             & (F.col("m50") >= F.col("mean")) & (F.col("n10") >= F.col("n25"))
             & (F.col("n25") >= F.col("n50")) & (F.col("m10") >= F.col("n10"))
             & (F.col("m25") >= F.col("n25")) & (F.col("m50") >= F.col("n50")))
    stats = ["mean", "n10", "m10", "n25", "m25", "n50", "m50"]
    empty_ok = F.lit(True)
    for c in stats:
        empty_ok = empty_ok & (F.col(c) == 0)
    rules = F.array(
        F.when(bins_sum != F.col("present"), F.lit("bins")),
        F.when(~F.coalesce(order, F.lit(False)), F.lit("order")),
        F.when((F.col("present") == 0) & ~F.coalesce(empty_ok, F.lit(False)), F.lit("empty")))
    per_row = (report.select(*ENTITY, F.explode(rules).alias("rule"))
               .where(F.col("rule").isNotNull()))
    # Roll-up: every partition of the country must add up to the country row.
    parts = {
        "split": (F.col("level") == 0) & F.col("key").isin(f"{C.COUNTRY_KEY}:{C.URBAN}",
                                                           f"{C.COUNTRY_KEY}:{C.RURAL}"),
        "county": (F.col("level") == 1) & ~F.col("key").contains(":"),
        "county_env": (F.col("level") == 1) & F.col("key").contains(":"),
        "locality": F.col("level") == 2,
        "school": F.col("level") == 3,
    }
    aggs = []
    for name, cond in parts.items():
        aggs += [F.sum(F.when(cond, F.col("present")).otherwise(0)).alias(f"{name}_p"),
                 F.sum(F.when(cond, F.col("absent")).otherwise(0)).alias(f"{name}_a")]
    aggs += [F.max(F.when((F.col("level") == 0) & (F.col("key") == C.COUNTRY_KEY), F.col("present"))).alias("ro_p"),
             F.max(F.when((F.col("level") == 0) & (F.col("key") == C.COUNTRY_KEY), F.col("absent"))).alias("ro_a")]
    sums = report.groupBy("year").agg(*aggs)
    ok = F.lit(True)
    for name in parts:
        ok = ok & (F.col(f"{name}_p") == F.col("ro_p")) & (F.col(f"{name}_a") == F.col("ro_a"))
    rollup = sums.where(~F.coalesce(ok, F.lit(False))).select(
        "year", F.lit(C.LEVEL_COUNTRY).alias("level"), F.lit(C.COUNTRY_KEY).alias("key"),
        F.lit("rollup").alias("rule"))
    return per_row.unionByName(rollup)


def _subject_marks(clean: DataFrame) -> DataFrame:
    """Present candidates' effective marks in long form: one row per subject."""
    marks = F.array(*[F.struct(F.lit(s).alias("subject"), F.col(s).alias("mark"),
                               F.col(f"initial_{s}").alias("initial")) for s in SUBJECT_NAMES])
    return clean.where(F.col("score") > 0).select(
        "year", "county", "school_id", F.inline(marks))


def subject_histogram(clean: DataFrame) -> DataFrame:
    """Half-point histogram of each subject's effective marks per county."""
    return (_subject_marks(clean).where(F.col("mark").isNotNull())
            .groupBy("year", "county", "subject", score_bin(cents_of("mark")).alias("bin"))
            .agg(F.count(F.lit(1)).alias("candidates")))


def appeal_summary(clean: DataFrame) -> DataFrame:
    """Appeals that changed a mark, per county and subject (all candidates)."""
    marks = F.array(*[F.struct(F.lit(s).alias("subject"), F.col(s).alias("mark"),
                               F.col(f"initial_{s}").alias("initial")) for s in SUBJECT_NAMES])
    rows = (clean.select("year", "county", F.inline(marks))
            .where(F.col("initial").isNotNull()))
    diff = cents_of("mark") - cents_of("initial")
    return (rows.groupBy("year", "county", "subject")
            .agg(F.count(F.lit(1)).alias("changed"),
                 F.count_if(F.col("mark") > F.col("initial")).alias("raised"),
                 F.count_if(F.col("mark") < F.col("initial")).alias("lowered"),
                 F.sum(diff).alias("_d"), F.count(diff).alias("_n"))
            .select("year", "county", "subject", "changed", "raised", "lowered",
                    (half_up("_d", "_n").cast("double") / 100).alias("mean_change")))


def subject_counts(clean: DataFrame) -> DataFrame:
    """Present candidates' marks counted per (year, county, school, subject, cents)."""
    return (_subject_marks(clean).where(F.col("mark").isNotNull())
            .groupBy("year", "county", "school_id", "subject",
                     cents_of("mark").alias("cents"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def _enriched_subject_counts(clean: DataFrame, schools: DataFrame) -> DataFrame:
    s = schools.select(*KEY, "locality", "environment", F.col("name").alias("school_name"))
    return subject_counts(clean).join(s, KEY)


def subject_means(clean: DataFrame, schools: DataFrame, expanded: DataFrame) -> DataFrame:
    """Mean effective mark per subject for every entity with someone present.

    Marks are added up per school, all subjects in one row, before anything is shuffled.
    The sums are stored, since the schools and the levels above them both start from them.
    """
    sums = materialize(clean.where(F.col("score") > 0).groupBy("year", "county", "school_id").agg(*[
        F.struct(F.lit(s).alias("subject"), F.count(s).alias("n"), F.sum(cents_of(s)).alias("s")).alias(s)
        for s in SUBJECT_NAMES]))
    totals = sums.select("year", "county", "school_id", F.inline(F.array(*SUBJECT_NAMES)))
    places = schools.select(*KEY, "locality", "environment")
    exp = expand_hierarchy(totals.join(places, KEY), ("n", "s"), by=("subject",))
    wide = exp.groupBy(*ENTITY).agg(*[
        x for s in SUBJECT_NAMES for x in (
            F.sum(F.when(F.col("subject") == s, F.col("n"))).alias(f"{s}_n_"),
            F.sum(F.when(F.col("subject") == s, F.col("s"))).alias(f"{s}_s_"))])
    entities = (expanded.where(F.col("cents").isNotNull()).select(*ENTITY).distinct())
    out = entities.join(wide, ENTITY, "left")
    cols = []
    for s in SUBJECT_NAMES:
        cols += [F.coalesce(F.col(f"{s}_n_"), F.lit(0)).cast("long").alias(f"{s}_n"),
                 mean_of(f"{s}_s_", f"{s}_n_").alias(f"{s}_mean")]
    return out.select(*ENTITY, *cols)


def subject_top_share(clean: DataFrame, schools: DataFrame) -> DataFrame:
    """Top-share cutoffs and means of each subject's marks for every entity."""
    sc = _enriched_subject_counts(clean, schools)
    stats = per_entity(expand_hierarchy(sc, by=("subject", "cents")), lambda rows, entity: score_statistics(
        rows, [*entity, "subject"], with_bins=False))
    cols = []
    for p in C.TOP_SHARES:
        cols += [to_score_double(f"n{p}_c").alias(f"n{p}"), to_score_double(f"m{p}_c").alias(f"m{p}")]
    return stats.where(F.col("present") > 0).select(*ENTITY, "subject", *cols)


def cross_county_schools(enriched_counts: DataFrame, schools: DataFrame) -> DataFrame:
    """Schools whose candidates come from at least two county files, one row per county."""
    per = (enriched_counts.groupBy("year", "school_id", "county")
           .agg(F.sum("cnt").alias("candidates")))
    w = Window.partitionBy("year", "school_id")
    s = schools.select(*KEY, F.col("county").alias("school_county"))
    return (per.withColumn("_n", F.count("county").over(w)).where(F.col("_n") >= 2)
            .join(s, KEY).select("year", "school_id", "county", "school_county", "candidates"))


def locality_environment_conflicts(schools: DataFrame) -> DataFrame:
    """Localities with both urban and rural schools."""
    return (schools.groupBy("year", "county", "locality")
            .agg(F.count_if(F.col("environment") == C.URBAN).alias("urban_schools"),
                 F.count_if(F.col("environment") == C.RURAL).alias("rural_schools"))
            .where((F.col("urban_schools") > 0) & (F.col("rural_schools") > 0)))


def unknown_school_candidates(counts: DataFrame, schools: DataFrame) -> DataFrame:
    """Candidates whose school code is missing or unknown, per county."""
    unknown = counts.join(schools.select(*KEY), KEY, "left_anti")
    return (unknown.groupBy("year", "county")
            .agg(F.sum("cnt").alias("candidates"),
                 F.sum(F.when(F.col("cents").isNotNull(), F.col("cnt")).otherwise(0)).alias("present"),
                 F.sum(F.when(F.col("school_id").isNull(), F.col("cnt")).otherwise(0)).alias("null_code")))


def school_type_report(counts: DataFrame, schools: DataFrame) -> DataFrame:
    """Attendance, mean and half-share statistics per county and school type, plus 'RO'."""
    s = schools.select(*KEY, "school_type")
    typed = counts.join(s, KEY)
    g = typed.groupingSets([["year", "county", "school_type", "cents"],
                            ["year", "school_type", "cents"]],
                           "year", "county", "school_type", "cents").agg(
        F.sum("cnt").alias("cnt"), F.grouping("county").alias("_gc"))
    freq = g.select("year", F.when(F.col("_gc") == 1, F.lit(C.COUNTRY_KEY))
                    .otherwise(F.col("county")).alias("county"), "school_type", "cents", "cnt")
    stats = score_statistics(freq, ["year", "county", "school_type"], shares=(50,),
                             with_bins=False)
    return stats.select("year", "county", "school_type", "present", "absent",
                        mean_of("sum_cents", "present").alias("mean"),
                        to_score_double("n50_c").alias("n50"), to_score_double("m50_c").alias("m50"))


def approx_score_quantiles(expanded: DataFrame, qs=(10, 25, 50, 75, 90)) -> DataFrame:
    """Score quantiles per entity from the frequency table.

    Scores sit on a 0.01 grid, so the quantile is read off cumulative counts
    over at most ~1,000 values per entity: the answer is exact, which is
    within any rank tolerance, at the cost of an approximate sketch.
    """
    aggs = [to_score_double(F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * q, F.col("cents"))))
            .alias(f"q{q}") for q in qs]

    def quantiles(present: DataFrame, entity: list[str]) -> DataFrame:
        w = Window.partitionBy(*entity)
        cum = F.sum("cnt").over(w.orderBy("cents").rowsBetween(Window.unboundedPreceding, 0))
        return present.withColumns({"_cum": cum, "_n": F.sum("cnt").over(w)}).groupBy(*entity).agg(*aggs)

    return per_entity(expanded.where(F.col("cents").isNotNull()), quantiles).select(*ENTITY, *[f"q{q}" for q in qs])


def approx_distinct_candidates(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Records and estimated distinct names per county file and year (HyperLogLog++)."""
    return (raw.groupBy("year", "county")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("name", rsd).alias("candidates")))


def _with(*ctes: str) -> str:
    return "WITH " + HIERARCHY_CTES + "".join("," + c for c in ctes) + "\n"


def _sql_pct(part: str, whole: str) -> str:
    return (f"CASE WHEN ({whole}) = 0 THEN NULL ELSE "
            f"CAST((2 * 10000 * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE) / 100 END")


def _sql_mean(s: str, n: str) -> str:
    return (f"CASE WHEN ({n}) = 0 THEN NULL ELSE CAST(sign({s}) * ((2 * abs({s}) + ({n})) "
            f"// (2 * ({n}))) AS DOUBLE) / 100 END")


_SUBJECT_ROWS = """
subject_rows AS (
  """ + "\n  UNION ALL\n  ".join(
    f"SELECT year, candidate_id, county, school_id, '{s}' AS subject, {s} AS mark, "
    f"initial_{s} AS initial FROM clean_candidates" for s in SUBJECT_NAMES) + """
)"""

# Reference SQL (DuckDB) of the analyses.
COUNTY_RANKING_SQL = _with() + """
SELECT year, key, label, mean, """ + _sql_pct("present", "present + absent") + """ AS attendance_pct,
  rank() OVER (PARTITION BY year ORDER BY mean DESC) AS mean_rank,
  rank() OVER (PARTITION BY year ORDER BY """ + _sql_pct("present", "present + absent") + """
               DESC NULLS LAST) AS attendance_rank
FROM hierarchy_report WHERE level = 1 AND position(':' IN key) = 0"""

ENVIRONMENT_GAP_SQL = _with() + """
SELECT b.year, b.key, u.urban_mean, r.rural_mean, u.urban_mean - r.rural_mean AS gap
FROM hierarchy_report b
LEFT JOIN (SELECT year, level, key, CASE WHEN present > 0 THEN mean END AS urban_mean
           FROM hierarchy_report) u
  ON u.year = b.year AND u.level = b.level AND u.key = b.key || ':URBAN'
LEFT JOIN (SELECT year, level, key, CASE WHEN present > 0 THEN mean END AS rural_mean
           FROM hierarchy_report) r
  ON r.year = b.year AND r.level = b.level AND r.key = b.key || ':RURAL'
WHERE (b.level = 1 AND position(':' IN b.key) = 0) OR (b.level = 0 AND b.key = 'RO')"""

YEAR_OVER_YEAR_SQL = _with() + """
SELECT a.level, a.key, a.present AS present_2023, b.present AS present_2024,
  a.mean AS mean_2023, b.mean AS mean_2024, b.mean - a.mean AS change
FROM hierarchy_report a JOIN hierarchy_report b
  ON a.level = b.level AND a.key = b.key AND a.year = 2023 AND b.year = 2024"""

SCHOOL_LEAGUE_TABLE_SQL = _with() + """
SELECT r.year, s.county, s.school_id, s.name, r.present, r.mean,
  rank() OVER (PARTITION BY r.year, s.county ORDER BY r.mean DESC) AS rank
FROM hierarchy_report r JOIN schools s
  ON r.year = s.year AND CAST(r.key AS BIGINT) = s.school_id
WHERE r.level = 3 AND r.present >= 1"""

SUBJECT_HISTOGRAM_SQL = _with(_SUBJECT_ROWS) + """
SELECT s.year, s.county, s.subject, CAST(floor(s.mark * 2) * 5 AS INTEGER) AS bin,
  count(*) AS candidates
FROM subject_rows s JOIN clean_candidates c ON s.year = c.year AND s.candidate_id = c.candidate_id
WHERE c.score > 0 AND s.mark IS NOT NULL GROUP BY ALL"""

APPEAL_SUMMARY_SQL = _with(_SUBJECT_ROWS) + """
SELECT year, county, subject, count(*) AS changed,
  count(*) FILTER (WHERE mark > initial) AS raised,
  count(*) FILTER (WHERE mark < initial) AS lowered,
  """ + _sql_mean("sum(CAST((mark - initial) * 100 AS BIGINT))", "count(mark - initial)") + """
    AS mean_change
FROM subject_rows WHERE initial IS NOT NULL GROUP BY ALL"""

_SUBJECT_ENTITY_ROWS = _SUBJECT_ROWS + """,
subject_entity_rows AS (
  SELECT e.year, e.level, e.key, s.subject, CAST(s.mark * 100 AS BIGINT) AS cents
  FROM (""" + """
    SELECT year, candidate_id, 0 AS level, 'RO' AS key FROM enriched WHERE score > 0
    UNION ALL SELECT year, candidate_id, 0, 'RO:' || coalesce(environment, '') FROM enriched WHERE score > 0
    UNION ALL SELECT year, candidate_id, 1, coalesce(county, '') FROM enriched WHERE score > 0
    UNION ALL SELECT year, candidate_id, 1, coalesce(county, '') || ':' || coalesce(environment, '')
      FROM enriched WHERE score > 0
    UNION ALL SELECT year, candidate_id, 2, coalesce(county, '') || ':' || coalesce(locality, '')
      FROM enriched WHERE score > 0
    UNION ALL SELECT year, candidate_id, 3, CAST(school_id AS VARCHAR) FROM enriched WHERE score > 0
  ) e JOIN subject_rows s ON e.year = s.year AND e.candidate_id = s.candidate_id
  WHERE s.mark IS NOT NULL
)"""

SUBJECT_MEANS_SQL = _with(_SUBJECT_ENTITY_ROWS) + """
SELECT m.year, m.level, m.key, """ + ", ".join(
    f"count(x.cents) FILTER (WHERE x.subject = '{s}') AS {s}_n, "
    + _sql_mean(f"sum(x.cents) FILTER (WHERE x.subject = '{s}')",
                f"count(x.cents) FILTER (WHERE x.subject = '{s}')") + f" AS {s}_mean"
    for s in SUBJECT_NAMES) + """
FROM (SELECT year, level, key FROM hierarchy_report WHERE present > 0) m
LEFT JOIN subject_entity_rows x ON m.year = x.year AND m.level = x.level AND m.key = x.key
GROUP BY m.year, m.level, m.key"""


def _sql_share(p: int) -> str:
    k = f"greatest(1, (n * {p} + 50) // 100)"
    return (f"CAST(min(cents) FILTER (WHERE rn <= {k}) AS DOUBLE) / 100 AS n{p}, "
            + _sql_mean(f"sum(cents) FILTER (WHERE rn <= {k})", k) + f" AS m{p}")


SUBJECT_TOP_SHARE_SQL = _with(_SUBJECT_ENTITY_ROWS) + """
SELECT year, level, key, subject, """ + ", ".join(_sql_share(p) for p in C.TOP_SHARES) + """
FROM (SELECT *, row_number() OVER (PARTITION BY year, level, key, subject ORDER BY cents DESC) AS rn,
             count(*) OVER (PARTITION BY year, level, key, subject) AS n
      FROM subject_entity_rows)
GROUP BY year, level, key, subject, n"""

CROSS_COUNTY_SCHOOLS_SQL = _with() + """
SELECT year, school_id, county, school_county, count(*) AS candidates
FROM enriched e
WHERE (SELECT count(DISTINCT county) FROM enriched f
       WHERE f.year = e.year AND f.school_id = e.school_id) >= 2
GROUP BY year, school_id, county, school_county"""

LOCALITY_ENVIRONMENT_CONFLICTS_SQL = _with() + """
SELECT year, county, locality,
  count(*) FILTER (WHERE environment = 'URBAN') AS urban_schools,
  count(*) FILTER (WHERE environment = 'RURAL') AS rural_schools
FROM schools GROUP BY year, county, locality
HAVING urban_schools > 0 AND rural_schools > 0"""

UNKNOWN_SCHOOL_CANDIDATES_SQL = _with() + """
SELECT year, county, count(*) AS candidates, count(*) FILTER (WHERE score > 0) AS present,
  count(*) FILTER (WHERE school_id IS NULL) AS null_code
FROM clean_candidates c
WHERE NOT EXISTS (SELECT 1 FROM schools s WHERE s.year = c.year AND s.school_id = c.school_id)
GROUP BY year, county"""

SCHOOL_TYPE_REPORT_SQL = _with("""
typed AS (
  SELECT e.year, e.county, s.school_type, e.score FROM enriched e
  JOIN schools s ON e.year = s.year AND e.school_id = s.school_id
  UNION ALL
  SELECT e.year, 'RO', s.school_type, e.score FROM enriched e
  JOIN schools s ON e.year = s.year AND e.school_id = s.school_id
),
typed_ranked AS (
  SELECT year, county, school_type, CAST(score * 100 AS BIGINT) AS cents,
    row_number() OVER (PARTITION BY year, county, school_type ORDER BY score DESC) AS rn,
    count(*) OVER (PARTITION BY year, county, school_type) AS n
  FROM typed WHERE score > 0
)""") + """
SELECT t.year, t.county, t.school_type,
  count(*) FILTER (WHERE t.score > 0) AS present,
  count(*) FILTER (WHERE NOT coalesce(t.score > 0, false)) AS absent,
  """ + _sql_mean("sum(CAST(t.score * 100 AS BIGINT)) FILTER (WHERE t.score > 0)",
                  "count(*) FILTER (WHERE t.score > 0)") + """ AS mean,
  (SELECT CAST(min(cents) AS DOUBLE) / 100 FROM typed_ranked r WHERE r.year = t.year
     AND r.county IS NOT DISTINCT FROM t.county
     AND r.school_type IS NOT DISTINCT FROM t.school_type
     AND r.rn <= greatest(1, (r.n * 50 + 50) // 100)) AS n50,
  (SELECT """ + _sql_mean("sum(cents)", "count(*)") + """ FROM typed_ranked r
   WHERE r.year = t.year AND r.county IS NOT DISTINCT FROM t.county
     AND r.school_type IS NOT DISTINCT FROM t.school_type
     AND r.rn <= greatest(1, (r.n * 50 + 50) // 100)) AS m50
FROM typed t GROUP BY t.year, t.county, t.school_type"""

CHECK_REPORT_INVARIANTS_SQL = _with() + """
SELECT year, level, key, 'bins' AS rule FROM hierarchy_report
WHERE """ + " + ".join(BIN_COLUMNS) + """ <> present
UNION ALL
SELECT year, level, key, 'order' FROM hierarchy_report
WHERE NOT (m10 >= m25 AND m25 >= m50 AND m50 >= mean AND n10 >= n25 AND n25 >= n50
           AND m10 >= n10 AND m25 >= n25 AND m50 >= n50)
UNION ALL
SELECT year, level, key, 'empty' FROM hierarchy_report
WHERE present = 0 AND NOT (mean = 0 AND n10 = 0 AND m10 = 0 AND n25 = 0 AND m25 = 0
                           AND n50 = 0 AND m50 = 0)
UNION ALL
SELECT ro.year, 0, 'RO', 'rollup' FROM hierarchy_report ro
WHERE ro.level = 0 AND ro.key = 'RO' AND EXISTS (
  SELECT 1 FROM (
    SELECT year, sum(present) AS p, sum(absent) AS a FROM hierarchy_report
    WHERE level = 0 AND key IN ('RO:URBAN', 'RO:RURAL') GROUP BY year
    UNION ALL SELECT year, sum(present), sum(absent) FROM hierarchy_report
    WHERE level = 1 AND position(':' IN key) = 0 GROUP BY year
    UNION ALL SELECT year, sum(present), sum(absent) FROM hierarchy_report
    WHERE level = 1 AND position(':' IN key) > 0 GROUP BY year
    UNION ALL SELECT year, sum(present), sum(absent) FROM hierarchy_report
    WHERE level = 2 GROUP BY year
    UNION ALL SELECT year, sum(present), sum(absent) FROM hierarchy_report
    WHERE level = 3 GROUP BY year) s
  WHERE s.year = ro.year AND (s.p <> ro.present OR s.a <> ro.absent))"""


def school_trend(report: DataFrame, mapping: DataFrame, first: int = 2023,
                 second: int = 2024) -> DataFrame:
    """Schools reported in both editions, following codes renamed between them.

    A school of the second edition whose code replaced a stale one (code
    mapping of that edition) is matched with the first edition's row under the
    stale code; other schools keep their code.
    """
    renamed = (mapping.where(F.col("year") == second)
               .select(F.col("new_id").alias("school_id"), F.col("old_id").alias("_old"))
               .dropDuplicates(["school_id"]))
    b = (report.where((F.col("year") == second) & (F.col("level") == C.LEVEL_SCHOOL))
         .select(F.col("key").cast("long").alias("school_id"), "label",
                 F.col("present").alias("present_b"), F.col("mean").alias("mean_b"))
         .join(renamed, "school_id", "left")
         .withColumn("previous_id", F.coalesce("_old", "school_id")))
    a = (report.where((F.col("year") == first) & (F.col("level") == C.LEVEL_SCHOOL))
         .select(F.col("key").cast("long").alias("previous_id"),
                 F.col("present").alias("present_a"), F.col("mean").alias("mean_a")))
    return b.join(a, "previous_id").select(
        "previous_id", "school_id", "label",
        F.col("present_a").alias(f"present_{first}"), F.col("present_b").alias(f"present_{second}"),
        F.col("mean_a").alias(f"mean_{first}"), F.col("mean_b").alias(f"mean_{second}"),
        (F.col("mean_b") - F.col("mean_a")).alias("change"))


def subject_gap(subject_means_df: DataFrame) -> DataFrame:
    """Urban minus rural mean mark per subject, for every county and the country."""
    split = subject_means_df.where((F.col("level") <= C.LEVEL_COUNTY)
                                   & F.col("key").rlike(f":({C.URBAN}|{C.RURAL})$"))
    rows = split.select(
        "year", F.regexp_extract("key", r"^(.*):([^:]*)$", 1).alias("key"),
        F.regexp_extract("key", r"^(.*):([^:]*)$", 2).alias("env"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("subject"), F.col(f"{s}_mean").alias("m"))
                           for s in SUBJECT_NAMES])))
    return (rows.groupBy("year", "key", "subject")
            .agg(F.max(F.when(F.col("env") == C.URBAN, F.col("m"))).alias("urban_mean"),
                 F.max(F.when(F.col("env") == C.RURAL, F.col("m"))).alias("rural_mean"))
            .withColumn("gap", F.col("urban_mean") - F.col("rural_mean")))


SCHOOL_TREND_SQL = _with() + """
SELECT coalesce(m.old_id, CAST(b.key AS BIGINT)) AS previous_id, CAST(b.key AS BIGINT) AS school_id,
  b.label, a.present AS present_2023, b.present AS present_2024,
  a.mean AS mean_2023, b.mean AS mean_2024, b.mean - a.mean AS change
FROM hierarchy_report b
LEFT JOIN (SELECT DISTINCT new_id, old_id FROM code_mapping WHERE year = 2024) m
  ON m.new_id = CAST(b.key AS BIGINT)
JOIN hierarchy_report a
  ON a.year = 2023 AND a.level = 3 AND CAST(a.key AS BIGINT) = coalesce(m.old_id, CAST(b.key AS BIGINT))
WHERE b.year = 2024 AND b.level = 3"""

SUBJECT_GAP_SQL = SUBJECT_MEANS_SQL.replace(
    "\nSELECT m.year, m.level, m.key,", "\n, means AS (SELECT m.year, m.level, m.key,", 1) + """)
SELECT k.year, k.base AS key, s.subject, """ + """
  CASE s.subject """ + " ".join(f"WHEN '{x}' THEN u.{x}_mean" for x in SUBJECT_NAMES) + """ END AS urban_mean,
  CASE s.subject """ + " ".join(f"WHEN '{x}' THEN r.{x}_mean" for x in SUBJECT_NAMES) + """ END AS rural_mean,
  urban_mean - rural_mean AS gap
FROM (SELECT DISTINCT year, level, regexp_extract(key, '^(.*):([^:]*)$', 1) AS base FROM means
      WHERE level <= 1 AND regexp_matches(key, ':(URBAN|RURAL)$')) k
CROSS JOIN (VALUES """ + ", ".join(f"('{x}')" for x in SUBJECT_NAMES) + """) s(subject)
LEFT JOIN means u ON u.year = k.year AND u.level = k.level AND u.key = k.base || ':URBAN'
LEFT JOIN means r ON r.year = k.year AND r.level = k.level AND r.key = k.base || ':RURAL'
"""
