"""Every candidate's place in the country, their county, their locality and their school.

Scores have two decimals, so a group has about 900 different ones, however many
candidates it holds.  Ranks come from counts per group and score, accumulated from the
best score down.  Those of a school and its locality are folded into one row for each
school, with a map from score to rank, so that candidates are joined once and to a
small table.  No candidates are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import cents_of
from rollcall.plans.hierarchy import HIERARCHY_CTES

# The columns whose equal values make candidates of a year a group.
GROUPS = {"country": [], "county": ["county"], "locality": ["county", "locality"], "school": ["school_id"]}
PLACE = ["year", "county", "school_id"]


def _ranks(counts: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Rank and size of one kind of group for each of its scores."""
    group = ["year", *columns]
    totals = counts.dropna(subset=columns).groupBy(*group, "cents").agg(F.sum("cnt").alias("cnt")) if columns else \
        counts.groupBy(*group, "cents").agg(F.sum("cnt").alias("cnt"))
    all_of_group = Window.partitionBy(*group)
    better = all_of_group.orderBy(F.desc("cents")).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*group, "cents", (F.coalesce(F.sum("cnt").over(better), F.lit(0)) + 1).alias(f"{name}_rank"),
                         F.sum("cnt").over(all_of_group).alias(f"{name}_present"))


def _school_places(counts: DataFrame, schools: DataFrame) -> DataFrame:
    """One row for each school and county of its candidates: the sizes of the school and of
    its locality there, and ``places``, a map from each score to the ranks in both."""
    known = schools.select("year", "school_id", "locality")
    in_locality = _ranks(counts.join(known, ["year", "school_id"]), "locality", GROUPS["locality"])
    localities = in_locality.groupBy("year", *GROUPS["locality"]).agg(
        F.max("locality_present").alias("locality_present"),
        F.map_from_entries(F.collect_list(F.struct("cents", "locality_rank"))).alias("ranks"))

    school = Window.partitionBy("year", "school_id")
    better = school.orderBy(F.desc("cents")).rangeBetween(Window.unboundedPreceding, -1)
    named = F.col("school_id").isNotNull()
    scores = counts.select(
        *PLACE, "cents", F.when(named, F.coalesce(F.sum("cnt").over(better), F.lit(0)) + 1).alias("rank"),
        F.when(named, F.sum("cnt").over(school)).alias("school_present"))
    by_school = scores.groupBy(*PLACE).agg(F.max("school_present").alias("school_present"),
                                           F.collect_list(F.struct("cents", "rank")).alias("scores"))
    places = F.map_from_entries(F.transform("scores", lambda s: F.struct(s["cents"], F.struct(
        s["rank"].alias("school"), F.try_element_at("ranks", s["cents"]).alias("locality")))))
    return (by_school.join(known, ["year", "school_id"], "left")
            .join(localities, ["year", *GROUPS["locality"]], "left")
            .select(*PLACE, "school_present", "locality_present", places.alias("places")))


def candidate_standing(clean: DataFrame, counts: DataFrame, schools: DataFrame) -> DataFrame:
    """Rank among, and number of, the present candidates of each group a candidate belongs to.

    Equal scores share a rank.  ``counts`` are the candidates' score counts.  Where a
    group's column is null, so are its rank and size.
    """
    counts = counts.where("cents IS NOT NULL")
    places = _school_places(counts, schools).withColumnsRenamed({c: f"_{c}" for c in PLACE})
    present = clean.where("score > 0").select(*PLACE, "candidate_id", "score", cents_of("score").alias("cents"))
    place = F.try_element_at("places", F.col("cents"))
    ranked = present.join(places, [present[c].eqNullSafe(places[f"_{c}"]) for c in PLACE]).select(
        *present.columns, place["school"].alias("school_rank"), "school_present",
        place["locality"].alias("locality_rank"), "locality_present")
    for name in ("country", "county"):  # a row for each score, or for each county and score
        ranked = ranked.join(F.broadcast(_ranks(counts, name, GROUPS[name])), ["year", *GROUPS[name], "cents"], "left")
    return ranked.select("year", "candidate_id", "score",
                         *[f"{name}_{figure}" for name in GROUPS for figure in ("rank", "present")])


def _sql_group(name: str, columns: list[str]) -> str:
    group = ", ".join(["year", *columns])
    known = " AND ".join(f"{c} IS NOT NULL" for c in columns) or "true"
    return (f"CASE WHEN {known} THEN rank() OVER (PARTITION BY {group} ORDER BY score DESC) END AS {name}_rank,\n"
            f"  CASE WHEN {known} THEN count(*) OVER (PARTITION BY {group}) END AS {name}_present")


# Reference SQL (DuckDB): plain ranks over all candidates.
CANDIDATE_STANDING_SQL = "WITH " + HIERARCHY_CTES + """
SELECT year, candidate_id, score,
  """ + ",\n  ".join(_sql_group(*g) for g in GROUPS.items()) + """
FROM (SELECT c.year, c.candidate_id, c.score, c.county, c.school_id, s.locality
      FROM clean_candidates c LEFT JOIN schools s ON c.year = s.year AND c.school_id = s.school_id
      WHERE c.score > 0)"""
