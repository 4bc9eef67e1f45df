"""One page of data for each place, linked to its parent and children.

Places are the report's country, counties, localities and schools, without the urban
and rural halves.  A page holds the place's report row and those of its ancestors and
children, so a visitor's browser loads one object for each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rollcall import conventions as C
from rollcall.operators.entities import ENTITY
from rollcall.plans.hierarchy import HIERARCHY_CTES, REPORT_COLUMNS
from rollcall.sources.reports import REPORT_SCHEMA

ROW = StructType([f for f in REPORT_SCHEMA if f.name != "year"])
PAGE_SCHEMA = StructType([f for f in REPORT_SCHEMA if f.name in ENTITY] + [
    StructField("parent_key", StringType()), StructField("report", ROW),
    StructField("path", ArrayType(ROW)), StructField("children", ArrayType(ROW))])


def school_localities(enriched_counts: DataFrame) -> DataFrame:
    """The locality that most candidates of a school belong to: ``year``, ``key``, ``locality_key``.

    Absent candidates count; of several localities, the one of least key.
    """
    text = [F.coalesce(c, F.lit("")) for c in ("county", "locality")]
    members = enriched_counts.groupBy("year", "school_id", F.concat_ws(":", *text).alias("place")).agg(
        F.sum("cnt").alias("members"))
    first = F.min(F.struct(-F.col("members"), "place"))
    return members.groupBy("year", F.col("school_id").cast("string").alias("key")).agg(
        first["place"].alias("locality_key"))


def place_pages(report: DataFrame, localities: DataFrame) -> DataFrame:
    """A page for each place of ``report``, with the columns of ``PAGE_SCHEMA``.

    ``localities`` are the ``school_localities``.  A place whose parent the report lacks has
    none, and its path starts with itself.  ``report`` is read several times: store it first.
    """
    level = F.col("level")
    half = (level <= C.LEVEL_COUNTY) & F.contains("key", F.lit(":"))
    rows = report.where(~half).select(*ENTITY, F.struct(*[c for c in REPORT_COLUMNS if c != "year"]).alias("report"))
    above = {C.LEVEL_COUNTRY: F.lit(None).cast("string"), C.LEVEL_COUNTY: F.lit(C.COUNTRY_KEY),
             C.LEVEL_LOCALITY: F.substring_index("key", ":", 1), C.LEVEL_SCHOOL: F.col("locality_key")}
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("report.mean")).alias("order"), F.col("report.key"), "report")))

    # From the country down, each level takes the paths of the one above: most places are
    # schools, and they are joined to their locality only.
    places, paths = {}, {}
    for step, parent in above.items():
        found = rows.where(level == step)
        if step == C.LEVEL_SCHOOL:
            found = found.join(localities, ["year", "key"], "left")
        places[step] = found.select(*ENTITY, "report", parent.alias("above"))
        path = F.array("report")
        if step == C.LEVEL_COUNTRY:
            paths[step] = places[step].withColumn("path", path)
            continue
        upper = paths[step - 1].select("year", F.col("key").alias("above"), F.col("path").alias("upper"))
        paths[step] = places[step].join(upper, ["year", "above"], "left").withColumn(
            "path", F.coalesce(F.concat("upper", path), path)).drop("upper")

    none = F.array().cast(ArrayType(ROW))
    pages = paths[C.LEVEL_SCHOOL].withColumn("children", none)
    for step in range(C.LEVEL_SCHOOL):
        children = places[step + 1].where("above IS NOT NULL").groupBy("year", F.col("above").alias("key")).agg(
            best_first["report"].alias("children"))
        pages = pages.unionByName(paths[step].join(children, ["year", "key"], "left").withColumn(
            "children", F.coalesce("children", none)))
    parent = F.when(F.size("path") > 1, F.element_at("path", -2)["key"])
    return pages.select(*ENTITY, parent.alias("parent_key"), "report", "path", "children")


def export_pages(pages: DataFrame, path: str, compression: str = "none") -> None:
    """Write one JSON object for each place by year, replacing only the years written.

    Report rows come again in the pages of their parents and children, so that
    ``compression`` (like ``gzip``) makes the files many times smaller.
    """
    (pages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false").option("encoding", "UTF-8").option("compression", compression)
     .partitionBy("year").json(path))


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """The links of exported pages: keys of each place's parent, path and children."""
    pages = spark.read.schema(PAGE_SCHEMA).json(path)
    return pages.select(*ENTITY, "parent_key", F.col("path.key").alias("path"), F.col("children.key").alias("children"))


# Reference SQL (DuckDB): parents from the candidates, then paths by recursion.
PLACE_PAGES_SQL = "WITH RECURSIVE " + HIERARCHY_CTES + """,
places AS (SELECT year, level, key, mean FROM hierarchy_report WHERE level > 1 OR NOT contains(key, ':')),
homes AS (
  SELECT year, CAST(school_id AS VARCHAR) AS key, coalesce(county, '') || ':' || coalesce(locality, '') AS home,
         row_number() OVER (PARTITION BY year, school_id ORDER BY count(*) DESC, home) AS place
  FROM enriched GROUP BY year, school_id, home),
wanted AS (
  SELECT p.*, CASE p.level WHEN 1 THEN 'RO' WHEN 2 THEN split_part(p.key, ':', 1) WHEN 3 THEN h.home END AS above
  FROM places p LEFT JOIN homes h ON p.level = 3 AND p.year = h.year AND p.key = h.key AND h.place = 1),
linked AS (
  SELECT w.*, u.key AS parent_key
  FROM wanted w LEFT JOIN places u ON w.year = u.year AND w.level = u.level + 1 AND w.above = u.key),
paths AS (
  SELECT year, level, key, parent_key, [key] AS path FROM linked WHERE parent_key IS NULL
  UNION ALL
  SELECT l.year, l.level, l.key, l.parent_key, list_append(p.path, l.key)
  FROM linked l JOIN paths p ON l.year = p.year AND l.level = p.level + 1 AND l.parent_key = p.key)
SELECT p.*, coalesce((SELECT list(c.key ORDER BY c.mean DESC, c.key) FROM linked c
                      WHERE c.year = p.year AND c.level = p.level + 1 AND c.parent_key = p.key), []) AS children
FROM paths p"""
