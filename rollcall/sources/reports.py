"""The hierarchy report as JSON lines for the dashboard, and back.

The report is written one object per entity, one folder per year, so a
dashboard (or :func:`read_report`) addresses a year by its folder and an
entity by its key.  Text is UTF-8; null values are written as JSON nulls so
every column is a field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from rollcall.plans.hierarchy import BIN_COLUMNS, REPORT_COLUMNS, SHARE_COLUMNS

REPORT_SCHEMA = StructType(
    [StructField("year", IntegerType()), StructField("level", IntegerType()),
     StructField("key", StringType()), StructField("label", StringType()),
     StructField("environment", StringType()), StructField("present", LongType()),
     StructField("absent", LongType()), StructField("mean", DoubleType())]
    + [StructField(c, DoubleType()) for c in SHARE_COLUMNS]
    + [StructField(c, LongType()) for c in BIN_COLUMNS])


def export_report(report: DataFrame, path: str) -> None:
    """Write JSON lines partitioned by year, replacing only the years written."""
    (report.select(*REPORT_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false")
     .option("encoding", "UTF-8")
     .partitionBy("year")
     .json(path))


def read_report(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Read an exported report with its schema; only ``year`` when given (the
    filter prunes the other year folders)."""
    df = spark.read.schema(REPORT_SCHEMA).json(path)
    if year is not None:
        df = df.where(F.col("year") == year)
    return df.select(*REPORT_COLUMNS)


def export_selection(selection_json: DataFrame, path: str) -> None:
    """Write one JSON text file per year (``year=<y>/part-*.txt``)."""
    (selection_json.repartition("year").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").text(path))


def read_selection(spark: SparkSession, path: str) -> DataFrame:
    """The exported selections, one JSON text per year; no rows if no year was written."""
    texts = spark.read.text(path)
    year = F.col("year") if "year" in texts.columns else F.lit(None)
    return texts.select(year.cast("int").alias("year"), F.col("value").alias("json"))
