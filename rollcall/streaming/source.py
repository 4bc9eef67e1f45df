"""The candidate records as a stream of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rollcall.sources.tables import SCHEMAS

_TYPES = {"int": IntegerType(), "string": StringType(), "timestamp": TimestampType(),
          "double": DoubleType()}
CANDIDATE_SCHEMA = StructType([StructField(c, _TYPES[t]) for c, t in SCHEMAS["candidates"]])


def stream_source(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    """The folder to stream ``<table>.parquet`` from, and the pattern of its files.

    A table of several part files is a folder itself; a single file is picked out
    of the tables folder, because a stream reads folders only.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return f"{root}/{table}.parquet", "*.parquet"
    return root, f"{table}.parquet"


def candidate_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read candidate records as Parquet files matching ``file_glob`` arrive in ``folder``."""
    reader = spark.readStream.schema(CANDIDATE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(query_builder, checkpoint: str):
    """Run a stream over everything available now, then stop (restartable)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
