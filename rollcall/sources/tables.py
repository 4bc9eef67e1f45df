"""Load the input tables of a tables folder (one Parquet file or folder each).

Columns are selected and cast to the types the operators expect, so a scan
reads only what a job uses (the projection reaches the Parquet reader).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Expected columns and types of each input table.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "counties": [("county", "string"), ("county_name", "string")],
    "selection": [("position", "int"), ("key", "string")],
    "registry": [
        ("year", "int"), ("line_no", "bigint"), ("county", "string"),
        ("locality", "string"), ("village", "string"), ("environment", "string"),
        ("school_code", "string"), ("name", "string"), ("address", "string"),
    ],
    "candidates": [
        ("year", "int"), ("source_file", "string"), ("published_at", "timestamp"),
        ("name", "string"), ("county", "string"), ("schoolCode", "string"),
        ("mev", "double"),
        ("ri", "double"), ("ra", "double"), ("rf", "double"),
        ("mi", "double"), ("ma", "double"), ("mf", "double"),
        ("lmi", "double"), ("lma", "double"), ("lmf", "double"),
    ],
    "code_mapping": [("year", "int"), ("old_id", "bigint"), ("new_id", "bigint")],
    "additions": [
        ("year", "int"), ("school_id", "bigint"), ("county", "string"),
        ("locality", "string"), ("village", "string"), ("environment", "string"),
        ("school_type", "string"), ("name", "string"),
    ],
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its expected column types."""
    df = spark.read.parquet(table_path(root, name))
    cols = SCHEMAS.get(name)
    if cols is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
