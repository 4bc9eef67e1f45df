"""Read the yearly registry spreadsheet exports into registry lines bound by position.

The exports are UTF-8 CSV saved from a spreadsheet: a byte-order mark, CRLF
line ends, a preamble, quoted fields holding commas, doubled quotes and line
breaks.  The school load keeps the first line of a repeated code, so each
record needs its *physical* line number; Spark's CSV reader gives none (and
drops blank lines).  Here files are read as physical lines, a large file in several
splits, and lines are glued into records where a quoted field is still open (an odd
number of quotes so far).  Each record is then parsed with ``from_csv``.

Lines and quotes are numbered within pieces of a split, of a few thousand lines at most,
so no task holds a whole file or split.  Only their totals, one row for each piece, are
added up over a file; they tell every piece where it starts and whether it starts inside
a quoted field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# 0-based positions of the registry fields in the export.  County, locality,
# village, environment, code and name are the spreadsheet's layout; the
# address column is the one after the name.
REGISTRY_POSITIONS = {
    "county": 1, "locality": 2, "village": 7, "environment": 9,
    "school_code": 11, "name": 13, "address": 14,
}
# An unused character as the null marker: quoted "" stays an empty string and
# only an unquoted empty field is NULL.
_CSV_OPTIONS = {"escape": '"', "quote": '"', "nullValue": "\u0001"}
# Lines numbered together, at most.
PIECE_LINES = 8192


def physical_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file, split, at, line) for every physical line; ``at`` grows within a split.

    CRLF and LF both end a line; a byte-order mark is dropped.
    """
    line = F.regexp_replace("value", "\r$", "")
    first = F.col("_metadata.file_block_start") == 0
    return (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("at"),
                    F.when(first, F.regexp_replace(line, "^\ufeff", "")).otherwise(line).alias("line")))


def _before(totals: DataFrame, **sums: Column) -> DataFrame:
    """Aggregates over the earlier pieces of a file, from one row for each piece."""
    earlier = Window.partitionBy("file").orderBy("split", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("file", "split", "piece", *[c.over(earlier).alias(name) for name, c in sums.items()])


def records(lines: DataFrame, piece_lines: int = PIECE_LINES) -> DataFrame:
    """Glue physical lines into CSV records: (file, line_no, text).

    A line continues the previous record while the quotes seen so far in the
    file are odd.  ``line_no`` is the 1-based physical line the record starts on.
    """
    piece = ["file", "split", "piece"]
    lines = lines.withColumn("piece", F.floor(F.col("at") / piece_lines))
    quotes = F.size(F.split(F.col("line"), '"')) - 1
    in_piece = Window.partitionBy(*piece).orderBy("at")
    numbered = lines.select(*piece, "at", "line", F.row_number().over(in_piece).alias("n"),
                            (F.sum(quotes).over(in_piece) - quotes).alias("quotes"))
    totals = lines.groupBy(*piece).agg(F.count("*").alias("lines"), F.sum(quotes).alias("quotes"))
    before = _before(totals, lines_before=F.sum("lines"), quotes_before=F.sum("quotes"))
    placed = numbered.join(before, piece).withColumn("pos", F.col("n") + F.coalesce("lines_before", F.lit(0)))
    whole = (F.col("quotes") + F.coalesce("quotes_before", F.lit(0))) % 2 == 0
    placed = placed.withColumn("start", F.when(whole, F.col("pos")))

    open_record = _before(placed.groupBy(*piece).agg(F.max("start").alias("start")), open_record=F.max("start"))
    own = F.last("start", ignorenulls=True).over(in_piece)
    parts = F.array_sort(F.collect_list(F.struct("pos", "line")))
    return (placed.withColumn("own", own).join(open_record, piece)
            .groupBy("file", F.coalesce("own", "open_record").cast("long").alias("line_no")).agg(parts.alias("parts"))
            .select("file", "line_no", F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("text")))


def parse_registry_files(spark: SparkSession, paths: str | list[str],
                         year_pattern: str = r"(\d{4})[^/]*/[^/]*$",
                         positions: dict[str, int] | None = None) -> DataFrame:
    """Registry lines (year, line_no, fields...) from CSV export files.

    ``year_pattern`` finds the edition in each file's path (by default the
    last four-digit number in the folder holding the file).
    """
    positions = positions or REGISTRY_POSITIONS
    width = max(positions.values()) + 1
    schema = ", ".join(f"f{i} string" for i in range(width))
    recs = records(physical_lines(spark, paths))
    fields = F.from_csv("text", schema, _CSV_OPTIONS)
    return recs.select(
        F.regexp_extract("file", year_pattern, 1).cast("int").alias("year"),
        "line_no", fields.alias("_f"),
    ).select("year", "line_no", *[F.col(f"_f.f{i}").alias(name) for name, i in positions.items()])
