"""Lines that many documents share, removed from all but one of them.

Line hashes live in sorted runs.  A batch of documents is joined to the runs and adds
one of its own with, for every line, how many documents hold it and the largest id
among them.  What the join doesn't find is new; only lines that it finds, or that
several documents of one batch hold, can be shared.  When a level has enough runs,
their new lines are merged into one run of the next level, so that a growing corpus
keeps few runs and rewrites each hash seldom.

A line's key is the line without white space at its ends, in lower case for A-Z.
Null and empty texts are one empty line.  Keys shorter than ``LEAST_CHARACTERS``
never go.  Rows that share an id count as documents of their own and lose the
same lines; rows without an id aren't counted and lose none.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import free_name
from rollcall.session import materialize, new_work_dir

LEAST_CHARACTERS = 20
LEAST_DOCUMENTS = 3
BATCHES = 4
# Runs of one level that are merged into one of the next.
FANOUT = 3

CLEANED = "struct<n_lines:bigint,n_dropped:bigint,text:string>"
CLEANED_TYPE = pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string())])


def line_key(line: bytes) -> bytes | None:
    """A 128-bit hash of the line's key, or None if the key is short."""
    key = line.strip().lower()
    size = len(key)
    if size < LEAST_CHARACTERS or size < 4 * LEAST_CHARACTERS and len(key.decode()) < LEAST_CHARACTERS:
        return None
    return xxhash.xxh3_128_digest(key)


def line_keys(documents: DataFrame) -> DataFrame:
    """The distinct long lines of each document: ``doc_id`` and ``line``."""

    @F.arrow_udf("array<binary>")
    def keys(text: pa.Array) -> pa.Array:
        return pa.array([
            list({k for x in (t.as_py() or b"").split(b"\n") if (k := line_key(x))}) for t in text.cast(pa.binary())
        ], pa.list_(pa.binary()))

    return documents.filter("doc_id IS NOT NULL").select("doc_id", F.explode(keys("text")).alias("line"))


class LineRuns:
    """Sorted runs of line hashes by level, in a folder that all executors share.

    A line is new in one batch alone, the first that holds it, so merging runs adds
    nothing up.  The run of a later batch shows it with its figures of the ``first``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.folder = folder or new_work_dir(spark, "line-runs")
        self.levels: dict[int, list[str]] = defaultdict(list)
        self.batches: list[str] = []
        self._written = 0

    def add(self, lines: DataFrame) -> None:
        """Add the lines of a batch as one run, and merge the levels that are full."""
        batch = lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        known = [path for level in self.levels.values() for path in level]
        if known:
            known = self._new_lines(known).select("line", F.struct("documents", "keeper").alias("first"))
            batch = batch.join(known, "line", "left")
        else:
            batch = batch.withColumn("first", F.when(F.lit(False), F.struct("documents", "keeper")))
        self.batches.append(self._write(0, batch))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self._new_lines(self.levels[level]).repartition("line")
            self.levels[level] = []
            level += 1
            self._write(level, merged)

    def shared(self) -> DataFrame:
        """Lines in several documents: ``line`` and ``keeper``, the document that keeps it."""
        lines = self.spark.read.parquet(*self.batches)
        # Most lines are new and in few documents; only the others are shuffled.
        found = lines.filter(F.col("first").isNotNull() | (F.col("documents") >= LEAST_DOCUMENTS))
        later = F.when(F.col("first").isNotNull(), F.col("documents"))
        first = F.coalesce("first.documents", "documents")
        totals = found.groupBy("line").agg(
            (F.coalesce(F.sum(later), F.lit(0)) + F.max(first)).alias("documents"),
            F.max(F.greatest("keeper", "first.keeper")).alias("keeper"))
        return totals.filter(F.col("documents") >= LEAST_DOCUMENTS).select("line", "keeper")

    def _new_lines(self, runs: list[str]) -> DataFrame:
        return self.spark.read.parquet(*runs).filter("first IS NULL")

    def _write(self, level: int, run: DataFrame) -> str:
        path = f"{self.folder}/level-{level}-run-{self._written}"
        self._written += 1
        run.sortWithinPartitions("line").write.parquet(path)
        self.levels[level].append(path)
        return path


def _clean(text: Column, dropped: Column) -> Column:
    """The text without the lines whose hashes are in ``dropped``."""

    @F.arrow_udf(CLEANED)
    def clean(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(texts.cast(pa.binary()), hashes, strict=True):
            lines, gone = (text.as_py() or b"").split(b"\n"), set(gone.as_py() or ())
            kept = [x for x in lines if line_key(x) not in gone] if gone else lines
            rows.append({"n_lines": len(lines), "n_dropped": len(lines) - len(kept), "text": b"\n".join(kept).decode()})
        return pa.array(rows, CLEANED_TYPE)

    return clean(text, dropped)


def clean_lines(documents: DataFrame, lines: DataFrame, runs: LineRuns) -> DataFrame:
    """``documents`` with a last column ``cleaned``: lines, lines dropped, and the text that stays.

    ``lines`` are the documents' ``line_keys``; ``runs`` hold all lines of the corpus.
    """
    gone, into = free_name(documents, "gone"), free_name(documents, "cleaned")
    # Stored, the shared lines are a plain side of the join: a line of very many documents can be split.
    dropped = lines.join(materialize(runs.shared()), "line").filter("doc_id <> keeper").groupBy("doc_id").agg(
        F.collect_set("line").alias(gone))
    return documents.join(dropped, "doc_id", "left").select(
        *[F.col(f"`{c}`") for c in documents.columns], _clean(F.col("text"), F.col(gone)).alias(into))


def dedup_lines(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``clean_lines`` of a whole corpus, whose lines are added to new runs in batches."""
    lines = materialize(line_keys(documents))
    runs = LineRuns(documents.sparkSession)
    for batch in range(batches):
        runs.add(lines.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    return clean_lines(documents, lines, runs)


def line_report(documents: DataFrame) -> DataFrame:
    """Per document: lines, lines dropped, and a digest of the text that stays."""
    return dedup_lines(documents.select("doc_id", "text")).select(
        "doc_id", "cleaned.n_lines", "cleaned.n_dropped", F.sha2("cleaned.text", 256).alias("kept_sha256"))
