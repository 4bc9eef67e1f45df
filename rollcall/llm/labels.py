"""Samples of labelled documents that classifiers are fitted on."""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30
# The part of a stratified sample that a rare label may fill.
RARE_SHARE = 0.1


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: its id's CRC-32, as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def known_labels(labels: DataFrame, label: str, usable: Column) -> DataFrame:
    """One row per labelled document that may be learned from: ``doc_id`` and ``label``."""
    return labels.filter(usable & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col(label).cast("double")).alias("label")).filter("label IS NOT NULL")


def _chosen(share: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(BUCKETS)) < (share * BUCKETS).cast("long")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """About ``rows`` labelled documents with their ``text`` and ``label``, or all if there are fewer.

    ``usable`` says which rows of ``labels`` may be learned from.  Rows are chosen by
    a hash of their id, so each run takes the same ones; the chosen ids are few
    enough to be sent to every task, and texts are read without a shuffle.
    """
    known = known_labels(labels, label, usable)
    chosen = known.filter(_chosen(F.lit(min(1.0, rows / max(1, known.count())))))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def stratified_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int,
                      parts: list[int]) -> DataFrame:
    """Like ``labelled_sample``, but a rare label is sampled more densely, and each is dealt over ``parts`` in turn.

    ``part`` says where a document was dealt to, ``weight`` how many labelled documents it stands for.
    """
    known = known_labels(labels, label, usable)
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(counts.values())
    shares = {x: min(1.0, max(rows / total, RARE_SHARE * rows / n)) for x, n in counts.items()}
    share = F.coalesce(*[F.when(F.col("label") == x, F.lit(s)) for x, s in shares.items()], F.lit(0.0))
    ids = defaultdict(list)
    for r in known.filter(_chosen(share)).collect():
        ids[r["label"]].append(r["doc_id"])
    dealt = [
        (doc_id, x, parts[i % len(parts)], 1 / shares[x])
        for x, found in ids.items()
        for i, doc_id in enumerate(sorted(found, key=lambda d: (zlib.crc32(str(d).encode()), d)))
    ]
    kind = known.schema["doc_id"].dataType.simpleString()
    chosen = documents.sparkSession.createDataFrame(dealt, f"doc_id {kind}, label double, part int, weight double")
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
