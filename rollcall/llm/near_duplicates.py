"""Similarity join of whole documents on sets of word n-grams.

Documents with equal sets are one class from the start.  Every class gets MinHash
values, cut into bands; classes that agree on a band meet in a bucket, and every
pair of a bucket is compared on the full n-gram sets.  Pairs are compared inside
tasks as matrix products and never become rows: a task returns, for each class,
its number of links and the least class it is connected to.  A large bucket is cut
into blocks, with a task for every two blocks, so no task grows with its bucket.

Texts of fewer words than an n-gram have one n-gram of all their words.  Texts
without words, and rows without an id, are linked to nothing.  Rows that share an
id are one document and must have equal texts: ids tell different texts apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import LETTER, words_of
from rollcall.llm.components import components
from rollcall.session import materialize

NGRAM_WORDS = 5
SIMILARITY = 0.8
# Probability that a pair of just that similarity meets in a bucket, and how many
# MinHash values may be spent on it.
RECALL = 0.9999
MOST_HASHES = 80
BLOCK_CLASSES = 400

SIGNATURE = "struct<same:binary,bands:array<bigint>>"
SIGNATURE_TYPE = pa.struct([("same", pa.binary()), ("bands", pa.list_(pa.int64()))])
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows of each: as many rows as give the recall within ``most`` values."""
    fits = []
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= most:
            fits.append((rows, bands))
    rows, bands = max(fits)
    return bands, rows


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Ngrams:
    """Hashes of a text's distinct word n-grams, from prefix sums over its bytes."""

    def __init__(self, words: int = NGRAM_WORDS):
        self.words = words
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = words_of(text)
        if not words:
            return np.empty(0, dtype=np.uint64)
        data = np.frombuffer(b" ".join(words), dtype=np.uint8)
        if len(data) >= len(self.up):
            size = 2 * len(data) + 1
            powers = lambda base: np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base)]), dtype=np.uint64)
            self.up, self.down = powers(BASE), powers(INVERSE)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * self.up[:len(data)], dtype=np.uint64)])
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(lengths + 1) - 1
        n = min(self.words, len(words))
        first, last = (ends - lengths)[:len(words) - n + 1], ends[n - 1:]
        return np.unique(_mixed((sums[last] - sums[first]) * self.down[first]))


def signatures(text: Column, bands: int, rows: int) -> Column:
    """A hash of each text's whole n-gram set, and one hash for each band; null without words."""

    @F.arrow_udf(SIGNATURE)
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngrams = Ngrams()
        odd = np.random.default_rng(7).integers(1, 1 << 63, size=bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        band = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            found = []
            for value in batch.cast(pa.binary()):
                grams = ngrams(value.as_py())
                if not len(grams):
                    found.append(None)
                    continue
                least = np.full(bands * rows, np.iinfo(np.uint64).max)
                for at in range(0, len(grams), 2048):
                    part = grams[at:at + 2048]
                    np.minimum(least, (odd[:, None] * part).min(axis=1), out=least)
                keys = band
                for row in least.reshape(bands, rows).T:
                    keys = _mixed(keys * BASE + row)
                found.append({"same": xxhash.xxh3_128_digest(grams.tobytes()), "bands": keys.view(np.int64)})
            yield pa.array(found, SIGNATURE_TYPE)

    return sign(text)


def ngram_sets(text: Column) -> Column:
    """The sorted hashes of each text's n-grams, as bytes."""

    @F.arrow_udf("binary")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngrams = Ngrams()
        for batch in batches:
            yield pa.array([ngrams(t.as_py()).tobytes() for t in batch.cast(pa.binary())], pa.binary())

    return sets(text)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    if len(sets) == 2:
        both = float(len(np.intersect1d(*sets, assume_unique=True)))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    owner, column = owner[use], number[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), dtype=np.float32), 4096
    for start in range(0, int(shared.sum()), width):
        at = slice(*np.searchsorted(column, [start, start + width]))
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[at], column[at] - start] = 1
        total += part @ part.T
    return total.astype(float)


def compare_unit(unit: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of the classes of one bucket, or of two blocks of a large one.

    A pair that meets in several buckets counts in the one of least key.
    """
    key, nodes = unit["key"].iloc[0], unit["node"].to_numpy()
    sets = [np.frombuffer(x, dtype=np.uint64) for x in unit["grams"]]
    sizes = np.array([len(s) for s in sets], dtype=float)
    both = overlaps(sets)
    linked = both * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-6
    np.fill_diagonal(linked, False)
    block = unit["block"].to_numpy()
    if unit["left"].iloc[0] != unit["right"].iloc[0]:
        linked &= block[:, None] != block
    if linked.any():
        before = [np.asarray(k)[np.asarray(k) < key] for k in unit["keys"]]
        counted = linked & (overlaps(before) == 0) if any(map(len, before)) else linked
        links = counted @ unit["copies"].to_numpy()
    else:
        links = np.zeros(len(nodes), dtype=np.int64)
    root = nodes.copy()
    while True:
        least = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (least == root).all():
            break
        root = least
    return pd.DataFrame({"node": nodes, "root": root, "links": links})[linked.any(axis=1)]


def _compare(similarity: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compare unit by unit; rows arrive sorted, and a unit may go on in the next batch."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            same = rows[["key", "left", "right"]].to_numpy()
            starts = np.append(0, np.flatnonzero((same[1:] != same[:-1]).any(axis=1)) + 1)
            found = [compare_unit(rows.iloc[a:b], similarity) for a, b in zip(starts, starts[1:], strict=False)]
            if found:
                yield pd.concat(found, ignore_index=True)
            rest = rows.iloc[starts[-1]:]
        if rest is not None and len(rest):
            yield compare_unit(rest, similarity)

    return compare


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK_CLASSES) -> DataFrame:
    """Per document: ``class_id``, the least id it is connected to by links, and ``n_links``.

    Two documents are linked if their n-gram sets have at least this Jaccard similarity.
    """
    bands, rows = choose_bands(similarity)
    signed = materialize(documents.select("doc_id", signatures(F.col("text"), bands, rows).alias("s"))
                         .select("doc_id", "s.*"))
    known = signed.filter("doc_id IS NOT NULL AND same IS NOT NULL")
    classes = materialize(known.groupBy("same").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("bands").alias("bands")))

    # Buckets of two classes or more; of those with the same members, one is enough.
    entries = classes.select("node", "copies", F.explode("bands").alias("key"))
    buckets = entries.groupBy("key").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")).filter("size > 1")
    buckets = buckets.groupBy("size", "members").agg(F.min("key").alias("key")).select("key", "size")
    homes = entries.join(buckets, "key").groupBy("node").agg(
        F.first("copies").alias("copies"), F.collect_list(F.struct("key", "size")).alias("homes"))

    placed = documents.select(F.col("doc_id").alias("node"), "text").join(homes, "node").dropDuplicates(["node"])
    placed = placed.select("node", "copies", "homes", ngram_sets(F.col("text")).alias("grams"))
    blocks = F.ceil(F.col("home.size") / block)
    units = placed.select("node", "copies", "grams", F.col("homes.key").alias("keys"), F.explode("homes").alias("home"))
    units = units.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("node"), blocks)})
    units = units.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    units = units.select(
        F.col("home.key").alias("key"), F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right"), "block", "node", "copies", "keys", "grams")
    compared = materialize(
        units.repartition("key", "left", "right").sortWithinPartitions("key", "left", "right")
        .mapInPandas(_compare(similarity), "node bigint, root bigint, links bigint"))

    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    least = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = classes.select("same", "node", "copies").join(links, "node", "left").join(least, "node", "left").select(
        "same", F.coalesce("component", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = F.col("doc_id").isNull()
    return signed.join(classes, "same", "left").select(
        "doc_id",
        F.when(~alone, F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(alone, 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row for each id; rows without an id all stay.

    Only rows whose id is repeated are shuffled with their texts.
    """
    repeated = materialize(documents.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.count("*").alias("rows")).filter("rows > 1").select("doc_id"))
    if repeated.isEmpty():
        return documents
    once = documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return documents.join(repeated, "doc_id", "left_anti").unionByName(once).select(*documents.columns)


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without those that are connected to one of a larger id.

    Line dedup leaves a shared line in the largest id that holds it, so of near
    copies the largest has the most text.  Of the texts without words one stays, and of
    the rows that share an id.  Rows without an id can't be told apart: they all stay.
    """
    documents = without_repeats(documents)
    worded = F.coalesce("text", F.lit("")).rlike(LETTER)
    kept = near_duplicates(documents.filter(worded)).groupBy("class_id").agg(F.max("doc_id").alias("kept"))
    wordless = documents.filter(~worded).groupBy(F.isnull("doc_id")).agg(F.max("doc_id").alias("kept"))
    kept = kept.select("kept").union(wordless.select("kept"))
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept"]), "left_semi")
