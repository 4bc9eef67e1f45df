"""Phrases whose words stand together more often than chance, for each language.

Texts are lower-cased for A-Z and cut into pieces at punctuation and line ends, and
pieces into words at spaces and tabs.  A pass over the texts for every phrase length
fingerprints the n-grams whose shorter parts are all frequent, and a shuffle adds up
the fingerprints.  A last pass follows the frequent fingerprints back to where they
occur, compares the occurrences with each other byte by byte, and only then writes
phrases as text; their counts are added up by that text, so they are exact.

The frequent fingerprints of one pass reach the next as a bitmap of fixed size.  It
never misses one; if it is full, more rare n-grams are shuffled and dropped later.

Null and empty texts have no words.  A null language is ``und``.  Every row counts,
repeated rows too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.common import spread
from rollcall.llm.fingerprints import Words, slices
from rollcall.session import materialize

SPACES, BREAKS = b" \t", b".,;:!?\n\v\f\r"
UNKNOWN = "und"
MOST_WORDS = 5
LEAST_COUNT = 100
MOST_PHRASES = 2000

# Bits of the bitmap that goes to all tasks (16 MB), and of one of its rows.
BITMAP_BITS = 1 << 27
ROW_BITS = 1 << 15

PHRASES = "lang string, phrase string, words int, n bigint"
PHRASES_TYPE = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])


def frequent_bits(fingerprints: DataFrame) -> Broadcast[bytes]:
    """A bitmap of the column ``fingerprint``, sent to all tasks; its size doesn't depend on the data."""
    bit = F.pmod("fingerprint", F.lit(BITMAP_BITS))
    rows = fingerprints.groupBy(F.floor(bit / ROW_BITS).alias("row")).agg(
        F.bitmap_construct_agg(F.pmod("fingerprint", F.lit(ROW_BITS))).alias("bits"))
    bitmap = bytearray(BITMAP_BITS // 8)
    for row in rows.toLocalIterator():
        at = row["row"] * ROW_BITS // 8
        bitmap[at:at + len(row["bits"])] = row["bits"]
    return fingerprints.sparkSession.sparkContext.broadcast(bytes(bitmap))


def _is_set(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(BITMAP_BITS - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Slice:
    """The words of some texts, with n-gram fingerprints that differ between languages."""

    def __init__(self, langs: list[str], texts: list[bytes | None]):
        self.words = Words(texts, SPACES, BREAKS)
        self.langs = np.array(langs, dtype=object)
        seeds = {lang: xxhash.xxh3_64_intdigest(lang.encode()) for lang in set(langs)}
        self.seed = np.array([seeds[lang] for lang in langs], dtype=np.uint64)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        at, keys = self.words.ngrams(n)
        return at, keys ^ self.seed[self.words.text[at]]

    def within(self, n: int, bitmap: np.ndarray) -> np.ndarray:
        """Fingerprints of the ``n``-grams whose two longest parts are in the bitmap."""
        frequent = np.zeros(len(self.words), dtype=bool)
        at, keys = self.ngrams(n - 1)
        frequent[at] = _is_set(bitmap, keys)
        at, keys = self.ngrams(n)
        return keys[frequent[at] & frequent[at + 1]]

    def phrases(self, n: int, bitmap: np.ndarray) -> pa.RecordBatch | None:
        """The ``n``-grams in the bitmap, as text, with how often each occurs here."""
        words = self.words
        at, keys = self.ngrams(n)
        found = _is_set(bitmap, keys)
        at, keys = at[found], keys[found]
        if not len(at):
            return None
        starts = words.starts[at]
        lengths = words.starts[at + n - 1] + words.lengths[at + n - 1] - starts
        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
        # Every occurrence must read like the first one of its fingerprint; others count alone.
        pointer = first[group]
        same = (lengths == lengths[pointer]) & (self.langs[words.text[at]] == self.langs[words.text[at[pointer]]])
        here = np.flatnonzero(same & (pointer != np.arange(len(at))))
        equal = spread(words.buffer, starts, lengths, here) == spread(words.buffer, starts, lengths, pointer[here])
        if not equal.all():
            first_bytes = np.cumsum(lengths[here]) - lengths[here]
            same[here] = np.logical_and.reduceat(equal, first_bytes)
        other = np.flatnonzero(~same)
        counts = np.append(np.bincount(group[same], minlength=len(first)), np.ones(len(other), dtype=np.int64))
        shown = np.append(first, other)
        ends = np.append(0, np.cumsum(lengths[shown])).astype(np.int32)
        text = pa.Array.from_buffers(pa.string(), len(shown), [
            None, pa.py_buffer(ends), pa.py_buffer(spread(words.buffer, starts, lengths, shown))])
        return pa.record_batch([
            pa.array(self.langs[words.text[at[shown]]], pa.string()), text,
            pa.array(np.full(len(shown), n, dtype=np.int32)), pa.array(counts)], schema=PHRASES_TYPE)

    def totals(self) -> pa.RecordBatch:
        """The number of words of each language, as counts of the phrase without words."""
        langs, n = np.unique(self.langs[self.words.text].astype(str), return_counts=True)
        return pa.record_batch([pa.array(langs, pa.string()), pa.array([""] * len(n), pa.string()),
                                pa.array(np.zeros(len(n), dtype=np.int32)), pa.array(n)], schema=PHRASES_TYPE)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for at, texts in slices(batch.column(1)):
            yield Slice(langs[at:at + len(texts)], texts)


def count_ngrams(texts: DataFrame, n: int, shorter: Broadcast[bytes] | None) -> DataFrame:
    """Fingerprints of ``n``-grams and how often each occurs; ``shorter`` holds the frequent ones of n - 1 words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(shorter.value, dtype=np.uint8) if shorter else None
        for part in _slices(batches):
            keys = part.ngrams(n)[1] if bitmap is None else part.within(n, bitmap)
            keys, counts = np.unique(keys, return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], names=["fingerprint", "n"])

    return texts.mapInArrow(count, "fingerprint bigint, n bigint").groupBy("fingerprint").agg(F.sum("n").alias("n"))


def phrase_counts(documents: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of up to ``most_words`` words that occur ``least`` times or more in a language.

    Columns ``lang``, ``phrase`` (words joined by a space), ``words`` and ``n``.  The
    phrase without words stands for all words of its language.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    frequent, shorter = [], None
    for n in range(1, most_words + 1):
        found = materialize(count_ngrams(texts, n, shorter).filter(F.col("n") >= least).select("fingerprint"))
        frequent.append(found)
        shorter = frequent_bits(found)
    all_sizes = frequent[0]
    for found in frequent[1:]:
        all_sizes = all_sizes.union(found)
    wanted = frequent_bits(all_sizes)

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(wanted.value, dtype=np.uint8)
        for part in _slices(batches):
            yield part.totals()
            yield from filter(None, (part.phrases(n, bitmap) for n in range(1, most_words + 1)))

    counted = texts.mapInArrow(show, PHRASES).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counted.filter((F.col("n") >= least) | (F.col("words") == 0))


def _joined(words: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(documents: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT,
                 most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` phrases of each language that hold together best.

    A phrase of ``a`` occurrences that is cut into parts of ``l`` and ``r`` occurrences
    scores 1000 * a * n / (l * r), rounded down, where ``n`` counts the language's words;
    its weakest cut counts.  Phrases that never occur outside a longer one are left out.
    """
    counted = materialize(phrase_counts(documents, most_words, least))
    total = counted.filter("words = 0").select("lang", F.col("n").alias("total"))
    phrases = counted.filter("words >= 2").withColumnsRenamed({"n": "a"}).withColumn("w", F.split("phrase", " "))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": _joined(F.col("w"), 1, F.col("k")),
                             "right": _joined(F.col("w"), F.col("k") + 1, F.col("words") - F.col("k"))})
    part = counted.filter("words >= 1")
    cuts = (cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(F.broadcast(total), "lang"))  # one row for each language
    score = F.expr("CAST(a AS DECIMAL(17,0)) * CAST(total AS DECIMAL(17,0)) * 1000"
                   " div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    scored = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    sizes = F.sequence(F.lit(2), F.col("words") - 1)
    inner = F.flatten(F.transform(sizes, lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: _joined(F.col("w"), start, size))))
    longer = phrases.filter("words >= 3").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = scored.join(longer, ["lang", "phrase"], "left").filter("around IS NULL OR around < a")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return free.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
