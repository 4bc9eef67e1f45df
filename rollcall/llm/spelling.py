"""Spelling variants: words that differ in one letter, led back to their usual form.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  One edit leaves one of two disjoint bigrams of a word whole.  So each word
gets two pivots, its cheapest disjoint pair among its rarest bigrams, and a gram
prefix, the occurrences of its three rarest bigrams.  Of two near words, one has a
pivot that is in the other's prefix, and the edit lies on one side of it: the text
from there to the other end of the word is equal and ends at the same position.
That text is the key of the index.  If it is short, half of the text on the edited
side is added, for one edit leaves the first or the last half as it was.  What the
index finds is verified by edit distance.

Rows with a null word don't count.  Words of fewer than ``least_length`` characters, or
found fewer than ``least_count`` times, are left out.  Of equally frequent near words
the first in character order is the form.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import materialize

LEAST_LENGTH = 7
LEAST_COUNT = 2
# A word's form is this many times as frequent as the word.
FORM_RATIO = 10
# Bigrams are counted in this many slots; letters up to U+00FF never share one.
SLOTS = 1 << 16

# Equal text of this many characters is a key by itself.
LONG_TEXT = 6

KEYS_TYPE = pa.struct([("pivots", pa.list_(pa.int64())), ("prefix", pa.list_(pa.int64()))])


def bigrams(word: str) -> list[int]:
    """The slots of a word's bigrams, by position."""
    codes = [ord(c) for c in word]
    return [(a << 8 ^ b) % SLOTS for a, b in zip(codes, codes[1:], strict=False)]


def bigram_counts(words: DataFrame) -> list[int]:
    """How many words' bigrams fall in each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                found.update(bigrams(word))
        yield pa.record_batch([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())],
                              names=["slot", "n"])

    counts = [0] * SLOTS
    for row in words.select("word").mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def cheapest_pair(positions: list[int], costs: list[int]) -> tuple[int, int]:
    """Two of the ascending positions, at least two apart, of least total cost."""
    best, pair, cheapest, behind = None, (positions[0], positions[-1]), None, 0
    for at, position in enumerate(positions):
        while positions[behind] <= position - 2:
            if cheapest is None or costs[behind] < costs[cheapest]:
                cheapest = behind
            behind += 1
        if cheapest is not None and (best is None or costs[at] + costs[cheapest] < best):
            best, pair = costs[at] + costs[cheapest], (positions[cheapest], position)
    return pair


def side_keys(side: str, equal: str, edited: str) -> list[str]:
    """Keys of a word whose text ``equal`` stays whole while ``edited``, the rest from there on, has the edit."""
    if len(equal) >= LONG_TEXT:
        return [side + equal]
    found = []
    for longer in (len(edited), len(edited) + 1):  # of the two words' edited sides
        half = longer // 2
        found.append(f"{side}{equal} {longer} first {edited[:half]}")
        found.append(f"{side}{equal} {longer} last {edited[len(edited) - half:]}")
    return found


def gram_keys(word: str, counts: list[int], order: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed keys of a word's pivots, and of its gram prefix."""
    grams = bigrams(word)
    last = sorted(order[g] for g in grams)[2]
    prefix = [i for i, g in enumerate(grams) if order[g] <= last]
    pivots = cheapest_pair(prefix, [counts[grams[i]] for i in prefix])
    keys = {i: side_keys("<", word[:i + 2], word[i + 2:]) + side_keys(">", word[:i - 1:-1] if i else word[::-1], word[:i][::-1])
            for i in prefix}
    hashed = lambda positions: np.array(
        [xxhash.xxh3_64_intdigest(k) for k in {k for i in positions for k in keys[i]}], dtype=np.uint64).view(np.int64)
    return hashed(pivots), hashed(prefix)


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of near words among distinct ``word``s of four characters or more, in both directions.

    Columns ``word``, ``near`` and ``near_n``, the count ``n`` of the near word.
    """
    counts = bigram_counts(words)
    order = np.empty(SLOTS, dtype=int)
    order[np.argsort(counts, kind="stable")] = np.arange(SLOTS)
    order = order.tolist()

    @F.arrow_udf("struct<pivots:array<bigint>,prefix:array<bigint>>")
    def keys(column: pa.Array) -> pa.Array:
        found = [gram_keys(w, counts, order) for w in column.to_pylist()]
        return pa.array([{"pivots": p, "prefix": x} for p, x in found], KEYS_TYPE)

    indexed = materialize(words.select("word", "n", keys("word").alias("keys")))
    pivots = indexed.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode("keys.pivots").alias("key"))
    prefix = indexed.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode("keys.prefix").alias("key"))
    lengths = F.abs(F.length("a") - F.length("b")) <= 1
    pairs = pivots.join(prefix, "key").filter((F.col("a") != F.col("b")) & lengths).filter(
        F.levenshtein("a", "b", 1) == 1)
    both = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one, its ``root``.

    Every round doubles the steps taken.  Forms are ever more frequent, so chains are short.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(occurrences: DataFrame, least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT) -> DataFrame:
    """Each word of the column ``word`` with its count, near words, usual form and root.

    ``form`` is the near word of the largest count, if that is ``FORM_RATIO`` times the
    word's; ``root`` is the end of the chain of forms, or the word itself.
    """
    if least_length < 4:
        raise ValueError("a word needs four characters for two disjoint bigrams in its prefix")
    words = materialize(occurrences.filter(F.length("word") >= least_length)
                        .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))
    near = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= FORM_RATIO * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    roots = last_forms(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
