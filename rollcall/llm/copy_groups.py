"""Groups of near copies among whole documents, found by b-bit MinHash.

A document's set holds its distinct runs of four words.  Every distinct set gets
MinHash values.  Whole values, joined to bands, bring candidates together in buckets;
of each value only the lowest bits are kept beside them, packed into a short
signature.  Equal bits between two signatures, corrected for those that agree by
chance, estimate the similarity, and pairs that may reach the threshold are confirmed
on the full sets.

Only groups are wanted, not all pairs.  So each member of a bucket is first compared
with the bucket's most central member, which settles most buckets, however large.
In what is left, members outside the bucket's largest group are compared with
all others, block by block; a confirmed link is returned only if it joins two groups.

A text of one to three words is one run.  Texts without words, and rows without an
id, are linked to nothing.  Rows that share an id are one document and must have
equal texts.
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

from rollcall.llm.components import components
from rollcall.llm.fingerprints import Words, mixed, slices
from rollcall.session import materialize

SHINGLE_WORDS = 4
SPACES = b" \t\n\v\f\r"
PERCENT = 80

# 25 bands of 5 values: a pair of just 0.8 similarity is missed once in 20,000.
BANDS, ROWS = 25, 5
# The lowest two bits of 128 values, packed into four numbers.
VALUES, BITS = 128, 2
# Estimates this many standard deviations below the threshold are still confirmed.
DEVIATIONS = 5
BLOCK_SETS = 500

# Bits of a filter of ids (16 MB), and of one of its rows.
FILTER_BITS, ROW_BITS = 1 << 27, 1 << 15

SIGNATURE = "struct<n_shingles:bigint,same:binary,bands:array<bigint>,bits:array<bigint>>"
SIGNATURE_TYPE = pa.struct([("n_shingles", pa.int64()), ("same", pa.binary()),
                            ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``SHINGLE_WORDS`` words."""
    words = Words(texts, SPACES)
    size = np.bincount(words.text, minlength=len(texts))
    owners, hashes = [], []
    for n in range(1, SHINGLE_WORDS + 1):
        at, found = words.ngrams(n)
        if n < SHINGLE_WORDS:
            short = size[words.text[at]] == n
            at, found = at[short], found[short]
        owners.append(words.text[at])
        hashes.append(found)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    return [np.unique(part) for part in np.split(np.concatenate(hashes)[order], ends[:-1])]


def least_mismatches(percent: int = PERCENT) -> int:
    """Mismatching values at which a pair can't be expected to reach the similarity any more."""
    chance = 1 / (1 << BITS)
    differ = (1 - percent / 100) * (1 - chance)
    return math.ceil(VALUES * differ + DEVIATIONS * math.sqrt(VALUES * differ * (1 - differ)))


def signatures(text: Column) -> Column:
    """Set size, hash of the whole set, band hashes and packed low bits; the last three null without words."""

    @F.arrow_udf(SIGNATURE)
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        odd = np.random.default_rng(11).integers(1, 1 << 63, size=VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        places = np.arange(0, 64, BITS, dtype=np.uint64)
        low = np.uint64((1 << BITS) - 1)
        for batch in batches:
            found = []
            for _, texts in slices(batch):
                for shingles in shingle_sets(texts):
                    if not len(shingles):
                        found.append({"n_shingles": 0})
                        continue
                    least = np.full(VALUES, np.iinfo(np.uint64).max)
                    for at in range(0, len(shingles), 1024):
                        np.minimum(least, (odd[:, None] * shingles[at:at + 1024]).min(axis=1), out=least)
                    least = mixed(least)
                    bands = np.arange(BANDS, dtype=np.uint64)
                    for row in least[:BANDS * ROWS].reshape(BANDS, ROWS).T:
                        bands = mixed(bands * np.uint64(31) + row)
                    bits = np.bitwise_or.reduce((least & low).reshape(-1, len(places)) << places, axis=1)
                    found.append({"n_shingles": len(shingles), "same": xxhash.xxh3_128_digest(shingles.tobytes()),
                                  "bands": bands.view(np.int64), "bits": bits.view(np.int64)})
            yield pa.array(found, SIGNATURE_TYPE)

    return sign(text)


def shingles(text: Column) -> Column:
    """The sorted hashes of each text's runs of words."""

    @F.arrow_udf("array<bigint>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([s.view(np.int64) for _, texts in slices(batch) for s in shingle_sets(texts)],
                           pa.list_(pa.int64()))

    return sets(text)


def mismatches(a: str, b: str) -> Column:
    """How many of the packed values of two signature columns differ."""
    one_each = F.lit(0x5555555555555555)
    differ = F.zip_with(a, b, lambda x, y: F.bit_count(
        x.bitwiseXOR(y).bitwiseOR(F.shiftrightunsigned(x.bitwiseXOR(y), 1)).bitwiseAND(one_each)))
    return F.aggregate(differ, F.lit(0), lambda total, n: total + n)


def linked(shared: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether sets that share so many elements are similar enough: shared / union >= percent / 100."""
    return 100 * shared >= percent * (size + other - shared)


def join_groups(unit: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between groups, from comparing a block of probes with a block of a bucket's members."""
    node, group = unit["node"].to_numpy(), unit["group"].to_numpy()
    probes, members = (np.flatnonzero(unit["probe"] == side) for side in (True, False))
    bits = np.stack(unit["bits"].to_numpy()).view(np.uint64)
    sizes = np.array([len(s) for s in unit["shingles"]])
    starts = np.cumsum(sizes) - sizes
    _, element = np.unique(np.concatenate(unit["shingles"].to_numpy()), return_inverse=True)
    leader = {g: g for g in group.tolist()}

    def lead(g: int) -> int:
        while leader[g] != g:
            leader[g] = g = leader[leader[g]]
        return g

    found, most = [], least_mismatches(percent)
    marked = np.zeros(element.max() + 1, dtype=bool)
    for probe in probes.tolist():
        differ = bits[members] ^ bits[probe]
        differ = np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=1)
        likely = members[(differ <= most) & (group[members] != group[probe])]
        likely = likely[[lead(g) != lead(int(group[probe])) for g in group[likely].tolist()]] if len(likely) else likely
        if not len(likely):
            continue
        own = element[starts[probe]:starts[probe] + sizes[probe]]
        marked[own] = True
        for member in likely.tolist():
            one, other = lead(int(group[probe])), lead(int(group[member]))
            if one == other:
                continue
            shared = int(np.count_nonzero(marked[element[starts[member]:starts[member] + sizes[member]]]))
            if 100 * shared >= percent * (sizes[probe] + sizes[member] - shared):
                leader[one] = other
                found.append((node[probe], node[member]))
        marked[own] = False
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _similar_to_centre(members: DataFrame, classes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between the members of each bucket and its most central one."""
    weight = members.groupBy("node").agg(F.sum(F.col("size") * F.col("alike")).alias("weight"))
    centres = members.join(weight, "node").groupBy("key").agg(
        F.max(F.struct("weight", (-F.col("node")).alias("least"))).alias("top"))
    pairs = members.join(centres.select("key", (-F.col("top.least")).alias("centre")), "key").filter(
        "node <> centre").select("node", "centre").distinct()
    signs = classes.select("node", "bits")
    likely = materialize(
        pairs.join(signs, "node").join(signs.toDF("centre", "centre_bits"), "centre")
        .filter(mismatches("bits", "centre_bits") <= least_mismatches(percent)).select("node", "centre"))
    wanted = likely.select("node").union(likely.select("centre")).distinct()
    sets = materialize(full_sets(documents, wanted))
    both = likely.join(sets, "node").join(sets.toDF("centre", "centre_shingles"), "centre")
    shared = F.size(F.array_intersect("shingles", "centre_shingles"))
    return both.filter(linked(shared, F.size("shingles"), F.size("centre_shingles"), percent)).select(
        F.col("node").alias("a"), F.col("centre").alias("b"))


def possibly_among(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts without most of those whose ``node`` isn't in ``nodes``.

    A filter of fixed size goes to all tasks, so that texts nobody needs aren't shuffled.
    """
    bit = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    rows = nodes.groupBy(F.floor(bit / ROW_BITS).alias("row")).agg(
        F.bitmap_construct_agg(F.pmod(bit, F.lit(ROW_BITS))).alias("bits"))
    byte = F.substring("bits", (F.pmod(bit, F.lit(ROW_BITS)) / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(bit, F.lit(8)).cast("int")) == 1
    return texts.join(F.broadcast(rows), (F.floor(bit / ROW_BITS) == F.col("row")) & is_set, "left_semi")


def full_sets(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """The whole set of each document whose id is a ``node``."""
    texts = possibly_among(documents.select(F.col("doc_id").alias("node"), "text"), nodes).join(nodes, "node", "left_semi")
    return texts.dropDuplicates(["node"]).select("node", shingles(F.col("text")).alias("shingles"))


def _similar_across_groups(members: DataFrame, groups: DataFrame, classes: DataFrame, documents: DataFrame,
                           percent: int, block: int) -> DataFrame:
    """Confirmed links that join different groups of a bucket."""
    placed = members.filter("size > 2").join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("group"))
    main = placed.groupBy("key", "group").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("size")).filter("main.n < size")
    main = main.select("key", F.col("main.group").alias("main"), "size", (F.col("size") - F.col("main.n")).alias("rest"))
    placed = materialize(placed.join(main, "key"))
    rows = placed.join(classes.select("node", "bits"), "node").join(
        full_sets(documents, placed.select("node").distinct()), "node")
    # Probes, those outside the main group, meet all members: a task for every two blocks.
    hashed = F.xxhash64("node")
    pieces = lambda n: F.ceil(F.col(n) / block).cast("long")
    every = lambda n: F.sequence(F.lit(0).cast("long"), pieces(n) - 1)
    sides = F.array(
        F.struct(F.lit(False).alias("probe"), every("rest").alias("left"), F.array(F.pmod(hashed, pieces("size"))).alias("right")),
        F.struct(F.lit(True).alias("probe"), F.array(F.pmod(hashed, pieces("rest"))).alias("left"), every("size").alias("right")))
    units = rows.withColumn("side", F.explode(sides)).filter("NOT side.probe OR group <> main")
    units = units.withColumn("left", F.explode("side.left")).withColumn("right", F.explode("side.right"))
    return units.select("key", "left", "right", "side.probe", "node", "group", "bits", "shingles").groupBy(
        "key", "left", "right").applyInPandas(lambda unit: join_groups(unit, percent), "a bigint, b bigint")


def near_copies(documents: DataFrame, percent: int = PERCENT, block: int = BLOCK_SETS) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the least id it is connected to) and ``kept``.

    Two documents are linked if the Jaccard similarity of their sets is at least ``percent``.
    ``kept`` is true for the rows of that least id, and for rows without an id.
    """
    signed = materialize(documents.select("doc_id", signatures(F.col("text")).alias("s")).select("doc_id", "s.*"))
    classes = materialize(signed.filter("doc_id IS NOT NULL AND same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("bits").alias("bits")))

    # Buckets of two sets or more; of those with the same members, one is enough.
    entries = classes.select("node", F.explode("bands").alias("key"))
    buckets = entries.groupBy("key").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")).filter("size > 1")
    buckets = buckets.groupBy("size", "members").agg(F.min("key").alias("key"), F.count("*").alias("alike"))
    members = materialize(entries.join(buckets.select("key", "size", "alike"), "key"))

    links = materialize(_similar_to_centre(members, classes, documents, percent))
    groups = components(links)
    more = materialize(_similar_across_groups(members, groups, classes, documents, percent, block))
    if not more.isEmpty():
        groups = components(links.union(more))

    placed = materialize(classes.select("same", "node").join(groups, "node", "left").select(
        "same", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.select("doc_id", "n_shingles", "same").join(placed, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
