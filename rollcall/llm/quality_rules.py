"""Quality rules evaluated once, kept as bits, and judged by versioned policies.

The ledger has one row per document: the measurements, and a bit mask of the
rules it fails.  A policy is a mask of the rules that reject a document, so a new
policy, or the effect of leaving a rule out, needs no text to be read again.

Everything is built from Spark's own functions.  Words are runs of characters
other than ASCII white space.  Null and empty texts have no words and fail the
rule on few words.  Repeated rows are judged each on their own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
BLANKS = " \t\n\x0b\x0c\r"


class Rule(NamedTuple):
    """A named test that is true for documents that fail it; its place in ``RULES`` is its bit."""

    name: str
    fails: str


RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "n_lines >= 4 AND 10 * n_dup_lines > 5 * n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 15 * n_words"),
    Rule("mostly_capitals", "n_words >= 20 AND 2 * n_capitals > word_chars"),
)
BITS = {rule.name: 1 << i for i, rule in enumerate(RULES)}

BASE = ("few_words", "repeated_words")
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "many_symbols", "repeated_lines"),
    "v2": (*BASE, "many_symbols", "repeated_lines", "short_words", "long_words", "mostly_capitals"),
}
CURRENT = "v2"


def mask_of(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(BITS[name] for name in POLICIES[policy])


def _sorted_places(windows: Column) -> Column:
    """Window hashes with their starts, sorted, if any hash occurs more than once; else none."""
    places = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), places).otherwise(F.array())


def _repeated_starts(places: str) -> Column:
    """Starts of the windows that have an equal one beside them in the column ``places``."""
    at = lambda k: F.get(F.col(places), k)["h"]
    repeated = F.filter(places, lambda p, k: at(k - 1).eqNullSafe(p["h"]) | at(k + 1).eqNullSafe(p["h"]))
    return F.array_sort(F.transform(repeated, lambda p: p["i"]))


def _covered_words(starts: str) -> Column:
    """Words inside the windows that begin at these sorted starts."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a["n"])


def measure(documents: DataFrame) -> DataFrame:
    """Measurements of every text, by ``doc_id``."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id", text.alias("text"),
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.ltrim(x, F.lit(BLANKS)) != "").alias("lines"))
    n = F.size("words")
    hashed = split.select(
        "doc_id", "text", "lines", n.cast("long").alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    hashed = hashed.withColumn("windows", F.when(F.size("hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW),
        lambda i: F.xxhash64(*[F.get(F.col("hashes"), i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>")))
    # Columns of their own, because an expression inside a lambda runs for every element.
    placed = hashed.withColumn("places", _sorted_places(F.col("windows")))
    return placed.withColumn("starts", _repeated_starts("places")).select(
        "doc_id", "n_words",
        (F.length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered_words("starts").cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def ledger(documents: DataFrame) -> DataFrame:
    """The measurements of every document with ``failed``, the bits of the rules it fails."""
    bits = F.lit(0)
    for rule in RULES:
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), BITS[rule.name]).otherwise(0))
    return measure(documents).withColumn("failed", bits)


def passes(policy: str, failed: Column) -> Column:
    """Whether a policy keeps documents with these failure bits."""
    return failed.bitwiseAND(F.lit(mask_of(policy))) == 0


def ablations(entries: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of a policy: documents it fails, and those kept if it alone were left out.

    Documents are counted by their failure bits first, so only distinct masks are compared.
    """
    masks = entries.groupBy("failed").agg(F.count("*").alias("documents"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(BITS[name]).alias("bit")) for name in POLICIES[policy]]))
    rejecting = F.col("failed").bitwiseAND(F.lit(mask_of(policy)))
    return masks.select("failed", "documents", rules.alias("r")).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("documents"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(rejecting == F.col("r.bit"), F.col("documents"))), F.lit(0)).alias("regained"))


def quality_report(documents: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per document: measurements, whether it fails the base rules, and whether the policy keeps it."""
    return ledger(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base", F.col("failed"))).alias("base_failed"),
        passes(policy, F.col("failed")).alias("kept"),
        "n_lines", "n_capitals", "failed")
