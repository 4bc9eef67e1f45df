"""Licences named in texts, found by ordered signatures.

A text that holds no signature's keyword is passed over.  In the others, words are
numbered, each signature whose keyword occurs is searched for, and detections that
lie inside one of the same or a higher priority are suppressed.  The phrases of
``PHRASES`` are always reported.

Everything is built from Spark's own functions.  Words are runs of digits, letters
and non-ASCII characters.  Null and empty texts have no words and no detections;
repeated rows are searched each on their own.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import LETTER
from rollcall.llm.license_rules import PHRASE_KEYWORDS, PHRASES, LicenseRule, license_rules

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DETECTION = "struct<start:int,after:int,priority:int,label:string,phrase:boolean>"
# The score of a document by the priority of its best detection.
SCORES = {1: 0.5, 2: 0.8, 3: 1.0}


def numbered(pattern: str) -> str:
    """A signature's pattern over words that carry their number: ``word#12 word#13 ``."""
    gap = "(?:#[0-9]+ )"
    return f"(?<![^ ])(?:{pattern.replace(' ', gap)}){gap}"


def _rules(rules: list[LicenseRule]) -> Column:
    rows = [(r.keyword, r.label, r.priority, r.pattern, False) for r in rules]
    rows += [(PHRASE_KEYWORDS[phrase], label, 1, phrase, True) for phrase, label in PHRASES.items()]
    names = ("keyword", "label", "priority", "pattern", "phrase")
    signatures = [dict(zip(names, (*r[:3], numbered(r[3]), r[4]), strict=True)) for r in rows]
    return F.from_json(F.lit(json.dumps(signatures)),
                       "array<struct<keyword:string,label:string,priority:int,pattern:string,phrase:boolean>>")


def _unsuppressed(detections: Column) -> Column:
    """Detections that no other of the same or a higher priority contains, in one pass.

    Sorted by start, and longest and highest first, a detection is contained if an
    earlier one of such priority reaches as far.
    """
    order = lambda d: F.struct(d["start"], -d["after"], -d["priority"], d["label"])
    placed = F.array_sort(F.transform(detections, lambda d: F.struct(order(d).alias("order"), d.alias("d"))))
    none = F.lit(0)
    start = F.struct(none.alias("p1"), none.alias("p2"), none.alias("p3"),
                     F.array().cast(f"array<{DETECTION}>").alias("kept"))

    def step(a: Column, item: Column) -> Column:
        d = item["d"]
        reach = F.when(d["priority"] == 3, a["p3"]).when(
            d["priority"] == 2, F.greatest(a["p2"], a["p3"])).otherwise(F.greatest(a["p1"], a["p2"], a["p3"]))
        far = lambda p: F.greatest(a[f"p{p}"], F.when(d["priority"] == p, d["after"]).otherwise(0)).alias(f"p{p}")
        kept = F.when(reach >= d["after"], a["kept"]).otherwise(F.concat(a["kept"], F.array(d)))
        return F.struct(far(1), far(2), far(3), kept.alias("kept"))

    return F.aggregate(placed, start, step, lambda a: a["kept"])


def find_licenses(documents: DataFrame, rules: list[LicenseRule] | None = None) -> DataFrame:
    """Per document: ``n_words``, ``phrases`` and ``licenses``, arrays of detections.

    A detection has its first word, the word after it, its priority and its label.
    """
    rules = license_rules() if rules is None else rules
    keywords = sorted({r.keyword for r in rules} | set(PHRASE_KEYWORDS.values()))
    text = F.coalesce("text", F.lit(""))
    gate = f"(?i)(?<!{LETTER})(?:{'|'.join(keywords)})(?!{LETTER})"
    n_words = F.regexp_count(text, F.lit(f"{LETTER}+"))
    gated = documents.select("doc_id", n_words.cast("long").alias("n_words"), F.when(
        text.rlike(gate),
        F.filter(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), lambda w: w != "")).alias("words"))
    searched = gated.select(
        "doc_id", "n_words",
        F.concat(F.array_join(F.transform("words", lambda w, i: F.concat(w, F.lit("#"), i.cast("string"))), " "),
                 F.lit(" ")).alias("numbered"),
        F.array_intersect("words", F.lit(keywords)).alias("present"))
    chosen = F.filter(_rules(rules), lambda r: F.array_contains("present", r["keyword"]))
    number = lambda match, where: F.regexp_extract(match, where, 1).cast("int")
    found = F.flatten(F.transform(chosen, lambda r: F.transform(
        F.regexp_extract_all(F.col("numbered"), r["pattern"], F.lit(0)),
        lambda m: F.struct(number(m, "^[^#]*#([0-9]+)").alias("start"), (number(m, "#([0-9]+) $") + 1).alias("after"),
                           r["priority"].alias("priority"), r["label"].alias("label"), r["phrase"].alias("phrase")))))
    # Two uses of the numbered text keep it a column of its own; a single one would be
    # moved into the lambda and run for every signature.
    any_place = (F.size("present") > 0) & (F.length("numbered") > 1)
    found = searched.select("doc_id", "n_words", F.when(any_place, found).otherwise(
        F.array()).cast(f"array<{DETECTION}>").alias("found"))
    parts = found.select(
        "doc_id", "n_words", F.filter("found", lambda d: d["phrase"]).alias("phrases"),
        F.filter("found", lambda d: ~d["phrase"]).alias("others"))
    return parts.select("doc_id", "n_words", "phrases", F.when(
        F.size("others") > 0, _unsuppressed(F.col("others"))).otherwise(F.col("others")).alias("licenses"))


def license_report(documents: DataFrame) -> DataFrame:
    """Per document: places of the known phrases, all labels, and how sure the best detection is."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.array_max(F.transform(F.concat("phrases", "licenses"), lambda d: d["priority"]))
    score = F.coalesce(*[F.when(best == p, F.lit(s)) for p, s in SCORES.items()], F.lit(0.0))
    starts = F.col("phrases.start")
    return find_licenses(documents).select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "licenses.label")).alias("labels"),
        score.alias("score"),
        "licenses")
