"""Measurements against plain loops; policies and ablations against the ledger's rows."""

import random
import re

from rollcall.llm import quality_rules as q

TEXTS = [
    None, "", " \n\t ", "word", "a b c d e f g h a b c d e f g h", "x " * 40, "é# 100% <b>|</b>\n\né# 100% <b>|</b>\n é",
    "one\n\none\none \nONE", " nbsp is no blank here " * 3, "SHOUTING WORDS " * 20, "long " * 20000,
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = {}
    for w in windows:
        counts[w] = counts.get(w, 0) + 1
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            n < 20 or 100 * len(inside) > 30 * n)


def test_measurements_match_plain_loops(spark):
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choice("abc") for _ in range(rng.randint(5, 60))) for _ in range(40)]
    texts += [" ".join([*map(str, range(50)), *map(str, range(10, 30)), *map(str, range(15, 40))])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    got = {r.doc_id: r for r in q.quality_report(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:7] == plain(text), text
        assert not (got[i].kept and got[i].base_failed)
    assert q.quality_report(docs.limit(0)).collect() == []


def test_policies_and_ablations(spark):
    rows = [(i, f) for i, f in enumerate([0, 0, 1, 1, 3, 4, 5, 64, 68])]
    entries = spark.createDataFrame(rows, "doc_id long, failed int")
    got = {r.rule: (r.failing, r.regained) for r in q.ablations(entries, "v1").collect()}
    for name in q.POLICIES["v1"]:
        bit, mask = q.BITS[name], q.mask_of("v1")
        failing = sum(1 for _, f in rows if f & bit)
        regained = sum(1 for _, f in rows if f & mask and not f & mask & ~bit)
        assert got[name] == (failing, regained)
    assert q.ablations(entries.limit(0)).collect() == []
