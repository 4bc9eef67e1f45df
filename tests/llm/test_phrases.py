"""Collocations equal those of plain loops over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rollcall.llm import phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(rows, most_words, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, most_words + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) >= 2 and f[p] >= least]
        ranked = []
        for p in candidates:
            inside = any(len(q) > len(p) and f[q] >= f[p] and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q in candidates)
            if not inside:
                score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up_rows():
    rng = random.Random(5)
    vocabulary = ["new", "York", "stock", "exchange", "été", "a", "of", "the", "x y", "日本"]
    rows = [(rng.choice(["en", "fr", None]),
             "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".", "\r\n"])
                     for _ in range(rng.randrange(60)))) for _ in range(120)]
    rows += [("en", "New York stock exchange")] * 15 + [("en", None), ("en", ""), ("fr", " ,. "), ("de", "the the the the")]
    return rows


@pytest.mark.parametrize("most", [5, 1000])
def test_equals_plain_loops(spark, most):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "lang string, text string, phrase long")
    got = phrases.collocations(table.repartition(3), least=4, most=most).select(*COLUMNS).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 5, 4, most)


def test_equal_fingerprints_of_different_phrases_stay_apart(monkeypatch):
    part = phrases.Slice(["en"] * 2, [b"aa bb aa", b"cc aa bb"])
    monkeypatch.setattr(part, "ngrams", lambda n: (part.words.ngrams(n)[0], np.zeros(len(part.words.ngrams(n)[0]), np.uint64)))
    full = np.full(phrases.BITMAP_BITS // 8, 255, dtype=np.uint8)
    found = Counter()
    for row in part.phrases(1, full).to_pylist():
        found[row["phrase"]] += row["n"]
    assert found == {"aa": 3, "bb": 2, "cc": 1}


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
