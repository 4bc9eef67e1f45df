"""Spelling variants equal those of comparing all pairs of small made-up vocabularies."""

import random
from collections import Counter

import pytest

from rollcall.llm import spelling


def is_near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def brute_force(occurrences, least_length):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= least_length and n >= 2}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


def edited(rng, word, alphabet):
    i = rng.randrange(len(word))
    return rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice(alphabet) + word[i:],
                       word[:i] + rng.choice(alphabet) + word[i + 1:]])


@pytest.mark.parametrize("alphabet,length", [("abcdefghijklmnopqrstuvwxyzéß", 7), ("ab", 7), ("aé日", 4)])
def test_equals_all_pairs(spark, alphabet, length):
    rng = random.Random(alphabet)
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(length - 1, length + 6))) for _ in range(60)]
    words += [edited(rng, rng.choice(words), alphabet) for _ in range(240)]
    occurrences = [w for w in words for _ in range(rng.choice([1, 2, 3, 25, 300]))] + [None, "", "a"] * 3
    rows = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n long").repartition(3)
    got = spelling.spelling_variants(rows, least_length=length).collect()
    assert sorted(map(tuple, got)) == brute_force(occurrences, length)


def test_chain_of_forms_ends_at_its_root(spark):
    counts = {"colour1234": 20000, "colour123": 2000, "colour12": 200, "colour1": 20, "colours": 2}
    rows = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    roots = {r["word"]: r["root"] for r in spelling.spelling_variants(rows).collect()}
    assert roots == dict.fromkeys(counts, "colour1234")


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
