"""Held-out accuracy on small made-up corpora, and defined results for odd rows."""

import random
import zlib

import numpy as np
import pytest
from rollcall.llm import line_quality, toxicity

ODD = [(9001, None), (9002, ""), (9003, "\n\n"), (9004, "word " * 30000), (9005, "naïve\x00")]


def corpus(spark, mark, n=1500):
    """Made-up documents, about a third with ``mark`` applied and label 1, with labels for most."""
    rng = random.Random(3)
    syllables = ["the", "on", "er", "ti", "an", "re", "hed", "ing", "st"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 3)))
    docs, labels = [], []
    for i in range(n):
        lines = [" ".join(word() for _ in range(rng.randint(5, 15))).capitalize() + "." for _ in range(rng.randint(1, 6))]
        marked = rng.random() < 0.33
        docs.append((i, "\n".join(mark(rng, lines) if marked else lines)))
        labels.append((i, int(marked), int(not marked)))
    documents = spark.createDataFrame(docs + ODD, "doc_id long, text string").repartition(4)
    return documents, spark.createDataFrame(labels + [(9001, None, None)], "doc_id long, toxic int, quality int")


def insult(rng, lines):
    return [f"{x[:-1]} you {rng.choice(['moron', 'verblo' + x[:2].lower(), 'worthless clown'])}." for x in lines]


def junk(rng, lines):
    return [lines[0], *[" | ".join(x.upper().split()) + " !!! ###" for x in lines]]


def truth(labels, column):
    return {r.doc_id: r[column] for r in labels.collect() if r[column] is not None}


def test_toxicity_finds_held_out_documents(spark):
    documents, labels = corpus(spark, insult)
    got = {r.doc_id: r for r in toxicity.toxicity_report(documents, labels).collect()}
    known = truth(labels, "toxic")
    assert len(got) == documents.count()
    held = [i for i in known if got[i].held_out]
    assert held == [i for i in known if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([got[i].predicted == known[i] for i in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())


@pytest.mark.parametrize("toxic_labels", [0, 2, 12])
def test_toxicity_with_few_toxic_labels(spark, toxic_labels):
    """Insulting documents, made up for the test, are found however few of them have a label."""
    documents, labels = corpus(spark, insult)
    known = truth(labels, "toxic")
    toxic = [i for i in known if known[i] and zlib.crc32(str(i).encode()) % 4 != 2]
    few = labels.filter(~labels.doc_id.isin(toxic[toxic_labels:]) & (labels.toxic.isNotNull()))
    got = {r.doc_id: r.score for r in toxicity.toxicity_report(documents, few).collect()}
    mean = lambda label: np.mean([got[i] for i in known if known[i] == label])
    assert mean(1) > 0.2 + mean(0)


def test_quality_finds_held_out_documents(spark):
    documents, labels = corpus(spark, junk)
    got = {r.doc_id: r for r in line_quality.quality_report(documents, labels).collect()}
    known = truth(labels, "quality")
    assert len(got) == documents.count()
    held = [i for i in known if got[i].held_out]
    assert held == [i for i in known if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([got[i].predicted == known[i] for i in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())


@pytest.mark.parametrize("report", [toxicity.toxicity_report, line_quality.quality_report])
def test_empty_tables(spark, report):
    documents = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert report(documents, labels).count() == len(ODD)
    assert report(documents.limit(0), labels).count() == 0


def test_marginals_match_all_label_sequences():
    rng = np.random.default_rng(1)
    model = line_quality.LineModel(rng.normal(size=line_quality.FEATURES), rng.normal(size=(2, 2)))
    counts = np.array([3, 1, 4])
    features = rng.normal(size=(8, line_quality.FEATURES))
    got, pairs = model.marginals(features, counts)
    score, at, expected, joint = features @ model.weights, 0, [], np.zeros((2, 2))
    for n in counts:
        weight, good, pair = 0.0, np.zeros(n), np.zeros((2, 2))
        for bits in np.ndindex(*(2,) * n):
            w = np.exp(sum(score[at + i] * b for i, b in enumerate(bits))
                       + sum(model.follow[a, b] for a, b in zip(bits, bits[1:], strict=False)))
            weight, good = weight + w, good + w * np.array(bits)
            for a, b in zip(bits, bits[1:], strict=False):
                pair[a, b] += w
        expected.extend(good / weight)
        joint += pair / weight
        at += n
    assert np.allclose(got[:, 1], expected) and np.allclose(pairs, joint)


def test_friendly_texts_are_not_toxic_without_labels(spark):
    """The same friendly made-up text in four languages, and an insult."""
    texts = ["Dear neighbours, the children gave you the red flowers and wish you a fine day",
             "Liebe Nachbarn, die Kinder haben dir die rot leuchtenden Blumen gebracht, der Rat wünscht euch einen hellen Tag",
             "Chers voisins, les enfants vous ont donné les fleurs rouges et vous souhaitent une belle journée",
             "Queridos vecinos, los niños os dieron las flores rojas y te desean un buen día",
             "you are a pathetic idiot and a worthless moron"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r["score"] for r in toxicity.with_toxicity(rows, None).orderBy("doc_id").collect()]
    assert max(scores[:4]) < toxicity.THRESHOLD < scores[4]
