"""Toxicity from boosted trees over dense text features, with isotonic calibration.

The features are densities, so that they mean the same for short and long texts:
insults, threats and slurs against all words, insults near a second-person word,
capitals, exclamation marks, and disguised spellings.  A lexicon of words and word
stems that mark toxic documents is learned too, since no list knows every language.
A labelled sample is cut in three: for the learned lexicon, the trees and the
calibration, so that none is judged on what another has learned from.  Where labels
don't suffice for that, the score follows from the density of insults alone.

Null and empty texts have all features 0 and get a score like any other.  Every row
gets a score, repeated rows the same one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from rollcall.llm.common import words_of
from rollcall.llm.labels import fold, stratified_sample
from rollcall.session import materialize

TRAINING_DOCUMENTS = 15000
FOLDS = 4
HELD_OUT = 2
THRESHOLD = 0.3
# What fifths of the sample serve: 0 the lexicon, 1 the trees, 2 the calibration.
PARTS = [0, 1, 2, 0, 1]
# Insults among 1,000 words at which the score without a model is 1 - 1/e.
INSULT_DENSITY = 50

# Words that insult a person, in English, German, French and Spanish.
INSULTS = """
idiot idiots idiotic moron morons moronic stupid stupidity dumb dumbass imbecile cretin fool fools
clown clowns loser losers scum scumbag trash garbage filth filthy pathetic worthless useless disgusting
vile repulsive ugly pig pigs vermin parasite coward bastard bitch asshole jerk creep freak
dummkopf trottel depp vollidiot arschloch mistkerl abschaum versager widerlich wertlos erbärmlich dumm
imbécile crétin connard connasse salaud salope ordure minable débile abruti pathétique dégoûtant
idiota imbécil estúpido estúpida basura escoria inútil asqueroso asquerosa payaso cabrón patético
""".split()
# Words that wish or threaten harm.
THREATS = """
kill die hang burn shoot stab beat destroy suffer rot töten sterben verrecke mourir crève crever tuer
matar morir muere muérete
""".split()
# Words of contempt that say little alone.
CONTEMPT = """
hate hated despise shut sick crap damn hell suck sucks hasse hass halt déteste haine merde odio mierda
""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi te vous ton ta tes votre tú ti usted tus".split()
LEXICONS = [frozenset(w.encode() for w in words) for words in (INSULTS, THREATS, CONTEMPT)]
ADDRESSED = frozenset(w.encode() for w in SECOND_PERSON)
NEAR_WORDS = 5

# A learned term is a word, or the first bytes of longer words with a star, that
# occurs in at least so many toxic documents and in few others.
STEM_BYTES = 4
LEAST_DOCUMENTS = 4
LEAST_SHARE = 0.6

# Letters with a digit or symbol between them, such as a masked vowel.
DISGUISED = re.compile(rb"(?<![\w*@$!])[A-Za-z]+[0-9*@$!]+[A-Za-z]+(?![\w*@$!])")
PLAIN = bytes.maketrans(b"013457@$!", b"oieastasi")
UPPER = bytes(range(65, 91))


def terms(words: list[bytes]) -> set[bytes]:
    """The words of a text and their stems, as the learned lexicon names them."""
    distinct = set(words)
    return distinct | {w[:STEM_BYTES] + b"*" for w in distinct if len(w) > STEM_BYTES}


def text_features(text: bytes | None, learned: frozenset[bytes] = frozenset()) -> list[float]:
    """The features of one text."""
    if not text or not (words := words_of(text)):
        return [0.0] * 12
    n, size = len(words), len(text)
    present = terms(words)
    places = [
        [i for i, w in enumerate(words) if w in lexicon] if not present.isdisjoint(lexicon) else []
        for lexicon in LEXICONS
    ]
    near = sum(not ADDRESSED.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in places[0] + places[1])
    disguised = DISGUISED.findall(text)
    unmasked = sum(w.lower().translate(PLAIN) in LEXICONS[0] for w in disguised)
    marked = len(present & learned)
    return [
        *(1000 * len(p) / n for p in places),
        float(len({words[i] for i in places[0]})),
        1000 * near / n,
        (size - len(text.translate(None, UPPER))) / size,
        100 * (size - len(text.translate(None, b"!?"))) / size,
        1000 * len(disguised) / n,
        1000 * unmasked / n,
        float(marked),
        1000 * marked / len(present),
        float(np.log1p(n)),
    ]


def features(text: Column, learned: frozenset[bytes]) -> Column:
    """The features of each text as a vector."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_features(t.as_py(), learned) for t in batch.cast(pa.binary())], pa.list_(pa.float64()))

    return array_to_vector(measure(text))


def learn_terms(sample: DataFrame) -> frozenset[bytes]:
    """Terms that mark the toxic documents of a labelled sample."""

    @F.arrow_udf(ArrayType(BinaryType()))
    def document_terms(text: pa.Array) -> pa.Array:
        return pa.array([list(terms(words_of(t.as_py()))) for t in text.cast(pa.binary())], pa.list_(pa.binary()))

    counts = sample.select("label", F.explode(document_terms("text")).alias("term")).groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("all"))
    found = counts.filter((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_SHARE * (F.col("all") + 1)))
    return frozenset(bytes(r.term) for r in found.select("term").collect())


@dataclass(frozen=True)
class ToxicityModel:
    """The learned lexicon, the trees over the features, and the calibration of their scores."""

    learned: frozenset[bytes]
    trees: Model
    calibration: Model


def fit_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> ToxicityModel | None:
    """Fit to about ``rows`` labelled documents outside the held-out fold.

    None if there are too few documents of a label for each part to hold one.
    """
    usable = fold(F.col("doc_id"), FOLDS) != HELD_OUT
    sample = materialize(stratified_sample(documents, labels, "toxic", usable, rows, PARTS))
    if sample.select("part", F.col("label") > 0).distinct().count() < 6:
        return None
    learned = learn_terms(sample.filter("part = 0"))
    measured = materialize(sample.filter("part > 0").select(
        "part", "label", "weight", features(F.col("text"), learned).alias("features")).coalesce(4))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(measured.filter("part = 1"))
    scored = trees.transform(measured.filter("part = 2")).select("label", "weight", "probability")
    return ToxicityModel(
        learned, trees, IsotonicRegression(
            featuresCol="probability", featureIndex=1, weightCol="weight").fit(scored))


def with_toxicity(documents: DataFrame, model: ToxicityModel | None, into: str = "score") -> DataFrame:
    """Ids of the documents with their probability to be toxic, or a score from insults if there is no model."""
    if model is None:
        found = documents.select("doc_id", vector_to_array(features(F.col("text"), frozenset())).alias("f"))
        # Insults, plain and disguised; many threats are harmless words of another language.
        density = F.col("f")[0] + F.col("f")[8]
        return found.select("doc_id", (1 - F.exp(-density / INSULT_DENSITY)).alias(into))
    scored = model.trees.transform(
        documents.select("doc_id", features(F.col("text"), model.learned).alias("features")))
    scored = model.calibration.transform(scored.select("doc_id", "probability"))
    return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias(into))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: held out from learning or not, score, and whether it is predicted toxic."""
    return with_toxicity(documents, fit_on(documents, labels)).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
