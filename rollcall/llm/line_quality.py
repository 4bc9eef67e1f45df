"""Document quality from a conditional random field over lines.

Every line is labelled good or bad by a linear-chain model: its own features,
those of the lines beside it, and how labels follow each other.  Forward-backward
gives each line's probability to be good, and a document's quality is the mean of
these weighted by line length, calibrated on labelled documents.

Only documents are labelled, so lines are labelled in two passes: lines of a bad
document start as bad, and those that the first model finds good are then
relabelled, except for the document's worst line.

Null and empty texts are one empty line and get a score like any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import words_of
from rollcall.llm.labels import fold, labelled_sample

TRAINING_DOCUMENTS = 6000
FOLDS = 5
THRESHOLD = 0.3

SYMBOLS = b"#*$%&|<>{}[]\\/_=~^@+`"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
OWN_FEATURES = 12
# Each line sees its own features, the previous line's, the next line's, and a constant.
FEATURES = 3 * OWN_FEATURES + 1


def line_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and length in bytes of every line of one text."""
    lines = (text or b"").split(b"\n")
    seen: Counter[bytes] = Counter()
    own = np.zeros((len(lines), OWN_FEATURES))
    sizes = np.empty(len(lines))
    for i, line in enumerate(lines):
        size = sizes[i] = len(line)
        if not size:
            own[i, 0] = 1
            continue
        count = lambda chars, line=line, size=size: size - len(line.translate(None, chars))
        words = words_of(line)
        n, upper, lower = len(words), count(UPPER), count(LOWER)
        symbols = count(SYMBOLS)
        own[i] = (
            0,
            min(1, 8 * symbols / size),
            min(1, 20 * line.count(b"|") / size),
            upper / (upper + lower + 1),
            min(1, 10 * count(b"!?") / size),
            count(DIGITS) / size,
            1 - len(set(words)) / n if n else 1,
            min(2, sum(map(len, words)) / n / 8) if n else 0,
            sum(len(w) <= 3 for w in words) / n if n else 0,
            line.rstrip()[-1:] in (b".", b"!", b"?", b'"', b")"),
            min(1, size / 200),
            size >= 20 and seen[line] > 0,
        )
        seen[line] += 1
    features = np.ones((len(lines), FEATURES))
    features[:, :OWN_FEATURES] = own
    features[0, OWN_FEATURES:2 * OWN_FEATURES] = features[-1, 2 * OWN_FEATURES:-1] = 0
    features[1:, OWN_FEATURES:2 * OWN_FEATURES] = own[:-1]
    features[:-1, 2 * OWN_FEATURES:-1] = own[1:]
    return features, sizes


@dataclass
class LineModel:
    """Weights for the label good, how labels follow each other, and the calibration."""

    weights: np.ndarray
    follow: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probabilities (bad, good), and the expected label pairs of all neighbours.

        ``counts`` has the number of lines of each document; all documents advance together.
        """
        score = np.clip(features @ self.weights, -30, 30)
        local = np.stack([np.exp(-score / 2), np.exp(score / 2)], axis=1)
        step = np.exp(self.follow)
        order = np.argsort(-counts, kind="stable")
        starts = (np.cumsum(counts) - counts)[order]
        active = len(counts) - np.searchsorted(np.sort(counts), np.arange(1, counts.max(initial=0) + 1))
        forward, backward = np.empty_like(local), np.ones_like(local)
        for t, n in enumerate(active):
            at = starts[:n] + t
            row = local[at] if t == 0 else (forward[at - 1] @ step) * local[at]
            forward[at] = row / row.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[:active[t]] + t
            after = local[at] * backward[at]
            row = after @ step.T
            joint = forward[at - 1][:, :, None] * step * after[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[at - 1] = row / row.sum(axis=1, keepdims=True)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True), pairs

    def good_share(self, features: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each document's probability of good lines, weighted by their length."""
        good = self.marginals(features, counts)[0][:, 1]
        starts = np.cumsum(counts) - counts
        weight = sizes + 1
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)

    def scores(self, features: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * log_odds(self.good_share(features, counts, sizes)) + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _fit_chain(model: LineModel, features: np.ndarray, counts: np.ndarray, good: np.ndarray, steps: int) -> None:
    """Climb the log likelihood of the line labels ``good`` by Adam steps with a small penalty."""
    first = np.cumsum(counts) - counts
    inner = np.ones(len(good), dtype=bool)
    inner[first] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[np.flatnonzero(inner) - 1], good[inner]), 1)
    n = len(good)
    moment, square = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for k in range(1, steps + 1):
        p, pairs = model.marginals(features, counts)
        slope = np.concatenate([
            features.T @ (good - p[:, 1]) / n - 1e-4 * model.weights,
            ((seen - pairs) / n - 1e-4 * model.follow).ravel()])
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.15 * (moment / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        model.weights += move[:FEATURES]
        model.follow += move[FEATURES:].reshape(2, 2)


def fit(texts: list[bytes | None], labels: np.ndarray, steps: int = 80) -> LineModel:
    """Fit lines and calibration to documents labelled good (1) or bad (0)."""
    model = LineModel(np.zeros(FEATURES), np.zeros((2, 2)))
    if len(texts) == 0:
        return model
    found = [line_features(t) for t in texts]
    counts = np.array([len(s) for _, s in found])
    features, sizes = np.concatenate([f for f, _ in found]), np.concatenate([s for _, s in found])
    starts = np.cumsum(counts) - counts
    document = np.repeat(labels.astype(int), counts)
    _fit_chain(model, features, counts, document, steps)
    p = model.marginals(features, counts)[0][:, 1]
    worst = np.repeat(np.minimum.reduceat(p, starts), counts)
    _fit_chain(model, features, counts, np.where((document == 0) & ((p <= 0.5) | (p <= worst)), 0, 1), steps)
    # Calibration: a logistic curve over the length-weighted share, by Newton steps.
    x = np.stack([log_odds(model.good_share(features, counts, sizes)), np.ones(len(labels))], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(25):
        p = sigmoid(x @ line)
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        line += np.linalg.solve(bend, x.T @ (labels - p) - 1e-2 * (line - [1, 0]))
    model.slope, model.shift = max(0.05, float(line[0])), float(line[1])
    return model


def fit_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit to about ``rows`` labelled documents outside the held-out fold."""
    sample = labelled_sample(documents, labels, "quality", fold(F.col("doc_id"), FOLDS) != 0, rows)
    got = sample.orderBy("doc_id").select(F.col("text").cast("binary").alias("text"), "label").toArrow()
    return fit(got["text"].to_pylist(), np.asarray(got["label"], dtype=float))


def quality(text: Column, model: LineModel) -> Column:
    """Each text's probability to be of good quality."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = []
            for at in range(0, len(batch), 1000):
                found = [line_features(t.as_py()) for t in batch.slice(at, 1000).cast(pa.binary())]
                scores.append(model.scores(
                    np.concatenate([f for f, _ in found]), np.array([len(s) for _, s in found]),
                    np.concatenate([s for _, s in found])))
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score(text)


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: held out from learning or not, score, and whether it is predicted good."""
    scored = documents.select("doc_id", quality(F.col("text"), fit_on(documents, labels)).alias("score"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be of good quality."""
    return documents.filter(quality(F.col("text"), fit_on(documents, labels)) >= THRESHOLD)
