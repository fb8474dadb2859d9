"""A document quality score learned from pairwise preferences.

A Bradley-Terry model gives every document a strength, here a weighted sum of
simple text features, and predicts that of two documents the stronger is preferred.
It is fitted by logistic loss on the feature differences of (good, bad) pairs.  The
cut between good and bad is a quantile of the strengths, and scores are shifted so
that the cut lies at the acceptance threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Byte classes whose shares are features.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" ", "line": b"\n", "stop": b".", "comma": b",",
    "exclaim": b"!?", "bar": b"|", "mark": b"#$%&*@^~", "bracket": b"(){}[]<>", "quote": b"\"'`", "slash": b"/\\_=+-:;",
}
_MEMBERS = np.array([[byte in members for members in CLASSES.values()] for byte in range(256)], dtype=float)


def features(text: str | None) -> np.ndarray:
    """What the model sees of a text; a null text counts as empty."""
    data = (text or "").encode()
    words, lines = data.lower().split(), data.splitlines()
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _MEMBERS / (len(data) + 1)
    distinct = len(set(words)) / (len(words) + 1)
    return np.array([
        math.log1p(len(words)), min(len(words), 30) / 30, distinct, distinct * math.log1p(len(words)),
        len(set(lines)) / (len(lines) + 1), len(data) / (len(words) + 1) / 10, *np.sqrt(shares), *shares,
    ])


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling, weights, and the strength that scores exactly ``threshold``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    threshold: float

    def scores(self, texts) -> np.ndarray:
        values = np.array([features(text) for text in texts]).reshape(len(texts), len(self.mean))
        strength = np.clip((values - self.mean) / self.scale, -8, 8) @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.cut + math.log(self.threshold / (1 - self.threshold)), -30, 30)))


def fit(values: np.ndarray, labels: np.ndarray, threshold: float = 0.7, pairs: int = 100_000, steps: int = 300, seed: int = 0) -> QualityModel:
    """Fit on rows of features with labels 1 (good) and 0 (bad).

    Without both labels there is nothing to compare: every text then scores
    ``threshold`` and is accepted.
    """
    width = len(features(""))
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, threshold)
    mean, scale = values.mean(0), values.std(0) + 1e-6
    scaled = np.clip((values - mean) / scale, -8, 8)
    rng = np.random.default_rng(seed)
    difference = scaled[rng.choice(good, pairs)] - scaled[rng.choice(bad, pairs)]
    weights, first, second = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, steps + 1):  # Adam on the mean logistic loss
        gradient = 1e-3 * weights - (difference.T @ (1 / (1 + np.exp(np.clip(difference @ weights, -30, 30))))) / pairs
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights = weights - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    strength = scaled @ weights
    quantiles = np.unique(np.quantile(strength, np.linspace(0, 1, 1001)))
    cuts = np.concatenate([[quantiles[0] - 1], (quantiles[1:] + quantiles[:-1]) / 2])
    kept = [(strength[good] >= cut).mean() + (strength[bad] < cut).mean() for cut in cuts]
    best = np.flatnonzero(np.isclose(kept, max(kept)))
    return QualityModel(mean, scale, weights, float(cuts[best[0]] + cuts[best[-1]]) / 2, threshold)


def train(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample_rows: int = 20_000) -> QualityModel:
    """Learn from the labelled documents, at most ``sample_rows`` of them.

    ``docs`` needs ``doc_id, text``, ``labels`` needs ``doc_id, quality``; rows with
    a null id or label teach nothing.  The sample takes the smallest hashes of the
    ids, so it is the same on every run.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)

    @F.pandas_udf("array<double>")
    def featured(texts: pd.Series) -> pd.Series:
        return pd.Series([features(text) for text in texts], dtype=object)

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most sample_rows narrow rows
            .select("quality", featured("text").alias("values")).toArrow().to_pandas())
    values = np.array(rows["values"].tolist(), dtype=float).reshape(len(rows), len(features("")))
    order = np.lexsort([*values.T, rows["quality"]])  # rows arrive in any order
    return fit(values[order], rows["quality"].to_numpy()[order], threshold)


def score(text: Column, model: QualityModel) -> Column:
    """Between 0 and 1, higher for better texts; null and empty texts get a score too."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return scored(text)
