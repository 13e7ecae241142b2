"""Text quality from positive and unlabelled examples.

Good documents are known for certain, bad ones are not: the rest of the corpus is unlabelled web
text that mixes both. A small network is trained on surface statistics of the text by minimising
the non-negative unbiased risk: the unlabelled texts stand in for negatives, the share of good
texts among them (the class prior) is subtracted through the positives, and the difference is kept
from falling below zero, which would mean overfitting. The prior itself is estimated from how the
two groups' scores overlap.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcube.llm.tables import hashed_share, text_or_empty

_PUNCTUATION = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)


def features(text: str) -> np.ndarray:
    """Surface statistics of one whole text: characters, words, lines and how much repeats."""
    body = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(body, np.uint8), minlength=256)
    size = max(1, len(body))
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n = max(1, len(words))
    seen = Counter(words)
    groups = [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[128:].sum(), counts[:32].sum(), counts[32]]
    rates = np.concatenate((groups, counts[_PUNCTUATION])) / size
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    shape = [np.log1p(len(words)), size / n, len(seen) / n, max(seen.values(), default=0) / n, repeats / n,
             len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))), np.log(len(seen) + 1) / np.log(n + 1)]
    return np.concatenate((np.sqrt(rates), shape))


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    prior: float

    def odds(self, rows: np.ndarray) -> np.ndarray:
        inner = np.tanh(_with_one(np.clip((rows - self.centre) / self.scale, -6, 6)) @ self.hidden)
        return _with_one(inner) @ self.output

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        return _sigmoid(self.odds(np.stack([features(t) for t in texts])))


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack((rows, np.ones((len(rows), 1))))


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def class_prior(positive_odds: np.ndarray, unlabelled_odds: np.ndarray, least_share: float = 0.7) -> float:
    """Share of positives among the unlabelled, from the scores of both groups.

    Above any threshold that no negative passes, unlabelled texts pass as often as positives times
    the prior. The smallest such ratio is taken, over thresholds that at least ``least_share`` of
    the positives pass.
    """
    if not len(positive_odds) or not len(unlabelled_odds):
        return 0.5
    cuts = np.quantile(positive_odds, np.linspace(0, 1 - least_share, 13))
    ratios = [(unlabelled_odds >= c).mean() / max((positive_odds >= c).mean(), 1e-9) for c in cuts]
    return float(np.clip(min(ratios), 0.01, 0.99))


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, hidden: int = 12, epochs: int = 60,
          batch: int = 256, rate: float = 0.01, seed: int = 0) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk with the logistic loss.

    Without a ``prior``, a first model is trained on half the texts to tell positives from
    unlabelled ones, and the prior is estimated from its scores of the other half.
    """
    if prior is None:
        first = train(positive[::2], unlabelled[::2], 0.0, hidden, epochs // 6, batch, rate, seed)
        prior = class_prior(first.odds(positive[1::2]), first.odds(unlabelled[1::2]))
    rng = np.random.default_rng(seed)
    both = np.vstack((positive, unlabelled))
    model = QualityModel(both.mean(axis=0), both.std(axis=0) + 1e-3, rng.normal(0, 0.2, (both.shape[1] + 1, hidden)),
                         np.zeros(hidden + 1), prior)
    moments = [np.zeros_like(w) for w in (model.hidden, model.hidden, model.output, model.output)]
    steps, p = 0, model.prior
    rounds = max(1, len(unlabelled) // batch)
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(unlabelled)), rounds):
            good = positive[rng.integers(0, len(positive), len(chosen))]
            rows = _with_one(np.clip((np.vstack((good, unlabelled[chosen])) - model.centre) / model.scale, -6, 6))
            inner = np.tanh(rows @ model.hidden)
            odds = _with_one(inner) @ model.output
            chance, n = _sigmoid(odds), len(good)
            as_negative = np.logaddexp(0, odds)
            slope = np.zeros(len(odds))
            weight = p or 0.5
            if as_negative[n:].mean() - p * as_negative[:n].mean() >= 0:
                slope[:n] = weight * (chance[:n] - 1) / n - p * chance[:n] / n
                slope[n:] = chance[n:] / n
            else:
                slope[:n], slope[n:] = p * chance[:n] / n, -chance[n:] / n
            to_inner = np.outer(slope, model.output[:-1]) * (1 - inner ** 2)
            steps += 1
            for i, (weights, step) in enumerate(((model.hidden, rows.T @ to_inner + 1e-4 * model.hidden),
                                                 (model.output, _with_one(inner).T @ slope + 1e-4 * model.output))):
                first, second = moments[2 * i], moments[2 * i + 1]
                first += 0.1 * (step - first)
                second += 0.01 * (step ** 2 - second)
                weights -= rate * (first / (1 - 0.9 ** steps)) / (np.sqrt(second / (1 - 0.99 ** steps)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", positives: int = 4000,
        unlabelled: int = 8000, longest: int = 20_000) -> QualityModel:
    """Train on a bounded sample: trusted positives and all other texts.

    ``labels`` names the trusted positives (``label`` = 1); its other rows are not used as
    negatives, but belong to the unlabelled group like texts without a label. ``usable`` is a
    condition on ``doc_id`` that both groups must meet. About ``positives`` and ``unlabelled`` texts of at most ``longest`` characters are drawn by a hash of
    their id; only their features come to Spark's driver.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("doc_id").isNotNull() & usable)
    good = marked.where("label = 1")
    known, total = good.count(), docs.where(usable).count()
    chosen = good.where(hashed_share("doc_id", positives / max(1, known))).select("doc_id", F.lit(1).alias("label"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).where(F.length("text") <= longest)
    trusted = texts.join(F.broadcast(chosen.select("doc_id")), "doc_id")
    drawn = texts.where(usable & hashed_share("doc_id", unlabelled / max(1, total), seed=1))
    rest = drawn.join(good.where(hashed_share("doc_id", unlabelled / max(1, total), seed=1)).select("doc_id"), "doc_id", "left_anti")
    rows = [r.mapInArrow(_feature_batches, "doc_id long, features array<double>").toPandas().sort_values("doc_id")["features"]
            for r in (trusted, rest)]
    width = len(features(""))
    if not len(rows[0]) or not len(rows[1]):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros((width + 1, 1)), np.zeros(2), 0.5)
    return train(np.stack(rows[0].to_list()), np.stack(rows[1].to_list()))


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.array([features(t or "") for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows], ["doc_id", "features"])


def _score_batches(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = model.scores([t or "" for t in batch.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.float64())], ["doc_id", "score"])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row's whole text.

    Null counts as the empty text, which has features and a score like any other. Repeated rows are
    scored alike; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_score_batches, model=model), "doc_id long, score double")
