"""Toxicity scores from subword embeddings.

A word's vector is the mean of the vectors of its character n-grams, a text's vector the mean over
its different words, and a softmax over two classes reads the result; n-gram vectors and softmax are trained
together. A misspelt or inflected word that was never seen still shares most n-grams with the
words it resembles. After training, both layers collapse to one number per n-gram bucket, so
scoring a word costs a table lookup and whole texts of any length are scored in one pass.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcube.llm.tables import hashed_share, text_or_empty

NGRAM_SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 17
#: Word scores remembered by one task before it starts afresh.
REMEMBERED_WORDS = 200_000
#: Texts whose words are held at once.
TOGETHER = 250
#: Neutral words added to every text, so that a few odd words don't decide a short one.
PADDING = 20
_PRIME = np.uint32(16777619)


def word_ngrams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every character n-gram of the words, and the index of the word it belongs to.

    Each word is marked with '<' and '>' at its ends, so prefixes and suffixes differ from inner
    parts, and every word has at least one n-gram.
    """
    marked = [f"<{w}>" for w in words]
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    owner = np.repeat(np.arange(len(marked)), lengths)
    room = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(points))
    buckets, owners = [], []
    rolled = np.full(len(points), 2166136261, np.uint32)
    for i in range(max(NGRAM_SIZES)):
        rolled = (rolled[: len(points) - i] ^ points[i:]) * _PRIME
        rolled ^= rolled >> np.uint32(15)
        if i + 1 in NGRAM_SIZES:
            inside = np.flatnonzero(room[: len(rolled)] > i)
            buckets.append((rolled[inside] % BUCKETS).astype(np.int64))
            owners.append(owner[inside])
    return np.concatenate(buckets), np.concatenate(owners)


def words_of(text: str) -> set[str]:
    return set(text.lower().split())


@dataclass
class SubwordModel:
    """What scoring needs: one weight per n-gram bucket and the bias, in log-odds."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        buckets, owner = word_ngrams(words)
        return (np.bincount(owner, self.weights[buckets], len(words)) / np.bincount(owner, minlength=len(words)))

    def scores(self, texts: Sequence[str], memory: dict[str, float] | None = None) -> np.ndarray:
        """Probability of the positive class for each whole text."""
        memory = {} if memory is None else memory
        odds = np.full(len(texts), self.bias)
        for first in range(0, len(texts), TOGETHER):
            split = [words_of(t) for t in texts[first: first + TOGETHER]]
            new = list(set().union(*split) - memory.keys())
            for at in range(0, len(new), 20_000):
                part = new[at: at + 20_000]
                memory.update(zip(part, self.word_scores(part).tolist()))
            odds[first: first + TOGETHER] += [sum(map(memory.__getitem__, w)) / (len(w) + PADDING) for w in split]
            if len(memory) > REMEMBERED_WORDS:
                memory.clear()
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(texts: Sequence[str], labels: Sequence[int], positive_share: float | None = None, min_texts: int = 3,
          dimensions: int = 4, steps: int = 1200, batch: int = 32, rate: float = 0.5, seed: int = 0) -> SubwordModel:
    """Train n-gram vectors and softmax together by AdaGrad on the cross-entropy.

    Words found in fewer than ``min_texts`` texts count towards a text's length but train
    nothing. ``positive_share`` is the share of positives where the model will be used, if the
    given texts over-represent them. N-grams that were never trained weigh nothing.
    """
    rng = np.random.default_rng(seed)
    split = [words_of(t) for t in texts]
    found = Counter(w for words in split for w in words)
    index = {w: i for i, w in enumerate(w for w, n in found.items() if n >= min_texts)}
    docs = []
    for words in split:
        ids = np.array(sorted(index[w] for w in words if w in index), np.int64)
        docs.append((ids, np.full(len(ids), 1 / (len(words) + PADDING))))
    truth = np.asarray(labels, np.int64)
    if not index or len(set(truth.tolist())) < 2:
        share = float(truth.mean()) if len(truth) else 0.0
        return SubwordModel(np.zeros(BUCKETS), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    buckets, owner = word_ngrams(list(index))
    order = np.argsort(owner, kind="stable")
    buckets, edges = buckets[order], np.concatenate(([0], np.cumsum(np.bincount(owner))))
    vectors = rng.uniform(-0.5, 0.5, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    softmax = np.zeros((dimensions, 2), np.float32)
    bias = np.log(np.array([1 - truth.mean(), truth.mean()]) + 1e-6).astype(np.float32)
    seen_v, seen_s = np.full(BUCKETS, 1e-6, np.float32), np.full_like(softmax, 1e-6)
    for _ in range(-(-steps * batch // len(docs))):
        shuffled = rng.permutation(len(docs))
        for at in range(0, len(docs), batch):
            chosen = [i for i in shuffled[at: at + batch] if len(docs[i][0])]
            if not chosen:
                continue
            doc = np.repeat(np.arange(len(chosen)), [len(docs[i][0]) for i in chosen])
            word = np.concatenate([docs[i][0] for i in chosen])
            share = np.concatenate([docs[i][1] for i in chosen]).astype(np.float32)
            used, local = np.unique(word, return_inverse=True)
            sizes = edges[used + 1] - edges[used]
            gram = buckets[np.repeat(edges[used] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())]
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            word_vectors = np.add.reduceat(vectors[gram], starts, axis=0) / sizes[:, None]
            first = np.concatenate(([0], np.flatnonzero(np.diff(doc)) + 1))
            text_vectors = np.add.reduceat(word_vectors[local] * share[:, None], first, axis=0)
            logits = text_vectors @ softmax + bias
            logits -= logits.max(axis=1, keepdims=True)
            error = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), truth[chosen]] -= 1
            to_text = error @ softmax.T
            slope = text_vectors.T @ error
            seen_s += slope ** 2
            softmax -= rate * slope / np.sqrt(seen_s)
            bias -= 0.1 * rate * error.mean(axis=0)
            to_word = np.stack([np.bincount(local, share * to_text[doc, d], len(used)) for d in range(dimensions)], axis=1)
            touched, where = np.unique(gram, return_inverse=True)
            spread = np.repeat(to_word / sizes[:, None], sizes, axis=0)
            step = np.stack([np.bincount(where, spread[:, d], len(touched)) for d in range(dimensions)], axis=1)
            seen_v[touched] += (step ** 2).mean(axis=1)
            vectors[touched] -= rate * step / np.sqrt(seen_v[touched])[:, None]
    weights = np.where(seen_v > 1e-6, vectors @ (softmax[:, 1] - softmax[:, 0]), 0.0)
    given = truth.mean()
    wanted = given if positive_share is None else min(max(positive_share, 1e-6), 1 - 1e-6)
    shift = np.log(wanted / (1 - wanted)) - np.log(given / (1 - given))
    return SubwordModel(weights.astype(np.float64), float(bias[1] - bias[0] + shift))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", positives: int = 1500, negatives: int = 3000,
        longest: int = 8000) -> SubwordModel:
    """Train on a bounded sample of the labelled documents.

    About ``positives`` and ``negatives`` documents are drawn by a hash of their id, from labelled
    texts of at most ``longest`` characters; only these come to Spark's driver. Rows of ``labels``
    with a null id or label are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = known.where(F.when(F.col("label") == 1, hashed_share("doc_id", positives / max(1, counts.get(1, 0))))
                         .otherwise(hashed_share("doc_id", negatives / max(1, counts.get(0, 0)))))
    texts = docs.select("doc_id", text_or_empty().alias("text")).where(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return train(rows["text"].tolist(), rows["label"].tolist(), positive_share=share)


def _texts(column: pa.ChunkedArray | pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def _score_batches(batches: Iterator[pa.RecordBatch], model: SubwordModel) -> Iterator[pa.RecordBatch]:
    memory: dict[str, float] = {}
    for batch in batches:
        values = model.scores(_texts(batch.column("text")), memory)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.float64())], ["doc_id", "score"])


def score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row's whole text, null read as empty.

    An empty text scores the model's base rate. Repeated rows are scored alike; other columns are
    ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_score_batches, model=model), "doc_id long, score double")


def _passing_batches(batches: Iterator[pa.RecordBatch], model: SubwordModel, threshold: float) -> Iterator[pa.RecordBatch]:
    memory: dict[str, float] = {}
    for batch in batches:
        yield batch.filter(pa.array(model.scores(_texts(batch.column("text")), memory) < threshold))


def below(docs: DataFrame, model: SubwordModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores under ``threshold``."""
    return docs.mapInArrow(partial(_passing_batches, model=model, threshold=threshold), docs.schema)
