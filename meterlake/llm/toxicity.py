"""Toxicity scores from an FTRL-proximal logistic regression over hashed word n-grams.

Features are the distinct words, word pairs and pairs with one word between them (skip-grams)
of a text, hashed into a fixed number of slots.  FTRL-proximal gives every slot a learning rate
of its own, and its L1 term leaves most weights at exactly zero, so the model that all tasks
receive is a short list whose length the number of slots bounds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_BITS = 20
# Documents with this score or more are rejected.
REJECT_FROM = 0.3
# Words are runs of ASCII letters, digits and non-ASCII bytes, with A-Z in lower case.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


@dataclass(frozen=True)
class Ftrl:
    """Settings of the learner, and the bound on the labelled documents it learns from."""

    rows: int = 20_000
    passes: int = 5
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0


def features(text: str | None) -> np.ndarray:
    """The sorted distinct slots of a whole text; slot 0 is the constant term."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()
    h = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    odd = np.uint64(0x9E3779B97F4A7C15)
    pairs = (h[:-1] * np.uint64(3) + h[1:] * np.uint64(5) + np.uint64(1)) * odd
    skips = (h[:-2] * np.uint64(7) + h[2:] * np.uint64(11) + np.uint64(2)) * odd
    slots = np.concatenate([h * odd, pairs, skips]) >> np.uint64(64 - SLOT_BITS)
    return np.unique(np.append(slots, np.uint64(0))).astype(np.int32)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35.0, 35.0))))


def fit(examples: list[tuple[np.ndarray, int]], how: Ftrl) -> np.ndarray:
    """Weights by slot after ``how.passes`` passes over the examples, in their order."""
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)

    def weights(zs, ns):
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - how.l1, 0)
        return -shrunk / ((how.beta + np.sqrt(ns)) / how.alpha + how.l2)

    for _ in range(how.passes):
        for slots, label in examples:
            zs, ns = z[slots], n[slots]
            w = weights(zs, ns)
            g = sigmoid(w.sum()) - label
            z[slots] = zs + g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / how.alpha * w
            n[slots] = ns + g * g
    return weights(z, n)


def _to_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = pa.array([features(t.as_py()) for t in batch.column(0)], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_pydict({"slots": slots, "label": batch.column(1), "turn": batch.column(2)})


def train(docs: DataFrame, labels: DataFrame, how: Ftrl = Ftrl()) -> np.ndarray:
    """Weights by slot, learned from the labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; rows with other values or null ids are ignored).
    With more than ``how.rows`` labelled documents, those with the smallest hashes of their ids
    are used.  One task learns from them; their features are made by many.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("long").alias("label")).groupBy("_id").agg(F.max("label").alias("label"))
    turn = F.xxhash64("_id")
    chosen = known.withColumn("turn", turn).orderBy("turn", "_id").limit(how.rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label", "turn")
    made = rows.mapInArrow(_to_features, "slots array<int>, label long, turn long")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(slots.values.to_numpy(), label) for batch in batches
                    for slots, label in zip(batch.column(0), batch.column(1).to_pylist())]
        w = fit(examples, how)
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(used, pa.int32()), "weight": pa.array(w[used])})

    found = made.repartition(1).sortWithinPartitions("turn", "label").select("slots", "label").mapInArrow(
        learn, "slot int, weight double").toPandas()
    weights = np.zeros(1 << SLOT_BITS)
    weights[found["slot"].to_numpy(np.int64)] = found["weight"].to_numpy(np.float64)
    return weights


def _scorer(docs: DataFrame, weights: np.ndarray):
    """A function from texts to their scores, for use in tasks."""
    used = np.flatnonzero(weights)
    model = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    def scores(texts: pa.Array) -> np.ndarray:
        w = np.zeros(1 << SLOT_BITS)
        w[model.value[0]] = model.value[1]
        return np.array([sigmoid(w[features(t.as_py())].sum()) for t in texts], np.float64)

    return scores


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1, higher is more likely toxic) of every document.

    An empty or null text gets the score of the constant term alone.
    """
    scores = _scorer(docs, weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": pa.array(scores(batch.column(1)))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def clean_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``REJECT_FROM``."""
    scores, text = _scorer(docs, weights), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(text)) < REJECT_FROM))

    return docs.mapInArrow(clean, docs.schema)
