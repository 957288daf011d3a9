"""Embedding whitening: the leading components of a table of vectors, each scaled to variance one.

The covariance is summed over all tasks from centred vectors.  It has as many rows as a vector has
entries, however many vectors there are, so one machine takes it apart: Householder reflections
make it tridiagonal, bisection by Sturm counts finds the leading eigenvalues, and inverse
iteration finds their eigenvectors, kept at right angles where eigenvalues lie close together.
The components then go to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.session import run_folder

EPSILON = float(np.finfo(float).eps)
LONGEST = 2**63 - 1


def grid_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id and x (array of long): each entry times ``scale``, rounded down.

    Rows whose vector is null, or holds a null, a NaN or an infinity, are left out.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(lengths), width), values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def _total(fit: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum, over all vectors of ``fit``, of the matrices that ``part`` gives for a few of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + part(_matrix(batch.column(0), width))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "cells": pa.array(list(total))})

    cells = fit.select("x").mapInArrow(add, f"line int, cells array<{kind}>").select("line", F.posexplode("cells"))
    found = cells.groupBy("line", "pos").agg(F.sum("col").alias("sum")).toPandas()
    total = np.zeros((found["line"].max() + 1, found["pos"].max() + 1), np.dtype("i8" if kind == "long" else "f8"))
    total[found["line"], found["pos"]] = found["sum"]
    return total


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """T and Q with ``matrix`` = Q T Q', T being tridiagonal and Q orthogonal."""
    t, q = np.array(matrix, float), np.eye(len(matrix))
    for k in range(len(t) - 2):
        v = t[k + 1:, k].copy()
        if not v[1:].any():
            continue
        v /= np.abs(v).max()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v)
        t[k + 1:] -= 2 * np.outer(v, v @ t[k + 1:])
        t[:, k + 1:] -= 2 * np.outer(t[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    off = (np.diag(t, 1) + np.diag(t, -1)) / 2
    return np.diag(np.diag(t)) + np.diag(off, 1) + np.diag(off, -1), q


def count_below(t: np.ndarray, value: float) -> int:
    """How many eigenvalues of the tridiagonal ``t`` lie below ``value``: sign changes in a Sturm sequence."""
    tiny, q, found = EPSILON * max(float(np.abs(t).max()), 1e-290), 1.0, 0
    for d, e in zip(np.diag(t).tolist(), [0.0, *np.diag(t, 1).tolist()]):
        q = d - value - e * e / q
        q = q if abs(q) > tiny * EPSILON else -tiny * EPSILON
        found += q < 0
    return found


def leading_eigenvalues(t: np.ndarray, n: int) -> list[float]:
    """The ``n`` largest eigenvalues of the tridiagonal ``t``, falling, by bisection."""
    bound = float(np.abs(t).sum(axis=1).max()) * (1 + 4 * EPSILON)
    found = []
    for k in range(1, n + 1):
        low, high = -bound, found[-1] if found else bound
        high += 4 * EPSILON * bound
        while low < (middle := (low + high) / 2) < high and high - low > EPSILON * max(abs(low), abs(high)) / 2:
            if count_below(t, middle) > len(t) - k:
                high = middle
            else:
                low = middle
        found.append((low + high) / 2)
    return found


def _solved(t: np.ndarray, shift: float, v: np.ndarray, step: float) -> tuple[np.ndarray, float]:
    """The solution of (t - shift) y = v; a shift that hits an eigenvalue exactly moves by a step."""
    while True:
        try:
            return np.linalg.solve(t - shift * np.eye(len(t)), v), shift
        except np.linalg.LinAlgError:
            shift += step


def eigenvectors(t: np.ndarray, values: list[float]) -> np.ndarray:
    """Unit eigenvectors of the tridiagonal ``t``, as columns, for its leading eigenvalues."""
    norm, rng = float(np.abs(t).sum(axis=1).max()) or 1.0, np.random.default_rng(1)
    found = np.zeros((len(t), len(values)))
    for k, value in enumerate(values):
        # Vectors of eigenvalues this close mix in each other; the others are at right angles anyway.
        cluster = found[:, [j for j in range(k) if abs(values[j] - value) <= 1e-3 * norm]]
        shift = value + (k + 1) * EPSILON * norm
        v = rng.standard_normal(len(t))
        for _ in range(5):
            for _ in range(2):
                v -= cluster @ (cluster.T @ v)
            v, shift = _solved(t, shift, v / np.linalg.norm(v), EPSILON * norm)
        for _ in range(2):
            v -= cluster @ (cluster.T @ v)
            v /= np.linalg.norm(v)
        found[:, k] = v
    return found


@dataclass(frozen=True)
class Whitening:
    """Components (columns) of ``n`` different vectors with the given ``sums`` by entry.

    ``identity_error`` is the largest difference, in any cell, between the covariance of the
    whitened vectors, summed anew from all of them, and the identity matrix.
    """

    scale: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components / np.sqrt(self.eigenvalues)


def fit(embeddings: DataFrame, components: int = 4, scale: int = 256) -> Whitening | None:
    """Learn the whitening from each different vector of ``embeddings`` once.

    Vectors are first put on a grid (see :func:`grid_vectors`), so equal ones are equal exactly.
    Directions without variance can't be scaled to variance one, so there are fewer components
    where the vectors span fewer dimensions, and none for a single vector.  Without any vector
    the result is None.  Vectors shorter than the longest count as ending in zeros.
    """
    spark, path = embeddings.sparkSession, run_folder(embeddings.sparkSession, "vectors")
    grid_vectors(embeddings, scale).select("x").distinct().write.parquet(path)
    different = spark.read.schema("x array<long>").parquet(path)
    n, width = different.agg(F.count("x"), F.max(F.size("x"))).first()
    if not width:
        return None
    sums = _total(different, width, lambda x: x.sum(axis=0, keepdims=True), "long")[0]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _total(different, width, products, "double") / n
    trace = float(np.trace(covariance))
    t, q = tridiagonal(covariance)
    values = [v for v in leading_eigenvalues(t, min(components, width)) if v > 64 * width * EPSILON * trace]
    found = Whitening(scale, n, sums, q @ eigenvectors(t, values), np.array(values), np.array(values) / (trace or 1), 0.0)
    if not values:
        return found

    def audit(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([found.project(x), np.ones(len(x))])
        return white.T @ white

    moments = _total(different, width, audit, "double") / n
    white = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    error = float(np.abs(white - np.eye(len(white))).max())
    return Whitening(scale, n, sums, found.components, found.eigenvalues, found.explained, error)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Squared distances of ``x`` from the mean, times n squared; None where too large for a long."""
    most = n * max(-int(x.min()), int(x.max())) + max(map(abs, sums.tolist()))
    if most * most * x.shape[1] <= LONGEST:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [v if v <= LONGEST else None for v in exact.tolist()]


def whiten(embeddings: DataFrame, model: Whitening | None) -> DataFrame:
    """vec_id, deviation and whitened (one number for each component) of every vector that can be used.

    ``deviation`` is the exact squared distance on the grid from the mean, times the square of
    ``model.n``.  Repeated rows give repeated rows.  Without a model, the result has no rows.
    """
    kinds = "vec_id long, deviation long, whitened array<double>"
    if model is None:
        return embeddings.sparkSession.createDataFrame([], kinds)
    shared = embeddings.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1), len(model.sums))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column(0), "deviation": pa.array(_deviations(x, model.n, model.sums), pa.int64()),
                    "whitened": pa.array(list(model.project(x)), pa.list_(pa.float64()))})

    return grid_vectors(embeddings, model.scale).mapInArrow(project, kinds)
