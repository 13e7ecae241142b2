"""Whitening of embedding vectors: projections on the main components, scaled to unit variance.

Vectors are put on an integer grid, so that sums and squared distances are exact and equal vectors are
found by plain equality. Spark sums up the covariance; its leading eigenvectors are found on the driver,
whose work depends on the number of dimensions only, by contour integration:

* Inertia (the signs of the pivots of V - s) counts the eigenvalues above any s without finding them, so
  bisection finds intervals that hold the wanted ones.
* A quadrature of (z - V)^-1 Y along a circle around an interval projects Y onto its eigenvectors.
* Rayleigh-Ritz extracts them from the projected space, which is projected again until they stand still.
* An interval with as many eigenvalues found as inertia counts has none missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcube.llm.tables import written

NODES = 16  # quadrature points on the upper half of the circle
ROUNDS = 40
NOISE = 1e-11  # eigenvalues below this share of the largest can't be told from rounding


def eigenvalues_above(v: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``v`` exceed ``shift``, from the signs of its pivots."""
    a, scale = v - shift * np.eye(len(v)), np.abs(v).max() or 1.0
    positive = 0
    for k in range(len(a)):
        pivot = a[k, k]
        if abs(pivot) < 1e-13 * scale:  # on an eigenvalue of a leading part: move by less than rounding matters
            pivot = 1e-13 * scale
        positive += pivot > 0
        column = a[k + 1:, k]
        a[k + 1:, k + 1:] -= np.outer(column, column / pivot)
    return positive


def _lowest_wanted(v: np.ndarray, wanted: int, top: float) -> float:
    """A bound with the ``wanted`` largest eigenvalues above it, and those too close to them to tell apart."""
    low, high = top * NOISE, top
    wanted = min(wanted, eigenvalues_above(v, low))
    while high - low > 1e-9 * high:
        middle = (low + high) / 2
        count = eigenvalues_above(v, middle)
        if count == wanted:
            return middle
        low, high = (middle, high) if count > wanted else (low, middle)
    return low


def _in_interval(v: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between ``low`` and ``high`` with their eigenvectors, by contour integration."""
    size, centre, radius = len(v), (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    space = np.random.default_rng(7).standard_normal((size, min(size, 2 * inside + 8)))
    before = np.inf
    for _ in range(ROUNDS):
        projected = np.zeros_like(space)
        for angle, weight in zip(np.pi * (nodes + 1) / 2, weights):
            turn = radius * np.exp(1j * angle)
            projected += weight / 2 * (turn * np.linalg.solve((centre + turn) * np.eye(size) - v, space)).real
        basis, _ = np.linalg.qr(projected)
        values, inner = np.linalg.eigh(basis.T @ v @ basis)
        space = basis @ inner
        found = (values > low) & (values <= high)
        residual = np.abs(v @ space - space * values)[:, found].max(initial=0.0) / high
        if found.sum() == inside and before <= residual < 1e-9:
            return values[found], space[:, found]
        before = residual
    raise ArithmeticError(f"{found.sum()} of {inside} eigenvalues settled in {ROUNDS} rounds")


def leading_eigenvectors(v: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Those of no variance are left out, so fewer may be returned. Intervals span a factor of 8 at most, so
    that small eigenvalues are told apart from none as well as large ones are.
    """
    high = np.abs(v).sum(axis=1).max(initial=0.0) * 1.01
    values, vectors = [np.zeros(0)], [np.zeros((len(v), 0))]
    last = _lowest_wanted(v, wanted, high) if high else 0.0
    while high > last:
        low = max(last, high / 8)
        while low > last and eigenvalues_above(v, low * (1 - 1e-6)) != eigenvalues_above(v, low * (1 + 1e-6)):
            low = max(last, low * 0.999)  # not on an eigenvalue
        inside = eigenvalues_above(v, low) - eigenvalues_above(v, high)
        if inside:
            found = _in_interval(v, low, high, inside)
            values.append(found[0])
            vectors.append(found[1])
        high = low
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What one vector needs to be whitened, and how well the whole set is."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray  # one column each, divided by the component's standard deviation
    explained: tuple[float, ...]
    identity_error: float


def grid_vectors(embeddings: DataFrame, vector: str = "embedding", steps: int = 256) -> DataFrame:
    """Add ``x``: every entry times ``steps``, rounded down to a whole number.

    Rows whose vector is null or empty or holds a null, NaN or infinite entry are left out.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))
    return (embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & usable)
            .withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * steps))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Whitening of the distinct ``x`` vectors, which must have one length; None without any.

    Components without variance are left out.
    """
    distinct = written(vectors.select("x").distinct(), "distinct-vectors")
    totals = (distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"), F.count("*").alias("n"))
              .orderBy("pos").collect())
    if not totals:
        return None
    n, sums = totals[0]["n"], [r["s"] for r in totals]
    if any(r["n"] != n for r in totals):
        raise ValueError("vectors differ in length")
    mean = np.array([s / n for s in sums])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                centred = _matrix(batch.column(0)) - mean
                total += centred.T @ centred
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "p"])

    cells = distinct.mapInArrow(products, "i long, j long, p double").groupBy("i", "j").agg(F.sum("p").alias("p")).toPandas()
    v = np.zeros((len(mean), len(mean)))
    v[cells.i, cells.j] = v[cells.j, cells.i] = cells.p / n
    values, directions = leading_eigenvectors(v, components)
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ v @ scaled - np.eye(scaled.shape[1])).max(initial=0.0)
    return Whitening(n, tuple(sums), scaled, tuple(float(e) for e in values / np.trace(v)), float(error))


def squared_deviation(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum of (n x - S)^2 for each row of ``x``, exact; None where a 64-bit number can't hold it."""
    largest = model.n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, model.sums))
    kind = np.int64 if largest ** 2 * x.shape[1] < 2 ** 63 else object
    distance = x.astype(kind) * model.n - np.array(model.sums, kind)
    return [d if d < 2 ** 63 else None for d in (distance * distance).sum(axis=1).tolist()]


def whitened(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """A row for each ``vec_id`` and component, numbered from 1 by falling variance.

    ``deviation`` is n^2 times the squared distance from the mean; ``explained`` the component's share of the variance.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    mean = np.array([s / model.n for s in model.sums])

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                scores = (x - mean) @ model.components
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * scores.shape[1], pa.int32()), pa.array(scores.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(squared_deviation(x, model), pa.int64()), lists],
                                                 ["vec_id", "deviation", "scores"])

    scores = vectors.select("vec_id", "x").mapInArrow(projected, "vec_id long, deviation long, scores array<double>")
    explained = F.array(*[F.lit(e) for e in model.explained]).cast("array<double>")
    return scores.select("vec_id", "deviation", F.posexplode("scores").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
