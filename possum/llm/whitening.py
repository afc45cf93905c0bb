"""Whitening of embeddings: their main directions, each scaled to variance one.

Spark sums the vectors and then the products of the centred vectors; what reaches the
driver grows with the vectors' length alone.  There a Cholesky factorisation that takes
the largest remaining variance first gives a triangular factor of the covariance, and
one-sided Jacobi rotations make the factor's columns orthogonal: their lengths are then
the roots of the eigenvalues, their directions the components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2 ** 48  # an entry's size; a batch of such entries still adds up exactly
EPS = np.finfo(float).eps


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """L with v = L L', one column for each direction that v spans."""
    rest, columns = v.copy(), []
    least = len(v) * EPS * v.diagonal().max(initial=0.0)
    for _ in range(len(v)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0.0, 0.0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(v)).T


def principal_components(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance, falling, and its components as rows."""
    g = pivoted_cholesky(v).T.copy()
    turned = True
    while turned:
        turned = False
        for i in range(len(g) - 1):
            for j in range(i + 1, len(g)):
                a, b, c = g[i] @ g[i], g[j] @ g[j], g[i] @ g[j]
                if abs(c) > 4 * EPS * np.sqrt(a * b):
                    turned = True
                    zeta = (b - a) / (2 * c)
                    t = (1.0 if zeta >= 0 else -1.0) / (abs(zeta) + np.hypot(1.0, zeta))
                    cos = 1 / np.hypot(1.0, t)
                    g[i], g[j] = cos * (g[i] - t * g[j]), cos * (g[j] + t * g[i])
    lengths = np.linalg.norm(g, axis=1)
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, g[order] / lengths[order, None]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class Centre:
    """The mean of n integer vectors with the given sums, as whole numbers and what is left."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.left = [s % n for s in sums]
        self.part = np.array([r / n for r in self.left])

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.part

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sums of squares of n x - sums, exact; null beyond 64 bits."""
        step = x - self.whole
        if self.n ** 2 * (float(np.abs(step).max(initial=0)) + 1) ** 2 * x.shape[1] < 2 ** 62:
            return ((self.n * step - np.array(self.left)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * step.astype(object) - np.array(self.left, object)) ** 2).sum(axis=1)
        return [int(v) if v < 2 ** 63 else None for v in exact]


def _products(rows: DataFrame, change, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all rows of the changed vectors and of their products with themselves."""
    low, high = np.triu_indices(size)

    def run(batches):
        single, double = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            y = change(_matrix(batch.column("vector")))
            single, double = single + y.sum(axis=0), double + y.T @ y
        yield pa.record_batch({"i": pa.array(np.concatenate([np.full(size, -1), low]), pa.int32()), "j": pa.array(np.concatenate([np.arange(size), high]), pa.int32()),
                               "value": pa.array(np.concatenate([single, double[low, high]]))})

    totals, products = np.zeros(size), np.zeros((size, size))
    for i, j, value in rows.select("vector").mapInArrow(run, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        if i < 0:
            totals[j] = value
        else:
            products[i, j] = products[j, i] = value
    return totals, products


SCHEMA = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whitened(vectors: DataFrame, components: int = 8) -> DataFrame:
    """vectors: vec_id, vector (array<bigint>, such as embeddings in fixed point).

    Returns, for each vector and each of the first components: vec_id; component (from 1, by
    falling variance); n, the number of vectors; deviation, the exact sum over all dimensions
    of (n x - sums)^2, null where it exceeds 64 bits; whitened, the centred vector's
    coordinate on the component over its standard deviation; explained, the component's share
    of all variance; and identity_error, by how much the covariance of the whitened
    coordinates misses the identity at worst.

    Vectors that are null or empty, hold null, or have another length than most (of equally
    common lengths, the smallest counts) take no part.  Repeated rows count and are returned each.  Directions in which nothing varies
    have no component, so an empty table, or one of equal vectors, gives no rows.
    """
    usable = f"size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < {LARGEST})"
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector")).where(usable)
    nothing = vectors.sparkSession.createDataFrame([], SCHEMA)
    most = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if most is None:
        return nothing
    size, n = most
    rows = rows.where(F.size("vector") == size)

    def add(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"i": pa.array(range(size), pa.int32()), "total": pa.array(_matrix(batch.column(0)).sum(axis=0))})

    sums = rows.select("vector").mapInArrow(add, "i int, total bigint").groupBy("i").agg(F.sum(F.col("total").cast("decimal(28,0)"))).orderBy("i").collect()
    centre = Centre(n, [int(total) for _, total in sums])
    covariance = _products(rows, centre.centred, size)[1] / n
    values, axes = principal_components(covariance)
    if not len(values):
        return nothing
    share = values / np.trace(covariance)
    values, axes = values[:components], axes[:components]
    project = (axes / np.sqrt(values)[:, None]).T
    mean, product = _products(rows, lambda x: centre.centred(x) @ project, len(values))
    error = float(np.abs(product / n - np.outer(mean / n, mean / n) - np.eye(len(values))).max())

    def run(batches):
        for batch in batches:
            x, k = _matrix(batch.column(1)), len(values)
            every = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.record_batch({
                "vec_id": batch.column(0).take(every), "component": pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()), "n": pa.array(np.full(len(x) * k, n)),
                "deviation": pa.array(centre.deviations(x), pa.int64()).take(every), "whitened": pa.array((centre.centred(x) @ project).ravel()),
                "explained": pa.array(np.tile(share[:k], len(x))), "identity_error": pa.array(np.full(len(x) * k, error))})

    return rows.mapInArrow(run, SCHEMA)
