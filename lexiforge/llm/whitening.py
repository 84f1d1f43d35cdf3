"""Whiten embeddings: centre them and scale their leading principal components to unit variance.

The covariance is summed where the vectors lie: each task adds up the centred
products of its own rows. What reaches the driver is one matrix of the
vectors' width. Its leading eigenvalues come from Householder
tridiagonalisation and bisection by Sturm counts, its eigenvectors from inverse
iteration, reorthogonalised within clusters of close eigenvalues. The
projection, a few vectors, then travels to every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiforge.session import stored

#: Vectors that a task multiplies at a time.
ROWS = 4096

#: A component counts if it explains more than this share of the variance; what is below comes from rounding.
LEAST_SHARE = 1e-12

#: Eigenvalues closer than this share of the matrix's norm form a cluster.
CLUSTER = 1e-3


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: component k of x is (x - total / n) @ axes[k] / sqrt(variances[k])."""

    n: int
    total: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def on_grid(vectors: DataFrame, column: str, steps: int, out: str = "x") -> DataFrame:
    """Add each vector's entries in whole steps, rounded down, as a long array.

    Rows go whose vector is null or empty, holds a null, infinite or NaN entry,
    or is shorter than the longest and so lacks entries.
    """
    entry = lambda c: c.cast("double")
    known = lambda c: F.coalesce(F.abs(entry(c)) < float("inf"), F.lit(False))
    vector = vectors[column]
    usable = vectors.where((F.size(vector) > 0) & F.forall(vector, known))
    longest = usable.agg(F.max(F.size(column)).alias("n")).collect()[0].n or 0
    return usable.where(F.size(column) == longest).withColumn(out, F.transform(column, lambda c: F.floor(entry(c) * steps).cast("long")))


def distinct_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Each vector of a column once, so that copies don't pull the axes; stored, as fitting reads them several times."""
    return stored(vectors.select(F.col(column).alias("x")).distinct(), "whitening")


def fit(distinct: DataFrame, components: int) -> Whitening:
    """Leading components of distinct vectors.

    There are fewer components if the vectors vary in fewer directions, and
    none for less than two vectors.
    """
    # A row for each dimension and task; halves of 32 bits can't overflow as they add up.
    sums = distinct.mapInArrow(_sums, "dimension int, n long, high long, low long").groupBy("dimension")
    sums = sums.agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("dimension").collect()
    if not sums:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, total = sums[0].n, [(row.high << 32) + row.low for row in sums]
    covariance = _covariance(distinct, lambda x: _centred(x, n, total), len(total)) / n
    variances, axes = leading_eigenpairs(covariance, components)
    trace = float(np.trace(covariance))
    real = variances > LEAST_SHARE * trace
    return Whitening(n, total, axes[real], variances[real], variances[real] / (trace or 1.0))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry by which the whitened distinct vectors' covariance departs from the identity."""
    if not len(model.axes):
        return 0.0
    found = _covariance(distinct, lambda x: project(x, model), len(model.axes)) / model.n
    return float(np.abs(found - np.eye(len(found))).max())


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """One row for each vector and component: all other columns, then component, deviation, whitened, explained.

    deviation is the exact sum over dimensions of (n * x - total)^2, null from
    10^38 on. Columns of the input that bear a new column's name are replaced.
    """
    new = ["component", "deviation", "whitened", "explained"]
    rest = [c for c in vectors.columns if c not in (column, *new)]
    rows = vectors.select(F.struct(*rest).alias("row"), F.col(column).alias("x"))
    schema = rows.select("row", *[F.lit(None).cast(t).alias(c) for c, t in zip(new, ("int", "decimal(38,0)", "double", "double"))]).schema
    k = len(model.axes)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches):
            again = np.repeat(np.arange(len(x)), k)
            columns = [np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), _deviation(x, model).take(again), project(x, model).ravel(), np.tile(model.explained, len(x))]
            yield pa.record_batch([batch.column("row").take(again), *map(pa.array, columns)], names=["row", *new])

    return rows.mapInArrow(task, schema).select(*[F.col("row")[c].alias(c) for c in rest], *new)


def project(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Whitened components of each row."""
    return _centred(x, model.n, model.total) @ (model.axes / np.sqrt(model.variances)[:, None]).T


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches, with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            piece = batch.slice(start, ROWS)
            vectors = piece.column("x")
            yield piece, vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, high, low = 0, 0, 0
    for _, x in _matrices(batches):
        n, high, low = n + len(x), high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
    if n:
        yield pa.record_batch([np.arange(len(high), dtype=np.int32), np.full(len(high), n), high, low], names=["dimension", "n", "high", "low"])


def _centred(x: np.ndarray, n: int, total: list[int]) -> np.ndarray:
    """x - total / n. The whole part of the mean is taken off in integers, so that a large mean costs no digits."""
    return (x - np.array([t // n for t in total], np.int64)) - np.array([t % n / n for t in total])


def _deviation(x: np.ndarray, model: Whitening) -> pa.Array:
    """Exact squared distance of n * x from the total, as decimals."""
    span = max(int(np.abs(x).max(initial=0)) * model.n + abs(t) for t in model.total)
    if span * span * len(model.total) < 1 << 63:
        return pa.array(((x * model.n - np.array(model.total)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    far = ((x.astype(object) * model.n - np.array(model.total, object)) ** 2).sum(axis=1)
    return pa.array([Decimal(value) if value < 10**38 else None for value in far], pa.decimal128(38, 0))


def _covariance(distinct: DataFrame, centred, width: int) -> np.ndarray:
    """Sum of the products of all pairs of dimensions: each task sums its own rows, Spark adds up the tasks' sums."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, x in _matrices(batches):
            part = centred(x)
            total += part.T @ part
        at = np.indices((width, width), np.int32).reshape(2, -1)
        yield pa.record_batch([at[0], at[1], total.ravel()], names=["i", "j", "product"])

    products = distinct.mapInArrow(task, "i int, j int, product double").where("i <= j").groupBy("i", "j").agg(F.sum("product").alias("product")).toArrow()
    found = np.zeros((width, width))
    i, j, product = (products[name].to_numpy() for name in ("i", "j", "product"))
    found[i, j] = found[j, i] = product
    return found


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    The entry of largest size in each vector is positive.
    """
    count = min(count, len(matrix))
    scale = float(np.abs(matrix).max(initial=0))
    if not count or not scale:
        return np.zeros(count), np.eye(len(matrix))[:count]
    diagonal, beside, mirrors = _tridiagonal(matrix / scale)
    values = _bisected(diagonal, beside, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)
    found: list[np.ndarray] = []
    for k, value in enumerate(values):
        near = [found[j] for j in range(k) if values[j] - value < CLUSTER * norm]
        # Equal eigenvalues would give the same vector again: step aside by a rounding error each.
        found.append(_inverse_iteration(diagonal, beside, value - len(near) * 2 * np.finfo(float).eps * norm, near, norm, k))
    axes = np.array(found)
    for k in range(len(mirrors) - 1, -1, -1):  # back to the matrix's own axes
        axes[:, k + 1 :] -= 2 * np.outer(axes[:, k + 1 :] @ mirrors[k], mirrors[k])
    axes *= np.sign(axes[np.arange(count), np.abs(axes).argmax(axis=1)])[:, None]
    return values * scale, axes


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a similar tridiagonal matrix, and the unit normals of the Householder mirrors."""
    a, mirrors = matrix.astype(float).copy(), []
    for k in range(len(a) - 2):
        normal = a[k + 1 :, k].copy()
        size = np.linalg.norm(normal)
        normal[0] += size if normal[0] >= 0 else -size
        length = np.linalg.norm(normal)
        normal = normal / length if length else normal
        mirrors.append(normal)
        rest = a[k + 1 :, k + 1 :]
        image = rest @ normal
        image -= (image @ normal) * normal
        rest -= 2 * (np.outer(normal, image) + np.outer(image, normal))
        a[k + 1 :, k] -= 2 * normal * (normal @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def _above(diagonal: np.ndarray, beside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of eigenvalues above each bound, by the signs of the Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    ratio = diagonal[0] - bounds
    above = (ratio > 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        ratio = d - bounds - b * b / np.where(np.abs(ratio) < tiny, -tiny, ratio)
        above += ratio > 0
    return above


def _bisected(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues, each halved down to neighbouring floating-point numbers."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - reach).min() - 1e-9)
    high = np.full(count, (diagonal + reach).max() + 1e-9)
    wanted = np.arange(1, count + 1)
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            break
        more = _above(diagonal, beside, middle) >= wanted
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return (low + high) / 2


def _inverse_iteration(diagonal: np.ndarray, beside: np.ndarray, value: float, near: list[np.ndarray], norm: float, seed: int) -> np.ndarray:
    """Unit eigenvector of the tridiagonal matrix, orthogonal to those found near it."""
    vector = np.random.default_rng(seed).standard_normal(len(diagonal))
    for _ in range(5):
        for other in near * 2:
            vector -= (vector @ other) * other
        vector = _solved(diagonal - value, beside, vector / np.linalg.norm(vector), norm)
        vector /= np.linalg.norm(vector)
    for other in near * 2:
        vector -= (vector @ other) * other
    return vector / np.linalg.norm(vector)


def _solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, norm: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row swaps; a vanishing pivot reads as a rounding error."""
    n, least = len(diagonal), np.finfo(float).eps * norm
    rows = np.zeros((n, 3))  # the pivot and two entries right of it
    rows[:, 0] = diagonal
    rows[:-1, 1] = beside
    right = right.copy()
    for k in range(n - 1):
        below = np.array([beside[k], diagonal[k + 1], beside[k + 1] if k + 2 < n else 0.0])
        if abs(below[0]) > abs(rows[k, 0]):
            rows[k], below = below, rows[k].copy()
            right[k], right[k + 1] = right[k + 1], right[k]
        if abs(rows[k, 0]) < least:
            rows[k, 0] = least
        factor = below[0] / rows[k, 0]
        rows[k + 1] = [below[1] - factor * rows[k, 1], below[2] - factor * rows[k, 2], 0.0]
        right[k + 1] -= factor * right[k]
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for k in range(n - 1, -1, -1):
        right[k] -= rows[k, 1] * (right[k + 1] if k + 1 < n else 0) + rows[k, 2] * (right[k + 2] if k + 2 < n else 0)
        right[k] /= rows[k, 0]
    return right
