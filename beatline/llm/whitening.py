"""Whiten vectors: project them on their leading components, each with variance one.

Spark sums the vectors and then the products of their centred entries; only
one matrix with a row and a column for each dimension reaches the driver.
There it is brought to tridiagonal form by reflections. Bisection finds the
leading eigenvalues by counting how many lie above a value, and inverse
iteration finds a component for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.session import ship_package

#: Directions with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-11
#: Eigenvalues closer than this share of the largest one have their components made orthogonal.
CLUSTER = 1e-3
#: Vectors that a task turns into doubles at once.
BLOCK_ROWS = 8192


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder reflections of a symmetric matrix."""
    a = np.array(matrix, dtype=np.float64)
    size = len(a)
    reflections = []
    for k in range(size - 2):
        normal = a[k + 1 :, k].copy()
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        length = np.linalg.norm(normal)
        normal = normal / length if length > 0 else normal
        reflections.append(normal)
        a[k + 1 :, k:] -= 2 * np.outer(normal, normal @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ normal, normal)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_above(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie above each value (a Sturm count)."""
    tiny = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    above, pivot = np.zeros(len(values), np.int64), np.ones(len(values))
    for i, entry in enumerate(diagonal):
        pivot = entry - values - (off[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected until its interval can't shrink."""
    beside = np.concatenate(([0.0], np.abs(off), [0.0]))
    radius = beside[:-1] + beside[1:]
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max()) + 1e-300
    place = np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if not ((middle > low) & (middle < high)).any():
            return high
        more = count_above(diagonal, off, middle) > place
        low, high = np.where(more, middle, low), np.where(more, high, middle)


def inverse_iteration(diagonal: np.ndarray, off: np.ndarray, eigenvalues: np.ndarray) -> np.ndarray:
    """A unit eigenvector, as a column, for each of the falling eigenvalues."""
    size = len(diagonal)
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = max(np.abs(eigenvalues).max(), np.finfo(np.float64).tiny)
    step = 4 * np.finfo(np.float64).eps * norm
    random, found, shift = np.random.default_rng(size), np.zeros((size, len(eigenvalues))), np.inf
    for k, value in enumerate(eigenvalues):
        # Equal eigenvalues get shifts that differ a little, and components that are orthogonal.
        shift = min(value + step, shift - step)
        near = found[:, :k][:, eigenvalues[:k] - value <= CLUSTER * norm]
        vector = random.standard_normal(size)
        for _ in range(4):
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= near @ (near.T @ vector)
        found[:, k] = vector / np.linalg.norm(vector)
    return found


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues of a covariance matrix, falling, and their eigenvectors as columns.

    Directions in which the data don't vary are left out.
    """
    total = np.trace(matrix)
    if not total > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, off, reflections = tridiagonal(matrix / total)
    shares = leading_eigenvalues(diagonal, off, min(most, len(matrix)))
    shares = shares[shares > LEAST_SHARE]
    vectors = inverse_iteration(diagonal, off, shares)
    for normal in reversed(reflections):
        part = vectors[-len(normal) :]
        part -= 2 * np.outer(normal, normal @ part)
    return shares * total, vectors


@dataclass(frozen=True)
class Whitening:
    """What a table's vectors have in common, and the way from a vector to its whitened form."""

    count: int
    sums: np.ndarray
    variances: np.ndarray  # along each component, falling
    components: np.ndarray  # unit vectors, as columns
    explained: np.ndarray  # share of the whole variance
    scale: int
    offset: int

    def whole(self, column: pa.Array) -> np.ndarray:
        """Vectors of whole numbers: each entry times ``scale``, rounded down, plus ``offset``."""
        entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return np.floor(self.scale * entries).astype(np.int64).reshape(len(column), -1) + self.offset

    def spread(self, column: pa.Array) -> np.ndarray:
        """Exact distances from the mean, times the number of vectors."""
        return self.count * self.whole(column) - self.sums

    def whitened(self, spread: np.ndarray) -> np.ndarray:
        return spread / self.count @ self.components / np.sqrt(self.variances)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.column(0).slice(start, BLOCK_ROWS)


def _sums(vectors: DataFrame, width: int, scale: int, offset: int) -> tuple[int, np.ndarray]:
    """The number of vectors and the exact sum of each entry."""
    grid = Whitening(1, np.zeros(width, np.int64), *[np.zeros(0)] * 3, scale, offset)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)
        for column in _blocks(batches):
            total[:-1] += grid.whole(column).sum(axis=0)
            total[-1] += len(column)
        yield pa.RecordBatch.from_pydict({"place": np.arange(width + 1), "total": total})

    parts = vectors.mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total"))
    total = np.array([row[1] for row in sorted(parts.collect())] or [0] * (width + 1), np.int64)
    return int(total[-1]), total[:-1]


def _covariance(vectors: DataFrame, centred: Callable[[pa.Array], np.ndarray], count: int, width: int) -> np.ndarray:
    """The mean product of every two entries of the centred vectors.

    Each task returns one matrix. Spark adds them row by row, so no single
    task or the driver holds all of them.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for column in _blocks(batches):
            entries = centred(column)
            total += entries.T @ entries
        yield pa.RecordBatch.from_pydict({"place": np.arange(width), "products": pa.array(list(total), pa.list_(pa.float64()))})

    def add(rows: pa.Table) -> pa.Table:
        total = rows["products"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1).sum(axis=0)
        return pa.table({"place": rows["place"][:1], "products": pa.array([total], pa.list_(pa.float64()))})

    schema = "place bigint, products array<double>"
    rows = vectors.mapInArrow(multiply, schema).groupBy("place").applyInArrow(add, schema).collect()
    return np.array([row["products"] for row in sorted(rows)]).reshape(width, width) / count


def _sound(vector: str, width: int | None = None):
    """Whether a vector has entries, all of them finite numbers, and the given length."""
    item = F.col(vector)
    finite = F.forall(item, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(item) > 0 if width is None else F.size(item) == width), F.lit(False))


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 32, scale: int = 64, offset: int = 0) -> Whitening:
    """Learn the mean and the leading components from all usable vectors of a table.

    See ``whiten`` for which vectors are usable. An empty table gives no
    components, and so do vectors that are all equal.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.where(_sound(vector_col)).select(F.col(vector_col).alias("vector"))
    lengths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    usable = usable.where(F.size("vector") == width)
    count, sums = _sums(usable, width, scale, offset) if width else (0, np.zeros(0, np.int64))
    mean = Whitening(count, sums, *[np.zeros(0)] * 3, scale, offset)
    covariance = _covariance(usable, lambda column: mean.spread(column) / count, count, width) if count else np.zeros((0, 0))
    variances, found = leading_components(covariance, components)
    return Whitening(count, sums, variances, found, variances / np.trace(covariance), scale, offset)


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """How far the whitened vectors' covariance is from the identity, at most, over a whole table."""
    width = len(model.variances)
    if not width:
        return 0.0
    usable = vectors.where(_sound(vector_col, len(model.sums))).select(vector_col)
    covariance = _covariance(usable, lambda column: model.whitened(model.spread(column)), model.count, width)
    return float(np.abs(covariance - np.eye(width)).max())


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add ``whitened`` (a number for each component) and ``deviation`` to every usable vector.

    ``deviation`` is the exact sum of squares of the distances from the mean,
    each times the number of vectors; it is null where it doesn't fit in 64
    bits. Vectors are unusable, and their rows left out, where they are null
    or empty, hold null or non-finite entries, or differ in length from most
    others. Repeated rows count as often as they stand there. Columns named
    like the new ones are replaced.
    """
    ship_package(vectors.sparkSession)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(column: pa.Array) -> pa.Array:
        whitened, deviation = [np.zeros(0)], [np.zeros(0, np.int64)]
        fits = [np.zeros(0, bool)]
        for start in range(0, len(column), BLOCK_ROWS):
            spread = shared.value.spread(column.slice(start, BLOCK_ROWS))
            whitened.append(shared.value.whitened(spread).ravel())
            deviation.append((spread * spread).sum(axis=1))
            fits.append((spread.astype(np.float64) ** 2).sum(axis=1) < 2.0**63)
        ends = np.arange(len(column) + 1, dtype=np.int32) * len(shared.value.variances)
        numbers = pa.ListArray.from_arrays(ends, np.concatenate(whitened))
        exact = pa.array(np.concatenate(deviation), mask=~np.concatenate(fits))
        return pa.StructArray.from_arrays([numbers, exact], ["whitened", "deviation"])

    kept = [c for c in vectors.columns if c.lower() not in ("whitened", "deviation")]
    found = F.arrow_udf(project, "struct<whitened:array<double>,deviation:bigint>")(F.col(vector_col))
    usable = vectors.where(_sound(vector_col, len(model.sums)))
    rows = usable.select(F.struct(*kept).alias("row"), found.alias("found"))
    return rows.select("row.*", "found.whitened", "found.deviation")
