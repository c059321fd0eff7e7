"""Embeddings turned into uncorrelated components of variance one.

The vectors are read twice: for their sums, and for the products of what is
left after taking off the mean. The covariance has one row for each dimension,
however many vectors there are. Its largest eigenvalues are enclosed in
intervals by counting pivot signs, and a contour integral around each interval
projects onto the eigenvectors in it (the FEAST method).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.session import store

# Points of the quadrature on the upper half of a contour, and rounds after which a larger subspace is taken.
NODES = 12
ROUNDS = 40
# Eigenvalues enclosed by one contour; those too close to be told apart stay together.
PER_INTERVAL = 8
# A component with less than this share of all variance is rounding noise.
NOISE = 1e-12
# Larger entries have no place in a long once they are scaled and summed.
LARGEST = 2.0 ** 32


def scaled(entries: np.ndarray) -> np.ndarray:
    """Whole numbers that stand for the entries of embeddings: 1,024 steps for each unit, all moved up by 100,000."""
    return np.floor(1024 * entries).astype(np.int64) + 100000


def unchanged(entries: np.ndarray) -> np.ndarray:
    return entries


def usable(batch: pa.RecordBatch, column: str, length: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and entries of the vectors without a null, infinite or oversized entry, one matrix for each length."""
    lists = batch.column(column).cast(pa.large_list(pa.float64()))
    sizes = np.asarray(lists.value_lengths().fill_null(0))
    flat = np.asarray(lists.flatten().fill_null(np.nan))
    ends = np.cumsum(sizes)
    for size in np.unique(sizes[sizes > 0]) if length is None else [length]:
        rows = np.flatnonzero(sizes == size)
        values = flat[(ends[rows] - size)[:, None] + np.arange(size)]
        whole = (np.abs(values) < LARGEST).all(axis=1)
        if whole.any():
            yield rows[whole], values[whole]


def sums(vectors: DataFrame, column: str, scale: Callable, kind: str = "bigint") -> tuple[int, np.ndarray]:
    """Number of vectors and their sum in each dimension, over the vectors of the commonest length (of several, the longest)."""
    def add(batches):
        found: dict[int, list] = {}
        for batch in batches:
            for rows, values in usable(batch, column):
                own = found.setdefault(values.shape[1], [0, 0])
                own[0] += len(rows)
                own[1] = own[1] + scale(values).sum(axis=0)
        for size, (n, total) in found.items():
            yield pa.record_batch([pa.array([size] * size), pa.array(range(size)), pa.array([n] * size), pa.array(total)],
                                  names=["size", "dim", "n", "total"])

    parts = vectors.select(column).mapInArrow(add, f"size bigint, dim bigint, n bigint, total {kind}")
    by_dim = parts.groupBy("size", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    by_size = by_dim.groupBy("size").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("dim", "total"))).alias("totals"))
    best = by_size.orderBy(F.desc("n"), F.desc("size")).first()
    return (best["n"], np.array([t["total"] for t in best["totals"]])) if best else (0, np.zeros(0))


def covariance(vectors: DataFrame, column: str, scale: Callable, n: int, total: np.ndarray) -> np.ndarray:
    """Mean product of every two dimensions, each less its own mean."""
    size, mean = len(total), total / n
    upper = np.triu_indices(size)

    def multiply(batches):
        products = np.zeros((size, size))
        for batch in batches:
            for _, values in usable(batch, column, size):
                centred = scale(values) - mean
                products += centred.T @ centred
        if products.any():
            yield pa.record_batch([pa.array(upper[0]), pa.array(upper[1]), pa.array(products[upper])], names=["i", "j", "product"])

    cells = vectors.select(column).mapInArrow(multiply, "i bigint, j bigint, product double")
    cells = cells.groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas()
    found = np.zeros((size, size))
    found[cells["i"].astype(int), cells["j"].astype(int)] = cells["product"] / n
    return np.maximum(found, found.T) + np.minimum(found, found.T) - np.diag(np.diag(found))


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: as many as positive pivots of the shifted matrix (Sylvester's law of inertia)."""
    left, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        size = np.abs(left)
        k, (i, j) = int(np.argmax(np.diag(size))), np.unravel_index(np.argmax(size), size.shape)
        # Where the diagonal is too small to divide by, two dimensions go at once: one positive and one negative.
        out = [k] if size[k, k] >= 0.64 * size[i, j] else [i, j]
        positive += 1 if len(out) == 2 else int(left[k, k] > 0)
        rest = np.delete(np.arange(len(left)), out)
        if not size[i, j]:
            break
        left = left[np.ix_(rest, rest)] - left[np.ix_(rest, out)] @ np.linalg.solve(left[np.ix_(out, out)], left[np.ix_(out, rest)])
    return positive


def eigenvalue(matrix: np.ndarray, rank: int, high: float) -> float:
    """The eigenvalue of a rank (1 is the largest) of a covariance below ``high``, to nine digits of ``high``, by counting."""
    near = 1e-9 * high
    low = -near
    while high - low > near:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= rank else (low, middle)
    return low


def intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) that hold at least the ``wanted`` largest eigenvalues."""
    high, done, found = 1.01 * np.abs(matrix).sum(axis=1).max(), 0, []
    while done < wanted:
        rank = min(done + PER_INTERVAL, wanted)
        here = eigenvalue(matrix, rank, high)
        while rank < len(matrix) and here - (after := eigenvalue(matrix, rank + 1, high)) < 1e-6 * here:
            rank, here = rank + 1, after
        low = (here + after) / 2 if rank < len(matrix) else here - 0.01 * high
        found.append((low, high, rank - done))
        high, done = low, rank
    return found


def project(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """Unit eigenvectors, as columns, of all ``inside`` eigenvalues between ``low`` and ``high``.

    The integral of the resolvent along a circle through both ends keeps only
    these eigenvectors of any start vectors. If their known number does not
    settle, the subspace is doubled, at most to all dimensions.
    """
    size, (points, weights) = len(matrix), np.polynomial.legendre.leggauss(NODES)
    turns = (high - low) / 2 * np.exp(1j * np.pi / 2 * (1 - points))
    solvers = [np.linalg.inv(((low + high) / 2 + turn) * np.eye(size) - matrix) for turn in turns]
    resolvent = sum((weight * turn * solver).real / 2 for weight, turn, solver in zip(weights, turns, solvers))
    exact = size * np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    width = 2 * inside + 4
    while True:
        vectors = np.random.default_rng(0).standard_normal((size, min(width, size)))
        for _ in range(ROUNDS):
            basis = np.linalg.qr(resolvent @ vectors)[0]
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            vectors = basis @ turned
            found = vectors[:, (values > low) & (values < high)]
            error = np.abs(matrix @ found - found * values[(values > low) & (values < high)]).max(initial=0)
            if found.shape[1] == inside and error <= exact:
                return found
        if width >= size:
            raise ArithmeticError(f"{found.shape[1]} of {inside} eigenvectors found between {low} and {high}")
        width *= 2


def components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their unit eigenvectors (columns), at most ``wanted``.

    Components without variance are left out.
    """
    wanted = min(wanted, count_above(matrix, NOISE * np.trace(matrix))) if matrix.any() else 0
    if not wanted:
        return np.zeros(0), np.zeros((len(matrix), 0))
    found = np.hstack([project(matrix, *interval) for interval in intervals(matrix, wanted)])
    # Vectors of neighbouring intervals are made orthogonal to each other, too.
    basis = np.linalg.qr(found)[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    largest = np.argsort(-values, kind="stable")[:wanted]
    return values[largest], basis @ turned[:, largest]


def whiten(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", wanted: int = 8) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error`` for every vector and component.

    Left out are vectors that are null, empty, of another length than most, or
    hold a null, an infinite entry or one of 2**32 or more. ``n`` vectors
    remain; repeated ones count each time. ``deviation`` is the exact squared
    distance from the mean times n squared, null if it exceeds a long.
    ``explained`` is a component's share of all variance. ``identity_error``
    is the largest difference between the covariance of the result and the
    identity. Without variance there are no components and no rows.
    """
    n, total = sums(vectors, column, scaled)
    size, mean = len(total), total / max(n, 1)
    matrix = covariance(vectors, column, scaled, n, total) if n else np.zeros((0, 0))
    values, directions = components(matrix, wanted)
    turn = directions / np.sqrt(values)

    def apply(batches):
        for batch in batches:
            for rows, entries in usable(batch, "vector", size) if size else ():
                x = scaled(entries)
                apart = n * x - total
                fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
                deviation = pa.array((apart ** 2).sum(axis=1), mask=~fits)
                white = (x - mean) @ turn
                white = pa.ListArray.from_arrays(np.arange(len(x) + 1) * turn.shape[1], white.ravel())
                yield pa.record_batch([batch.column("key").take(pa.array(rows)), deviation, white], names=["key", "deviation", "white"])

    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("key"), F.col(column).alias("vector"))
    white = store(rows.mapInArrow(apply, f"key {kind}, deviation bigint, white array<double>"), "whitened")
    error = None
    if len(values):
        after = covariance(white, "white", unchanged, *sums(white, "white", unchanged, "double"))
        error = float(np.abs(after - np.eye(len(values))).max())
    shares = F.lit((values / max(np.trace(matrix), 1e-300)).tolist()).cast("array<double>")
    each = white.select("key", "deviation", F.posexplode("white").alias("k", "whitened"))
    return each.select(F.col("key").alias(key), (F.col("k") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                       "whitened", shares[F.col("k")].alias("explained"), F.lit(error).cast("double").alias("identity_error"))
