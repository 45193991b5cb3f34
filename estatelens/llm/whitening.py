"""Whitened embeddings: principal components found by slicing the covariance's spectrum.

Vectors are compared on a fixed-point grid, so sums and products are whole numbers
and come out the same however rows are dealt. The number of eigenvalues above a
shift is read off an LDLᵀ factorisation of the shifted covariance. Such counts close
in on each leading eigenvalue until it stands alone, Rayleigh quotient iteration
then finds it with its vector, and two more counts confirm its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from estatelens.llm.frames import packed, stored, unpacked

#: Steps of the grid in one unit, what is added to keep entries positive, and the largest entry told apart.
STEPS, SHIFT, LARGEST = 64, 1_000_000, 1 << 40
#: Sums of products below this are exact in floating point.
_EXACT = 1 << 53


def inertia(matrix: np.ndarray) -> int:
    """Number of positive eigenvalues of a symmetric matrix, from the pivots of its LDLᵀ factorisation.

    The largest entry is the next pivot: one on the diagonal counts by its sign; one
    beside it makes a block of two, which has one eigenvalue of either sign.
    """
    rest, positive = matrix.copy(), 0
    while len(rest):
        size = np.abs(rest)
        i = int(np.diagonal(size).argmax())
        p, q = np.unravel_index(size.argmax(), size.shape)
        if size[p, q] == 0:
            break
        at = [i] if size[i, i] >= 0.64 * size[p, q] else [int(p), int(q)]
        positive += int(rest[i, i] > 0) if len(at) == 1 else 1
        left = np.delete(np.arange(len(rest)), at)
        side = rest[np.ix_(left, at)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(at, at)], side.T)
        rest = (rest + rest.T) / 2
    return positive


def rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, tight: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, at right angles to those in ``found``.

    Two steps of inverse iteration at the shift turn a random vector towards it; from
    then on each step takes the Rayleigh quotient as the next shift.
    """
    vector = np.random.default_rng(found.shape[1]).normal(size=len(matrix))
    for step in range(30):
        for _ in range(2):
            vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        moved = matrix @ vector
        value = float(vector @ moved)
        if np.linalg.norm(moved - value * vector) <= tight:
            break
        try:
            vector = np.linalg.solve(matrix - (shift if step < 2 else value) * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += tight
    return value, vector


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues above rounding, falling, and their unit vectors as columns.

    Eigenvalues too close to be told apart get vectors at right angles to each other.
    """
    size = len(covariance)
    top = float(np.abs(covariance).sum(1).max(initial=0))
    tight = 4 * top * size * np.finfo(float).eps
    above = lambda shift: inertia(covariance - shift * np.eye(size))
    values, vectors = [], np.zeros((size, 0))
    for k in range(min(most, above(tight)) if top else 0):
        low, high = (tight, above(tight)), (top + tight, 0)
        while True:
            apart = low[1] == k + 1 and high[1] == k
            if apart or high[0] - low[0] <= tight:
                value, vector = rayleigh(covariance, (low[0] + high[0]) / 2, vectors, tight)
                # The counts beside the value say whether it is the one with this number.
                if not apart or above(value + tight) <= k < above(value - tight):
                    break
            middle = (low[0] + high[0]) / 2
            count = above(middle)
            low, high = ((middle, count), high) if count > k else (low, (middle, count))
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """Size and sums of the fitted vectors, and the components with their eigenvalues and shares of the variance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def middle(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean in whole steps, and what ``n`` times it lacks to the sums."""
        whole = self.sums // max(self.n, 1)
        return whole.astype(np.int64), (self.sums - self.n * whole).astype(np.int64)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Rows of grid vectors as whitened coordinates."""
        whole, rest = self.middle()
        return ((x - whole).astype(float) - rest / max(self.n, 1)) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of ``(n * x - sums) ** 2``; none where it exceeds a long."""
        whole, rest = self.middle()
        apart = x - whole
        top = self.n * (int(np.abs(apart).max(initial=0)) + 1)
        if top * top * max(x.shape[1], 1) >= 1 << 63:
            apart = apart.astype(object)
        apart = self.n * apart - rest
        return [d if d < 1 << 63 else None for d in (apart * apart).sum(1).tolist()]


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(fit: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of a list of whole numbers that ``of`` gives for some of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + of(_rows(batch.column(0))).astype(object)
        if isinstance(total, np.ndarray):
            sums = pa.array([str(v) for v in total.tolist()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), sums], names=["cell", "total"])

    parts = fit.mapInArrow(run, "cell long, total string")
    cells = parts.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("cell")
    return np.array([int(r.total) for r in cells.collect()], object)


def grid_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` packed as one column, and ``x``, the vector on the grid; null if it can't be used."""
    value = F.col(f"`{vector}`").cast("array<double>")
    whole = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    near = lambda c: F.greatest(F.least(c, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    grid = F.transform(value, lambda c: F.floor(near(c) * STEPS).cast("long") + SHIFT)
    return packed(rows, F.when(whole & (F.size(value) > 0), grid).alias("x"))


def fit_whitening(fit: DataFrame, most: int) -> Whitening:
    """Learn from all rows of ``fit (x)``, distinct grid vectors of one length."""
    n = fit.count()
    sums = _summed(fit, lambda x: x.sum(0)) if n else np.zeros(0, object)
    size = len(sums)
    middle = np.array([s // n for s in sums], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        y = x - middle
        top = int(np.abs(y).max(initial=0))
        exact = y.astype(float) if top * top * len(y) < _EXACT else y.astype(object)
        return (exact.T @ exact).astype(object)[np.triu_indices(size)]

    covariance = np.zeros((size, size))
    if n:
        rest = sums - n * middle.astype(object)
        total = np.zeros((size, size), object)
        total[np.triu_indices(size)] = np.array([int(v) for v in _summed(fit, lambda x: np.array([int(v) for v in products(x)], object))], object)
        upper = np.triu((n * total - np.outer(rest, rest)) / n**2).astype(float)
        covariance = upper + np.triu(upper, 1).T
    values, vectors = leading_components(covariance, most)
    return Whitening(n, sums, values, vectors, values / max(float(np.trace(covariance)), 1e-300))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest entry of the fitted vectors' whitened covariance minus the identity, as measured on all of them."""
    size = len(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            z = model(_rows(batch.column(0)))
            total += np.vstack([z.T @ z, z.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    if not size:
        return 0.0
    cells = fit.mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell")
    total = np.array([r.total for r in cells.collect()]).reshape(size + 1, size) / model.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def whitened(rows: DataFrame, vector: str = "embedding", most: int = 16) -> DataFrame:
    """Coordinates of every vector on the leading components, each scaled to variance 1.

    Entries are rounded down to a grid of 1/64. Every distinct grid vector counts once
    for the mean and the covariance, however many rows have it. Returns the columns of
    ``rows`` but for the vector, and for each of up to ``most`` components: its number
    ``component`` from 1, ``n`` distinct vectors, ``deviation`` (the exact sum over
    dimensions of ``(n * x - sum of x) ** 2``; null beyond a long), ``whitened``,
    ``explained`` (its share of the variance) and ``identity_error`` (how far the
    whitened covariance is from the identity, at most). Result names replace columns of
    the input.

    Rows are left out whose vector is null, empty, holds null or non-finite entries, or
    is not of the most frequent length (of several, the longest). Components without
    variance are left out, so equal vectors alone give no rows. The covariance has the
    square of the dimension in entries and is the only table that the driver gets.
    """
    grid = grid_vectors(rows, vector).where("x is not null")
    sizes = grid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    grid = grid.where(F.size("x") == (sizes[0]["size"] if sizes else 0))
    fit = stored(grid.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, most)
    error = identity_error(fit, model)
    names = ("component", "n", "deviation", "whitened", "explained", "identity_error")
    size = len(model.values)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and size:
                x = _rows(batch.column(1))
                z = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * size), pa.array(shared.value(x).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.deviations(x), pa.int64()), z], names=["row", "deviation", "z"])

    schema = grid.select("row").schema.add("deviation", "long").add("z", ArrayType(DoubleType()))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    each = grid.mapInArrow(run, schema).select("row", "deviation", F.posexplode("z").alias("k", "value"))
    results = (F.col("k") + 1, F.lit(model.n).cast("long"), F.col("deviation"), F.col("value"), F.get(explained, F.col("k")), F.lit(error))
    return each.select(*unpacked(rows, (vector, *names)), *(c.alias(name) for c, name in zip(results, names, strict=True)))
