"""Whitening of embeddings: coordinates without mean and correlation, each of variance 1.

The leading eigenvectors of the covariance come from a block Jacobi-Davidson iteration. The
covariance matrix itself is never built: Spark multiplies it with a few vectors at a time, as sums of
centred products over the distinct embeddings. Only sums whose size depends on the number of
dimensions reach the driver, where the small projected problems are solved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlerate.sinks.files import stage_table

#: Vectors in one stored block, and steps of an inner solution.
BLOCK, INNER_STEPS = 4096, 2
#: How often the search space grows before the search fails, and how many rounds without progress end it near rounding errors.
ROUNDS, STALE = 200, 5
EPSILON = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of the distinct vectors that it was fitted on.

    ``sums`` are theirs for each dimension, exact for integers. ``components`` has a unit eigenvector in each column,
    by falling ``variances``; those without variance are left out. ``identity_error`` is the largest difference between the covariance of the whitened
    vectors and the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def coordinates(self, values: np.ndarray) -> np.ndarray:
        return _centred(values, self.n, self.sums) @ (self.components / np.sqrt(self.variances))


def is_usable(vector: Column) -> Column:
    """True for vectors that have entries, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _centred(values: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The rows without their mean; for integers, its whole part is taken off exactly."""
    if values.dtype == np.int64:
        return (values - sums // n) - (sums % n) / n
    return values - sums / n


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of integers or doubles; short ones end in zeros."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    kind = np.int64 if values.dtype.kind == "i" else np.float64
    if (lengths == dimensions).all():
        return values.astype(kind, copy=False).reshape(-1, dimensions)
    matrix = np.zeros((len(vectors), dimensions), kind)
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return matrix


def _sum_over(blocks: DataFrame, kind: np.dtype, dimensions: int, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of an array that ``function`` makes of each block of vectors."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column(0):
                part = np.asarray(function(np.frombuffer(data.as_py(), kind).reshape(-1, dimensions)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    # The same function on one empty block tells the shape and type.
    like = np.asarray(function(np.zeros((0, dimensions), kind)))
    sums = blocks.select("vectors").mapInArrow(parts, f"place long, value {'long' if like.dtype.kind == 'i' else 'double'}").groupBy("place").agg(F.sum("value"))
    out = np.zeros(like.size, like.dtype)
    for place, value in sums.collect():  # one number for each entry of the array
        out[place] = value
    return out.reshape(like.shape)


def fit(rows: DataFrame, vector: str, components: int = 16) -> Whitening:
    """The whitening of the distinct vectors among the rows' usable ones, each counted once.

    Vectors of integers are summed exactly. Shorter vectors than the longest end in zeros. There are fewer components if the vectors vary
    in fewer directions, none for fewer than two distinct vectors.
    """
    distinct = stage_table(rows.where(is_usable(F.col(vector))).select(F.col(vector).alias("vector")).distinct(), "distinct-vectors")
    dimensions = distinct.agg(F.max(F.size("vector"))).first()[0] or 0
    integral = distinct.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = np.dtype(np.int64 if integral else np.float64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                some = _matrix(batch.column(0)[start : start + BLOCK], dimensions)
                yield pa.RecordBatch.from_arrays([pa.array([len(some)]), pa.array([some.tobytes()], pa.binary())], ["n", "vectors"])

    blocks = stage_table(distinct.mapInArrow(pack, "n long, vectors binary"), "vector-blocks")
    n = blocks.agg(F.sum("n")).first()[0] or 0
    if not n:
        return Whitening(0, np.zeros(dimensions, kind), np.zeros((dimensions, 0)), np.zeros(0), 0.0, 0.0)
    sums = _sum_over(blocks, kind, dimensions, lambda x: x.sum(axis=0))
    total = float(_sum_over(blocks, kind, dimensions, lambda x: (_centred(x, n, sums) ** 2).sum())) / n

    def product(vectors: np.ndarray) -> np.ndarray:
        """The covariance matrix times the given columns."""

        def part(x: np.ndarray) -> np.ndarray:
            x = _centred(x, n, sums)
            return x.T @ (x @ vectors)

        return _sum_over(blocks, kind, dimensions, part) / n

    values, vectors = largest_eigenpairs(product, dimensions, components) if total else (np.zeros(0), np.zeros((dimensions, 0)))
    varied = values > dimensions * EPSILON * total
    found = Whitening(n, sums, vectors[:, varied], values[varied], total, 0.0)

    def moments(x: np.ndarray) -> np.ndarray:
        y = found.coordinates(x)
        return np.vstack([y.T @ y, y.sum(axis=0)])

    if not varied.any():
        return found
    squares = _sum_over(blocks, kind, dimensions, moments) / n
    covariance = squares[:-1] - np.outer(squares[-1], squares[-1])
    return Whitening(n, sums, found.components, found.variances, total, float(np.abs(covariance - np.eye(len(covariance))).max()))


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix, falling, and their vectors, by block Jacobi-Davidson.

    ``product`` multiplies the matrix with the columns it is given. The search space grows by approximate
    solutions of the correction equations. Pairs are locked, largest first, once their residual is down to rounding errors.
    """
    count = min(count, size)
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((size, count)))[0]
    images, best, stale = product(space), np.inf, 0
    for _ in range(ROUNDS):
        projected = space.T @ images
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, products = space @ turn, images @ turn
        residuals = products[:, :count] - vectors[:, :count] * values[:count]
        sizes, rounding = np.linalg.norm(residuals, axis=0), size * EPSILON * values[0]
        locked = int(np.argmax(sizes > rounding)) if (sizes > rounding).any() else count
        best, stale = (sizes.max(), 0) if sizes.max() < best / 2 else (best, stale + 1)
        if locked == count or space.shape[1] == size or (stale > STALE and sizes.max() < 1000 * rounding):
            return values[:count], vectors[:, :count]
        if space.shape[1] > 4 * count:  # start again from the best vectors
            vectors, products = vectors[:, : 2 * count], products[:, : 2 * count]
        space, images = vectors, products
        corrections = _correct(product, vectors[:, :count], values[locked:count], -residuals[:, locked:])
        for _ in range(2):  # once more for what rounding left
            corrections -= space @ (space.T @ corrections)
            corrections, weights, _ = np.linalg.svd(corrections, full_matrices=False)
            corrections = corrections[:, weights > EPSILON * size * max(weights[0], np.finfo(float).tiny)]
        corrections = corrections[:, : size - space.shape[1]]
        space, images = np.hstack([space, corrections]), np.hstack([images, product(corrections)])
    raise RuntimeError(f"the eigenvectors have not settled after {ROUNDS} rounds")


def _correct(product: Callable[[np.ndarray], np.ndarray], found: np.ndarray, values: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Approximate solutions x of (A - value) x = target, outside the space of ``found``, by a few steps of MINRES.

    All columns share each multiplication; every one has its own rotations.
    """

    def outside(x: np.ndarray) -> np.ndarray:
        return x - found @ (found.T @ x)

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast_shapes(np.shape(a), np.shape(b))), where=b != 0)

    target = outside(target)
    beta = np.linalg.norm(target, axis=0)
    now, before = ratio(target, beta), np.zeros_like(target)
    solution, step, last_step = (np.zeros_like(target) for _ in range(3))
    rest, cosine, last_cosine = beta, np.ones_like(beta), np.ones_like(beta)
    sine, last_sine = np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        image = outside(product(now) - now * values)
        alpha = (now * image).sum(axis=0)
        image -= now * alpha + before * beta
        next_beta = np.linalg.norm(image, axis=0)
        delta = cosine * alpha - last_cosine * sine * beta
        length = np.hypot(delta, next_beta)
        new_step = ratio(now - last_step * (last_sine * beta) - step * (sine * alpha + last_cosine * cosine * beta), length)
        last_cosine, cosine, last_sine, sine = cosine, ratio(delta, length), sine, ratio(next_beta, length)
        solution += new_step * (cosine * rest)
        rest = -sine * rest
        last_step, step, before, now, beta = step, new_step, now, ratio(image, next_beta), next_beta
    return solution


def whitened(vector: Column, model: Whitening) -> Column:
    """A vector's coordinates along the model's components, as an array; NULL for vectors that aren't usable.

    Entries beyond the model's dimensions count for nothing.
    """

    @F.arrow_udf("array<double>")
    def coordinates(vectors: pa.Array) -> pa.Array:
        values = model.coordinates(_matrix(vectors, len(model.sums)))
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())

    return F.when(is_usable(vector), coordinates(F.when(is_usable(vector), F.slice(vector, 1, len(model.sums)))))
