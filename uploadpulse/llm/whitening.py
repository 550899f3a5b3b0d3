"""Whitening of vectors: uncorrelated components of variance one, largest variance first.

The components are the leading eigenvectors of the vectors' covariance, found by
the Jacobi-Davidson method. The covariance is never built: each step multiplies it with a
narrow block of directions in one distributed pass, in which Spark centres the vectors before
multiplying and adds up the parts of all tasks. Only blocks with one row
for each dimension reach the driver.

* Rayleigh-Ritz on the searched subspace gives approximate eigenpairs.
* For each pair that is not exact yet, the projected correction equation is
  solved roughly by a few MINRES steps, all pairs in the same passes, and
  its solution widens the subspace.
* Pairs exact to double precision are locked, until all are.

A vector takes part if it is not null, holds no null or non-finite component and has
the most common length (the longest of several). Components without variance
are left out, so fewer may come back than asked for. Without vectors there are none.
Repeated vectors count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uploadpulse.llm.common import cut_lineage

MINRES_STEPS = 3
#: The subspace is cut back to its best directions beyond this many for each component asked for.
WIDEST = 8
#: A residual within this many rounding errors of the largest eigenvalue is zero to double precision.
ROUNDING = 100
MOST_ROUNDS = 500

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation. ``components`` has a column for each one; ``sums`` add up the ``n`` fitted vectors."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _summed(vectors: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Adds up ``part`` of all rows; each task sends one value for each place of the result."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column(0), dimensions)) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    rows = vectors.mapInArrow(parts, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    result = np.zeros(len(rows))
    for row in rows:
        result[row.place] = row.value
    return result


def covariance_product(vectors: DataFrame, n: int, sums: np.ndarray) -> Product:
    """Multiplies the covariance (divisor ``n``) with a block of directions in one pass over the vectors."""
    def product(block: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = (rows * n - sums) / n  # exact for integers before the division
            return centred.T @ (centred @ block)

        return _summed(vectors, len(sums), part).reshape(block.shape) / n

    return product


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """The directions of a block that are new, orthogonal to each other and to ``against``."""
    for _ in range(2):  # twice is enough to lose the rounding errors of the first time
        block = block - against @ (against.T @ block)
        block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    new = left[:, sizes > 1e-8]
    return new - against @ (against.T @ new)


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of A x = b for every column b, each by its own MINRES recurrence, one product a step for all."""
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    rest, solution = beta.copy(), np.zeros_like(right)
    vector, vector_before = right / np.maximum(beta, tiny), np.zeros_like(right)
    step_1, step_2 = np.zeros_like(right), np.zeros_like(right)
    cos, cos_before, sin, sin_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    beta = np.zeros_like(beta)
    for _ in range(steps):
        image = product(vector)
        alpha = (vector * image).sum(0)
        image = image - alpha * vector - beta * vector_before
        beta_next = np.linalg.norm(image, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        length = np.maximum(np.hypot(diagonal, beta_next), tiny)
        step = (vector - sin_before * beta * step_2 - (sin * alpha + cos_before * cos * beta) * step_1) / length
        cos_before, cos, sin_before, sin = cos, diagonal / length, sin, beta_next / length
        solution = solution + cos * rest * step
        rest = -sin * rest
        step_1, step_2 = step, step_1
        vector_before, vector, beta = vector, image / np.maximum(beta_next, tiny), beta_next
    return solution


def leading_eigenpairs(product: Product, dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their eigenvectors as columns."""
    count = min(count, dimensions)
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((dimensions, min(dimensions, 2 * count))))[0]
    image, locked = product(space), 0
    for _ in range(MOST_ROUNDS):
        values, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        turn = turn[:, ::-1]
        space, image, values = space @ turn, image @ turn, values[::-1]
        vectors = space[:, :count]
        residuals = image[:, :count] - vectors * values[:count]
        exact = np.linalg.norm(residuals, axis=0) <= ROUNDING * np.finfo(float).eps * max(values[0], 0)
        while locked < count and exact[locked]:
            locked += 1
        if locked == count or space.shape[1] == dimensions:
            return values[:count], vectors
        if space.shape[1] + count > max(WIDEST * count, 3 * count):
            space, image = space[:, :2 * count], image[:, :2 * count]
        open_values = values[locked:count]

        def project(block: np.ndarray, found: np.ndarray = vectors) -> np.ndarray:
            return block - found @ (found.T @ block)

        def shifted(block: np.ndarray, values: np.ndarray = open_values) -> np.ndarray:
            return project(product(project(block)) - values * block)

        corrections = minres(shifted, -project(residuals[:, locked:]), MINRES_STEPS)
        new = _orthonormal(np.hstack([corrections, residuals[:, locked:]])[:, :dimensions - space.shape[1]], space)
        if not new.shape[1]:
            return values[:count], vectors
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"{count - locked} eigenpairs did not reach double precision")


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector takes part."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.coalesce(finite & (F.size(column) > 0), F.lit(False)))
    common = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    return rows.where(F.size(column) == F.lit(common[0]["size"] if common else 0))


def fit(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Learns the whitening of all vectors of a column. They should come from :func:`usable_vectors`."""
    rows = cut_lineage(vectors.select(F.col(column).cast("array<double>").alias("vector")))
    first = rows.select(F.size("vector")).first()
    if first is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    dimensions, n = first[0], rows.count()
    sums = _summed(rows, dimensions, lambda x: x.sum(0))
    total = float(_summed(rows, dimensions, lambda x: (((x * n - sums) / n) ** 2).sum(0)).sum() / n)
    values, found = leading_eigenpairs(covariance_product(rows, n, sums), dimensions, components)
    real = values > ROUNDING * np.finfo(float).eps * max(values[0], 0)
    return Whitening(n, sums, found[:, real], values[real], total)


def transform(vector: Column, fitted: Whitening) -> Column:
    """A vector's whitened components, as an array."""
    n, sums, scaled = fitted.n, fitted.sums, fitted.components / np.sqrt(fitted.variances)

    @F.arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        result = ((_matrix(vectors, len(sums)) * n - sums) / n) @ scaled
        ends = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(ends, result.ravel())

    return whitened(vector.cast("array<double>"))


def identity_error(vectors: DataFrame, column: str) -> float:
    """How far the covariance of whitened vectors is from the identity, at its largest entry; 0 without vectors."""
    rows = vectors.select(column)
    first = rows.select(F.size(column)).first()
    if first is None or not first[0]:
        return 0.0
    k, n = first[0], rows.count()
    mean = _summed(rows, k, lambda x: x.sum(0)) / n
    covariance = _summed(rows, k, lambda x: (x - mean).T @ (x - mean)).reshape(k, k) / n
    return float(np.abs(covariance - np.eye(k)).max())
