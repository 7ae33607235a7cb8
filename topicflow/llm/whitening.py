"""Whitening of embeddings: principal components found by Golub-Kahan-Lanczos bidiagonalisation.

The matrix X of centred rows stays distributed; the driver sees vectors of one row's length
only. Each step needs a product Xy and a product of its result with the transpose of X. A left
vector u is never stored, since it always is Xy for a known y: tasks compute Xy block by
block, multiply it back at once, and send one sum. Every new left and right vector is made
orthogonal to all earlier ones, twice. The singular values of the small bidiagonal matrix are
those of X, and its right singular vectors turn the right vectors into components.

As many steps as there are dimensions find every component to full precision, equal
deviations included.

Vectors hold whole numbers (fixed-point values), so counts, sums and means are exact in
whatever order tasks report, and a large common offset costs no precision.

Defined cases: vectors that are null, hold null or numbers of 2**52 or more, or have another
length than most, are left out; repeated vectors count once in the fit and each row gets its
result back; directions without any deviation are no components, so a table of equal vectors
has none and gives no rows, like an empty one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.checkpoints import materialize

COMPONENTS = 16
NO_DEVIATION = 1e-10  # singular values below this share of the largest are rounding errors
LARGEST = 1 << 52
ROWS_AT_ONCE = 1000  # their sum of numbers below LARGEST still fits a long


@dataclass(frozen=True)
class Whitening:
    """What a fit found: count and sums of the distinct vectors, unit components in columns,
    the variance along each, and the variance of all dimensions together."""

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean, whose whole part is taken off before rounding to doubles."""
        return _centred(vectors, self.count, self.sums)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates along the components, with unit variance each."""
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact squared distance of ``count`` times each vector from ``sums``; null beyond a long."""
        whole, rest = _mean(self.count, self.sums)
        fits = (self.centred(vectors) ** 2).sum(1) * float(self.count) ** 2 < 2.0 ** 63 * (1 - 1e-9)
        exact = np.where(fits[:, None], vectors - whole, 0) * self.count - np.where(fits[:, None], rest, 0)
        return [int(total) if fit else None for total, fit in zip((exact ** 2).sum(1), fits)]


def _mean(count: int, sums: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The mean as whole numbers and the remainders of the division."""
    parts = [divmod(total, count) for total in sums]
    return np.array([whole for whole, _ in parts], np.int64), np.array([rest for _, rest in parts], np.int64)


def _centred(vectors: np.ndarray, count: int, sums: tuple[int, ...]) -> np.ndarray:
    whole, rest = _mean(count, sums)
    return (vectors - whole) - rest / count


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def usable(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows whose vector can be used, and the number of dimensions (0 if there are none)."""
    clean = vectors.filter(F.coalesce(F.size(column), F.lit(0)) > 0).filter(
        F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)))
    length = clean.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (clean.filter(F.size(column) == length["length"]), length["length"]) if length else (clean, 0)


def _blocks(vectors: DataFrame, column: str, dimensions: int) -> DataFrame:
    """The distinct vectors, many to a row as raw bytes, written once: each step reads them."""

    def pack(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                block = _matrix(batch.column(0).slice(i, ROWS_AT_ONCE), dimensions)
                yield pa.RecordBatch.from_arrays([pa.array([block.astype("<i8").tobytes()], pa.binary())], ["block"])

    return materialize(vectors.select(column).distinct().mapInArrow(pack, "block binary"))


def _total(blocks: DataFrame, dimensions: int, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``of_block`` (an array of doubles or longs) over all blocks: one array from each
    task, added up in one more."""

    def add(batches, read):
        total = None
        for batch in batches:
            for value in batch.column(0):
                found = read(value)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype("<f8").tobytes()], pa.binary())], ["sum"])

    def of_task(batches):
        return add(batches, lambda v: of_block(np.frombuffer(v.as_py(), "<i8").reshape(-1, dimensions)))

    def of_all(batches):
        return add(batches, lambda v: np.frombuffer(v.as_py(), "<f8"))

    sums = blocks.mapInArrow(of_task, "sum binary").repartition(1).mapInArrow(of_all, "sum binary")
    return np.frombuffer(sums.collect()[0]["sum"], "<f8")


def _count_and_sums(blocks: DataFrame, dimensions: int) -> tuple[int, tuple[int, ...]]:
    """Number of vectors and exact sum of each dimension."""

    def sums(batches):
        for batch in batches:
            for value in batch.column(0):
                block = np.frombuffer(value.as_py(), "<i8").reshape(-1, dimensions)
                yield pa.RecordBatch.from_arrays([pa.array([-1, *range(dimensions)], pa.int32()),
                                                  pa.array([len(block), *block.sum(0)], pa.int64())], ["dimension", "part"])

    rows = (blocks.mapInArrow(sums, "dimension int, part long")
            .groupBy("dimension").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect())
    found = {r["dimension"]: int(r["total"]) for r in rows}
    return found[-1], tuple(found[i] for i in range(dimensions))


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], dimensions: int,
                  seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V (columns) and the bidiagonal matrix B with XV = UB.

    ``product`` maps y to the product of Xy with the transpose of X, and to the squared length of Xy.
    """
    random = np.random.default_rng(seed)
    right = np.zeros((dimensions, 0))
    sources = np.zeros((dimensions, 0))  # y of each left vector Xy
    images = np.zeros((dimensions, 0))  # its product with the transpose of X
    small = np.zeros((dimensions, dimensions))

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right @ (right.T @ v)
        return v

    v, beta = random.standard_normal(dimensions), 0.0
    v /= np.linalg.norm(v)
    for step in range(dimensions):
        right = np.column_stack([right, v])
        y = v - beta * sources[:, -1] if step else v
        for _ in range(2):
            y = y - sources @ (images.T @ y)
        image, squared = product(y)
        alpha = np.sqrt(squared)
        if alpha <= NO_DEVIATION * np.abs(small).max(initial=0) or alpha == 0:  # the rows do not vary along y
            alpha, y, image = 0.0, np.zeros(dimensions), np.zeros(dimensions)
        else:
            y, image = y / alpha, image / alpha
        sources, images = np.column_stack([sources, y]), np.column_stack([images, image])
        small[step, step] = alpha
        if step + 1 < dimensions:
            rest = orthogonal(image - alpha * v)
            beta = np.linalg.norm(rest)
            if beta <= NO_DEVIATION * np.abs(small).max() or beta == 0:  # these vectors are complete: begin anew beside them
                rest, beta = orthogonal(random.standard_normal(dimensions)), 0.0
            v = orthogonal(rest / np.linalg.norm(rest))
            v /= np.linalg.norm(v)
            small[step, step + 1] = beta
    return right, small


def fit_whitening(blocks: DataFrame, dimensions: int, components: int = COMPONENTS) -> Whitening:
    """Leading principal components of the distinct vectors in ``blocks``."""
    count, sums = _count_and_sums(blocks, dimensions)

    def product(y: np.ndarray) -> tuple[np.ndarray, float]:
        def of_block(block: np.ndarray) -> np.ndarray:
            rows = _centred(block, count, sums)
            along = rows @ y
            return np.append(along @ rows, along @ along)

        found = _total(blocks, dimensions, of_block)
        return found[:-1], found[-1]

    right, small = bidiagonalise(product, dimensions)
    _, deviations, turned = np.linalg.svd(small)
    kept = min(components, int((deviations > NO_DEVIATION * deviations[0]).sum()))
    return Whitening(count, sums, right @ turned[:kept].T, deviations[:kept] ** 2 / count, float((deviations ** 2).sum()) / count)


def whiten(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``column`` holds arrays of longs. Returns the id, component, n (distinct vectors fitted),
    deviation (exact: squared distance of n times the vector from the sum of all), whitened
    (coordinate along the component, unit variance), explained (share of all variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity).
    """
    schema = (f"`{id_column}` {vectors.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    rows, dimensions = usable(vectors.select(id_column, column), column)
    if not dimensions:
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = _blocks(rows, column, dimensions)
    fit = fit_whitening(blocks, dimensions, components)
    kept = len(fit.variances)

    def covariance(block: np.ndarray) -> np.ndarray:
        found = fit.apply(block)
        return (found.T @ found).ravel()

    error = 0.0
    if kept:
        error = float(np.abs(_total(blocks, dimensions, covariance).reshape(kept, kept) / fit.count - np.eye(kept)).max())

    def project(batches):
        for batch in batches:
            for i in range(0, batch.num_rows if kept else 0, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                block = _matrix(part.column(1), dimensions)
                row = np.repeat(np.arange(len(block)), kept)
                every = len(row)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(block))),
                    pa.array(np.full(every, fit.count)),
                    pa.array(fit.deviations(block), pa.int64()).take(pa.array(row)),
                    pa.array(fit.apply(block).ravel()),
                    pa.array(np.tile(fit.variances / fit.total_variance, len(block))),
                    pa.array(np.full(every, error)),
                ], [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(id_column, column).mapInArrow(project, schema)
