"""Whitening of embeddings: uncorrelated components of equal spread.

The covariance is never formed.  Each task reduces its centred vectors, block by block, to a
small triangular matrix with the same singular values (QR), and tasks' matrices are reduced
together until one is left.  :mod:`payrisk.llm.bidiagonal` finds its singular values and right
vectors, which are the directions of most variance.  Centring is exact, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.bidiagonal import right_singular
from payrisk.tables import materialize, read_table

#: Components that a vector keeps.
COMPONENTS = 32
#: Whole steps in 1, and the number that 0 becomes.
STEPS, ZERO = 64, 1_000_000
#: Vectors that are reduced together, and matrices that one task reduces to one.
ROWS, TOGETHER = 4_096, 8
LARGEST = 2**63 - 1


@dataclass(frozen=True)
class Whitening:
    """A fit: ``total`` vectors with these ``sums``, and directions as columns, with their variances."""

    total: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray

    def apply(self, steps: np.ndarray) -> np.ndarray:
        """Components of vectors given in whole steps: projected and brought to variance 1."""
        return (_deviations(steps, self.total, self.sums) / self.total) @ (self.directions / np.sqrt(self.variances))


def whole_steps(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector in whole ``steps``, for all rows whose vector can be used.

    Vectors that are null or empty or hold a null or non-finite component take no part, nor do
    those that are not as long as most (of equally common lengths, the smaller one counts).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size("embedding") > 0) & finite)
    width = kept.agg(F.mode(F.size("embedding"), True)).first()[0]
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS) + ZERO)
    return kept.where(F.size("embedding") == F.lit(width)).select("vec_id", steps.alias("steps"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _deviations(steps: np.ndarray, total: int, sums: np.ndarray) -> np.ndarray:
    return steps * total - sums


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield _matrix(batch["steps"].slice(start, ROWS))


def count_and_sums(steps: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors there are, and the sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums = 0, 0
        for part in _matrices(batches):
            total, sums = total + len(part), sums + part.sum(axis=0)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums), pa.array([total] * len(sums))], ["at", "sum", "n"])

    rows = steps.mapInArrow(add, "at int, sum long, n long").groupBy("at").agg(F.sum("sum"), F.sum("n")).orderBy("at").collect()
    return (rows[0][2] if rows else 0), np.array([r[1] for r in rows], np.int64)


def _reduced(parts: Iterator[np.ndarray]) -> np.ndarray:
    """The triangular matrix of all rows of ``parts``."""
    out = None
    for part in parts:
        out = np.linalg.qr(part if out is None else np.vstack([out, part]), mode="r")
    return out


def triangular(steps: DataFrame, total: int, sums: np.ndarray) -> np.ndarray:
    """A square matrix R so that R'R is the sum of x'x over all centred vectors x (one at least)."""
    width = len(sums)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _reduced(_deviations(part, total, sums) / total for part in _matrices(batches))
        if found is not None:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([found.tobytes()])], ["part", "r"])

    def read(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
        return (np.frombuffer(r.as_buffer()).reshape(-1, width) for r in column)

    def combine(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "r": [_reduced(read(rows["r"])).tobytes()]})

    parts = materialize(steps.mapInArrow(reduce, "part int, r binary"))
    while parts.agg(F.max("part")).first()[0]:
        group = F.floor(F.col("part") / TOGETHER).cast("int")
        parts = materialize(parts.withColumn("part", group).groupBy("part").applyInArrow(combine, "part int, r binary"))
    found = np.frombuffer(parts.first().r).reshape(-1, width)
    return np.vstack([found, np.zeros((width - len(found), width))])


def fit_whitening(steps: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The directions of most variance among vectors in whole steps; None if there are none.

    Directions without any variance are left out, as nothing can bring them to variance 1.
    """
    total, sums = count_and_sums(steps)
    if not total:
        return None
    values, directions = right_singular(triangular(steps, total, sums), components)
    kept = values[: directions.shape[1]]
    return Whitening(total, sums, directions, kept / total, kept / max(values.sum(), np.finfo(float).tiny))


def identity_error(steps: DataFrame, fit: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""
    k = len(fit.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square, plain = np.zeros((k, k)), np.zeros(k)
        for part in _matrices(batches):
            white = fit.apply(part)
            square, plain = square + white.T @ white, plain + white.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(k * k + k), pa.int32()), pa.array(np.append(square, plain))], ["at", "sum"])

    rows = steps.mapInArrow(products, "at int, sum double").groupBy("at").agg(F.sum("sum")).orderBy("at").collect()
    sums = np.array([r[1] for r in rows]) / fit.total
    mean = sums[k * k :]
    return float(np.abs(sums[: k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max(initial=0))


def _squared_sums(deviations: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row, or None where it is too large for a long."""
    if np.abs(deviations).max(initial=0) ** 2.0 * deviations.shape[1] < LARGEST:
        return (deviations**2).sum(axis=1).tolist()
    return [s if s <= LARGEST else None for s in (deviations.astype(object) ** 2).sum(axis=1)]


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten every usable vector; one row per vector and component, largest variance first.

    ``deviation`` is the vector's squared distance from the mean, times the squared number of
    vectors ``n``, and null where that does not fit into a long.  ``explained`` is the
    component's share of all variance.  See :func:`whole_steps` for the vectors that are left
    out; repeated rows stay.  Without any variance there are no components and so no rows.
    """
    steps = whole_steps(vectors)
    fit = fit_whitening(steps, components)
    if fit is None or not len(fit.variances):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    error, k = identity_error(steps, fit), len(fit.variances)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                given = _matrix(part["steps"])
                n, distance = len(given), pa.array(_squared_sums(_deviations(given, fit.total, fit.sums)), pa.int64())
                each = np.repeat(np.arange(n), k)
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)), pa.array(np.full(n * k, fit.total)),
                     distance.take(pa.array(each)), pa.array(fit.apply(given).ravel()), pa.array(np.tile(fit.shares, n)), pa.array(np.full(n * k, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return steps.mapInArrow(rows, WHITENED)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings below ``root``, whitened."""
    return whiten(read_table(spark, root, "embeddings"))
