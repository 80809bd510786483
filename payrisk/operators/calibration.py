"""Calibration: the rising curve that turns scores into probabilities with the least squared error.

Neighbouring scores whose observed rates do not rise are merged into blocks until the blocks'
rates do (isotonic regression).  Merging inside ranges of scores first and across them later
gives the same blocks, so tasks merge ranges in parallel and a last task joins what they leave.
That is little: of N rows, fewer than N^(2/3) blocks can have rising rates, as no two blocks
share a fraction and each needs as many rows as its fraction's denominator.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F

from payrisk.tables import materialize

#: Scores, or blocks of them, that one task merges.
TOGETHER = 500_000
#: Ranges of the curve that scores are sorted into before they look up their step.
LOOKUP_RANGES = 4096
_BLOCK = "low double, rows long, positives long"
_STEP = "step long, from_score double, to_score double, rows long, positives long, probability double"


def score_counts(rows: DataFrame, score_col: str = "score", label_col: str = "y") -> DataFrame:
    """Per distinct score: ``rows`` and ``positives``.  Rows without a score or label are left out."""
    known = rows.where(F.col(score_col).isNotNull() & ~F.isnan(score_col) & F.col(label_col).isNotNull())
    return known.groupBy(F.col(score_col).cast("double").alias("score")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(label_col) == 1, 1)).alias("positives"))


def merge_blocks(blocks: Iterator[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """Merge (lowest score, rows, positives), given in order, until each rate is above the last.

    Rates are compared as exact fractions.
    """
    out: list[tuple[float, int, int]] = []
    for block in blocks:
        while out and out[-1][2] * block[1] >= block[2] * out[-1][1]:
            low, rows, positives = out.pop()
            block = (low, rows + block[1], positives + block[2])
        out.append(block)
    return out


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[float, int, int]]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in ("low", "rows", "positives")), strict=True)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if found := merge_blocks(_read(batches)):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["low", "rows", "positives"])


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if found := merge_blocks(_read(batches)):
        lows, rows, positives = zip(*found, strict=True)
        columns = (range(1, len(found) + 1), (-math.inf, *lows[1:]), (*lows[1:], None), rows, positives,
                   [p / n for n, p in zip(rows, positives, strict=True)])
        kinds = (pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         [c.split()[0] for c in _STEP.split(", ")])


def fit_curve(counts: DataFrame, together: int = TOGETHER) -> DataFrame:
    """The calibration curve of a :func:`score_counts` table.

    One row per ``step``, numbered from 1, which holds for scores from ``from_score`` to below
    ``to_score`` (NULL for the last); together the steps cover all numbers.  ``probability`` rises from step to step
    and is the share of ``positives`` among the ``rows`` it was fitted to.
    """
    blocks = counts.select(F.col("score").alias("low"), "rows", "positives")
    size, before = blocks.count(), math.inf
    while together < size < before:
        ranges = math.ceil(size / together)
        blocks = materialize(blocks.repartitionByRange(ranges, "low").sortWithinPartitions("low").mapInArrow(_merge, _BLOCK))
        size, before = blocks.count(), size
    return blocks.repartition(1).sortWithinPartitions("low").mapInArrow(_number, _STEP)


def calibrate(rows: DataFrame, curve: DataFrame, score_col: str = "score", out: str = "probability") -> DataFrame:
    """Add the probability that a stored :func:`fit_curve` gives each score; NULL for NULL and NaN.

    Scores are first sorted into at most LOOKUP_RANGES ranges of steps, whose limits are all
    that the driver holds, and then meet the few steps of their range.
    """
    per_range = math.ceil(max(1, curve.count()) / LOOKUP_RANGES)
    starts = [r[0] for r in curve.where((F.col("step") - 1) % per_range == 0).select("from_score").orderBy("from_score").collect()]
    ranged = rows.withColumn("_score", F.col(score_col).cast("double"))
    if len(starts) > 1:
        ranged = Bucketizer(splits=[*starts, math.inf], inputCol="_score", outputCol="_range", handleInvalid="keep").transform(ranged)
    else:
        ranged = ranged.withColumn("_range", F.lit(0.0))
    steps = curve.select(F.floor((F.col("step") - 1) / per_range).cast("double").alias("_step_range"),
                         F.col("from_score").alias("_from"), F.col("to_score").alias("_to"), F.col("probability").alias("_p"))
    score = F.col("_score")
    here = (F.col("_range") == F.col("_step_range")) & ~F.isnan(score) & (score >= F.col("_from")) & (
        F.col("_to").isNull() | (score < F.col("_to")))
    return ranged.join(steps, here, "left").withColumn(out, F.col("_p")).drop("_score", "_range", "_step_range", "_from", "_to", "_p")


__all__ = ["calibrate", "fit_curve", "merge_blocks", "score_counts"]
