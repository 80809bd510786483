"""Search a table of vectors with many queries, block of vectors by block of queries.

Vectors are dealt into segments and queries into groups, both of bounded size.  Every segment
meets every group in one task, which returns the segment's best for each query; the best of
all segments follow from those.  No task and no broadcast holds a whole side.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.tables import materialize

#: Vectors of one segment and queries of one group, on average.
SEGMENT, GROUP = 16_384, 4_096
#: Bits of the parts in which large whole numbers are multiplied.
PART_BITS = 16
#: Ids and vectors of a segment, ids and vectors of queries -> query ids, vector ids, scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors whose components are all finite numbers.

    Of rows that share an id, the smallest vector counts.  Rows without an id are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return kept.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(lengths), lengths.max(initial=1)))
    out[np.arange(out.shape[1])[None, :] < lengths[:, None]] = values
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of every row of ``a`` with every row of ``b``, whole numbers held as doubles.

    They are exact longs.  Numbers too large for sums of doubles are multiplied in parts of
    PART_BITS bits; a product beyond the longs becomes the nearest long.
    """
    rough = a @ b.T
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return rough.astype(np.int64)

    def parts(x: np.ndarray) -> list[np.ndarray]:
        out = []
        for _ in range(0, 64, PART_BITS):
            high = np.floor(x / 2**PART_BITS)
            out.append(x - high * 2**PART_BITS)
            x = high
        return out

    total = np.zeros(rough.shape, np.uint64)
    for i, x in enumerate(parts(a)):
        for j, y in enumerate(parts(b)):
            if (i + j) * PART_BITS < 64:
                total += (x @ y.T).astype(np.uint64) << np.uint64((i + j) * PART_BITS)
    ends = np.iinfo(np.int64)
    return np.where(rough >= 2.0**63, ends.max, np.where(rough < -(2.0**63), ends.min, total.view(np.int64)))


def best_matches(vectors: DataFrame, every: int, k: int, search: Search, score_type: str) -> DataFrame:
    """For each vector whose id is divisible by ``every``, its ``k`` best among all others.

    Returns query_id, rank from 1, vec_id and score; equal scores go by the smaller vec_id.
    """
    known = materialize(usable(vectors))
    is_query = F.col("vec_id") % every == 0
    total, asked = known.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    segments, groups = max(1, ceil(total / SEGMENT)), max(1, ceil(asked / GROUP))
    place = lambda name, n: F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(n)).cast("int").alias(name)
    each = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    data = known.select("*", place("segment", segments)).select("*", each("query_group", groups))
    queries = known.where(is_query).select("*", place("query_group", groups)).select("*", each("segment", segments))

    def meet(rows: pa.Table, asking: pa.Table) -> pa.Table:
        if rows.num_rows and asking.num_rows:
            found = search(rows["vec_id"].to_numpy(), *_pair(rows, asking))
        else:
            found = ([], [], [])
        kind = pa.int64() if score_type == "long" else pa.float64()
        return pa.table([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), kind), strict=True)], names=["query_id", "vec_id", "score"])

    def _pair(rows: pa.Table, asking: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = same_width(matrix(rows["embedding"]), matrix(asking["embedding"]))
        return a, asking["vec_id"].to_numpy(), b

    found = data.groupBy("segment", "query_group").cogroup(queries.groupBy("segment", "query_group")).applyInArrow(
        meet, f"query_id long, vec_id long, score {score_type}"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
