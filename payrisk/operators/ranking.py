"""Exact global ranks, running totals and quantiles without a single-partition window.

A window with no partition key moves every row into one task.  Ranking all payments by
score, or walking a precision-recall curve over every distinct score, needs exactly such
an ordering, so these operators use two levels instead:

1. A count fixes the number of buckets, about one per ``rows_per_bucket`` rows.  When
   more than one is needed, a second job samples approximate quantiles of the ordering
   column (and of the tie-break column) to cut the order into buckets; a value frequent
   enough to fill a bucket gets a bucket of its own, split further by tie-break ranges.
2. Each row gets its bucket with ``Bucketizer`` (a binary search on the JVM).  Per-bucket
   totals form a table of at most ``groups x buckets`` rows; a window over that small
   table gives each bucket the totals of all buckets before it.
3. A window partitioned by (group, bucket) runs the totals inside each bucket and adds
   the bucket's offset.

The sampled boundaries only balance the work: bucket assignment is monotone in the
order, so results are exact whatever the sample.  Only the boundary list (at most
``max_buckets`` numbers) passes through the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, functions as F

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096
BROADCAST_ROWS = 2_000_000
_ACCURACY = 20_000


def _splits(cuts: list[float], own: list[float]) -> list[float]:
    """Bucketizer splits from cut points, giving each value in ``own`` a bucket of its own."""
    pts = {float(c) for c in cuts if c is not None and not math.isnan(c) and not math.isinf(c)}
    for v in own:
        if v is None or math.isnan(v) or math.isinf(v):
            continue
        pts.add(float(v))
        nxt = math.nextafter(float(v), math.inf)
        if not math.isinf(nxt):
            pts.add(nxt)
    return [-math.inf] + sorted(pts) + [math.inf]


def running_totals(
    df: DataFrame,
    order_col: str,
    sums: dict[str, Column],
    descending: bool = True,
    tiebreak: str | None = None,
    group_cols: list[str] | tuple = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` over rows ordered within each group.

    Rows are ordered by ``order_col`` (descending by default), then by ``tiebreak``
    ascending.  ``(order_col, tiebreak)`` should be unique within a group for the sums to
    be deterministic.  ``order_col`` must be a non-NULL numeric column.  The output has
    every input row once, plus one column per key of ``sums``.
    """
    group_cols = list(group_cols)
    sum_names = list(sums)
    stats = [F.count(F.lit(1)).alias("n")]
    if group_cols:
        stats.append(F.approx_count_distinct(F.struct(*group_cols)).alias("g"))
    row = df.agg(*stats).first()
    n = int(row["n"] or 0)
    groups = max(1, int(row["g"] or 1) if group_cols else 1)
    buckets = max(1, min(max_buckets, math.ceil(n / rows_per_bucket)))

    cuts: list[float] = []
    heavy: list[float] = []
    sub_cuts: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        q = [F.percentile_approx(F.col(order_col).cast("double"), probs, _ACCURACY).alias("q")]
        if tiebreak:
            q.append(F.percentile_approx(F.col(tiebreak).cast("double"), probs, _ACCURACY).alias("tq"))
        qrow = df.agg(*q).first()
        cuts = [float(v) for v in (qrow["q"] or [])]
        if tiebreak:
            # A value at two or more cut points holds at least a bucket's worth of rows:
            # give it its own bucket and split that bucket by tie-break ranges.
            counts: dict[float, int] = {}
            for v in cuts:
                counts[v] = counts.get(v, 0) + 1
            heavy = [v for v, c in counts.items() if c >= 2]
            if heavy:
                sub_cuts = [float(v) for v in (qrow["tq"] or [])]

    splits = _splits(cuts, heavy)
    if len(splits) > 2:
        b = Bucketizer(splits=splits, inputCol="_ord", outputCol="_bd", handleInvalid="keep")
        keyed = b.transform(df.withColumn("_ord", F.col(order_col).cast("double"))).drop("_ord")
    else:
        keyed = df.withColumn("_bd", F.lit(0.0))
    heavy_ids = sorted({splits.index(float(v)) for v in heavy if float(v) in splits})
    if heavy_ids and len(sub_cuts) > 0:
        tb = Bucketizer(splits=_splits(sub_cuts, []), inputCol="_tie", outputCol="_sbd", handleInvalid="keep")
        keyed = tb.transform(keyed.withColumn("_tie", F.col(tiebreak).cast("double"))).drop("_tie")
        keyed = keyed.withColumn("_sb", F.when(F.col("_bd").isin(heavy_ids), F.col("_sbd").cast("int"))
                                 .otherwise(F.lit(0))).drop("_sbd")
    else:
        keyed = keyed.withColumn("_sb", F.lit(0))
    keyed = keyed.withColumn("_b", F.col("_bd").cast("int")).drop("_bd")

    keys = group_cols + ["_b", "_sb"]
    order = [F.col(order_col).desc() if descending else F.col(order_col).asc()]
    if tiebreak:
        order.append(F.col(tiebreak).asc())
    if len(splits) <= 2:
        # One bucket per group: no offsets to add.
        upto = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return keyed.withColumns({k: F.sum(v).over(upto) for k, v in sums.items()}).drop("_b", "_sb")
    totals = keyed.groupBy(*keys).agg(*[F.sum(v).alias(k) for k, v in sums.items()])
    bucket_order = [F.col("_b").desc() if descending else F.col("_b").asc(), F.col("_sb").asc()]
    before = Window.partitionBy(*group_cols).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"_o_{k}") for k in sum_names],
    )
    table_rows = groups * (buckets + len(heavy) * max(1, len(sub_cuts) + 1) + 1)
    if table_rows <= broadcast_rows:
        offsets = F.broadcast(offsets)
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        cond = c if cond is None else cond & c
    joined = keyed.join(offsets, cond, "inner").drop(*[f"_k{i}" for i in range(len(keys))])

    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumns({k: F.sum(v).over(upto) + F.col(f"_o_{k}") for k, v in sums.items()})
    return out.drop("_b", "_sb", *[f"_o_{k}" for k in sum_names])


def rank_rows(
    df: DataFrame,
    score_col: str = "score",
    tiebreak: str = "txn_id",
    group_cols: list[str] | tuple = (),
    positive: Column | None = None,
    descending: bool = True,
    **kw,
) -> DataFrame:
    """Add ``rank`` (1-based, by score then tie-break) and, with ``positive``, ``cum_pos``:
    the number of positive rows ranked at or above each row."""
    sums = {"rank": F.lit(1).cast("long")}
    if positive is not None:
        sums["cum_pos"] = positive.cast("long")
    return running_totals(df, score_col, sums, descending, tiebreak, group_cols, **kw)


def top_share(df: DataFrame, share: float, score_col: str = "score", group_cols: list[str] | tuple = ()) -> DataFrame:
    """All rows that can be among the top ``share`` of their group by score, and few others.

    The cut is an approximate percentile, set lower than asked by twice its greatest error, so
    ranking what is left gives the same top rows as ranking everything.  A group's top row
    always stays, and so do all rows tied with the cut.  The cuts, one row a group, go to the
    rows, so that no group's rows have to meet in one task.
    """
    cut = F.percentile_approx(score_col, F.lit(max(0.0, 1.0 - share - 2.0 / _ACCURACY)), F.lit(_ACCURACY)).alias("_cut")
    cuts = df.groupBy(*[F.col(g).alias(f"_c{i}") for i, g in enumerate(group_cols)]).agg(cut)
    above = F.col(score_col) >= F.col("_cut")
    for i, g in enumerate(group_cols):
        above = above & F.col(g).eqNullSafe(F.col(f"_c{i}"))
    return df.join(F.broadcast(cuts), above).select(*df.columns)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: list[float],
    group_cols: list[str] | tuple = (),
    **kw,
) -> DataFrame:
    """Linearly interpolated quantiles, exactly as NumPy's default method.

    For sorted non-NULL values ``s_0 .. s_{n-1}`` and probability q, position
    ``p = q (n - 1)`` gives ``s_floor(p) + (p - floor(p)) (s_ceil(p) - s_floor(p))``.
    Returns one row per group with a non-NULL value: the group columns, ``n`` and one
    column ``q_<i>`` per probability, in order.  Values are first reduced to distinct
    values with their counts, so heavy ties cost nothing.
    """
    group_cols = list(group_cols)
    vals = df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col).cast("double"))) \
        .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_totals(vals, value_col, {"_cum": F.col("_c")}, descending=False, group_cols=group_cols, **kw)
    totals = vals.groupBy(*group_cols).agg(F.sum("_c").alias("n"))
    pos = []
    for i, q in enumerate(probs):
        p = F.lit(float(q)) * (F.col("n") - 1)
        pos += [F.floor(p).alias(f"_lo{i}"), F.ceil(p).alias(f"_hi{i}"), (p - F.floor(p)).alias(f"_fr{i}")]
    targets = totals.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], "n", *pos)
    cond = F.lit(True)
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    j = cum.join(targets, cond, "inner")
    start = F.col("_cum") - F.col("_c")
    aggs = []
    for i in range(len(probs)):
        lo = F.max(F.when((start <= F.col(f"_lo{i}")) & (F.col(f"_lo{i}") < F.col("_cum")), F.col(value_col)))
        hi = F.max(F.when((start <= F.col(f"_hi{i}")) & (F.col(f"_hi{i}") < F.col("_cum")), F.col(value_col)))
        aggs += [lo.alias(f"_vlo{i}"), hi.alias(f"_vhi{i}"), F.first(f"_fr{i}").alias(f"_f{i}")]
    picked = j.where(
        F.greatest(*[((start <= F.col(f"_lo{i}")) & (F.col(f"_lo{i}") < F.col("_cum"))) |
                     ((start <= F.col(f"_hi{i}")) & (F.col(f"_hi{i}") < F.col("_cum")))
                     for i in range(len(probs))] + [F.lit(False)])
    ).groupBy(*[f"_g_{g}" for g in group_cols]).agg(F.first("n").alias("n"), *aggs)
    out = [F.col(f"_g_{g}").alias(g) for g in group_cols] + [F.col("n")]
    for i in range(len(probs)):
        lo, hi = F.col(f"_vlo{i}").cast("double"), F.col(f"_vhi{i}").cast("double")
        out.append((lo + F.col(f"_f{i}") * (hi - lo)).alias(f"q_{i}"))
    return picked.select(*out)
