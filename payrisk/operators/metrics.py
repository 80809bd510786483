"""Exact ranking metrics over (score, label) rows, optionally per group.

All metrics come from one *score table*: a row per distinct (group, score) with the
positives ``p`` and negatives ``n`` at that score, their running totals ``tp`` and ``fp``
from the highest score down, and the group totals ``pos_total`` and ``neg_total``.  It is built with the
two-level running totals of :mod:`payrisk.operators.ranking`, so no step moves all rows
of a group into one task.  Pair counts for ROC-AUC are summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from payrisk.operators.ranking import rank_rows, running_totals, top_share


def _gcond(group_cols, prefix):
    cond = F.lit(True)
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"{prefix}{g}"))
    return cond


def group_totals(rows: DataFrame, label_col: str = "y", group_cols=()) -> DataFrame:
    """Per group: rows ``n_rows``, positives ``pos_total`` and negatives ``neg_total``."""
    return rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(label_col) == 1, 1)).alias("pos_total"),
        F.count(F.when(F.col(label_col) == 0, 1)).alias("neg_total"),
    )


def score_table(rows: DataFrame, score_col: str = "score", label_col: str = "y", group_cols=(), **kw) -> DataFrame:
    """Distinct scores with ``pos``, ``neg``, cumulative ``tp``, ``fp`` (score >= t) and totals ``pos_total``, ``neg_total``."""
    group_cols = list(group_cols)
    per_score = rows.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        F.count(F.when(F.col(label_col) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label_col) == 0, 1)).alias("neg"),
    )
    cum = running_totals(per_score, "score", {"tp": F.col("pos"), "fp": F.col("neg")},
                         descending=True, group_cols=group_cols, **kw)
    tot = per_score.groupBy(*group_cols).agg(F.sum("pos").alias("pos_total"), F.sum("neg").alias("neg_total")) \
        .select(*[F.col(g).alias(f"_t_{g}") for g in group_cols], "pos_total", "neg_total")
    return cum.join(tot, _gcond(group_cols, "_t_"), "inner").drop(*[f"_t_{g}" for g in group_cols])


def _ratio(num, den):
    return F.when(den != 0, num / den)


def roc_curve(table: DataFrame, group_cols=()) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score plus the origin row with a NULL threshold."""
    group_cols = list(group_cols)
    pts = table.select(*group_cols, F.col("score").alias("threshold"),
                       _ratio(F.col("fp").cast("double"), F.col("neg_total")).alias("fpr"),
                       _ratio(F.col("tp").cast("double"), F.col("pos_total")).alias("tpr"))
    origin = table.select(*group_cols).distinct() if group_cols else table.sparkSession.range(1).select()
    origin = origin.select(*group_cols, F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(origin)


def pr_curve(table: DataFrame, group_cols=()) -> DataFrame:
    """(threshold, precision, recall) per distinct score plus the end row (NULL, 1, 0)."""
    group_cols = list(group_cols)
    pts = table.select(*group_cols, F.col("score").alias("threshold"),
                       (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                       _ratio(F.col("tp").cast("double"), F.col("pos_total")).alias("recall"))
    end = table.select(*group_cols).distinct() if group_cols else table.sparkSession.range(1).select()
    end = end.select(*group_cols, F.lit(None).cast("double").alias("threshold"),
                     F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def auc_and_ap(table: DataFrame, group_cols=()) -> DataFrame:
    """Per group: ``positives``, ``negatives``, ``roc_auc`` and ``average_precision``.

    ROC-AUC counts (positive, negative) pairs ordered correctly, ties as one half:
    ``sum(n (2 tp - p)) / (2 P N)``, summed exactly.  Average precision is the step-wise
    ``sum(p * tp / (tp + fp)) / P``.  Either is NULL when undefined.
    """
    pairs = F.col("neg").cast("decimal(20,0)") * (F.col("tp") * 2 - F.col("pos")).cast("decimal(20,0)")
    agg = table.groupBy(*group_cols).agg(
        F.first("pos_total").alias("positives"),
        F.first("neg_total").alias("negatives"),
        F.sum(pairs).alias("_pairs"),
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap"),
    )
    den = F.col("positives").cast("double") * F.col("negatives").cast("double") * 2.0
    return agg.select(
        *group_cols, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_pairs").cast("double") / den)
        .alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("_ap") / F.col("positives")).alias("average_precision"),
    )


def ranked_rows(rows: DataFrame, score_col="score", label_col="y", tiebreak="txn_id", group_cols=(), **kw) -> DataFrame:
    """Rows with ``rank`` (score descending, then tie-break) and ``cum_pos`` within each group."""
    return rank_rows(rows, score_col, tiebreak, group_cols, positive=(F.col(label_col) == 1).cast("int"), **kw)


def precision_recall_at_rates(
    rows: DataFrame,
    rates: list[float],
    rounding: str = "ceil",
    score_col="score",
    label_col="y",
    tiebreak="txn_id",
    group_cols=(),
    **kw,
) -> DataFrame:
    """Precision and recall of the top ``k = max(round(rate * n), 1)`` rows per group.

    ``rounding`` is ``"ceil"`` or ``"floor"``; ``rate * n`` is a double product.  Ranking
    is by score descending then tie-break ascending, so ties at the cut go to the smaller
    tie-break value.  hits counts positives among the first k rows (all rows when k > n);
    precision = hits / k; recall = hits / max(P, 1).  Per group and rate:
    ``rate, k, hits, precision, recall``.
    """
    group_cols = list(group_cols)
    spark = rows.sparkSession
    # Ranking starts at the top, so rows far below every cut are not needed.
    ranked = ranked_rows(top_share(rows, max(rates), score_col, group_cols), score_col, label_col, tiebreak, group_cols, **kw)
    tot = group_totals(rows, label_col, group_cols)
    rate_df = spark.createDataFrame([(float(r),) for r in rates], "rate double")
    rnd = F.ceil if rounding == "ceil" else F.floor
    ks = tot.crossJoin(F.broadcast(rate_df)).withColumn(
        "k", F.greatest(rnd(F.col("rate") * F.col("n_rows")).cast("long"), F.lit(1).cast("long"))
    ).withColumn("_at", F.least(F.col("k"), F.col("n_rows")))
    ks = ks.select(*[F.col(g).alias(f"_k_{g}") for g in group_cols], "rate", "k", "_at", "pos_total", "n_rows")
    hit = ranked.join(F.broadcast(ks), _gcond(group_cols, "_k_") & (F.col("rank") == F.col("_at")), "inner") \
        .select(*[F.col(f"_k_{g}").alias(g) for g in group_cols], "rate", F.col("cum_pos").alias("hits"))
    full = ks.select(*[F.col(f"_k_{g}").alias(g) for g in group_cols], "rate", "k", "pos_total", "n_rows") \
        .join(hit, group_cols + ["rate"], "left") if group_cols else \
        ks.select("rate", "k", "pos_total", "n_rows").join(hit, ["rate"], "left")
    hits = F.coalesce(F.col("hits"), F.lit(0)).cast("long")
    return full.select(
        *group_cols, "rate", "k", hits.alias("hits"),
        F.when(F.col("n_rows") > 0, hits / F.col("k")).alias("precision"),
        (hits / F.greatest(F.col("pos_total"), F.lit(1))).alias("recall"),
    )


def gains_curve(rows: DataFrame, score_col="score", label_col="y", tiebreak="txn_id", **kw) -> DataFrame:
    """Hits, precision, recall and lift when reviewing each whole percent of rows.

    ``k = max(ceil(pct * n / 100), 1)`` in exact integer arithmetic, at most n.
    """
    spark = rows.sparkSession
    ranked = ranked_rows(rows, score_col, label_col, tiebreak, **kw)
    tot = group_totals(rows, label_col).where(F.col("n_rows") > 0)
    pct = spark.range(1, 101).select(F.col("id").cast("int").alias("pct"))
    k = F.least(F.greatest(((F.col("pct") * F.col("n_rows") + 99) / 100).cast("long"), F.lit(1).cast("long")),
                F.col("n_rows"))
    ks = tot.crossJoin(pct).withColumn("k", k)
    hit = ranked.join(F.broadcast(ks.select("pct", F.col("k").alias("_k"))), F.col("rank") == F.col("_k")) \
        .select("pct", "cum_pos")
    j = ks.join(hit, "pct", "left")
    hits = F.coalesce(F.col("cum_pos"), F.lit(0)).cast("long")
    prec = hits / F.col("k")
    return j.select(
        "pct", "k", hits.alias("hits"), prec.alias("precision"),
        F.when(F.col("pos_total") > 0, hits / F.col("pos_total")).alias("recall"),
        F.when(F.col("pos_total") > 0, prec / (F.col("pos_total") / F.col("n_rows"))).alias("lift"),
    )


def confusion(rows: DataFrame, threshold_col: str = "threshold", score_col="score", label_col="y") -> DataFrame:
    """tp, fp, tn, fn at ``score >= threshold`` with precision, recall and F1."""
    alert = F.col(score_col) >= F.col(threshold_col)
    y = F.col(label_col)
    agg = rows.agg(
        F.count(F.when(alert & (y == 1), 1)).alias("tp"),
        F.count(F.when(alert & (y == 0), 1)).alias("fp"),
        F.count(F.when(~alert & (y == 0), 1)).alias("tn"),
        F.count(F.when(~alert & (y == 1), 1)).alias("fn"),
    )
    p = _ratio(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    return agg.withColumns({"precision": p, "recall": r}).withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def calibration_bins(rows: DataFrame, score_col="score", label_col="y", bins: int = 10) -> DataFrame:
    """Observed positive rate against mean score in equal-width score bins; 1.0 falls in the last bin."""
    b = F.least(F.floor(F.col(score_col) * bins) + 1, F.lit(bins)).cast("int")
    return rows.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score_col).alias("mean_score"),
        (F.count(F.when(F.col(label_col) == 1, 1)) / F.count(F.lit(1))).alias("fraud_rate"),
    ).withColumn("gap", F.col("fraud_rate") - F.col("mean_score"))


def psi(expected_share, actual_share, floor: float = 0.0001):
    """Population-stability term for one bin, shares raised to at least ``floor``."""
    e = F.greatest(expected_share, F.lit(floor))
    a = F.greatest(actual_share, F.lit(floor))
    return (a - e) * F.log(a / e)


__all__ = [
    "auc_and_ap", "calibration_bins", "confusion", "gains_curve", "group_totals",
    "pr_curve", "precision_recall_at_rates", "psi", "ranked_rows", "roc_curve", "score_table",
]
