"""Trying out a registered model that is stored as trees, and explaining its alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window, functions as F

from payrisk.operators import stored_trees as ST
from payrisk.operators.features import feature_table
from payrisk.operators.metrics import group_totals
from payrisk.operators.quality import first_delivery
from payrisk.operators.ranking import rank_rows, top_share
from payrisk.operators.scores import latest_scores, payment_facts
from payrisk.plans.jobs import p99_threshold
from payrisk.queries.evaluation import version_metrics
from payrisk.tables import materialize, stored


def payment_features(payments: DataFrame) -> DataFrame:
    """``txn_id`` and the features of every payment's first delivery; velocity counts all rows."""
    return feature_table(first_delivery(payments), ["txn_id"], payments, few_accounts=False)


def canary(payments: DataFrame, score_log: DataFrame, trees: list[Row], candidate: str, champion: str, path: str,
           rate: float = 0.005) -> DataFrame:
    """Score all payments with a candidate's trees and compare it with the champion.

    The candidate's scores are written to ``path``, a table of their own; the score log is only
    read.  Both versions are measured on the labelled payments that the champion has scored.
    Returns one row per version; ``shared`` counts the payments that both would put into a review
    of the top ``rate``.
    """
    spark = payments.sparkSession
    scores = payment_features(payments).select("txn_id", F.lit(candidate).alias("model_version"),
                                               ST.probability(ST.log_odds(trees)).alias("score"))
    new = stored(scores, path)
    old = latest_scores(score_log, champion).select("txn_id", F.col("score").alias("champion_score"))
    known = payment_facts(payments).where(F.col("y").isNotNull()).select("txn_id", "y")
    both = new.select("txn_id", "score").join(old, "txn_id").join(known, "txn_id")
    compared = materialize(both.select("txn_id", "y", F.explode(F.create_map(
        F.lit(candidate), "score", F.lit(champion), "champion_score")).alias("model_version", "score")))
    k = group_totals(compared, group_cols=["model_version"]).select(
        F.col("model_version").alias("_v"), F.greatest(F.ceil(F.lit(rate) * F.col("n_rows")), F.lit(1)).alias("k"))
    ranked = rank_rows(top_share(compared, rate, group_cols=["model_version"]), group_cols=["model_version"]).join(F.broadcast(k), F.col("model_version") == F.col("_v"))
    chosen = ranked.where(F.col("rank") <= F.col("k")).groupBy("txn_id").count()
    shared = chosen.agg(F.count(F.when(F.col("count") == 2, 1)).alias("shared"))
    versions = spark.createDataFrame([(candidate,), (champion,)], "model_version string")
    return versions.join(version_metrics(compared), "model_version", "left").crossJoin(F.broadcast(shared)).select(
        "model_version", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("positives", F.lit(0)).alias("positives"),
        "roc_auc", "average_precision", "precision_at_0_5pct", "recall_at_0_5pct", "shared")


def explain_alerts(payments: DataFrame, trees: list[Row], path: str, threshold: float | None = None) -> DataFrame:
    """Why each payment with a score at or above the threshold was alerted, strongest reason first.

    Without a ``threshold``, it is the 99th percentile of the scores.

    A feature's contribution is the sum of its trees' values less the mean of that sum over all
    payments, so contributions add up to how far the payment's log-odds lie above the mean.  One
    row per alert and feature, written to ``path`` and read back.
    """
    effects = ST.feature_effects(trees)
    scored = materialize(payment_features(payments).select(
        "txn_id", ST.probability(ST.log_odds(trees)).alias("score"), *[e.alias(f) for f, e in effects.items()]))
    exact = {f: F.col(f).cast("decimal(24,12)") for f in effects}
    means = scored.agg(*[F.avg(e).alias(f"_mean_{f}") for f, e in exact.items()])
    reasons = F.array(*[F.struct(F.lit(f).alias("feature"), F.round(e - F.col(f"_mean_{f}"), 6).cast("double").alias("contribution"))
                        for f, e in exact.items()])
    alerts = scored.crossJoin(F.broadcast(p99_threshold(scored, threshold))).where(F.col("score") >= F.col("threshold")).crossJoin(F.broadcast(means))
    rows = alerts.select("txn_id", "score", F.inline(reasons))
    order = Window.partitionBy("txn_id").orderBy(F.desc("contribution"), "feature")
    return stored(rows.select("txn_id", "score", F.row_number().over(order).alias("rank"), "feature", "contribution"), path)


__all__ = ["canary", "explain_alerts", "payment_features"]
