"""Current scores: the latest scoring of each payment by a model version, with its label.

The score log holds every scoring ever written, including rescorings, exact copies and
NULL scores.  A payment's *current* score for a version is its latest non-NULL score
(latest ``scored_at``; on equal times the larger score).  Labels and payment attributes
come from the payments table, which may hold repeated deliveries of one payment, so they
are first reduced to one row per ``txn_id``.  Both reductions are grouped by
``txn_id`` with map-side combining, and the join between them reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from payrisk.schema import DEFAULT_MODEL_VERSION


def latest_scores(score_log: DataFrame, version: str | None = DEFAULT_MODEL_VERSION) -> DataFrame:
    """One row per (txn_id, model_version): the winning ``score`` and its ``scored_at``.

    ``version=None`` keeps every version.
    """
    s = score_log.where(F.col("score").isNotNull())
    if version is not None:
        s = s.where(F.col("model_version") == F.lit(version))
    win = s.groupBy("txn_id", "model_version").agg(F.max(F.struct("scored_at", "score")).alias("_w"))
    return win.select("txn_id", "model_version", F.col("_w.score").alias("score"),
                      F.col("_w.scored_at").alias("scored_at"))


def payment_facts(payments: DataFrame) -> DataFrame:
    """One row per txn_id with the label and attributes metrics need.

    ``y`` is the largest non-NULL ``isFraud``, ``step`` the smallest non-NULL step,
    ``amount`` the largest non-NULL amount and ``flagged`` the largest non-NULL
    ``isFlaggedFraud`` over the payment's rows.
    """
    return payments.groupBy("txn_id").agg(
        F.max("isFraud").alias("y"),
        F.min("step").alias("step"),
        F.max("amount").alias("amount"),
        F.max("isFlaggedFraud").alias("flagged"),
    )


def current_scores(
    score_log: DataFrame,
    payments: DataFrame,
    version: str | None = DEFAULT_MODEL_VERSION,
    how: str = "left",
) -> DataFrame:
    """Latest scores joined to per-payment facts.

    ``how="left"`` keeps scored payments missing from ``payments`` (their facts are NULL);
    ``how="inner"`` keeps only payments present in both.
    """
    return latest_scores(score_log, version).join(payment_facts(payments), "txn_id", how)


def labelled_scores(score_log: DataFrame, payments: DataFrame, version: str | None = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Current scores of payments with a known label ``y``."""
    return current_scores(score_log, payments, version, "inner").where(F.col("y").isNotNull())
