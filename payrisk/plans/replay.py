"""Replaying a review policy over past payments.

Whom a day's reviews catch decides whose payments are stopped on later days, which changes what is
reviewed then.  Instead of one day after the other, all days are reviewed at once, again and
again, each time with the blocks that the last time found.  The first day is right at once, and
every turn settles at least one more day; usually a few turns settle all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from payrisk.operators.ranking import rank_rows, top_share
from payrisk.tables import run_dir, stored


def _with_blocks(rows: DataFrame, blocked: DataFrame) -> DataFrame:
    """Add ``is_stopped``: the payer was blocked on an earlier day."""
    names = blocked.select(F.col("nameOrig").alias("_name"), "since")
    return rows.join(names, F.col("nameOrig") == F.col("_name"), "left") \
        .withColumn("is_stopped", F.coalesce(F.col("since") < F.col("day"), F.lit(False))).drop("_name", "since")


def _reviewed(rows: DataFrame, rate: float) -> DataFrame:
    """The rows that reviewers open: each day's top share of what was not stopped."""
    left = rows.where(~F.col("is_stopped"))
    most = left.groupBy("day").agg(F.greatest(F.ceil(F.lit(rate) * F.count(F.lit(1))), F.lit(1)).alias("most"))
    return rank_rows(top_share(left, rate, "score", ["day"]), "score", "txn_id", ["day"]).join(most, "day").where("rank <= most")


def replay_policy(scored: DataFrame, rate: float) -> DataFrame:
    """What a policy would have stopped, one row per day.

    ``scored`` has one row per payment with ``txn_id``, ``day``, ``nameOrig``, ``amount``, ``isFraud`` and
    ``score``.  Each day the top ``rate`` of the payments by score is reviewed, one at least.  A
    fraud among them is caught, and its payer is blocked from the next day on.
    """
    folder = run_dir(scored.sparkSession, "policy_replay")
    rows = stored(scored, f"{folder}/scored")
    blocked = stored(rows.select("nameOrig", F.col("day").alias("since")).where("false"), f"{folder}/blocked-0")
    turn, changed = 0, True
    while changed:
        turn += 1
        seen = stored(_reviewed(_with_blocks(rows, blocked), rate).select("txn_id", "nameOrig", "day", "isFraud"), f"{folder}/reviewed-{turn}")
        caught = seen.where("isFraud = 1 and nameOrig is not null").groupBy("nameOrig").agg(F.min("day").alias("since"))
        before, blocked = blocked, stored(caught, f"{folder}/blocked-{turn}")
        changed = not (blocked.exceptAll(before).isEmpty() and before.exceptAll(blocked).isEmpty())

    fraud, stopped, opened = F.coalesce(F.col("isFraud") == 1, F.lit(False)), F.col("is_stopped"), F.col("opened").isNotNull()
    count = lambda of: F.count(F.when(of, 1))
    amount = lambda of: F.sum(F.when(of, F.col("amount")))
    return _with_blocks(rows, blocked).join(seen.select("txn_id", F.lit(1).alias("opened")), "txn_id", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("payments"), count(stopped).alias("stopped"), count(stopped & fraud).alias("stopped_frauds"),
        count(opened).alias("reviewed"), count(opened & fraud).alias("caught"), count(fraud & ~stopped & ~opened).alias("missed"),
        amount(fraud & (stopped | opened)).alias("saved_amount"), amount(fraud & ~stopped & ~opened).alias("lost_amount"))


__all__ = ["replay_policy"]
