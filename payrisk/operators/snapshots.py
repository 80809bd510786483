"""Daily account snapshots and the join that gives each payment the latest one before it.

A snapshot of a day holds what was known of an account when that day closed.  Payments that
landed later never count in it, so a training set built from snapshots cannot look ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from payrisk.functions.columns import day_of_step, exact_units, other_amount, units_to_money
from payrisk.schema import EPOCH

#: Days that the count and sum, and the maximum, look back, the snapshot's own day included.
RECENT_DAYS, LONG_DAYS = 7, 30
SIDES = {"payer": ("nameOrig", "orig"), "payee": ("nameDest", "dest")}
VALUES = ["tx_count_7d", "sum_amount_7d", "max_amount_30d"]


def landing_day(time_col: str = "ingested_at") -> Column:
    """The first day whose close comes after a row has landed."""
    return F.date_diff(F.col(time_col).cast("date"), F.lit(EPOCH).cast("date")) + 1


def account_snapshots(payments: DataFrame, account_col: str) -> DataFrame:
    """``account``, ``day`` and the three values, for each day on which an account had a payment
    that landed before the day's close.

    Payments are first added up per account, day and the day from which they are known.  A sum
    and the snapshots that it counts in meet by stretches of LONG_DAYS days, so an account with a
    tenth of all payments brings a few hundred rows to each stretch, however long its history is.
    """
    rows = payments.where(F.col(account_col).isNotNull() & F.col("step").isNotNull()).select(
        F.col(account_col).alias("account"), day_of_step("step").alias("paid"), "amount", landing_day().alias("landed"))
    sums = rows.groupBy("account", "paid", F.greatest("paid", "landed").alias("known")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact_units(F.col("amount"))).alias("units"),
        F.sum(other_amount(F.col("amount"))).alias("other"), F.max("amount").alias("largest"))
    stretch = F.floor(F.col("paid") / LONG_DAYS)
    days = sums.where(F.col("known") == F.col("paid")).select(
        F.col("account").alias("_account"), F.col("paid").alias("day"), stretch.alias("_stretch")).distinct()
    spread = sums.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    age = F.col("day") - F.col("paid")
    met = days.join(spread, (F.col("_account") == F.col("account")) & (F.col("_stretch") == F.col("stretch"))
                    & (F.col("known") <= F.col("day")) & (age >= 0) & (age < LONG_DAYS))
    recent = lambda c: F.when(age < RECENT_DAYS, F.col(c))
    return met.groupBy("account", "day").agg(
        F.sum(recent("n")).alias("tx_count_7d"),
        units_to_money(F.sum(recent("units")), F.sum(recent("other"))).alias("sum_amount_7d"),
        F.max("largest").alias("max_amount_30d"))


def snapshot_table(payments: DataFrame) -> DataFrame:
    """The snapshots of payers and of payees, told apart by ``side``."""
    payer, payee = [account_snapshots(payments, column).select(F.lit(side).alias("side"), "account", "day", *VALUES)
                    for side, (column, _) in SIDES.items()]
    return payer.unionByName(payee)


def latest_before(asked: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each ``account`` and ``day`` asked for, the account's latest snapshot of an earlier day.

    Both are placed in the account's order of days, one row per day, and every day looks back to
    the last snapshot.
    """
    snapshot = F.struct("day", *VALUES).alias("snapshot")
    line = asked.select("account", "day").distinct().withColumn("snapshot", F.lit(None)).unionByName(
        snapshots.select("account", "day", snapshot))
    before = Window.partitionBy("account").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    found = line.withColumn("found", F.last("snapshot", ignorenulls=True).over(before)).where(F.col("snapshot").isNull())
    return found.select("account", "day", "found")


def training_set(payments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every payment with its payer's and payee's latest snapshot of a day before its own.

    The columns of a side are NULL where there is none.  Rows meet their snapshots by account
    and day, which deals a busy payee's payments out over all days.
    """
    out = payments.withColumn("_day", day_of_step("step"))
    columns = []
    for side, (name, prefix) in SIDES.items():
        asked = out.where(F.col(name).isNotNull() & F.col("_day").isNotNull()).select(F.col(name).alias("account"), F.col("_day").alias("day"))
        found = latest_before(asked, snapshots.where(F.col("side") == side)).select(
            F.col("account").alias("_account"), F.col("day").alias("_at"), F.col("found").alias(f"_{side}"))
        out = out.join(found, (F.col(name) == F.col("_account")) & (F.col("_day") == F.col("_at")), "left").drop("_account", "_at")
        columns += [F.col(f"_{side}.day").alias(f"{prefix}_snapshot_day")]
        columns += [F.col(f"_{side}.{v}").alias(f"{prefix}_{v}") for v in VALUES]
    return out.select("txn_id", "ingested_at", "step", "isFraud", *columns)


__all__ = ["account_snapshots", "landing_day", "latest_before", "snapshot_table", "training_set"]
