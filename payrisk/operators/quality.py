"""Data-quality operators: deduplication of repeated deliveries and row validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from payrisk.schema import PAYMENT_COLUMNS, PAYMENT_TYPES

BALANCES = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def first_delivery(df: DataFrame, key: str = "txn_id", time_col: str = "ingested_at",
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the earliest-landed row, with ``copies`` = rows sharing the key.

    Ties on the landing time go to the row that is smallest by the remaining columns in
    order, NULLs first.  This is one aggregation on the key with
    map-side combining, so repeated deliveries never move more than one row per key and
    partition across the network.
    """
    columns = columns or [c for c in PAYMENT_COLUMNS if c in df.columns]
    rest = [c for c in columns if c not in (key, time_col)]
    agg = df.groupBy(key).agg(
        F.min(F.struct(time_col, *rest)).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in columns], "copies")


def payment_reasons(
    types: list[str] | None = None,
    first_step: int = 1,
    last_step: int = 744,
) -> Column:
    """Array of the validity rules a payment row breaks, in a fixed order.

    ``bad_step`` (NULL or outside the period), ``bad_type`` (not exactly a known type),
    ``bad_amount`` (NULL or negative), ``missing_account`` (a NULL or empty account name),
    ``missing_balance`` (a NULL balance) and ``negative_balance``.  A missing label is not
    a reason.
    """
    types = types or PAYMENT_TYPES
    step, typ, amount = F.col("step"), F.col("type"), F.col("amount")
    bal = [F.col(b) for b in BALANCES]
    rules = [
        ("bad_step", step.isNull() | (step < first_step) | (step > last_step)),
        ("bad_type", typ.isNull() | ~typ.isin(*types)),
        ("bad_amount", amount.isNull() | (amount < 0)),
        ("missing_account", F.col("nameOrig").isNull() | (F.col("nameOrig") == "")
         | F.col("nameDest").isNull() | (F.col("nameDest") == "")),
        ("missing_balance", F.greatest(*[b.isNull() for b in bal])),
        ("negative_balance", F.greatest(*[F.coalesce(b < 0, F.lit(False)) for b in bal])),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))


def with_reasons(df: DataFrame, **kw) -> DataFrame:
    """Add the ``reasons`` array (empty for a clean row)."""
    return df.withColumn("reasons", payment_reasons(**kw))
