"""Row features, velocity windows and feature-based reports over the payments table.

Each query takes ``(spark, root)`` and returns one row per payments row (repeats kept,
none filtered) unless it is a report.  The ``*_SQL`` constants state the same results in
plain SQL; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from payrisk.operators import features as FT
from payrisk.schema import FEATURES, LABEL
from payrisk.tables import read_table


def _payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payments")


def silver_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every payment with the silver columns is_renewal, delta_bal and is_weekend."""
    df = _payments(spark, root).transform(FT.silver_columns)
    return df.select("txn_id", "ingested_at", "type", "step", "is_renewal", "delta_bal", "is_weekend")


def balance_features(spark: SparkSession, root: str) -> DataFrame:
    """Payee balance delta and payee zero-balance flags."""
    df = _payments(spark, root).transform(FT.balance_columns)
    return df.select("txn_id", "ingested_at", "delta_bal_dest", "dest_zero_before", "dest_zero_after")


def consistency_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether the amount matches the payer's and payee's signed balance change within 1.0."""
    df = _payments(spark, root).transform(FT.consistency_columns)
    return df.select("txn_id", "ingested_at", "amount_close_to_delta_orig", "amount_close_to_delta_dest")


def amount_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Log amount and amount over the payer's and payee's prior balances."""
    df = _payments(spark, root).transform(FT.ratio_columns)
    return df.select("txn_id", "ingested_at", "log_amount", "amt_over_old_org", "amt_over_old_dest")


def type_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Five fixed payment-type indicator columns."""
    df = _payments(spark, root).transform(FT.type_columns)
    return df.select("txn_id", "ingested_at", *[c for c in df.columns if c.startswith("type_")])


def velocity_origin(spark: SparkSession, root: str) -> DataFrame:
    """Per-payer 1-day and 7-day counts, 7-day total and 30-day maximum at each payment."""
    df = _payments(spark, root).select("txn_id", "ingested_at", "nameOrig", "step", "amount")
    return FT.velocity_origin(df).drop("amount")


def velocity_destination(spark: SparkSession, root: str) -> DataFrame:
    """Per-payee 1-day and 7-day counts, 7-day total and 30-day maximum at each payment."""
    df = _payments(spark, root).select("txn_id", "ingested_at", "nameDest", "step", "amount")
    return FT.velocity_destination(df).drop("amount")


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """txn_id, the 29 model features in model order, and the label, for every payment."""
    return FT.feature_table(_payments(spark, root), keep=["txn_id"])


def payer_top_spend(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The fifty payments whose payers had the highest seven-day spend at payment time."""
    df = _payments(spark, root).select("txn_id", "ingested_at", "step", "nameOrig", "amount")
    spec = [("sum_amount_orig_7d", "sum", 168)]
    v = FT.velocity(df, "nameOrig", spec).where(F.col("sum_amount_orig_7d").isNotNull())
    order = [F.col("sum_amount_orig_7d").desc(), F.col("txn_id").asc(), F.col("ingested_at").asc()]
    top = v.orderBy(*order).limit(k)
    # The ranking window runs over the k rows kept by the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "txn_id", "step", "nameOrig", "amount", "sum_amount_orig_7d")


def balance_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per payment type as sent: rows whose balances do or do not reconcile with the amount."""
    df = _payments(spark, root).transform(FT.consistency_columns)
    o, d = F.col("amount_close_to_delta_orig"), F.col("amount_close_to_delta_dest")
    return df.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(o == 1, 1)).alias("orig_close"),
        F.count(F.when(o == 0, 1)).alias("orig_off"),
        F.count(F.when(o.isNull(), 1)).alias("orig_unknown"),
        F.count(F.when(d == 1, 1)).alias("dest_close"),
        F.count(F.when(d == 0, 1)).alias("dest_off"),
        F.count(F.when(d.isNull(), 1)).alias("dest_unknown"),
        F.count(F.when((F.col("oldbalanceDest") == 0) & (F.col("newbalanceDest") == 0), 1)).alias("zero_dest_both"),
    )


__all__ = ["FEATURES", "LABEL"]

# ---------------------------------------------------------------- reference SQL

_ROW = """
  CASE WHEN type IS NULL THEN NULL WHEN type = 'PAYMENT' THEN 1 ELSE 0 END AS is_renewal,
  newbalanceOrig - oldbalanceOrg AS delta_bal,
  CASE WHEN step IS NULL THEN NULL WHEN step % 7 IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
  newbalanceDest - oldbalanceDest AS delta_bal_dest,
  (oldbalanceDest = 0)::INTEGER AS dest_zero_before,
  (newbalanceDest = 0)::INTEGER AS dest_zero_after,
  (abs(amount - (newbalanceOrig - oldbalanceOrg)) <= 1.0)::INTEGER AS amount_close_to_delta_orig,
  (abs(amount - (newbalanceDest - oldbalanceDest)) <= 1.0)::INTEGER AS amount_close_to_delta_dest,
  CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
  CASE WHEN oldbalanceOrg + 1 <> 0 THEN amount / (oldbalanceOrg + 1) END AS amt_over_old_org,
  CASE WHEN oldbalanceDest + 1 <> 0 THEN amount / (oldbalanceDest + 1) END AS amt_over_old_dest,
  (type = 'PAYMENT')::INTEGER AS type_PAYMENT,
  (type = 'TRANSFER')::INTEGER AS type_TRANSFER,
  (type = 'CASH_OUT')::INTEGER AS type_CASH_OUT,
  (type = 'CASH_IN')::INTEGER AS type_CASH_IN,
  (type = 'DEBIT')::INTEGER AS type_DEBIT
"""

SILVER_ENRICH_SQL = f"""
SELECT txn_id, ingested_at, type, step, is_renewal, delta_bal, is_weekend
FROM (SELECT *, {_ROW} FROM payments) x"""

BALANCE_FEATURES_SQL = f"""
SELECT txn_id, ingested_at, delta_bal_dest, dest_zero_before, dest_zero_after
FROM (SELECT *, {_ROW} FROM payments) x"""

CONSISTENCY_FLAGS_SQL = f"""
SELECT txn_id, ingested_at, amount_close_to_delta_orig, amount_close_to_delta_dest
FROM (SELECT *, {_ROW} FROM payments) x"""

AMOUNT_RATIOS_SQL = f"""
SELECT txn_id, ingested_at, log_amount, amt_over_old_org, amt_over_old_dest
FROM (SELECT *, {_ROW} FROM payments) x"""

TYPE_ONE_HOT_SQL = f"""
SELECT txn_id, ingested_at, type_PAYMENT, type_TRANSFER, type_CASH_OUT, type_CASH_IN, type_DEBIT
FROM (SELECT *, {_ROW} FROM payments) x"""


def _velocity_sql(key: str, tag: str) -> str:
    # Frames over one row per (account, step); sums in whole cents.
    return f"""
per AS (
  SELECT {key} AS k, step AS t, count(*) AS c, sum(round(amount * 100)::BIGINT) AS u, max(amount) AS m
  FROM payments GROUP BY 1, 2),
win_{tag} AS (
  SELECT k, t,
    sum(c) OVER (PARTITION BY k ORDER BY t RANGE BETWEEN 24 PRECEDING AND CURRENT ROW)::BIGINT AS tx_count_{tag}_1d,
    sum(c) OVER (PARTITION BY k ORDER BY t RANGE BETWEEN 168 PRECEDING AND CURRENT ROW)::BIGINT AS tx_count_{tag}_7d,
    sum(u) OVER (PARTITION BY k ORDER BY t RANGE BETWEEN 168 PRECEDING AND CURRENT ROW)::DOUBLE / 100 AS sum_amount_{tag}_7d,
    max(m) OVER (PARTITION BY k ORDER BY t RANGE BETWEEN 720 PRECEDING AND CURRENT ROW) AS max_amount_{tag}_30d
  FROM per WHERE t IS NOT NULL
  UNION ALL
  SELECT k, t, c, c, u::DOUBLE / 100, m FROM per WHERE t IS NULL)"""


VELOCITY_ORIGIN_SQL = "WITH " + _velocity_sql("nameOrig", "orig") + """
SELECT p.txn_id, p.ingested_at, p.nameOrig, p.step, w.tx_count_orig_1d, w.tx_count_orig_7d,
       w.sum_amount_orig_7d::DOUBLE AS sum_amount_orig_7d, w.max_amount_orig_30d
FROM payments p JOIN win_orig w ON p.nameOrig IS NOT DISTINCT FROM w.k AND p.step IS NOT DISTINCT FROM w.t"""

VELOCITY_DESTINATION_SQL = "WITH " + _velocity_sql("nameDest", "dest") + """
SELECT p.txn_id, p.ingested_at, p.nameDest, p.step, w.tx_count_dest_1d, w.tx_count_dest_7d,
       w.sum_amount_dest_7d::DOUBLE AS sum_amount_dest_7d, w.max_amount_dest_30d
FROM payments p JOIN win_dest w ON p.nameDest IS NOT DISTINCT FROM w.k AND p.step IS NOT DISTINCT FROM w.t"""

FEATURE_TABLE_SQL = "WITH " + _velocity_sql("nameOrig", "orig").replace("per AS", "per_o AS").replace(
    "FROM per ", "FROM per_o ") + "," + _velocity_sql("nameDest", "dest").replace("per AS", "per_d AS").replace(
    "FROM per ", "FROM per_d ") + f""",
r AS (SELECT *, {_ROW} FROM payments)
SELECT r.txn_id, r.step, r.amount, r.oldbalanceOrg, r.newbalanceOrig, r.delta_bal, r.oldbalanceDest,
       r.newbalanceDest, r.delta_bal_dest, r.is_weekend, r.dest_zero_before, r.dest_zero_after,
       r.amount_close_to_delta_orig, r.amount_close_to_delta_dest, r.log_amount, r.amt_over_old_org,
       r.amt_over_old_dest, r.type_PAYMENT, r.type_TRANSFER, r.type_CASH_OUT, r.type_CASH_IN, r.type_DEBIT,
       o.tx_count_orig_1d, o.tx_count_orig_7d, o.sum_amount_orig_7d::DOUBLE AS sum_amount_orig_7d,
       o.max_amount_orig_30d, d.tx_count_dest_1d, d.tx_count_dest_7d,
       d.sum_amount_dest_7d::DOUBLE AS sum_amount_dest_7d, d.max_amount_dest_30d, r.isFraud
FROM r JOIN win_orig o ON r.nameOrig IS NOT DISTINCT FROM o.k AND r.step IS NOT DISTINCT FROM o.t
       JOIN win_dest d ON r.nameDest IS NOT DISTINCT FROM d.k AND r.step IS NOT DISTINCT FROM d.t"""

PAYER_TOP_SPEND_SQL = "WITH " + _velocity_sql("nameOrig", "orig") + """
SELECT row_number() OVER (ORDER BY w.sum_amount_orig_7d DESC, p.txn_id, p.ingested_at)::INTEGER AS rank,
       p.txn_id, p.step, p.nameOrig, p.amount, w.sum_amount_orig_7d::DOUBLE AS sum_amount_orig_7d
FROM payments p JOIN win_orig w ON p.nameOrig IS NOT DISTINCT FROM w.k AND p.step IS NOT DISTINCT FROM w.t
WHERE w.sum_amount_orig_7d IS NOT NULL
ORDER BY w.sum_amount_orig_7d DESC, p.txn_id, p.ingested_at LIMIT 50"""

BALANCE_MISMATCH_AUDIT_SQL = f"""
SELECT type, count(*) AS rows,
       count(*) FILTER (WHERE amount_close_to_delta_orig = 1) AS orig_close,
       count(*) FILTER (WHERE amount_close_to_delta_orig = 0) AS orig_off,
       count(*) FILTER (WHERE amount_close_to_delta_orig IS NULL) AS orig_unknown,
       count(*) FILTER (WHERE amount_close_to_delta_dest = 1) AS dest_close,
       count(*) FILTER (WHERE amount_close_to_delta_dest = 0) AS dest_off,
       count(*) FILTER (WHERE amount_close_to_delta_dest IS NULL) AS dest_unknown,
       count(*) FILTER (WHERE oldbalanceDest = 0 AND newbalanceDest = 0) AS zero_dest_both
FROM (SELECT *, {_ROW} FROM payments) x GROUP BY type"""
