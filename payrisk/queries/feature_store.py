"""The feature store: daily account snapshots and training sets built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import snapshots as SN
from payrisk.tables import read_table, run_dir, stored


def job_feature_store(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the snapshots of all accounts and days, then build the training set from the stored table."""
    payments = read_table(spark, root, "payments")
    path = path or f"{run_dir(spark, 'job_feature_store')}/snapshots"
    return SN.training_set(payments, stored(SN.snapshot_table(payments), path))


# ---------------------------------------------------------------- reference SQL

_SIDE = """
{p}days AS (SELECT DISTINCT {name} AS account, day FROM p WHERE {name} IS NOT NULL AND day IS NOT NULL AND ingested_at < closes),
{p}snap AS (
  SELECT d.account, d.day, count(*) FILTER (WHERE p.day >= d.day - 6) AS n,
         sum(p.amount::DECIMAL(30, 2)) FILTER (WHERE p.day >= d.day - 6) AS total, max(p.amount) AS most
  FROM {p}days d JOIN p ON p.{name} = d.account AND p.day BETWEEN d.day - 29 AND d.day
   AND p.ingested_at < TIMESTAMP '2024-03-01' + to_days(d.day) GROUP BY d.account, d.day)"""

JOB_FEATURE_STORE_SQL = """
WITH p AS (
  SELECT *, (floor((step - 1) / 24) + 1)::INTEGER AS day,
         TIMESTAMP '2024-03-01' + to_days((floor((step - 1) / 24) + 1)::INTEGER) AS closes FROM payments),
""" + _SIDE.format(p="o", name="nameOrig") + "," + _SIDE.format(p="d", name="nameDest") + """
SELECT p.txn_id, p.ingested_at, p.step, p.isFraud,
       o.day AS orig_snapshot_day, o.n AS orig_tx_count_7d, o.total::DOUBLE AS orig_sum_amount_7d, o.most AS orig_max_amount_30d,
       d.day AS dest_snapshot_day, d.n AS dest_tx_count_7d, d.total::DOUBLE AS dest_sum_amount_7d, d.most AS dest_max_amount_30d
FROM p ASOF LEFT JOIN osnap o ON p.nameOrig = o.account AND p.day > o.day
       ASOF LEFT JOIN dsnap d ON p.nameDest = d.account AND p.day > d.day"""
