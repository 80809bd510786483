"""Following fraud from account to account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from payrisk.functions.columns import day_of_step
from payrisk.operators.components import connected_components
from payrisk.operators.quality import first_delivery
from payrisk.operators.scores import latest_scores
from payrisk.operators.trails import money_trail
from payrisk.plans.replay import replay_policy
from payrisk.queries.evaluation import review_rate_of
from payrisk.queries.quality import PAYMENTS_DEDUP_SQL
from payrisk.schema import DEFAULT_MODEL_VERSION
from payrisk.tables import materialize, read_table


def rings_of(payments: DataFrame) -> DataFrame:
    """Accounts that known-fraud payments connect, each with its ring.

    A ring is named after its smallest account.  ``ring_accounts`` counts its accounts and
    ``ring_payments`` the different fraud payments among them.
    """
    frauds = materialize(payments.where((F.col("isFraud") == 1) & F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull())
                         .select("txn_id", "nameOrig", "nameDest").distinct())
    members = materialize(connected_components(frauds, "nameOrig", "nameDest"))
    rings = members.groupBy("component").agg(F.min("node").alias("ring"), F.count(F.lit(1)).alias("ring_accounts"))
    paid = frauds.join(members, F.col("nameOrig") == F.col("node")).select("component", "txn_id").distinct() \
        .groupBy("component").agg(F.count(F.lit(1)).alias("ring_payments"))
    return members.join(rings.join(paid, "component"), "component").select(
        F.col("node").alias("account"), "ring", "ring_accounts", "ring_payments")


def fraud_rings(spark: SparkSession, root: str) -> DataFrame:
    """Every account on a known-fraud payment with the ring of accounts it belongs to."""
    return rings_of(read_table(spark, root, "payments"))


def job_trace_money(spark: SparkSession, root: str, window: int = 24) -> DataFrame:
    """Every payment that may have moved the money of a known fraud, so that it can be frozen where it lies.

    Money goes from payer to payee, but the other way when cash is paid in.
    """
    known = first_delivery(read_table(spark, root, "payments")).where("step is not null and nameOrig is not null and nameDest is not null")
    paid_in = F.coalesce(F.col("type") == "CASH_IN", F.lit(False))
    end = lambda usual, other: F.when(paid_in, F.col(other)).otherwise(F.col(usual))
    transfers = known.select("txn_id", "step", end("nameOrig", "nameDest").alias("sender"), end("nameDest", "nameOrig").alias("receiver"),
                             "amount", "isFraud")
    return money_trail(transfers, window).drop("isFraud")


def job_policy_replay(spark: SparkSession, root: str, version: str = DEFAULT_MODEL_VERSION, rate: float | None = None) -> DataFrame:
    """Day by day, the fraud that reviews would have stopped if caught payers had been blocked."""
    payments, score_log, runs = (read_table(spark, root, t) for t in ("payments", "score_log", "model_runs"))
    scored = first_delivery(payments).where("step is not null").join(latest_scores(score_log, version), "txn_id")
    return replay_policy(scored.select("txn_id", day_of_step().alias("day"), "nameOrig", "amount", "isFraud", "score"),
                         review_rate_of(runs, version, rate))


# ---------------------------------------------------------------- reference SQL

FRAUD_RINGS_SQL = """
WITH RECURSIVE f AS (SELECT DISTINCT txn_id, nameOrig AS a, nameDest AS b FROM payments
                     WHERE isFraud = 1 AND nameOrig IS NOT NULL AND nameDest IS NOT NULL),
link AS (SELECT a, b FROM f UNION SELECT b, a FROM f),
reach AS (SELECT a, a AS b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a),
ring AS (SELECT a AS account, min(b) AS ring, count(*) AS ring_accounts FROM reach GROUP BY a),
paid AS (SELECT ring, count(DISTINCT txn_id) AS ring_payments FROM f JOIN ring ON f.a = ring.account GROUP BY ring)
SELECT account, ring, ring_accounts, ring_payments FROM ring JOIN paid USING (ring)"""

JOB_TRACE_MONEY_SQL = "WITH RECURSIVE d AS (" + PAYMENTS_DEDUP_SQL + """),
t AS (SELECT txn_id, step, CASE WHEN type = 'CASH_IN' THEN nameDest ELSE nameOrig END AS sender,
             CASE WHEN type = 'CASH_IN' THEN nameOrig ELSE nameDest END AS receiver, amount, isFraud
      FROM d WHERE step IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL),
link AS (SELECT DISTINCT sender, step, receiver FROM t),
trail AS (SELECT receiver AS account, step, 0 AS hops FROM t WHERE isFraud = 1
          UNION SELECT l.receiver, l.step, r.hops + 1 FROM trail r JOIN link l ON l.sender = r.account AND l.step - r.step BETWEEN 1 AND 24),
depth AS (SELECT l.sender, l.step, min(hops) + 1 AS hops
          FROM (SELECT DISTINCT sender, step FROM link) l JOIN trail r ON l.sender = r.account AND l.step - r.step BETWEEN 1 AND 24 GROUP BY ALL)
SELECT txn_id, t.step, t.sender, receiver, amount, CASE WHEN isFraud = 1 THEN 0 ELSE hops END AS hops,
       EXISTS (SELECT 1 FROM link l WHERE l.sender = t.receiver AND l.step - t.step BETWEEN 1 AND 24) AS moved_on
FROM t LEFT JOIN depth ON t.sender = depth.sender AND t.step = depth.step WHERE isFraud = 1 OR hops IS NOT NULL"""
