"""Data-quality and monitoring queries over landed payments.

Each query takes ``(spark, root)``.  The ``*_SQL`` constants state exact results in plain
SQL for the test suite; the approximate queries are checked against their error bounds
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from payrisk.functions.columns import day_of_step, money_sum, step_end
from payrisk.operators import quality as Q
from payrisk.operators.metrics import psi
from payrisk.operators.ranking import exact_quantiles
from payrisk.operators.scores import latest_scores
from payrisk.queries.evaluation import threshold_of
from payrisk.schema import DEFAULT_MODEL_VERSION, PAYMENT_COLUMNS
from payrisk.tables import read_table, run_dir

V = DEFAULT_MODEL_VERSION


def payments_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment id: its first landed version and the number of copies."""
    return Q.first_delivery(read_table(spark, root, "payments"))


def validate_and_split(df: DataFrame, clean_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write clean rows and rows with reasons (plus the ``reasons`` array) to two tables."""
    checked = Q.with_reasons(df)
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def payments_validation(spark: SparkSession, root: str) -> DataFrame:
    """Split payments into a clean table and a quarantine; return the quarantined rows' reasons."""
    out = run_dir(spark, "payments_validation")
    _, quarantine = validate_and_split(read_table(spark, root, "payments"), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(quarantine).select("txn_id", "ingested_at", "reasons")


def fraud_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Known fraud counts, rates and amounts per payment type as sent, after deduplication."""
    d = payments_dedup(spark, root)
    fraud = F.col("isFraud") == 1
    agg = d.groupBy("type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count("isFraud").alias("labelled"),
        F.count(F.when(fraud, 1)).alias("frauds"),
        money_sum(F.when(fraud, F.col("amount"))).alias("fraud_amount"),
    )
    return agg.select("type", "payments", "labelled", "frauds",
                      F.when(F.col("labelled") > 0, F.col("frauds") / F.col("labelled")).alias("fraud_rate"),
                      "fraud_amount")


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day of payment: rows, rows landing over 1 hour and over 72 hours after their step
    ended, and the largest delay in hours."""
    p = read_table(spark, root, "payments").where(F.col("step").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", step_end("step"), F.col("ingested_at"))
    hour = 3_600_000_000
    return p.select(day_of_step("step").alias("day"), delay.alias("d")).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("d") > hour, 1)).alias("late"),
        F.count(F.when(F.col("d") > 72 * hour, 1)).alias("very_late"),
        (F.max("d") / F.lit(float(hour))).alias("max_delay_hours"),
    )


def top_busy_payees(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty payees with the most distinct payments, with share, payers and frauds."""
    p = read_table(spark, root, "payments")
    total = p.agg(F.countDistinct("txn_id").alias("all_txns"))
    per = p.where(F.col("nameDest").isNotNull()).groupBy("nameDest").agg(
        F.countDistinct("txn_id").alias("payments"),
        F.countDistinct("nameOrig").alias("payers"),
        F.countDistinct(F.when(F.col("isFraud") == 1, F.col("txn_id"))).alias("frauds"),
    )
    order = [F.col("payments").desc(), F.col("nameDest").asc()]
    top = per.orderBy(*order).limit(k).crossJoin(total)
    # The ranking window runs over the k rows kept by the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "nameDest",
                      "payments", (F.col("payments") / F.col("all_txns")).alias("share"), "payers", "frauds")


def payer_watchlist(spark: SparkSession, root: str, version: str = V) -> DataFrame:
    """Payers with at least one alerted payment: alerts, highest score and known frauds."""
    score_log, model_runs = read_table(spark, root, "score_log"), read_table(spark, root, "model_runs")
    d = payments_dedup(spark, root).where(F.col("nameOrig").isNotNull())
    s = latest_scores(score_log, version).select("txn_id", "score")
    thr = threshold_of(score_log, model_runs, version, None)
    j = d.join(s, "txn_id", "left").crossJoin(F.broadcast(thr))
    agg = j.groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count("score").alias("scored"),
        F.count(F.when(F.col("score") >= F.col("threshold"), 1)).alias("alerts"),
        F.max("score").alias("max_score"),
        F.count(F.when(F.col("isFraud") == 1, 1)).alias("frauds"),
    )
    return agg.where(F.col("alerts") >= 1)


def approx_alert_threshold(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Each version's 99th-percentile score from a quantile sketch (rank error <= n / accuracy)."""
    cur = latest_scores(read_table(spark, root, "score_log"), None)
    return cur.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", 0.99, accuracy).alias("threshold_approx"),
    )


def approx_active_accounts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows and HyperLogLog estimates of distinct payers and payees."""
    p = read_table(spark, root, "payments").where(F.col("step").isNotNull())
    return p.groupBy(day_of_step("step").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("nameOrig", rsd).alias("payers_approx"),
        F.approx_count_distinct("nameDest", rsd).alias("payees_approx"),
    )


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 1_000) -> DataFrame:
    """Median, 90th and 99th percentile amount per payment type from a quantile sketch."""
    p = read_table(spark, root, "payments").where(F.col("amount").isNotNull())
    q = p.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("type", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


DRIFT_FEATURES = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def feature_drift_psi(spark: SparkSession, root: str, split_step: int = 360,
                      features: list[str] | None = None) -> DataFrame:
    """Population stability index of amount and balances, first half of the period against the second.

    Bin edges are the exact deciles of the reference half; values equal to an edge fall in
    the lower bin.
    """
    features = features or DRIFT_FEATURES
    p = read_table(spark, root, "payments").where(F.col("step").isNotNull())
    long = p.select(F.when(F.col("step") <= split_step, F.lit("ref")).otherwise(F.lit("cur")).alias("side"),
                    F.col("step"), *features) \
        .where(F.col("step") >= 1) \
        .unpivot(["side"], features, "feature", "value").where(F.col("value").isNotNull())
    probs = [i / 10 for i in range(1, 10)]
    edges = exact_quantiles(long.where(F.col("side") == "ref"), "value", probs, ["feature"])
    j = long.join(F.broadcast(edges.drop("n")), "feature", "left")
    b = F.lit(1)
    for i in range(len(probs)):
        b = b + F.when(F.col("value") > F.col(f"q_{i}"), 1).otherwise(0)
    counts = j.groupBy("feature", "side", b.alias("bin")).agg(F.count(F.lit(1)).alias("c"))
    sides = counts.groupBy("feature").agg(
        F.sum(F.when(F.col("side") == "ref", F.col("c")).otherwise(0)).alias("ref_rows"),
        F.sum(F.when(F.col("side") == "cur", F.col("c")).otherwise(0)).alias("cur_rows"))
    feats = spark.createDataFrame([(f,) for f in features], "feature string")
    bins = spark.range(1, 11).select(F.col("id").cast("int").alias("bin"))
    per_bin = counts.groupBy("feature", "bin").agg(
        F.sum(F.when(F.col("side") == "ref", F.col("c")).otherwise(0)).alias("rc"),
        F.sum(F.when(F.col("side") == "cur", F.col("c")).otherwise(0)).alias("cc"))
    grid = feats.crossJoin(bins).join(per_bin, ["feature", "bin"], "left").join(sides, "feature", "left")
    term = psi(F.coalesce(F.col("rc"), F.lit(0)) / F.col("ref_rows"), F.coalesce(F.col("cc"), F.lit(0)) / F.col("cur_rows"))
    out = grid.groupBy("feature").agg(
        F.coalesce(F.first("ref_rows", ignorenulls=True), F.lit(0)).cast("long").alias("ref_rows"),
        F.coalesce(F.first("cur_rows", ignorenulls=True), F.lit(0)).cast("long").alias("cur_rows"),
        F.sum(term).alias("_psi"))
    return out.select("feature", "ref_rows", "cur_rows",
                      F.when((F.col("ref_rows") > 0) & (F.col("cur_rows") > 0), F.col("_psi")).alias("psi"))


__all__ = ["PAYMENT_COLUMNS", "run_dir"]

# ---------------------------------------------------------------- reference SQL

PAYMENTS_DEDUP_SQL = """
SELECT txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
       newbalanceDest, isFraud, isFlaggedFraud, ingested_at, copies
FROM (SELECT *, count(*) OVER (PARTITION BY txn_id) AS copies,
             row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at, step NULLS FIRST, type NULLS FIRST,
               amount NULLS FIRST, nameOrig NULLS FIRST, oldbalanceOrg NULLS FIRST, newbalanceOrig NULLS FIRST,
               nameDest NULLS FIRST, oldbalanceDest NULLS FIRST, newbalanceDest NULLS FIRST, isFraud NULLS FIRST,
               isFlaggedFraud NULLS FIRST) AS rn
      FROM payments) x WHERE rn = 1"""

PAYMENTS_VALIDATION_SQL = """
SELECT txn_id, ingested_at, reasons FROM (
  SELECT txn_id, ingested_at, list_filter([
    CASE WHEN step IS NULL OR step < 1 OR step > 744 THEN 'bad_step' END,
    CASE WHEN type IS NULL OR type NOT IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT') THEN 'bad_type' END,
    CASE WHEN amount IS NULL OR amount < 0 THEN 'bad_amount' END,
    CASE WHEN nameOrig IS NULL OR nameOrig = '' OR nameDest IS NULL OR nameDest = '' THEN 'missing_account' END,
    CASE WHEN oldbalanceOrg IS NULL OR newbalanceOrig IS NULL OR oldbalanceDest IS NULL OR newbalanceDest IS NULL
         THEN 'missing_balance' END,
    CASE WHEN coalesce(oldbalanceOrg < 0, false) OR coalesce(newbalanceOrig < 0, false)
           OR coalesce(oldbalanceDest < 0, false) OR coalesce(newbalanceDest < 0, false) THEN 'negative_balance' END
  ], lambda x: x IS NOT NULL) AS reasons FROM payments) t
WHERE len(reasons) > 0"""

FRAUD_RATE_BY_TYPE_SQL = "WITH d AS (" + PAYMENTS_DEDUP_SQL + """)
SELECT type, count(*) AS payments, count(isFraud) AS labelled, count(*) FILTER (WHERE isFraud = 1) AS frauds,
       CASE WHEN count(isFraud) > 0 THEN (count(*) FILTER (WHERE isFraud = 1)) / count(isFraud) END AS fraud_rate,
       (sum(round(amount * 100)::BIGINT) FILTER (WHERE isFraud = 1))::DOUBLE / 100 AS fraud_amount
FROM d GROUP BY type"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT (floor((step - 1) / 24) + 1)::INTEGER AS day, count(*) AS rows,
       count(*) FILTER (WHERE d > 3600000000) AS late, count(*) FILTER (WHERE d > 72 * 3600000000::BIGINT) AS very_late,
       max(d) / 3600000000.0 AS max_delay_hours
FROM (SELECT step, epoch_us(ingested_at) - epoch_us(TIMESTAMP '2024-03-01 00:00:00' + step * INTERVAL 1 HOUR) AS d
      FROM payments WHERE step IS NOT NULL) x GROUP BY 1"""

TOP_BUSY_PAYEES_SQL = """
SELECT row_number() OVER (ORDER BY payments DESC, nameDest)::INTEGER AS rank, nameDest, payments,
       payments / (SELECT count(DISTINCT txn_id) FROM payments) AS share, payers, frauds
FROM (SELECT nameDest, count(DISTINCT txn_id) AS payments, count(DISTINCT nameOrig) AS payers,
             count(DISTINCT CASE WHEN isFraud = 1 THEN txn_id END) AS frauds
      FROM payments WHERE nameDest IS NOT NULL GROUP BY nameDest) x
ORDER BY payments DESC, nameDest LIMIT 20"""

PAYER_WATCHLIST_SQL = """
WITH ls AS (
  SELECT txn_id, score FROM (
    SELECT txn_id, score, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, score DESC) AS rn
    FROM score_log WHERE score IS NOT NULL AND model_version = 'gbt-20240229-a') t WHERE rn = 1),
t AS (SELECT coalesce((SELECT alert_threshold FROM model_runs WHERE model_version = 'gbt-20240229-a'),
                      (SELECT quantile_cont(score, 0.99) FROM ls)) AS threshold),
d AS (""" + PAYMENTS_DEDUP_SQL + """)
SELECT nameOrig, count(*) AS payments, count(ls.score) AS scored,
       count(*) FILTER (WHERE ls.score >= (SELECT threshold FROM t)) AS alerts, max(ls.score) AS max_score,
       count(*) FILTER (WHERE isFraud = 1) AS frauds
FROM d LEFT JOIN ls USING (txn_id) WHERE nameOrig IS NOT NULL GROUP BY nameOrig
HAVING count(*) FILTER (WHERE ls.score >= (SELECT threshold FROM t)) >= 1"""

FEATURE_DRIFT_PSI_SQL = """
WITH long AS (
  UNPIVOT (SELECT CASE WHEN step <= 360 THEN 'ref' ELSE 'cur' END AS side, amount, oldbalanceOrg, newbalanceOrig,
                  oldbalanceDest, newbalanceDest FROM payments WHERE step IS NOT NULL AND step >= 1)
  ON amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest INTO NAME feature VALUE value),
e AS (SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
      FROM long WHERE side = 'ref' GROUP BY feature),
b AS (SELECT l.feature, l.side, 1 + coalesce(len(list_filter(e.q, lambda x: l.value > x)), 0) AS bin
      FROM long l LEFT JOIN e USING (feature)),
c AS (SELECT feature, bin, count(*) FILTER (WHERE side = 'ref') AS rc, count(*) FILTER (WHERE side = 'cur') AS cc
      FROM b GROUP BY 1, 2),
s AS (SELECT feature, sum(rc) AS ref_rows, sum(cc) AS cur_rows FROM c GROUP BY 1),
g AS (SELECT s.feature, s.ref_rows, s.cur_rows, coalesce(c.rc, 0) / s.ref_rows AS e, coalesce(c.cc, 0) / s.cur_rows AS a
      FROM s CROSS JOIN range(1, 11) r(bin) LEFT JOIN c ON c.feature = s.feature AND c.bin = r.bin)
SELECT feature, ref_rows::BIGINT AS ref_rows, cur_rows::BIGINT AS cur_rows,
       CASE WHEN ref_rows > 0 AND cur_rows > 0 THEN
         sum((greatest(a, 0.0001) - greatest(e, 0.0001)) * ln(greatest(a, 0.0001) / greatest(e, 0.0001))) END AS psi
FROM g GROUP BY feature, ref_rows, cur_rows"""
