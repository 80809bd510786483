"""Queries on registered models that are stored as trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from payrisk.operators import stored_trees as ST
from payrisk.plans import candidates as CD
from payrisk.plans.daily import run_batches
from payrisk.plans.jobs import LayerPaths
from payrisk.queries.features import FEATURE_TABLE_SQL
from payrisk.queries.quality import PAYMENTS_DEDUP_SQL
from payrisk.schema import CANDIDATE_VERSION, DEFAULT_MODEL_VERSION
from payrisk.tables import read_table, run_dir


def fixed_threshold(model_runs: DataFrame, version: str) -> float | None:
    """The version's own alert threshold, or None where the 99th percentile of its scores decides."""
    row = model_runs.where(F.col("model_version") == version).select("alert_threshold").first()
    return row[0] if row else None


def job_canary(spark: SparkSession, root: str, candidate: str = CANDIDATE_VERSION, champion: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Score all payments with the candidate and compare it with the champion before promotion."""
    payments, score_log, model_trees = (read_table(spark, root, t) for t in ("payments", "score_log", "model_trees"))
    path = f"{run_dir(spark, 'job_canary')}/scores"
    return CD.canary(payments, score_log, ST.trees_of(model_trees, candidate), candidate, champion, path)


def job_explain_alerts(spark: SparkSession, root: str, version: str = CANDIDATE_VERSION) -> DataFrame:
    """The reasons for each of a version's alerts, for the review team."""
    payments, model_trees, model_runs = (read_table(spark, root, t) for t in ("payments", "model_trees", "model_runs"))
    trees, out = ST.trees_of(model_trees, version), run_dir(spark, "job_explain_alerts")
    return CD.explain_alerts(payments, trees, f"{out}/reasons", fixed_threshold(model_runs, version))


def job_daily_batch(spark: SparkSession, root: str, version: str = CANDIDATE_VERSION) -> DataFrame:
    """Run the daily batch of every date on which CSV files landed; returns the published summary."""
    lines, model_trees, model_runs = (read_table(spark, root, t) for t in ("payment_csv_lines", "model_trees", "model_runs"))
    paths = LayerPaths(run_dir(spark, "job_daily_batch"))
    return run_batches(spark, lines, paths, ST.trees_of(model_trees, version), fixed_threshold(model_runs, version))


# ---------------------------------------------------------------- reference SQL

_EFFECTS = """
feat AS (""" + FEATURE_TABLE_SQL.replace("FROM payments)\nSELECT r.txn_id", "FROM (" + PAYMENTS_DEDUP_SQL + "))\nSELECT r.txn_id") + """),
wide AS (SELECT txn_id, COLUMNS(* EXCLUDE (txn_id, isFraud))::DOUBLE FROM feat),
long AS (FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE txn_id)))),
effect AS (
  SELECT txn_id, feature, sum(CASE WHEN x IS NULL OR isnan(x) THEN missing_value WHEN x <= split_value THEN low_value
                                   ELSE high_value END) AS effect
  FROM long JOIN model_trees USING (feature) WHERE model_version = 'gbt-20240325-c' GROUP BY txn_id, feature),
new AS (SELECT txn_id, 1 / (1 + exp(-round(sum(effect), 12))) AS score FROM effect GROUP BY txn_id)"""

JOB_EXPLAIN_ALERTS_SQL = "WITH " + _EFFECTS + """,
-- Tree values have three decimals, so sums of thousandths are exact.
mean AS (SELECT feature, sum(round(effect * 1000)) AS total, count(*) AS n FROM effect GROUP BY feature),
reason AS (SELECT txn_id, score, feature, round((n * round(effect * 1000) - total) * 1000 / n) / 1000000 AS contribution
           FROM new JOIN effect USING (txn_id) JOIN mean USING (feature)
           WHERE score >= (SELECT alert_threshold FROM model_runs WHERE model_version = 'gbt-20240325-c'))
SELECT txn_id, score, row_number() OVER (PARTITION BY txn_id ORDER BY contribution DESC, feature) AS rank, feature, contribution
FROM reason"""

JOB_CANARY_SQL = "WITH " + _EFFECTS + """,
old AS (
  SELECT txn_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, score DESC) AS rn
    FROM score_log WHERE score IS NOT NULL AND model_version = 'gbt-20240229-a') t WHERE rn = 1),
y AS (SELECT txn_id, max(isFraud) AS y FROM payments GROUP BY txn_id HAVING max(isFraud) IS NOT NULL),
both_ AS (SELECT txn_id, y, new.score AS c, old.score AS v FROM new JOIN old USING (txn_id) JOIN y USING (txn_id)),
s AS (SELECT 'gbt-20240325-c' AS model_version, txn_id, y, c AS score FROM both_ UNION ALL
      SELECT 'gbt-20240229-a', txn_id, y, v FROM both_),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY score DESC, txn_id) AS rank,
             greatest(ceil(0.005 * count(*) OVER (PARTITION BY model_version)), 1) AS k FROM s),
g AS (SELECT model_version, score, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM s GROUP BY ALL),
c AS (SELECT *, sum(p) OVER (PARTITION BY model_version ORDER BY score DESC) AS tp,
             sum(n) OVER (PARTITION BY model_version ORDER BY score DESC) AS fp FROM g),
m AS (SELECT model_version, sum(n * (2 * tp - p)) / (2.0 * sum(p) * sum(n)) AS roc_auc,
             sum(p * tp / (tp + fp)) / sum(p) AS average_precision, sum(p) AS positives FROM c GROUP BY model_version)
SELECT model_version, count(*) AS rows, any_value(positives)::BIGINT AS positives, any_value(roc_auc) AS roc_auc,
       any_value(average_precision) AS average_precision,
       count(*) FILTER (WHERE rank <= k AND y = 1) / any_value(k) AS precision_at_0_5pct,
       count(*) FILTER (WHERE rank <= k AND y = 1) / greatest(any_value(positives), 1) AS recall_at_0_5pct,
       (SELECT count(*) FROM (SELECT txn_id FROM r WHERE rank <= k GROUP BY txn_id HAVING count(*) = 2)) AS shared
FROM r JOIN m USING (model_version) GROUP BY model_version"""
