"""Turning model scores into fraud probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import calibration as CB
from payrisk.operators.scores import labelled_scores
from payrisk.schema import DEFAULT_MODEL_VERSION
from payrisk.tables import materialize, read_table, run_dir


def score_calibration(spark: SparkSession, root: str, version: str = DEFAULT_MODEL_VERSION,
                      path: str | None = None) -> DataFrame:
    """Fit and store a version's calibration curve; every distinct score with its probability.

    The curve is written to ``path``, or below the shared folder, from where
    :func:`payrisk.operators.calibration.calibrate` applies it to later scores.
    """
    rows = labelled_scores(read_table(spark, root, "score_log"), read_table(spark, root, "payments"), version)
    counts = materialize(CB.score_counts(rows))
    path = path or f"{run_dir(spark, 'score_calibration')}/curve"
    CB.fit_curve(counts).write.mode("overwrite").parquet(path)
    return CB.calibrate(counts, spark.read.parquet(path)).select("score", "rows", "positives", "probability")


# ---------------------------------------------------------------- reference SQL

# A rising least-squares fit at i is the largest, over starts j <= i, of the smallest mean of
# any stretch from j to an end k >= i.
SCORE_CALIBRATION_SQL = """
WITH ls AS (
  SELECT txn_id, score FROM (
    SELECT txn_id, score, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, score DESC) AS rn
    FROM score_log WHERE score IS NOT NULL AND model_version = 'gbt-20240229-a') t WHERE rn = 1),
pf AS (SELECT txn_id, max(isFraud) AS y FROM payments GROUP BY txn_id),
c AS (SELECT score, count(*) AS rows, count(*) FILTER (WHERE y = 1) AS positives
      FROM ls JOIN pf USING (txn_id) WHERE y IS NOT NULL GROUP BY score),
r AS (SELECT *, row_number() OVER (ORDER BY score) AS i, sum(rows) OVER (ORDER BY score) AS n,
             sum(positives) OVER (ORDER BY score) AS p FROM c),
stretch AS (SELECT j.i AS j, k.i AS k, (k.p - j.p + j.positives) / (k.n - j.n + j.rows) AS rate
            FROM r j JOIN r k ON j.i <= k.i),
least AS (SELECT j, k AS i, min(rate) OVER (PARTITION BY j ORDER BY k DESC) AS rate FROM stretch),
fit AS (SELECT i, max(rate) AS probability FROM least GROUP BY i)
SELECT score, rows, positives, probability FROM r JOIN fit USING (i)"""
