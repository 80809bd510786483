"""Alerting, ranking-quality and review queries over the current scores of a model version.

Each query takes ``(spark, root)``, where ``root`` holds the ``payments``, ``score_log``
and ``model_runs`` tables, and returns a DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over those tables; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from payrisk.functions.columns import day_of_step
from payrisk.operators import metrics as M
from payrisk.operators.ranking import exact_quantiles, rank_rows, top_share
from payrisk.operators.scores import current_scores, labelled_scores, latest_scores
from payrisk.schema import DEFAULT_MODEL_VERSION, REVIEW_RATES
from payrisk.tables import materialize, read_table, run_dir

V = DEFAULT_MODEL_VERSION


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# ---------------------------------------------------------------- thresholds and summaries

def version_thresholds(score_log: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Per version in the score log: its fixed threshold, else the exact 99th percentile
    of its current scores (``source`` 'fixed' or 'p99')."""
    cur = latest_scores(score_log, None)
    p99 = exact_quantiles(cur, "score", [0.99], ["model_version"]).select("model_version", F.col("q_0").alias("p99"))
    fixed = model_runs.select("model_version", "alert_threshold")
    vers = score_log.select("model_version").distinct()
    j = vers.join(fixed, "model_version", "left").join(p99, "model_version", "left")
    has_fixed = F.col("alert_threshold").isNotNull()
    return j.select(
        "model_version",
        F.when(has_fixed, F.col("alert_threshold")).otherwise(F.col("p99")).cast("double").alias("threshold"),
        F.when(has_fixed, F.lit("fixed")).otherwise(F.lit("p99")).alias("source"),
    )


def threshold_of(score_log: DataFrame, model_runs: DataFrame, version: str, threshold: float | None) -> DataFrame:
    """One-row DataFrame with column ``threshold``: the caller's, else the version's."""
    spark = score_log.sparkSession
    if threshold is not None:
        return spark.range(1).select(F.lit(float(threshold)).alias("threshold"))
    t = version_thresholds(score_log.where(F.col("model_version") == version), model_runs)
    empty = spark.range(1).select(F.lit(None).cast("double").alias("threshold"))
    return t.select("threshold").unionByName(empty).agg(F.max("threshold").alias("threshold"))


def alert_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Each model version's alert threshold: fixed, or the exact p99 of its current scores."""
    score_log, model_runs = _tables(spark, root, "score_log", "model_runs")
    return version_thresholds(score_log, model_runs)


def summarise(g: DataFrame, thr: DataFrame) -> DataFrame:
    """n, avg_score, fraud_count (NULL label as 0) and alerts (score >= threshold) of ``g``."""
    j = g.crossJoin(F.broadcast(thr))
    return j.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("avg_score"),
        F.coalesce(F.sum(F.coalesce(F.col("y"), F.lit(0))), F.lit(0)).cast("long").alias("fraud_count"),
        F.count(F.when(F.col("score") >= F.col("threshold"), 1)).alias("alerts"),
    )


def score_summary(spark: SparkSession, root: str, version: str = V, threshold: float | None = None) -> DataFrame:
    """One row: payments with a current score, mean score, known frauds and alerts."""
    payments, score_log, model_runs = _tables(spark, root, "payments", "score_log", "model_runs")
    g = current_scores(score_log, payments, version, "left")
    return summarise(g, threshold_of(score_log, model_runs, version, threshold))


def summary_by_model(spark: SparkSession, root: str) -> DataFrame:
    """score_summary for every model version side by side, with its threshold."""
    payments, score_log, model_runs = _tables(spark, root, "payments", "score_log", "model_runs")
    g = current_scores(score_log, payments, None, "left")
    thr = version_thresholds(score_log, model_runs)
    j = g.join(F.broadcast(thr.select("model_version", "threshold")), "model_version", "inner")
    agg = j.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("avg_score"),
        F.sum(F.coalesce(F.col("y"), F.lit(0))).cast("long").alias("fraud_count"),
        F.count(F.when(F.col("score") >= F.col("threshold"), 1)).alias("alerts"),
    )
    out = thr.join(agg, "model_version", "left")
    return out.select(
        "model_version", "threshold",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), "avg_score",
        F.coalesce("fraud_count", F.lit(0)).cast("long").alias("fraud_count"),
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
    )


# ---------------------------------------------------------------- curves and ranking quality

def _s(spark, root, version=V):
    """Labelled current scores, stored once because every metric reads them several times."""
    payments, score_log = _tables(spark, root, "payments", "score_log")
    return materialize(labelled_scores(score_log, payments, version))


def roc_curve(spark: SparkSession, root: str, version: str = V) -> DataFrame:
    """False- and true-positive rate at every distinct score, plus the origin."""
    return M.roc_curve(M.score_table(_s(spark, root, version)))


def pr_curve(spark: SparkSession, root: str, version: str = V) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point (recall 0, precision 1)."""
    return M.pr_curve(M.score_table(_s(spark, root, version)))


def _auc_ap_or_empty(spark, s: DataFrame) -> DataFrame:
    """One row of positives, negatives, roc_auc and average_precision, even for no rows."""
    got = M.auc_and_ap(M.score_table(s)).agg(
        F.max("roc_auc").alias("roc_auc"), F.max("average_precision").alias("average_precision"))
    return M.group_totals(s).crossJoin(got).select(
        F.col("pos_total").alias("positives"), F.col("neg_total").alias("negatives"), "roc_auc", "average_precision")


def roc_auc(spark: SparkSession, root: str, version: str = V) -> DataFrame:
    """Area under the ROC curve, tied scores counting one half."""
    return _auc_ap_or_empty(spark, _s(spark, root, version)).select("positives", "negatives", "roc_auc")


def average_precision(spark: SparkSession, root: str, version: str = V) -> DataFrame:
    """Step-wise average precision (the figure reported as PR-AUC)."""
    return _auc_ap_or_empty(spark, _s(spark, root, version)).select("positives", "average_precision")


def precision_recall_at_rate(spark: SparkSession, root: str, version: str = V,
                             rates: tuple = (0.001, 0.005, 0.01)) -> DataFrame:
    """Precision and recall of the top ceil(rate * n) payments by score, per review rate."""
    return M.precision_recall_at_rates(_s(spark, root, version), list(rates), "ceil")


def precision_recall_at_rate_floor(spark: SparkSession, root: str, version: str = V,
                                   rates: tuple = (0.001, 0.005, 0.01)) -> DataFrame:
    """As precision_recall_at_rate with the review count rounded down."""
    return M.precision_recall_at_rates(_s(spark, root, version), list(rates), "floor")


def bundle(spark: SparkSession, s: DataFrame, rounding: str, prefix: str = "") -> DataFrame:
    """One row: roc_auc, pr_auc and precision/recall at the three review rates."""
    aa = _auc_ap_or_empty(spark, s)
    at = M.precision_recall_at_rates(s, [r for r, _ in REVIEW_RATES], rounding)
    cols = []
    for r, tag in REVIEW_RATES:
        cols += [F.max(F.when(F.col("rate") == r, F.col("precision"))).alias(f"{prefix}precision_at_{tag}"),
                 F.max(F.when(F.col("rate") == r, F.col("recall"))).alias(f"{prefix}recall_at_{tag}")]
    return aa.select(F.col("roc_auc").alias(f"{prefix}roc_auc"),
                     F.col("average_precision").alias(f"{prefix}pr_auc")).crossJoin(at.agg(*cols))


def metric_bundle(spark: SparkSession, root: str, version: str = V) -> DataFrame:
    """ROC-AUC, average precision and floor-rounded precision/recall at 0.1%, 0.5% and 1%."""
    return bundle(spark, _s(spark, root, version), "floor")


def require_columns(df: DataFrame, *cols: str) -> None:
    """Reject a scored table that lacks a needed column, before any job runs."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"scored table lacks required column(s): {', '.join(missing)}")


def kpi_row(spark: SparkSession, scored: DataFrame, score_col: str = "score", label_col: str = "isFraud") -> DataFrame:
    """The report's headline KPIs over all labelled rows of a scored table (ceil rounding)."""
    require_columns(scored, score_col, label_col)
    s = scored.where(F.col(label_col).isNotNull() & F.col(score_col).isNotNull()) \
        .select(F.col("txn_id"), F.col(score_col).alias("score"), F.col(label_col).alias("y"))
    return bundle(spark, s, "ceil")


def kpi_report(spark: SparkSession, root: str, version: str = V) -> DataFrame:
    """Headline KPIs over every scored, labelled payment, stored as a table and read back."""
    payments, score_log = _tables(spark, root, "payments", "score_log")
    scored = current_scores(score_log, payments, version, "inner").withColumnRenamed("y", "isFraud")
    out = run_dir(spark, "kpi_report")
    kpi_row(spark, scored).coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def confusion_at_threshold(spark: SparkSession, root: str, version: str = V,
                           threshold: float | None = None) -> DataFrame:
    """Confusion counts, precision, recall and F1 of current scores at the alert threshold."""
    payments, score_log, model_runs = _tables(spark, root, "payments", "score_log", "model_runs")
    s = labelled_scores(score_log, payments, version)
    thr = threshold_of(score_log, model_runs, version, threshold)
    c = M.confusion(s.crossJoin(F.broadcast(thr)))
    return thr.crossJoin(c).select("threshold", "tp", "fp", "tn", "fn", "precision", "recall", "f1")


def rule_vs_model(spark: SparkSession, root: str, version: str = V) -> DataFrame:
    """Upstream flag x model alert x known label, counting payments."""
    payments, score_log, model_runs = _tables(spark, root, "payments", "score_log", "model_runs")
    g = current_scores(score_log, payments, version, "inner")
    thr = threshold_of(score_log, model_runs, version, None)
    j = g.crossJoin(F.broadcast(thr))
    return j.groupBy(
        F.col("flagged").cast("int").alias("flagged"),
        (F.col("score") >= F.col("threshold")).alias("alerted"),
        F.col("y").cast("int").alias("label"),
    ).agg(F.count(F.lit(1)).alias("payments"))


def threshold_for_precision(spark: SparkSession, root: str, version: str = V, target: float = 0.9) -> DataFrame:
    """The lowest score cut whose alerts reach ``target`` precision on labelled payments."""
    table = M.score_table(_s(spark, root, version))
    ok = table.where((F.col("tp") / (F.col("tp") + F.col("fp"))) >= F.lit(target))
    best = ok.agg(F.min("score").alias("t"))
    pick = ok.join(F.broadcast(best), F.col("score") == F.col("t")).select(
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("pos_total") > 0, F.col("tp") / F.col("pos_total")).alias("recall"),
        (F.col("tp") + F.col("fp")).cast("long").alias("alerts"),
    )
    base = spark.range(1).select(F.lit(float(target)).alias("target"))
    return base.join(pick, how="left").select("target", "threshold", "precision", "recall", "alerts")


def calibration_bins(spark: SparkSession, root: str, version: str = V) -> DataFrame:
    """Observed fraud rate against mean score in ten equal-width score bins."""
    return M.calibration_bins(_s(spark, root, version))


def _dated(spark, root, version=V, labelled=False):
    payments, score_log = _tables(spark, root, "payments", "score_log")
    g = current_scores(score_log, payments, version, "inner").where(F.col("step").isNotNull())
    if labelled:
        g = g.where(F.col("y").isNotNull())
    return materialize(g.withColumn("day", day_of_step("step")))


def score_drift_psi(spark: SparkSession, root: str, version: str = V, reference_days: int = 7) -> DataFrame:
    """Population stability of each later day's scores against the first week's, over ten score bins."""
    g = _dated(spark, root, version)
    b = F.least(F.floor(F.col("score") * 10) + 1, F.lit(10)).cast("int")
    counts = g.groupBy("day", b.alias("bin")).agg(F.count(F.lit(1)).alias("c"))
    ref = counts.where(F.col("day") <= reference_days).groupBy("bin").agg(F.sum("c").alias("rc"))
    ref_total = ref.agg(F.sum("rc").alias("rt"))
    days = counts.where(F.col("day") > reference_days).groupBy("day").agg(F.sum("c").alias("rows"))
    bins = spark.range(1, 11).select(F.col("id").cast("int").alias("bin"))
    grid = days.crossJoin(bins).join(counts, ["day", "bin"], "left").join(ref, "bin", "left") \
        .crossJoin(ref_total).where(F.col("rt") > 0)
    term = M.psi(F.coalesce(F.col("rc"), F.lit(0)) / F.col("rt"), F.coalesce(F.col("c"), F.lit(0)) / F.col("rows"))
    return grid.groupBy("day", "rows").agg(F.sum(term).alias("psi")).select("day", "rows", "psi")


# ---------------------------------------------------------------- top lists and review queues

def _top(spark, root, version, k):
    payments, score_log = _tables(spark, root, "payments", "score_log")
    g = current_scores(score_log, payments, version, "inner")
    top = g.orderBy(F.col("score").desc(), F.col("txn_id").asc()).limit(k)
    # The ranking window below runs over at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("txn_id").asc())))


def top_risk(spark: SparkSession, root: str, version: str = V, k: int = 50) -> DataFrame:
    """The fifty highest current scores with step and amount."""
    return _top(spark, root, version, k).select("rank", "txn_id", "step", "amount", "score")


def top_risk_balances(spark: SparkSession, root: str, version: str = V, k: int = 20) -> DataFrame:
    """The twenty highest current scores with the payer's balances before and after."""
    payments = read_table(spark, root, "payments")
    top = _top(spark, root, version, k).select("rank", "txn_id", "score")
    rows = payments.join(F.broadcast(top.select("txn_id")), "txn_id", "left_semi")
    first = Window.partitionBy("txn_id").orderBy(
        F.col("ingested_at").asc(), F.col("type").asc_nulls_last(), F.col("amount").asc_nulls_last(),
        F.col("nameOrig").asc_nulls_last(), F.col("oldbalanceOrg").asc_nulls_last(),
        F.col("newbalanceOrig").asc_nulls_last())
    firsts = rows.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1)
    return top.join(firsts, "txn_id", "left").select(
        "rank", "txn_id", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "score")


def review_rate_of(model_runs: DataFrame, version: str, rate: float | None, default: float = 0.005) -> float:
    """The caller's review rate, else the version's configured one, else ``default``."""
    if rate is not None:
        return float(rate)
    row = model_runs.where(F.col("model_version") == version).select("review_rate").first()
    return float(row[0]) if row is not None and row[0] is not None else default


def review_queue(spark: SparkSession, root: str, version: str = V, rate: float | None = None) -> DataFrame:
    """The analysts' queue: the top review share of current scores, ranked, stored as a table."""
    payments, score_log, model_runs = _tables(spark, root, "payments", "score_log", "model_runs")
    g = materialize(current_scores(score_log, payments, version, "inner").select("txn_id", "score", "y"))
    r = review_rate_of(model_runs, version, rate)
    ranked = rank_rows(top_share(g, r), "score", "txn_id")
    n = g.agg(F.count(F.lit(1)).alias("n"))
    k = n.select(F.least(F.greatest(F.ceil(F.lit(r) * F.col("n")).cast("long"), F.lit(1).cast("long")),
                         F.col("n")).alias("k"))
    q = ranked.crossJoin(F.broadcast(k)).where(F.col("rank") <= F.col("k")) \
        .select("rank", "txn_id", "score", F.col("y").cast("int").alias("isFraud"))
    out = run_dir(spark, "review_queue")
    q.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def daily_review_queue(spark: SparkSession, root: str, version: str = V, rate: float = 0.005) -> DataFrame:
    """Each day's top half percent of payments by current score."""
    g = _dated(spark, root, version)
    ranked = rank_rows(top_share(g, rate, "score", ["day"]), "score", "txn_id", ["day"])
    ks = g.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("day").alias("_d"),
        F.greatest(F.ceil(F.lit(float(rate)) * F.col("n")).cast("long"), F.lit(1).cast("long")).alias("k"))
    return ranked.join(F.broadcast(ks), F.col("day") == F.col("_d")).where(F.col("rank") <= F.col("k")) \
        .select("day", "rank", "txn_id", "score", F.col("y").cast("int").alias("isFraud"))


def daily_alerts(spark: SparkSession, root: str, version: str = V) -> DataFrame:
    """Alerts per day at the version's threshold: confirmed, cleared, unlabelled, and frauds missed."""
    score_log, model_runs = _tables(spark, root, "score_log", "model_runs")
    g = _dated(spark, root, version)
    thr = threshold_of(score_log, model_runs, version, None)
    j = g.crossJoin(F.broadcast(thr))
    alert = F.col("score") >= F.col("threshold")
    y = F.col("y")
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(alert, 1)).alias("alerts"),
        F.count(F.when(alert & (y == 1), 1)).alias("confirmed"),
        F.count(F.when(alert & (y == 0), 1)).alias("cleared"),
        F.count(F.when(alert & y.isNull(), 1)).alias("unlabelled"),
        F.count(F.when(~alert & (y == 1), 1)).alias("missed"),
    )


def gains_curve(spark: SparkSession, root: str, version: str = V) -> DataFrame:
    """Fraud caught, precision and lift when reviewing each whole percent of payments."""
    return M.gains_curve(_s(spark, root, version))


def metrics_by_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Ranking quality of every model version on the labelled payments it scored."""
    return version_metrics(_s(spark, root, None))


def version_metrics(s: DataFrame) -> DataFrame:
    """Ranking quality per ``model_version`` of rows with ``txn_id``, ``score`` and ``y``."""
    aa = M.auc_and_ap(M.score_table(s, group_cols=["model_version"]), ["model_version"])
    at = M.precision_recall_at_rates(s, [0.005], "ceil", group_cols=["model_version"])
    tot = M.group_totals(s, group_cols=["model_version"])
    return tot.join(aa, "model_version").join(at, "model_version").select(
        "model_version", F.col("n_rows").alias("rows"), "positives", "roc_auc", "average_precision",
        F.col("precision").alias("precision_at_0_5pct"), F.col("recall").alias("recall_at_0_5pct"))


def daily_metrics_trend(spark: SparkSession, root: str, version: str = V) -> DataFrame:
    """Rows, frauds, ROC-AUC and average precision of current scores per day of payment."""
    s = _dated(spark, root, version, labelled=True)
    aa = M.auc_and_ap(M.score_table(s, group_cols=["day"]), ["day"])
    tot = M.group_totals(s, group_cols=["day"])
    return tot.join(aa, "day").select(
        F.col("day").cast("int").alias("day"), F.col("n_rows").alias("rows"), "positives",
        "roc_auc", "average_precision")


def training_report(spark: SparkSession, root: str, version: str = V, valid_frac: float = 0.1) -> DataFrame:
    """Train/validation ROC-AUC and average precision, validation precision/recall at three
    review budgets, and the class weight, for the scores in the log split at the step cutoff."""
    s = _s(spark, root, version).where(F.col("step").isNotNull())
    cut = s.agg(F.percentile(F.col("step").cast("double"), 1.0 - valid_frac).alias("cutoff"))
    s = s.crossJoin(F.broadcast(cut)).withColumn(
        "split", F.when(F.col("step") <= F.col("cutoff"), F.lit("train")).otherwise(F.lit("valid")))
    return split_report(spark, s)


def split_report(spark: SparkSession, s: DataFrame) -> DataFrame:
    """Eleven training-quality values from rows with ``score``, ``y``, ``split`` and ``txn_id``."""
    aa = M.auc_and_ap(M.score_table(s, group_cols=["split"]), ["split"])
    valid = s.where(F.col("split") == "valid")
    at = M.precision_recall_at_rates(valid, [r for r, _ in REVIEW_RATES], "ceil")
    train = s.where(F.col("split") == "train").agg(
        F.count(F.when(F.col("y") == 1, 1)).alias("pos"), F.count(F.when(F.col("y") == 0, 1)).alias("neg"))
    cols = [
        F.max(F.when(F.col("split") == "train", F.col("roc_auc"))).alias("train_roc_auc"),
        F.max(F.when(F.col("split") == "train", F.col("average_precision"))).alias("train_pr_auc"),
        F.max(F.when(F.col("split") == "valid", F.col("roc_auc"))).alias("valid_roc_auc"),
        F.max(F.when(F.col("split") == "valid", F.col("average_precision"))).alias("valid_pr_auc"),
    ]
    rate_cols = []
    for r, tag in REVIEW_RATES:
        rate_cols += [F.max(F.when(F.col("rate") == r, F.col("precision"))).alias(f"valid_precision_at_{tag}"),
                      F.max(F.when(F.col("rate") == r, F.col("recall"))).alias(f"valid_recall_at_{tag}")]
    spw = train.select((F.col("neg") / F.greatest(F.col("pos"), F.lit(1))).cast("double").alias("scale_pos_weight"))
    return aa.agg(*cols).crossJoin(at.agg(*rate_cols)).crossJoin(spw)


# ---------------------------------------------------------------- reference SQL

_LATEST = """
ls AS (
  SELECT txn_id, model_version, score, scored_at FROM (
    SELECT txn_id, model_version, score, scored_at,
           row_number() OVER (PARTITION BY txn_id, model_version ORDER BY scored_at DESC, score DESC) AS rn
    FROM score_log WHERE score IS NOT NULL) t WHERE rn = 1),
pf AS (
  SELECT txn_id, max(isFraud) AS y, min(step) AS step, max(amount) AS amount, max(isFlaggedFraud) AS flagged
  FROM payments GROUP BY txn_id),
thr AS (
  SELECT v.model_version,
         CASE WHEN m.alert_threshold IS NOT NULL THEN m.alert_threshold
              ELSE (SELECT quantile_cont(score, 0.99) FROM ls WHERE ls.model_version = v.model_version) END AS threshold,
         CASE WHEN m.alert_threshold IS NOT NULL THEN 'fixed' ELSE 'p99' END AS source
  FROM (SELECT DISTINCT model_version FROM score_log) v LEFT JOIN model_runs m USING (model_version)),
s AS (
  SELECT ls.txn_id, ls.score, pf.y FROM ls JOIN pf USING (txn_id)
  WHERE ls.model_version = 'gbt-20240229-a' AND pf.y IS NOT NULL),
st AS (
  SELECT score, pos, neg,
         sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
         sum(pos) OVER () AS pos_total, sum(neg) OVER () AS neg_total
  FROM (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
        FROM s GROUP BY score) x),
rk AS (
  SELECT txn_id, score, y, row_number() OVER (ORDER BY score DESC, txn_id) AS rank,
         sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) OVER (ORDER BY score DESC, txn_id ROWS UNBOUNDED PRECEDING) AS cum_pos
  FROM s),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS "P" FROM s)
"""

ALERT_THRESHOLD_SQL = "WITH " + _LATEST + "SELECT model_version, threshold, source FROM thr"

SCORE_SUMMARY_SQL = "WITH " + _LATEST + """
SELECT count(*) AS n, avg(score) AS avg_score, coalesce(sum(coalesce(y, 0)), 0)::BIGINT AS fraud_count,
       count(*) FILTER (WHERE score >= (SELECT threshold FROM thr WHERE model_version = 'gbt-20240229-a')) AS alerts
FROM ls LEFT JOIN pf USING (txn_id) WHERE ls.model_version = 'gbt-20240229-a'"""

SUMMARY_BY_MODEL_SQL = "WITH " + _LATEST + """
SELECT thr.model_version, thr.threshold, count(ls.txn_id) AS n, avg(ls.score) AS avg_score,
       coalesce(sum(coalesce(pf.y, 0)), 0)::BIGINT AS fraud_count,
       count(*) FILTER (WHERE ls.score >= thr.threshold) AS alerts
FROM thr LEFT JOIN ls USING (model_version) LEFT JOIN pf USING (txn_id)
GROUP BY thr.model_version, thr.threshold"""

ROC_CURVE_SQL = "WITH " + _LATEST + """
SELECT score AS threshold, CASE WHEN neg_total > 0 THEN fp / neg_total END AS fpr,
       CASE WHEN pos_total > 0 THEN tp / pos_total END AS tpr FROM st
UNION ALL SELECT NULL, 0.0, 0.0"""

PR_CURVE_SQL = "WITH " + _LATEST + """
SELECT score AS threshold, tp / (tp + fp) AS precision, CASE WHEN pos_total > 0 THEN tp / pos_total END AS recall FROM st
UNION ALL SELECT NULL, 1.0, 0.0"""

ROC_AUC_SQL = "WITH " + _LATEST + """,
pairs AS (
  SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS w
  FROM (SELECT score FROM s WHERE y = 1) a CROSS JOIN (SELECT score FROM s WHERE y = 0) b)
SELECT (SELECT count(*) FROM s WHERE y = 1) AS positives, (SELECT count(*) FROM s WHERE y = 0) AS negatives,
       CASE WHEN (SELECT count(*) FROM s WHERE y = 1) > 0 AND (SELECT count(*) FROM s WHERE y = 0) > 0
            THEN (SELECT w FROM pairs) / ((SELECT count(*) FROM s WHERE y = 1) * (SELECT count(*) FROM s WHERE y = 0))
       END AS roc_auc"""

AVERAGE_PRECISION_SQL = "WITH " + _LATEST + """
SELECT (SELECT count(*) FROM s WHERE y = 1) AS positives,
       CASE WHEN (SELECT count(*) FROM s WHERE y = 1) > 0
            THEN (SELECT sum(pos * tp / (tp + fp)) FROM st) / (SELECT count(*) FROM s WHERE y = 1) END AS average_precision"""


def _at_rate_sql(rounding: str) -> str:
    return "WITH " + _LATEST + f""",
rates AS (SELECT unnest([0.001, 0.005, 0.01])::DOUBLE AS rate),
ks AS (SELECT rate, greatest({rounding}(rate * n), 1)::BIGINT AS k, n, "P" FROM rates, tot)
SELECT rate, k, coalesce((SELECT cum_pos FROM rk WHERE rank = least(k, n)), 0)::BIGINT AS hits,
       CASE WHEN n > 0 THEN coalesce((SELECT cum_pos FROM rk WHERE rank = least(k, n)), 0) / k END AS precision,
       coalesce((SELECT cum_pos FROM rk WHERE rank = least(k, n)), 0) / greatest("P", 1) AS recall
FROM ks"""


PRECISION_RECALL_AT_RATE_SQL = _at_rate_sql("ceil")
PRECISION_RECALL_AT_RATE_FLOOR_SQL = _at_rate_sql("floor")

GAINS_CURVE_SQL = "WITH " + _LATEST + """,
ks AS (SELECT pct, least(greatest((pct * n + 99) // 100, 1), n)::BIGINT AS k, n, "P"
       FROM range(1, 101) r(pct), tot WHERE n > 0)
SELECT pct::INTEGER AS pct, k, cum_pos::BIGINT AS hits, cum_pos / k AS precision,
       CASE WHEN "P" > 0 THEN cum_pos / "P" END AS recall,
       CASE WHEN "P" > 0 THEN (cum_pos / k) / ("P" / n) END AS lift
FROM ks JOIN rk ON rk.rank = ks.k"""

CONFUSION_AT_THRESHOLD_SQL = "WITH " + _LATEST + """,
c AS (
  SELECT (SELECT threshold FROM thr WHERE model_version = 'gbt-20240229-a') AS threshold,
         count(*) FILTER (WHERE score >= (SELECT threshold FROM thr WHERE model_version = 'gbt-20240229-a') AND y = 1) AS tp,
         count(*) FILTER (WHERE score >= (SELECT threshold FROM thr WHERE model_version = 'gbt-20240229-a') AND y = 0) AS fp,
         count(*) FILTER (WHERE NOT score >= (SELECT threshold FROM thr WHERE model_version = 'gbt-20240229-a') AND y = 0) AS tn,
         count(*) FILTER (WHERE NOT score >= (SELECT threshold FROM thr WHERE model_version = 'gbt-20240229-a') AND y = 1) AS fn
  FROM s),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT threshold, tp, fp, tn, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM r"""

RULE_VS_MODEL_SQL = "WITH " + _LATEST + """
SELECT pf.flagged AS flagged,
       ls.score >= (SELECT threshold FROM thr WHERE model_version = 'gbt-20240229-a') AS alerted,
       pf.y AS label, count(*) AS payments
FROM ls JOIN pf USING (txn_id) WHERE ls.model_version = 'gbt-20240229-a' GROUP BY 1, 2, 3"""

THRESHOLD_FOR_PRECISION_SQL = "WITH " + _LATEST + """,
ok AS (SELECT * FROM st WHERE tp / (tp + fp) >= 0.9)
SELECT 0.9 AS target, score AS threshold, tp / (tp + fp) AS precision,
       CASE WHEN pos_total > 0 THEN tp / pos_total END AS recall, (tp + fp)::BIGINT AS alerts
FROM (SELECT 1) one LEFT JOIN ok ON ok.score = (SELECT min(score) FROM ok)"""

CALIBRATION_BINS_SQL = "WITH " + _LATEST + """
SELECT least(floor(score * 10) + 1, 10)::INTEGER AS bin, count(*) AS rows, avg(score) AS mean_score,
       count(*) FILTER (WHERE y = 1) / count(*) AS fraud_rate,
       count(*) FILTER (WHERE y = 1) / count(*) - avg(score) AS gap
FROM s GROUP BY 1"""

_DATED = """,
g AS (SELECT ls.txn_id, ls.score, pf.y, pf.step, (floor((pf.step - 1) / 24) + 1)::INTEGER AS day
      FROM ls JOIN pf USING (txn_id) WHERE ls.model_version = 'gbt-20240229-a' AND pf.step IS NOT NULL)
"""

DAILY_ALERTS_SQL = "WITH " + _LATEST + _DATED + """,
t AS (SELECT threshold FROM thr WHERE model_version = 'gbt-20240229-a')
SELECT day, count(*) AS scored,
       count(*) FILTER (WHERE score >= (SELECT threshold FROM t)) AS alerts,
       count(*) FILTER (WHERE score >= (SELECT threshold FROM t) AND y = 1) AS confirmed,
       count(*) FILTER (WHERE score >= (SELECT threshold FROM t) AND y = 0) AS cleared,
       count(*) FILTER (WHERE score >= (SELECT threshold FROM t) AND y IS NULL) AS unlabelled,
       count(*) FILTER (WHERE NOT score >= (SELECT threshold FROM t) AND y = 1) AS missed
FROM g GROUP BY day"""

DAILY_REVIEW_QUEUE_SQL = "WITH " + _LATEST + _DATED + """,
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, txn_id) AS rank,
             count(*) OVER (PARTITION BY day) AS n FROM g)
SELECT day, rank, txn_id, score, y::INTEGER AS isFraud FROM r
WHERE rank <= greatest(ceil(0.005 * n), 1)"""

SCORE_DRIFT_PSI_SQL = "WITH " + _LATEST + _DATED + """,
c AS (SELECT day, least(floor(score * 10) + 1, 10)::INTEGER AS bin, count(*) AS c FROM g GROUP BY 1, 2),
ref AS (SELECT bin, sum(c) AS rc FROM c WHERE day <= 7 GROUP BY bin),
rt AS (SELECT sum(rc) AS rt FROM ref),
days AS (SELECT day, sum(c) AS rows FROM c WHERE day > 7 GROUP BY day),
grid AS (SELECT d.day, d.rows, b.bin, coalesce(c.c, 0) / d.rows AS a, coalesce(ref.rc, 0) / rt.rt AS e
         FROM days d CROSS JOIN range(1, 11) b(bin) CROSS JOIN rt
         LEFT JOIN c ON c.day = d.day AND c.bin = b.bin LEFT JOIN ref ON ref.bin = b.bin WHERE rt.rt > 0)
SELECT day, rows, sum((greatest(a, 0.0001) - greatest(e, 0.0001)) * ln(greatest(a, 0.0001) / greatest(e, 0.0001))) AS psi
FROM grid GROUP BY day, rows"""

TOP_RISK_SQL = "WITH " + _LATEST + """
SELECT row_number() OVER (ORDER BY score DESC, txn_id)::INTEGER AS rank, txn_id, pf.step, pf.amount, score
FROM ls JOIN pf USING (txn_id) WHERE ls.model_version = 'gbt-20240229-a'
ORDER BY score DESC, txn_id LIMIT 50"""

TOP_RISK_BALANCES_SQL = "WITH " + _LATEST + """,
top AS (SELECT row_number() OVER (ORDER BY score DESC, txn_id)::INTEGER AS rank, txn_id, score
        FROM ls JOIN pf USING (txn_id) WHERE ls.model_version = 'gbt-20240229-a'
        ORDER BY score DESC, txn_id LIMIT 20),
first AS (SELECT * FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.txn_id ORDER BY ingested_at, type NULLS LAST, amount NULLS LAST,
         nameOrig NULLS LAST, oldbalanceOrg NULLS LAST, newbalanceOrig NULLS LAST) AS r
  FROM payments p WHERE p.txn_id IN (SELECT txn_id FROM top)) x WHERE r = 1)
SELECT rank, top.txn_id, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, score
FROM top LEFT JOIN first USING (txn_id)"""

REVIEW_QUEUE_SQL = "WITH " + _LATEST + """,
g AS (SELECT ls.txn_id, ls.score, pf.y FROM ls JOIN pf USING (txn_id) WHERE ls.model_version = 'gbt-20240229-a'),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, txn_id) AS rank, count(*) OVER () AS n FROM g)
SELECT rank, txn_id, score, y::INTEGER AS isFraud FROM r
WHERE rank <= least(greatest(ceil(
  coalesce((SELECT review_rate FROM model_runs WHERE model_version = 'gbt-20240229-a'), 0.005) * n), 1), n)"""

METRICS_BY_MODEL_VERSION_SQL = "WITH " + _LATEST + """,
sv AS (SELECT ls.model_version, ls.txn_id, ls.score, pf.y FROM ls JOIN pf USING (txn_id) WHERE pf.y IS NOT NULL),
stv AS (
  SELECT model_version, score, p, n,
         sum(p) OVER (PARTITION BY model_version ORDER BY score DESC) AS tp,
         sum(n) OVER (PARTITION BY model_version ORDER BY score DESC) AS fp
  FROM (SELECT model_version, score, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n
        FROM sv GROUP BY 1, 2) x),
tv AS (SELECT model_version, count(*) AS rows, count(*) FILTER (WHERE y = 1) AS positives,
              count(*) FILTER (WHERE y = 0) AS negatives FROM sv GROUP BY 1),
mv AS (SELECT model_version, sum(n * (2 * tp - p)) AS pairs, sum(p * tp / (tp + fp)) AS ap FROM stv GROUP BY 1),
rv AS (SELECT model_version, row_number() OVER (PARTITION BY model_version ORDER BY score DESC, txn_id) AS rank,
              sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY model_version ORDER BY score DESC, txn_id
                  ROWS UNBOUNDED PRECEDING) AS cum_pos FROM sv)
SELECT tv.model_version, tv.rows, tv.positives,
       CASE WHEN positives > 0 AND negatives > 0 THEN pairs / (2.0 * positives * negatives) END AS roc_auc,
       CASE WHEN positives > 0 THEN ap / positives END AS average_precision,
       coalesce(rv.cum_pos, 0) / greatest(ceil(0.005 * tv.rows), 1) AS precision_at_0_5pct,
       coalesce(rv.cum_pos, 0) / greatest(positives, 1) AS recall_at_0_5pct
FROM tv JOIN mv USING (model_version)
LEFT JOIN rv ON rv.model_version = tv.model_version AND rv.rank = least(greatest(ceil(0.005 * tv.rows), 1), tv.rows)"""

DAILY_METRICS_TREND_SQL = "WITH " + _LATEST + _DATED + """,
sd AS (SELECT * FROM g WHERE y IS NOT NULL),
std AS (
  SELECT day, score, p, n, sum(p) OVER (PARTITION BY day ORDER BY score DESC) AS tp,
         sum(n) OVER (PARTITION BY day ORDER BY score DESC) AS fp
  FROM (SELECT day, score, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n
        FROM sd GROUP BY 1, 2) x),
td AS (SELECT day, count(*) AS rows, count(*) FILTER (WHERE y = 1) AS positives,
              count(*) FILTER (WHERE y = 0) AS negatives FROM sd GROUP BY 1),
md AS (SELECT day, sum(n * (2 * tp - p)) AS pairs, sum(p * tp / (tp + fp)) AS ap FROM std GROUP BY 1)
SELECT day, rows, positives,
       CASE WHEN positives > 0 AND negatives > 0 THEN pairs / (2.0 * positives * negatives) END AS roc_auc,
       CASE WHEN positives > 0 THEN ap / positives END AS average_precision
FROM td JOIN md USING (day)"""


def _bundle_sql(rounding: str, prefix: str = "") -> str:
    return "WITH " + _LATEST + f""",
m AS (SELECT sum(neg * (2 * tp - pos)) AS pairs, sum(pos * tp / (tp + fp)) AS ap FROM st),
t2 AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s),
atr AS (SELECT rate, greatest({rounding}(rate * n), 1) AS k, n, pos,
              coalesce((SELECT cum_pos FROM rk WHERE rank = least(greatest({rounding}(rate * n), 1), n)), 0) AS hits
       FROM (SELECT unnest([0.001, 0.005, 0.01])::DOUBLE AS rate) r, t2)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN pairs / (2.0 * pos * neg) END AS {prefix}roc_auc,
       CASE WHEN pos > 0 THEN ap / pos END AS {prefix}pr_auc,
       (SELECT CASE WHEN n > 0 THEN hits / k END FROM atr WHERE rate = 0.001) AS {prefix}precision_at_0_1pct,
       (SELECT hits / greatest(pos, 1) FROM atr WHERE rate = 0.001) AS {prefix}recall_at_0_1pct,
       (SELECT CASE WHEN n > 0 THEN hits / k END FROM atr WHERE rate = 0.005) AS {prefix}precision_at_0_5pct,
       (SELECT hits / greatest(pos, 1) FROM atr WHERE rate = 0.005) AS {prefix}recall_at_0_5pct,
       (SELECT CASE WHEN n > 0 THEN hits / k END FROM atr WHERE rate = 0.01) AS {prefix}precision_at_1pct,
       (SELECT hits / greatest(pos, 1) FROM atr WHERE rate = 0.01) AS {prefix}recall_at_1pct
FROM m, t2"""


METRIC_BUNDLE_SQL = _bundle_sql("floor")
KPI_REPORT_SQL = _bundle_sql("ceil")
