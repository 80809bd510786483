"""End-to-end jobs: CSV to layers, training, scoring into gold, publishing and reporting.

Each job reads its inputs from storage or from a DataFrame, writes its outputs to the
folders it is given, and returns what it stored, read back.  Later stages read the layers
earlier stages wrote, so any stage can be rerun alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from payrisk.operators import features as FT
from payrisk.operators import metrics as M
from payrisk.operators.ranking import exact_quantiles
from payrisk.plans import training as TR
from payrisk.plans.scoring import batch_score, load_model, save_model
from payrisk.schema import CSV_COLUMNS, FEATURES, LABEL, REVIEW_RATES
from payrisk.sources import layers as L
from payrisk.sources.csv_lines import parse_lines, payments_from_files
from payrisk.tables import materialize

GOLD_KEYS = ["txn_id", "nameOrig", "nameDest"]


@dataclass(frozen=True)
class LayerPaths:
    """Where one deployment keeps its layers, model and serving store."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def store(self) -> str:
        return f"{self.root}/serving"

    @property
    def report(self) -> str:
        return f"{self.root}/report"


def build_silver(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Bronze (read from storage) plus the silver columns, replacing any previous silver."""
    bronze = L.read_layer(spark, paths.bronze)
    L.write_layer(bronze.transform(FT.silver_columns), paths.silver, "overwrite", rebalance=False)
    return L.read_layer(spark, paths.silver)


def job_layers(spark: SparkSession, lines: DataFrame | str, paths: LayerPaths) -> DataFrame:
    """Dropped CSV lines to a bronze layer of typed rows, then to a compacted silver layer.

    ``lines`` is a table of numbered lines, or the path of a CSV file or of a folder of them,
    subfolders included.
    """
    rows = payments_from_files(spark, lines) if isinstance(lines, str) else parse_lines(lines)
    L.write_layer(rows.select(*[n for n, _ in CSV_COLUMNS]), paths.bronze, "overwrite")
    return build_silver(spark, paths)


def keyed_features(silver: DataFrame) -> DataFrame:
    """The feature table with those of the payment's id and account names that silver has."""
    return FT.feature_table(silver, keep=[c for c in GOLD_KEYS if c in silver.columns])


def train_on_features(feats: DataFrame, valid_frac: float = 0.1, params: TR.TreeParams = TR.TreeParams()):
    """Split labelled feature rows in time, weight the classes and fit on the train split.

    Returns (model, rows with ``split``, scale_pos_weight).  Validation rows never reach
    the fit.
    """
    split = TR.with_time_split(feats, valid_frac)
    train = split.where(F.col("split") == "train")
    spw = TR.class_weight(train).first()["scale_pos_weight"]
    model = TR.fit(train.drop("split", "cutoff"), spw, params=params)
    return model, split, spw


def training_metrics(spark: SparkSession, model: PipelineModel, split: DataFrame) -> DataFrame:
    """The eleven training-quality values for a fitted model over split rows."""
    from payrisk.queries.evaluation import split_report

    scored = TR.fraud_probability(model, split).withColumn("y", F.col(LABEL))
    if "txn_id" not in scored.columns:
        scored = scored.withColumn("txn_id", F.monotonically_increasing_id())
    return split_report(spark, materialize(scored.select("txn_id", "score", "y", "split")))


def job_train(spark: SparkSession, payments: DataFrame, paths: LayerPaths, valid_frac: float = 0.1,
              params: TR.TreeParams = TR.TreeParams()) -> DataFrame:
    """Payments as bronze, then silver, features, a time-ordered fit; saves the model and
    returns the eleven quality metrics."""
    L.write_layer(payments, paths.bronze, "overwrite", rebalance=False)
    silver = build_silver(spark, paths)
    feats = materialize(TR.labelled_rows(keyed_features(silver)))
    model, split, _ = train_on_features(feats, valid_frac, params)
    save_model(model, paths.model)
    return training_metrics(spark, model, split)


METRICS = ["train_roc_auc", "train_pr_auc", "valid_roc_auc", "valid_pr_auc",
           *[f"valid_{m}_at_{tag}" for _, tag in REVIEW_RATES for m in ("precision", "recall")]]


def job_run_all(spark: SparkSession, folder: str, paths: LayerPaths, valid_frac: float = 0.1,
                params: TR.TreeParams = TR.TreeParams()) -> DataFrame:
    """A first run from a folder of CSV files to a saved model.

    Returns the rows stored in bronze and silver and the eleven quality metrics.  Training rows
    of one class only give no model, and then the metrics are NULL but for the class weight.
    """
    silver = job_layers(spark, folder, paths)
    split = materialize(TR.with_time_split(TR.labelled_rows(keyed_features(silver)), valid_frac, steps=TR.labelled_rows(silver)))
    weight = TR.class_weight(split.where(F.col("split") == "train")).first()
    if weight["positives"] and weight["negatives"]:
        model = TR.fit(split.where(F.col("split") == "train").drop("split", "cutoff"), weight["scale_pos_weight"], params=params)
        save_model(model, paths.model)
        metrics = training_metrics(spark, model, split)
    else:
        metrics = spark.range(1).select(*[F.lit(None).cast("double").alias(m) for m in METRICS],
                                        F.lit(weight["scale_pos_weight"]).alias("scale_pos_weight"))
    counts = [L.read_layer(spark, path).agg(F.count(F.lit(1)).alias(name))
              for path, name in ((paths.bronze, "bronze_rows"), (paths.silver, "silver_rows"))]
    return counts[0].crossJoin(counts[1]).crossJoin(metrics).select("bronze_rows", "silver_rows", *METRICS, "scale_pos_weight")


def score_to_gold(spark: SparkSession, feats: DataFrame, model: PipelineModel, gold_path: str) -> DataFrame:
    """A :func:`keyed_features` table scored and written as step-partitioned gold, read back
    with ids first, the 29 features, the label when present, then ``score``."""
    scored = batch_score(model, feats, [c for c in GOLD_KEYS if c in feats.columns])
    L.write_gold(scored, gold_path)
    return L.read_gold(spark, gold_path)


def job_score(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Silver (from storage) to features to gold with the saved model."""
    feats = keyed_features(L.read_layer(spark, paths.silver))
    return score_to_gold(spark, feats, load_model(paths.model), paths.gold)


def summary_row(scores: DataFrame, threshold: DataFrame) -> DataFrame:
    """n, avg_score, fraud_count (NULL label as 0) and alerts at ``score >= threshold``."""
    j = scores.crossJoin(F.broadcast(threshold))
    return j.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("avg_score"),
        F.coalesce(F.sum(F.coalesce(F.col(LABEL), F.lit(0))), F.lit(0)).cast("long").alias("fraud_count"),
        F.count(F.when(F.col("score") >= F.col("threshold"), 1)).alias("alerts"),
    )


def p99_threshold(scores: DataFrame, threshold: float | None = None) -> DataFrame:
    """One row ``threshold``: the given one, else the exact interpolated 99th percentile."""
    spark = scores.sparkSession
    if threshold is not None:
        return spark.range(1).select(F.lit(float(threshold)).alias("threshold"))
    q = exact_quantiles(scores.select("score"), "score", [0.99]).select(F.col("q_0").alias("threshold"))
    return q.unionByName(spark.range(1).select(F.lit(None).cast("double").alias("threshold"))) \
        .agg(F.max("threshold").alias("threshold"))


def job_publish(spark: SparkSession, gold: DataFrame, store: str, threshold: DataFrame | float | None = None,
                jdbc_properties: dict | None = None) -> DataFrame:
    """Gold to a serving copy of all scores and a one-row summary table; returns the summary."""
    thr = threshold if isinstance(threshold, DataFrame) else p99_threshold(gold, threshold)
    summary = summary_row(gold, thr)
    L.publish({"scores": gold, "summary": summary}, store, jdbc_properties)
    return L.read_published(spark, store, "summary", jdbc_properties)


def job_daily(spark: SparkSession, payments: DataFrame, paths: LayerPaths, threshold: float | None = None,
              params: TR.TreeParams = TR.TreeParams()) -> DataFrame:
    """Full refresh: train on all payments, rescore all history into gold, publish.

    Training and scoring share one stored feature table.
    """
    L.write_layer(payments, paths.bronze, "overwrite", rebalance=False)
    feats = materialize(keyed_features(build_silver(spark, paths)))
    model, _, _ = train_on_features(TR.labelled_rows(feats), params=params)
    save_model(model, paths.model)
    gold = score_to_gold(spark, feats, model, paths.gold)
    return job_publish(spark, gold, paths.store, threshold)


def job_report(spark: SparkSession, gold_path: str, out_dir: str, score_col: str = "score",
               label_col: str = LABEL, top: int = 50) -> DataFrame:
    """KPI row, ROC and precision-recall curves and the riskiest payments over all of gold.

    Gold may be one Parquet file or a step-partitioned folder tree.  A gold table without
    a score or label column is rejected before any job runs.
    """
    from payrisk.queries.evaluation import kpi_row, require_columns

    gold = L.read_gold(spark, gold_path)
    require_columns(gold, score_col, label_col)
    s = gold.where(F.col(label_col).isNotNull() & F.col(score_col).isNotNull()).select(
        "txn_id", F.col(score_col).alias("score"), F.col(label_col).alias("y"),
        *[c for c in ("step", "amount") if c in gold.columns])
    kpi_row(spark, gold, score_col, label_col).write.mode("overwrite").parquet(f"{out_dir}/kpi")
    table = M.score_table(s)
    M.roc_curve(table).write.mode("overwrite").parquet(f"{out_dir}/roc_curve")
    M.pr_curve(table).write.mode("overwrite").parquet(f"{out_dir}/pr_curve")
    order = [F.col("score").desc(), F.col("txn_id").asc()]
    cols = [c for c in ("txn_id", "step", "amount", "score") if c in s.columns]
    s.orderBy(*order).limit(top).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols
    ).write.mode("overwrite").parquet(f"{out_dir}/top_risk")
    return spark.read.parquet(f"{out_dir}/kpi")


def resume_features(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Restart the chain from the stored bronze layer.

    Silver is rebuilt from bronze and replaces whatever a stopped run left behind, so the
    result is the same however often the resume runs.  Returns the feature table.
    """
    silver = build_silver(spark, paths)
    return FT.feature_table(silver, keep=["txn_id"] if "txn_id" in silver.columns else [])


__all__ = ["FEATURES", "REVIEW_RATES", "LayerPaths"]
