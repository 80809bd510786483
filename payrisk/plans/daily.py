"""The daily batch: new files into bronze, scored with a stored model, summed up for the day.

Bronze, gold and the published tables have a folder for each batch date, and a run replaces the
folders of its own dates only.  Running a date again, also after a stop between two writes, thus
replaces exactly what that date wrote before.  Usually a run has one date; after an outage it can
take all the dates that were missed at once, with the same results as one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from payrisk.operators.features import feature_table
from payrisk.operators.ranking import exact_quantiles
from payrisk.operators.stored_trees import log_odds, probability
from payrisk.plans.jobs import LayerPaths
from payrisk.schema import CSV_COLUMNS, LABEL
from payrisk.sources.csv_lines import parse_lines
from payrisk.tables import materialize

DATE = "batch_date"
SUMMARY = ["files", "n", "avg_score", "fraud_count", "alerts"]


def _replace_dates(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with a folder per batch date, replacing those dates only; read the table."""
    (df.hint("rebalance", DATE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_batches(spark: SparkSession, lines: DataFrame, paths: LayerPaths, trees: list[Row],
                threshold: float | None = None) -> DataFrame:
    """Take dropped CSV ``lines`` through bronze, gold and the published tables, batch by batch.

    A file belongs to the date on which its first line landed, and ``lines`` holds all files of
    its dates.  Velocity counts the payments of a row's own and of earlier batches, never of
    later ones.  Without a ``threshold``, the 99th percentile of each batch's scores decides what
    is an alert.  Returns the published summary table, one row per date run so far.
    """
    files = lines.groupBy("file_name").agg(F.min("landed_at").cast("date").alias(DATE))
    counts = materialize(files.groupBy(DATE).agg(F.count(F.lit(1)).alias("files")))
    dates = [r[0] for r in counts.select(DATE).collect()]
    own = F.col(DATE).isin(dates) if dates else F.lit(False)

    rows = parse_lines(lines).join(files, "file_name").select(*[n for n, _ in CSV_COLUMNS], DATE)
    bronze = _replace_dates(rows, paths.bronze)
    history = bronze.where(F.col(DATE) <= F.lit(max(dates))) if dates else bronze
    features = feature_table(bronze.where(own), ["nameOrig", "nameDest", DATE], history, as_of=DATE)
    gold = _replace_dates(features.withColumn("score", probability(log_odds(trees))), paths.gold).where(own)
    _replace_dates(gold.select("nameOrig", "nameDest", "step", "amount", LABEL, "score", DATE), f"{paths.store}/scores")

    if threshold is None:
        limits = exact_quantiles(gold, "score", [0.99], [DATE]).select(DATE, F.col("q_0").alias("threshold"))
    else:
        limits = counts.select(DATE, F.lit(float(threshold)).alias("threshold"))
    sums = gold.join(limits, DATE).groupBy(DATE).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("avg_score"),
        F.sum(F.coalesce(F.col(LABEL), F.lit(0))).alias("fraud_count"), F.count(F.when(F.col("score") >= F.col("threshold"), 1)).alias("alerts"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    summary = counts.join(sums, DATE, "left").select("files", zero("n"), "avg_score", zero("fraud_count"), zero("alerts"), DATE)
    return _replace_dates(summary, f"{paths.store}/summary").select(DATE, *SUMMARY)


__all__ = ["run_batches"]
