"""Daily batches: catching up equals going date by date, and reruns change nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from payrisk.operators.features import feature_table
from payrisk.operators.stored_trees import log_odds, probability, trees_of
from payrisk.plans.daily import run_batches
from payrisk.plans.jobs import LayerPaths
from payrisk.sources.csv_lines import parse_lines


@pytest.fixture(scope="module")
def given(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/payment_csv_lines.parquet")
    trees = trees_of(spark.read.parquet(f"{data_dir}/sf0.001/model_trees.parquet"), "gbt-20240325-c")
    first = lines.groupBy("file_name").agg(F.min("landed_at").cast("date").alias("date"))
    return lines.join(first, "file_name").checkpoint(), trees


def test_dates_one_by_one_and_again(spark, given):
    lines, trees = given
    dates = sorted(r[0] for r in lines.select("date").distinct().collect())
    paths = LayerPaths(tempfile.mkdtemp(prefix="payrisk-daily-"))
    at_once = sorted(run_batches(spark, lines.drop("date"), paths, trees, 0.8).collect())
    assert [r.batch_date for r in at_once] == dates and sum(r.n for r in at_once) == parse_lines(lines).count()

    # By hand: the features of a middle batch count its own and earlier batches only.
    middle = dates[len(dates) // 2]
    known = parse_lines(lines.where(F.col("date") <= F.lit(middle)))
    new = parse_lines(lines.where(F.col("date") == F.lit(middle)))
    scores = feature_table(new, history=known).select(probability(log_odds(trees)).alias("score"))
    row = next(r for r in at_once if r.batch_date == middle)
    mean, alerts = scores.agg(F.avg("score"), F.count(F.when(F.col("score") >= 0.8, 1))).first()
    assert abs(row.avg_score - mean) < 1e-12 and row.alerts == alerts

    # Running two dates again, each alone, also after a stop that lost a table, changes nothing.
    spark.range(0).write.mode("overwrite").parquet(f"{paths.gold}/batch_date={middle}")
    for date in (middle, dates[0]):
        again = run_batches(spark, lines.where(F.col("date") == F.lit(date)).drop("date"), paths, trees, 0.8)
    assert sorted(again.collect()) == at_once
    assert spark.read.parquet(paths.bronze).count() == sum(r.n for r in at_once)


def test_no_files(spark, given):
    lines, trees = given
    paths = LayerPaths(tempfile.mkdtemp(prefix="payrisk-daily-"))
    assert run_batches(spark, lines.drop("date").where("false"), paths, trees, 0.8).isEmpty()
