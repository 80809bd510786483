"""Streams over landed files: replays, far-future steps, deduplication and scoring."""

import tempfile
from datetime import datetime, timedelta

from payrisk.operators.features import feature_table

START = datetime(2024, 3, 1)


def test_features_from_history_equal_those_of_all_rows(spark, data_dir):
    payments = spark.read.parquet(f"{data_dir}/sf0.001/payments.parquet")
    late = payments.where("step > 700 or step is null")
    got = feature_table(late, keep=["txn_id"], history=payments)
    want = feature_table(payments, keep=["txn_id"]).where("step > 700 or step is null")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
