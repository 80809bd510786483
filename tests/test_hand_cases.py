"""Hand-computed cases: row features with NULLs and sentinels, frame edges, tied scores.

All rows here are made up for the test."""

import math

from pyspark.sql import functions as F

from payrisk.operators import features as FT
from payrisk.operators import metrics as M
from payrisk.plans.jobs import p99_threshold, summary_row

ROW_SCHEMA = ("step int, type string, amount double, oldbalanceOrg double, newbalanceOrig double, "
              "oldbalanceDest double, newbalanceDest double")


def test_row_features(spark):
    rows = [
        (5, "PAYMENT", 100.0, 500.0, 400.0, 0.0, 0.0),
        (7, "CASH_IN", 100.0, 50.0, 151.0, 10.0, 110.0),
        (13, "OTHER", 0.5, -1.0, -1.0, 0.0, 5.0),
        (-1, None, -1.0, 0.0, 0.0, None, 0.0),
    ]
    df = spark.createDataFrame(rows, ROW_SCHEMA).transform(FT.row_features)
    got = [r.asDict() for r in df.collect()]
    cols = ["is_renewal", "delta_bal", "is_weekend", "dest_zero_before", "dest_zero_after",
            "amount_close_to_delta_orig", "amount_close_to_delta_dest"]
    want = [
        [1, -100.0, 1, 1, 1, 0, 0],
        [0, 101.0, 0, 0, 0, 1, 1],
        [0, 0.0, 1, 1, 0, 1, 0],
        [None, 0.0, 0, None, 1, 1, None],
    ]
    assert [[g[c] for c in cols] for g in got] == want
    assert got[2]["amt_over_old_org"] is None
    assert [got[2][f"type_{t}"] for t in ("PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT")] == [0] * 5
    assert got[3]["log_amount"] is None and got[3]["type_PAYMENT"] is None


def test_velocity_frames(spark):
    rows = [("A", 1, 10.0), ("A", 25, 20.0), ("A", 25, 30.0), ("A", 26, 40.0), ("A", None, 1.0),
            ("A", None, 2.0), ("B", 0, 900.0), ("B", 168, 10.0), ("B", 169, 20.0), ("B", 720, 5.0),
            ("B", 721, 1.0), (None, 1, 5.0), (None, 2, None)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, nameOrig string, step int, amount double")
    got = FT.velocity_origin(df).orderBy("id").collect()
    want = [(1, 1, 10, 10), (3, 3, 60, 30), (3, 3, 60, 30), (3, 4, 100, 40), (2, 2, 3, 2), (2, 2, 3, 2),
            (1, 1, 900, 900), (1, 2, 910, 900), (2, 2, 30, 900), (1, 1, 5, 900), (2, 2, 6, 20),
            (1, 1, 5, 5), (2, 2, 5, 5)]
    assert [(r.tx_count_orig_1d, r.tx_count_orig_7d, r.sum_amount_orig_7d, r.max_amount_orig_30d) for r in got] == want


def _tied(spark):
    rows = [(1, 0.9, 1), (2, 0.8, 0), (3, 0.8, 1), (4, 0.6, 0), (5, 0.4, 1), (6, 0.4, 0), (7, 0.2, 0), (8, 0.1, 0)]
    return spark.createDataFrame(rows, "txn_id long, score double, y int")


def test_metrics_with_ties(spark):
    s = _tied(spark)
    aa = M.auc_and_ap(M.score_table(s)).first()
    assert math.isclose(aa.roc_auc, 0.8)
    assert math.isclose(aa.average_precision, 13 / 18)
    ceil = {r.rate: r for r in M.precision_recall_at_rates(s, [0.3, 0.001], "ceil").collect()}
    assert (ceil[0.3].k, ceil[0.3].hits) == (3, 2)
    floor = {r.rate: r for r in M.precision_recall_at_rates(s, [0.3, 0.001], "floor").collect()}
    assert (floor[0.3].k, floor[0.3].hits, floor[0.3].precision) == (2, 1, 0.5)
    assert (floor[0.001].k, floor[0.001].precision) == (1, 1.0)


def test_threshold_and_summary(spark):
    s = _tied(spark).withColumn("isFraud", F.col("y"))
    thr = p99_threshold(s)
    assert math.isclose(thr.first().threshold, 0.893)
    row = summary_row(s, thr).first()
    assert (row.n, row.fraud_count, row.alerts) == (8, 3, 1) and math.isclose(row.avg_score, 0.525)
    assert summary_row(s, p99_threshold(s, 0.8)).first().alerts == 3


def test_empty_summary(spark):
    empty = _tied(spark).withColumn("isFraud", F.col("y")).where("false")
    row = summary_row(empty, p99_threshold(empty)).first()
    assert (row.n, row.avg_score, row.fraud_count, row.alerts) == (0, None, 0, 0)
