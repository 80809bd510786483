"""Scoring with stored trees by hand, and snapshots that late rows never change; made-up rows."""

import datetime as dt
from math import exp, isclose, nan

import pytest

from payrisk.operators import snapshots as SN
from payrisk.operators import stored_trees as ST

TREES = "model_version string, tree_id long, tree_no int, feature string, split_value double, low_value double, high_value double, missing_value double"


def test_hand_calculated_scores(spark):
    trees = ST.trees_of(spark.createDataFrame([
        ("v", 1, 1, "amount", 10.0, -1.0, 2.0, 0.25), ("v", 2, 2, "step", 5.0, 0.1, 0.2, 0.4), ("v", 3, 3, "amount", 20.0, 0.5, 1.0, 0.0),
        ("w", 4, 1, "amount", 0.0, 9.0, 9.0, 9.0)], TREES), "v")
    rows = spark.createDataFrame([(10.0, 5), (10.5, 6), (None, None), (nan, 9), (99.0, 1)], "amount double, step int")
    got = rows.select(ST.log_odds(trees).alias("z"), ST.probability(ST.log_odds(trees)).alias("p"),
                      *[e.alias(f) for f, e in ST.feature_effects(trees).items()]).collect()
    want = [-0.4, 2.7, 0.65, 0.45, 3.1]
    assert all(isclose(r.z, z) and isclose(r.p, 1 / (1 + exp(-z))) and isclose(r.amount + r.step, z) for r, z in zip(got, want, strict=True))


def test_unknown_version(spark):
    with pytest.raises(ValueError, match="no stored trees"):
        ST.trees_of(spark.createDataFrame([], TREES), "v")


def test_late_rows_never_change_snapshots(spark):
    at = lambda day, hour=12: dt.datetime(2024, 3, 1) + dt.timedelta(days=day - 1, hours=hour)
    row = lambda i, day, amount, landed: (i, day * 24, amount, "A", "B", 0, landed)
    early = [row(1, 1, 10.0, at(1)), row(2, 3, 5.0, at(3)), row(3, 9, None, at(9)), row(4, 40, 7.0, at(40)), row(5, 80, 1.0, at(80))]
    late = [row(6, 1, 99.0, at(2, 0)), row(7, 3, 98.0, at(9)), row(8, 2, 97.0, at(90))]
    schema = "txn_id long, step int, amount double, nameOrig string, nameDest string, isFraud int, ingested_at timestamp_ntz"
    snapshots = lambda rows: {r.day: tuple(r)[2:] for r in SN.account_snapshots(spark.createDataFrame(rows, schema), "nameOrig").collect()}
    assert snapshots(early) == {1: (1, 10.0, 10.0), 3: (2, 15.0, 10.0), 9: (2, 5.0, 10.0), 40: (1, 7.0, 7.0), 80: (1, 1.0, 1.0)}
    # Row 6 is known from day 2 on and row 7 from day 9 on; row 8 comes too late for any snapshot.
    assert snapshots(early + late) == {1: (1, 10.0, 10.0), 3: (3, 114.0, 99.0), 9: (3, 103.0, 99.0), 40: (1, 7.0, 7.0), 80: (1, 1.0, 1.0)}
