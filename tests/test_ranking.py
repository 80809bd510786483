"""Exact ranks, running totals and quantiles equal a brute-force computation, also when
the data is cut into many buckets and one score holds a large share of rows."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from payrisk.operators import metrics as M
from payrisk.operators.ranking import exact_quantiles, rank_rows, top_share


def _rows(spark, n=3000, seed=7):
    rng = np.random.default_rng(seed)
    score = np.round(rng.random(n), 2)
    score[: n // 3] = 0.5  # a third of all rows share one score
    pdf = pd.DataFrame({
        "txn_id": rng.permutation(n).astype("int64") * 3 + 1,
        "score": score,
        "y": (rng.random(n) < 0.1).astype("int32"),
        "grp": rng.integers(0, 3, n).astype("int32"),
    })
    return pdf, spark.createDataFrame(pdf)


def test_rank_rows_many_buckets_matches_sort(spark):
    pdf, df = _rows(spark)
    got = rank_rows(df, "score", "txn_id", ["grp"], positive=F.col("y") == 1, rows_per_bucket=97) \
        .select("txn_id", "rank", "cum_pos").toPandas().sort_values("txn_id")
    want = pdf.sort_values(["grp", "score", "txn_id"], ascending=[True, False, True]).copy()
    want["rank"] = want.groupby("grp").cumcount() + 1
    want["cum_pos"] = want.groupby("grp")["y"].cumsum()
    want = want.sort_values("txn_id")
    assert got["rank"].tolist() == want["rank"].tolist()
    assert got["cum_pos"].tolist() == want["cum_pos"].tolist()


def test_rank_rows_independent_of_partitioning(spark):
    _, df = _rows(spark)
    a = rank_rows(df.repartition(13), "score", "txn_id", rows_per_bucket=211).select("txn_id", "rank")
    b = rank_rows(df.coalesce(1), "score", "txn_id").select("txn_id", "rank")
    assert a.exceptAll(b).count() == 0


def test_exact_quantiles_match_numpy(spark):
    pdf, df = _rows(spark)
    got = exact_quantiles(df, "score", [0.1, 0.5, 0.99], ["grp"], rows_per_bucket=5).toPandas()
    for _, r in got.iterrows():
        vals = pdf[pdf.grp == r["grp"]].score.to_numpy()
        assert np.allclose([r.q_0, r.q_1, r.q_2], np.quantile(vals, [0.1, 0.5, 0.99]))


def test_auc_equals_pair_count(spark):
    pdf, df = _rows(spark, n=800)
    got = M.auc_and_ap(M.score_table(df, rows_per_bucket=37)).first()
    pos, neg = pdf[pdf.y == 1].score.to_numpy(), pdf[pdf.y == 0].score.to_numpy()
    pairs = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert abs(got["roc_auc"] - pairs / (len(pos) * len(neg))) < 1e-12


def test_top_share_keeps_every_top_row(spark):
    rng = random.Random(5)
    rows = [(i, g, rng.choice([rng.random(), 0.5, 0.9])) for i in range(6_000) for g in ((None, "a", "b")[i % 3],)] + [(-1, "one", 0.1)]
    df = spark.createDataFrame(rows, "txn_id long, g string, score double")
    for share in (0.001, 0.01, 0.3, 1.0):
        kept = top_share(df, share, "score", ["g"]).collect()
        for g in (None, "a", "b", "one"):
            own = sorted((-r[2], r[0]) for r in rows if r[1] == g)
            first = own[: max(1, math.ceil(share * len(own)))]
            assert sorted((-r.score, r.txn_id) for r in kept if r.g == g)[: len(first)] == first
    assert top_share(df, 0.001, "score", ["g"]).count() < 3_000


def test_top_share_leaves_groups_spread_over_tasks(spark):
    """The cuts are sent to the rows; a join by group would put all rows of a group in one task."""
    _, df = _rows(spark)
    spread = df.repartition(6, "txn_id").withColumn("task", F.spark_partition_id())
    kept = top_share(spread, 0.9, group_cols=["grp"])
    assert kept.where(F.spark_partition_id() != F.col("task")).count() == 0
    assert kept.select("task").distinct().count() == 6
