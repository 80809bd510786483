"""What jobs over all payments send between tasks: base columns only, and each feature table once."""

import datetime

import pytest

from payrisk.operators import features as FT


@pytest.mark.parametrize("sampled, least", [(1.0, 1), (1.0, 30), (0.0, 1)])
def test_velocity_exchanges_each_row_once_and_counts_busy_accounts_alike(spark, monkeypatch, sampled, least):
    """Whether all accounts count as busy, some or none: the same values, by one exchange of the rows."""
    monkeypatch.setattr(FT, "SAMPLED", sampled)
    monkeypatch.setattr(FT, "LEAST_SAMPLED", least)
    names = ["C0", "C1", "C0", "C0", "C2", None]
    rows = [(i, names[i % 6], None if i % 11 == 0 else i * 7 % 50, None if i % 13 == 0 else i + 0.25) for i in range(84)]
    specs = [("n", "count", 5), ("total", "sum", 20), ("most", "max", 9)]
    got = FT.velocity(spark.createDataFrame(rows, "id long, account string, step int, amount double"), "account", specs)

    def amounts(row, back):
        return [r[3] for r in rows if r[1] == row[1] and (
            r[2] is None if row[2] is None else r[2] is not None and row[2] - back <= r[2] <= row[2])]

    known = lambda found: [a for a in found if a is not None]
    want = {r[0]: (len(amounts(r, 5)), sum(known(amounts(r, 20))) if known(amounts(r, 20)) else None,
                   max(known(amounts(r, 9)), default=None)) for r in rows}
    assert {r["id"]: (r["n"], r["total"], r["most"]) for r in got.collect()} == want
    # However large the table of busy accounts seems, the rows are not exchanged again to meet it.
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, -1)
    try:
        plan = got.select("*")._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset(limit)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
