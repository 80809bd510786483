"""Compare a Spark DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ("payments", "score_log", "model_runs", "model_trees", "payment_csv_lines")


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, float(f"{v:.9g}"))
    if isinstance(v, int):
        return (1, float(v) if abs(v) < 2**53 else v)
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return (1, float(f"{float(v):.9g}"))
    return (4, str(v))


def rows_of(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str):
    cols, got = rows_of(df)
    ocols, want = duck(root, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in ocols], (cols, ocols)
    g = sorted(tuple(_norm(v) for v in r) for r in got)
    w = sorted(tuple(_norm(v) for v in r) for r in want)
    assert len(g) == len(w), (len(g), len(w))
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    assert not bad, bad[:5]


def _close(a, b):
    for x, y in zip(a, b):
        if x[0] == 1 and y[0] == 1:
            if not math.isclose(x[1], y[1], rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
