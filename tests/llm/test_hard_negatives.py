"""Hard-negative mining and exact products against brute force, on small made-up vectors."""

import numpy as np
import pytest

from payrisk.llm import hard_negatives as hn
from payrisk.llm import inner_product
from payrisk.llm.vector_blocks import whole_products

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, parent string, score string"


def brute_force(rows, every=100):
    """The contract of mining, pair by pair, in whole numbers."""
    terms = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v, _ in rows}
    label = {i: c for i, _, c in rows}
    out = []
    for a in (i for i in terms if i % every == 0):
        ranked = sorted((-sum(x * y for x, y in zip(terms[a], terms[c], strict=True)), c) for c in terms if c != a)
        for ps, p in [(-s, c) for s, c in ranked if label[c] == label[a]][:5]:
            able = [(-s, c) for s, c in ranked if label[c] != label[a] and 80 * ps <= -100 * s <= 100 * ps][:5]
            out += [(a, p, r, c, ps, s) for r, (s, c) in enumerate(able, 1)]
    return sorted(out)


def clustered(n, seed=5):
    """Vectors around a few centres, with copies, rounded so that scores tie."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6) / 4).round(1).tolist(), int(rng.integers(3))) for i in range(n)]
    return rows + [(n + i, rows[i % 3][1], i % 2) for i in range(40)]


def test_equals_brute_force(spark):
    rows = clustered(500)
    odd = [(600, None, 1), (700, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (800, [float("inf")] * 6, 1), (900, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in [*rows, rows[7], *odd]], SCHEMA)
    assert sorted(map(tuple, hn.mine_hard_negatives(table).collect())) == brute_force(rows)


def test_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hn, "SEGMENT", 90)
    monkeypatch.setattr(hn, "GROUP", 12)
    rows = clustered(300, seed=6)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, hn.mine_hard_negatives(table, every=10).collect())) == brute_force(rows, every=10)


def test_lone_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert hn.mine_hard_negatives(spark.createDataFrame([], schema)).isEmpty()
    assert hn.mine_hard_negatives(spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 2)], schema)).isEmpty()


def test_tree_and_bounds():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 16)) * 400
    points = np.floor(centres[rng.integers(8, size=120)] + rng.normal(size=(120, 16)) * 20)
    candidates = np.floor(centres[rng.integers(8, size=900)] + rng.normal(size=(900, 16)) * 60)
    parent, length = hn.spanning_tree(points)
    # Every point leads to the root, and no shorter edge leaves the tree that a point joins.
    for start in range(len(points)):
        at, steps = start, 0
        while at:
            at, steps = parent[at], steps + 1
        assert steps < len(points)
    seen, rescored = set(), 0
    for i, low, high in hn.score_bounds(points, parent, length, candidates):
        exact = candidates @ points[i]
        assert (low <= exact).all() and (exact <= high).all()
        best = np.sort(exact)[-5]
        rescored += (high >= best).sum() if (low != high).any() else 0
        seen.add(i)
    leaves = len(points) - len(set(parent))
    assert seen == set(range(len(points))) and leaves > 20
    assert rescored < 0.4 * leaves * len(candidates)


@pytest.mark.parametrize("size", [100, 10**6, 10**9, 2**40])
def test_whole_products(size):
    rng = np.random.default_rng(3)
    a, b = (np.floor(rng.uniform(-size, size, (n, 5))) for n in (7, 9))
    exact = [[sum(int(x) * int(y) for x, y in zip(r, s, strict=True)) for s in b] for r in a]
    assert whole_products(a, b).tolist() == [[max(-(2**63), min(2**63 - 1, s)) for s in row] for row in exact]


def test_inner_products_of_large_components(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) * 10.0 ** rng.integers(0, 7)).tolist()) for i in range(300)]
    terms = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows}
    found = inner_product.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    want = []
    for q in (0, 100, 200):
        ranked = sorted((-sum(x * y for x, y in zip(terms[q], terms[c], strict=True)), c) for c in terms if c != q)
        want += [(q, r, c, -s) for r, (s, c) in enumerate(ranked[:10], 1)]
    assert sorted(map(tuple, found.collect())) == want
