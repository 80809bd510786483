"""Vector searches against brute force, on small vectors with ties, copies and odd components."""

import numpy as np
import pytest

from payrisk.llm import inner_product, neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).round(1).tolist(), "x") for i in range(700)]
    rows += [(1000 + i, [0.5] * 6, "x") for i in range(120)]
    odd = [(2000, None, "x"), (2100, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (2200, [float("nan")] * 6, "x"), (2300, [0.0] * 6, None), (None, [1.0] * 6, "x")]
    return spark.createDataFrame([*rows, rows[3], *odd], "vec_id long, embedding array<float>, rank string"), rows + [(2300, [0.0] * 6, None)]


def test_inner_products_match_brute_force(vectors):
    table, rows = vectors
    ids, terms = np.array([r[0] for r in rows]), np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float))
    got = {}
    for r in inner_product.top_inner_products(table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {int(i) for i in ids if i % 100 == 0}
    for query, found in got.items():
        score, other = terms @ terms[ids == query][0], ids != query
        best = np.lexsort((ids[other], -score[other]))[:10]
        assert found == list(zip(ids[other][best].tolist(), score[other][best].astype(int).tolist()))


def test_neighbours_reach_recall(vectors):
    table, rows = vectors
    ids, data = np.array([r[0] for r in rows[:-1]]), np.array([r[1] for r in rows[:-1]], np.float32).astype(float)
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    found = neighbours.nearest_neighbours(table).toPandas()
    hits = total = 0
    for query in ids[ids % 50 == 0]:
        score = unit @ unit[ids == query][0]
        own = found[found.query_id == query]
        least = np.sort(score[ids != query])[-5]
        hits += (own.score >= least - 1e-9).sum()
        total += 5
        assert query not in own.vec_id.tolist() and own["rank"].tolist() == [1, 2, 3, 4, 5][: len(own)] or len(own) == 5
    assert hits >= 0.9 * total


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert inner_product.top_inner_products(empty).isEmpty() and neighbours.nearest_neighbours(empty).isEmpty()
