"""Whitening and its solver against plain numpy, on made-up matrices and vectors."""

import numpy as np
import pytest

from payrisk.llm import whitening
from payrisk.llm.bidiagonal import right_singular

RNG = np.random.default_rng(1)
MATRICES = {
    "plain": RNG.normal(size=(12, 12)),
    "graded": np.linalg.qr(RNG.normal(size=(100, 30)) * np.logspace(0, -7, 30))[1],
    "equal values": np.diag([3.0, 3.0, 3.0, 1.0, 0.0]),
    "two equal blocks": np.kron(np.eye(2), RNG.normal(size=(4, 4))),
    "identity": np.eye(6),
    "repeated columns": np.linalg.qr(np.repeat(RNG.normal(size=(90, 5)), 3, axis=1))[1],
    "one": np.array([[2.0]]),
    "zero": np.zeros((3, 3)),
}


@pytest.mark.parametrize("matrix", MATRICES.values(), ids=MATRICES)
def test_singular_values_and_vectors(matrix):
    values, vectors = right_singular(matrix, 20)
    exact = np.linalg.svd(matrix)[1]
    assert np.allclose(np.sqrt(values), exact, rtol=1e-12, atol=1e-13 * max(1, exact.max()))
    k = min(20, (exact > 1e-13 * max(exact.max(), 1e-300)).sum())
    assert vectors.shape[1] == k
    spread = np.sqrt(np.outer(values[:k], values[:k]))
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-9)
    assert np.allclose(vectors.T @ matrix.T @ matrix @ vectors / spread, np.eye(k), atol=1e-6)


def table_of(spark, vectors):
    rows = [(i, v, "x", 1.0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, whitened double")


def test_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS", 50)
    data = (RNG.normal(size=(700, 8)) * np.arange(1, 9)).astype(np.float32)
    odd = [None, [], [1.0, None] + [0.0] * 6, [float("nan")] * 8, [1.0] * 7]
    table = table_of(spark, [*data.tolist(), data[3].tolist(), *odd]).repartition(20)
    x = np.floor(64 * np.vstack([data, data[3:4]]).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    variance, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(variance[::-1])
    found = whitening.whiten(table, components=5).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 5 * n and set(found.n) == {n} and found.identity_error.max() < 1e-10
    got = found.whitened.to_numpy().reshape(n, 5)
    assert np.allclose(got * np.sign((got * want[:, :5]).sum(axis=0)), want[:, :5], atol=1e-8)
    assert np.allclose(found.explained.to_numpy()[:5], variance[::-1][:5] / variance.sum())
    assert found.deviation[found.component == 1].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_flat_and_empty_tables(spark):
    assert whitening.whiten(table_of(spark, [[1.0, 2.0]] * 4)).isEmpty()
    assert whitening.whiten(table_of(spark, [])).isEmpty()
    line = whitening.whiten(table_of(spark, [[1.0, 2.0], [3.0, 2.0]])).toPandas()
    assert line.component.tolist() == [1, 1] and sorted(line.whitened.round(9)) == [-1.0, 1.0]


def test_deviations_beyond_a_long():
    assert whitening._squared_sums(np.array([[3, 4], [2**31, 0], [2**33, 0]])) == [25, 2**62, None]
