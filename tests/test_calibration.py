"""The calibration curve against a direct solution and by its laws, on made-up scores."""

from fractions import Fraction
from itertools import accumulate
from math import isclose, nan

import numpy as np
import pytest

from payrisk.operators import calibration as CB


def direct(counts):
    """At each score, the largest over starts of the smallest mean over ends."""
    n = [0, *accumulate(c[1] for c in counts)]
    p = [0, *accumulate(c[2] for c in counts)]
    k = len(counts)
    return [float(max(min(Fraction(p[b] - p[a], n[b] - n[a]) for b in range(i + 1, k + 1)) for a in range(i + 1))) for i in range(k)]


@pytest.mark.parametrize("together", [1_000, 7])
def test_equals_direct_solution(spark, together):
    rng = np.random.default_rng(together)
    scores = rng.integers(0, 60, 900) / 60
    rows = [(float(s), int(rng.random() < s * s), "x") for s in scores] + [(0.5, None, "x"), (None, 1, "x"), (nan, 1, "x")]
    counts = CB.score_counts(spark.createDataFrame(rows, "score double, y int, step string")).checkpoint()
    curve = CB.fit_curve(counts, together).checkpoint()
    got = sorted(CB.calibrate(counts, curve).collect())
    assert np.allclose([r.probability for r in got], direct([tuple(r)[:3] for r in got]), atol=1e-12)
    assert isclose(sum(r["rows"] * r.probability for r in got), sum(r.positives for r in got))
    steps = curve.orderBy("step").collect()
    assert [s.step for s in steps] == list(range(1, len(steps) + 1))
    assert all(a.probability < b.probability and a.to_score == b.from_score for a, b in zip(steps, steps[1:]))


@pytest.mark.parametrize("ranges", [4096, 2, 1])
def test_later_scores(spark, monkeypatch, ranges):
    monkeypatch.setattr(CB, "LOOKUP_RANGES", ranges)
    counts = spark.createDataFrame([(0.1, 4, 0), (0.2, 4, 1), (0.3, 4, 1), (0.7, 4, 3)], "score double, rows long, positives long")
    curve = CB.fit_curve(counts)
    later = spark.createDataFrame([(-1.0,), (0.15,), (0.2,), (0.69,), (0.7,), (9.0,), (float("inf"),), (nan,), (None,)], "score double")
    got = {str(r.score): r.probability for r in CB.calibrate(later, curve).collect()}
    assert got == {"-1.0": 0.0, "0.15": 0.0, "0.2": 0.25, "0.69": 0.25, "0.7": 0.75, "9.0": 0.75, "inf": 0.75, "nan": None, "None": None}


def test_no_labels(spark):
    empty = CB.score_counts(spark.createDataFrame([], "score double, y int"))
    curve = CB.fit_curve(empty)
    assert curve.isEmpty() and CB.calibrate(empty, curve).isEmpty()
