"""Money trails and policy replays against plain step-by-step versions, on made-up payments."""

import math
import random

import pytest

from payrisk.operators.trails import money_trail
from payrisk.plans.replay import replay_policy

TRANSFERS = "txn_id long, step int, sender string, receiver string, amount double, isFraud int"
SCORED = "txn_id long, day int, nameOrig string, amount double, isFraud int, score double"


def trail_by_hand(rows, window):
    hops = {r[0]: 0 for r in rows if r[5] == 1}
    by_step = sorted(rows, key=lambda r: r[1])
    for r in by_step:  # All that can lead to a row lies before it.
        before = [hops[q[0]] for q in by_step if q[0] in hops and q[3] == r[2] and 1 <= r[1] - q[1] <= window]
        if before and r[0] not in hops:
            hops[r[0]] = min(before) + 1
    moved = lambda r: any(q[2] == r[3] and 1 <= q[1] - r[1] <= window for q in rows)
    return sorted((r[0], hops[r[0]], moved(r)) for r in rows if r[0] in hops)


@pytest.mark.parametrize("window", [1, 5, 24])
def test_trails(spark, window):
    rng = random.Random(window)
    name = lambda: rng.choice(["A", "a", "A ", "", "é", *map(str, range(12))])
    rows = [(i, rng.randint(1, 90), name(), name(), None if i % 9 == 0 else 1.5, rng.choices([1, 0, None], [1, 25, 3])[0]) for i in range(220)]
    # A chain in which each account passes money on at the last moment.
    rows += [(1000 + i, 1 + i * window, f"chain {i}", f"chain {i + 1}", 2.0, int(i == 0)) for i in range(12)]
    got = money_trail(spark.createDataFrame(rows, TRANSFERS), window)
    assert sorted((r.txn_id, r.hops, r.moved_on) for r in got.collect()) == trail_by_hand(rows, window)


def test_no_fraud_no_trail(spark):
    rows = [(1, 1, "A", "B", 1.0, 0), (2, 2, "B", "C", 1.0, None)]
    assert money_trail(spark.createDataFrame(rows, TRANSFERS)).isEmpty()


def replay_by_hand(rows, rate):
    blocked, out = set(), []
    for day in sorted({r[1] for r in rows}):
        today = [r for r in rows if r[1] == day]
        stopped = [r for r in today if r[2] in blocked]
        rest = sorted((r for r in today if r[2] not in blocked), key=lambda r: (-r[5], r[0]))
        seen = rest[: max(math.ceil(rate * len(rest)), 1)]
        caught = [r for r in seen if r[4] == 1]
        saved = [r for r in stopped if r[4] == 1]
        missed = [r for r in rest if r[4] == 1 and r not in caught]
        total = lambda part: sum(r[3] for r in part if r[3] is not None) if any(r[3] is not None for r in part) else None
        out.append((day, len(today), len(stopped), len(saved), len(seen), len(caught), len(missed), total(saved + caught), total(missed)))
        blocked |= {r[2] for r in caught} - {None}
    return out


@pytest.mark.parametrize("rate", [0.001, 0.1, 0.4])
def test_replay(spark, rate):
    rng = random.Random(17)
    rows = [(i, rng.randint(1, 9), rng.choice([None, "", *"ABCDEFGHIJ"]), rng.choice([None, 1.0, 2.5]), rng.choice([0, 0, 1, None]),
             rng.randint(0, 20) / 20) for i in range(400)]
    # A payer with a day of only its own payments, all of which are stopped.
    rows += [(900, 10, "K", 3.0, 1, 1.0), (901, 11, "K", 4.0, 1, 0.5), (902, 11, "K", None, 0, 0.4)]
    assert sorted(map(tuple, replay_policy(spark.createDataFrame(rows, SCORED), rate).collect())) == replay_by_hand(rows, rate)


def test_replay_of_nothing(spark):
    assert replay_policy(spark.createDataFrame([], SCORED), 0.1).isEmpty()
