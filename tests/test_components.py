"""Connected components and fraud rings against union-find, on made-up links."""

import random

import pytest

from payrisk.operators import components as module
from payrisk.operators.components import connected_components
from payrisk.queries.investigation import rings_of


def components(links):
    """Union-find: the set of nodes that each node is connected to."""
    above = {}

    def top(x):
        above.setdefault(x, x)
        while above[x] != x:
            above[x] = above[above[x]]
            x = above[x]
        return x

    for a, b in links:
        above[top(a)] = top(b)
    groups = {}
    for x in above:
        groups.setdefault(top(x), set()).add(x)
    return groups.values()


def found(spark, links):
    table = spark.createDataFrame(links, "payer string, payee string, node string")
    groups = {}
    for r in connected_components(table, "payer", "payee").collect():
        groups.setdefault(r.component, set()).add(r.node)
    assert all(name in group for name, group in groups.items())
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("few", [100_000, 0])
def test_random_links(spark, monkeypatch, few):
    monkeypatch.setattr(module, "FEW", few)
    rng = random.Random(8)
    for n, m in ((60, 40), (5, 12)):
        links = [(f"{rng.randrange(n)}", f"{rng.randrange(n)}") for _ in range(m)]
        rows = [(a, b, "x") for a, b in [*links, *links[:5]]] + [("lost", None, "x"), (None, "lost", "x")]
        assert found(spark, rows) == sorted(map(sorted, components(links)))


def test_long_chain_and_hub(spark, monkeypatch):
    monkeypatch.setattr(module, "FEW", 100)
    turns = []
    choices = module._choices
    monkeypatch.setattr(module, "_choices", lambda links, turn: turns.append(turn) or choices(links, turn))
    chain = [(f"{i:05}", f"{i + 1:05}", "") for i in range(9_999)]
    star = [("hub", f"leaf {i}", "") for i in range(5_000)]
    assert [len(g) for g in found(spark, chain + star)] == [10_000, 5_001]
    assert 5 < len(turns) < 20


def test_no_links(spark):
    assert found(spark, []) == []


def test_rings_of_odd_names(spark):
    rows = [(1, "A", "B", 1), (1, "A", "B", 1), (2, "B", "a", 1), (3, " A", " A", 1), (4, "A ", "é", 1), (5, "é", "é", 1),
            (6, "A", "é", 0), (7, "A", "é", None), (8, None, "A", 1), (9, "z", None, 1), (10, "a", "B", 1), (1, "", "\U0001f600", 1)]
    got = rings_of(spark.createDataFrame(rows, "txn_id long, nameOrig string, nameDest string, isFraud int")).collect()
    assert sorted(map(tuple, got)) == sorted([
        ("A", "A", 3, 3), ("B", "A", 3, 3), ("a", "A", 3, 3), (" A", " A", 1, 1), ("A ", "A ", 3, 2), ("é", "A ", 3, 2),
        ("é", "A ", 3, 2), ("", "", 2, 1), ("\U0001f600", "", 2, 1)])
