"""Connected components of a graph given as a table of links.

Every round each node picks the neighbour, or itself, that comes first in a random order of its
own, and is merged into it.  That leaves at most about two thirds of the nodes, however the
graph is shaped, so the number of rounds grows with the logarithm of the number of nodes, also
for one long chain.  Links to a busy node are merged away together.  Once few links are left, a
number that does not depend on the data, one task joins them.  The rounds' choices are then
followed backwards, from the last and smallest to the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from payrisk.tables import run_dir, stored

#: Links that one task joins.
FEW = 100_000


def _join_few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first node of each node's component, for a few links between ordered nodes."""
    above: dict = {}

    def top(node):
        while above.setdefault(node, node) != node:
            above[node] = above[above[node]]
            node = above[node]
        return node

    schema = None
    for batch in batches:
        schema = pa.schema([batch.schema.field("a").with_name("node"), batch.schema.field("b").with_name("choice")])
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = sorted((top(a), top(b)))
            above[b] = a
    if above:
        yield pa.RecordBatch.from_arrays([pa.array(above, schema[0].type), pa.array(map(top, above), schema[1].type)], schema=schema)


def _choices(links: DataFrame, turn: int) -> DataFrame:
    """``node`` and its ``choice``: the first in this turn's order among itself and its neighbours."""
    place = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("place"), F.col(c).alias("node"))
    both = links.select(F.col("a").alias("node"), place("b").alias("seen")).unionByName(
        links.select(F.col("b").alias("node"), place("a").alias("seen")))
    first = both.groupBy("node").agg(F.min("seen").alias("seen"))
    return first.select("node", F.least("seen", place("node"))["node"].alias("choice"))


def _merged(links: DataFrame, choices: DataFrame) -> DataFrame:
    """The links between different choices, each once."""
    for end in ("a", "b"):
        links = links.join(choices.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("choice", end)
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return ordered.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every node that a link names, with a node of its component that stands for all of it.

    ``a`` and ``b`` name the columns with a link's two ends, which have the same type.  Links
    work both ways.  Links without one of their ends are left out; a node linked only to itself
    is a component of its own.  Returns ``node`` and ``component``; which node stands for a
    component is the same in every run.
    """
    folder = run_dir(links.sparkSession, "components")
    known = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    left = stored(known.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"{folder}/links")
    turns = []
    while left.count() > FEW:
        turn = len(turns)
        turns.append(stored(_choices(left, turn), f"{folder}/choices-{turn}"))
        left = stored(_merged(left, turns[-1]), f"{folder}/links-{turn}")
    kind = left.schema["a"].dataType.simpleString()
    found = stored(left.repartition(1).mapInArrow(_join_few, f"node {kind}, choice {kind}"), f"{folder}/joined")
    while turns:
        later = found.select(F.col("node").alias("choice"), F.col("choice").alias("last"))
        found = turns.pop().join(later, "choice", "left").select("node", F.coalesce("last", "choice").alias("choice"))
        found = stored(found, f"{folder}/found-{len(turns)}")
    return found.withColumnRenamed("choice", "component")


__all__ = ["connected_components"]
