"""Mix sources to target weights by fitting each source's word budget exactly.

Documents are counted by source and exact length.  Each source's budget first takes whole
passes over the source.  Most of what remains goes to a systematic sample across all lengths,
so long and short documents have the same chance.  The small rest is a subset-sum problem over
lengths with a known number of documents each, which a bounded-knapsack dynamic program solves.
The answer says how many documents of each length join the last pass, and a seeded hash picks them.
"""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.tables import materialize, read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights that sources take in turn, by code point order of their names.
WEIGHTS = (1.0, 2.0, 3.0)
#: A source gives at most this many times its own size.
MOST_PASSES = 3
#: Longest documents' worth of words that the sample leaves to the dynamic program at most.
MOST_KEPT_BACK = 4
#: Slices of the hash order by which documents of one source and length are chosen.
SLICES = 4096


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: str = "", kept_back: int = 1) -> np.ndarray:
    """How many documents of each size to take so that their sizes sum as near below ``budget`` as can be.

    What is chosen is what to take or, if that is less, what to leave out.  A systematic sample
    comes first: in order of size, every k-th document from a start that ``seed`` decides.  Its
    sum is off by less than the longest document, so that much is kept back for ``close_gap``,
    which tries the lengths in seeded order.  If a gap stays, more is kept back.
    """
    sizes, counts = sizes.astype(np.int64), counts.astype(np.int64)
    total = int((sizes * counts).sum())
    if total <= budget:
        return counts
    leave = budget > total // 2
    goal = total - budget if leave else budget
    chance = Random(seed)
    rising = np.argsort(sizes, kind="stable")
    share = max(goal - kept_back * int(sizes.max()), 0) / total
    chosen = np.zeros_like(counts)
    chosen[rising] = np.diff(np.floor(counts[rising].cumsum() * share + chance.random()).astype(np.int64), prepend=0)
    goal -= int((sizes * chosen).sum())
    order = rising.tolist()
    chance.shuffle(order)
    chosen[order] += close_gap(sizes[order], (counts - chosen)[order], goal, leave)
    taken = counts - chosen if leave else chosen
    if share and kept_back < MOST_KEPT_BACK and int((sizes * taken).sum()) < budget:
        return fill_budget(sizes, counts, budget, seed, MOST_KEPT_BACK)
    return taken


def close_gap(sizes: np.ndarray, free: np.ndarray, goal: int, over: bool) -> np.ndarray:
    """How many of the ``free`` documents of each size sum nearest to ``goal``: below it, or above if ``over``.

    ``last[w]`` is the step that first reached a sum of w words, so going back from the best sum
    through these steps finds its documents.  Sums up to one document above the goal suffice.
    """
    window = goal + int(sizes.max()) * over
    reached, last = np.zeros(window + 1, bool), np.zeros(window + 1, np.int32)
    reached[0] = True
    steps = []
    for i, (size, left) in enumerate(zip(sizes.tolist(), free.tolist(), strict=True)):
        part = 1
        while 0 < size <= window and left > 0 and not reached[goal]:
            part = min(part, left, window // size)
            new = np.flatnonzero(reached[: -size * part] & ~reached[size * part :]) + size * part
            if not len(new):
                break
            reached[new], last[new] = True, len(steps)
            steps.append((i, part))
            left -= part
            part *= 2
    at = goal + int(reached[goal:].argmax()) if over else goal - int(reached[goal::-1].argmax())
    taken = np.zeros_like(free)
    while at:
        i, part = steps[last[at]]
        taken[i] += part
        at -= part * int(sizes[i])
    return taken


def targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, weigh 1, 2, 3 in turn and share the size of all.
    A source whose share exceeds MOST_PASSES times its size gets that much, and the others
    share the excess by weight.  Sources fill up in the order of most / weight, so running
    totals in that order show where filling stops: at the first, and highest, level at which a
    source is not full.  The table has a row per source only.
    """
    everything = Window.partitionBy(F.lit(0))
    named = everything.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weighed = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(named) - 1) % len(WEIGHTS) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * float(MOST_PASSES))
    filling = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    full = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - full) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    return levels.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least(F.col("most"), F.col("level") * F.col("weight")).alias("target")
    )


def plan_source(lengths: pd.DataFrame, seed: int) -> pd.DataFrame:
    """For one source's histogram of lengths: whole passes, and how many join one pass more."""
    size, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
    passes = int(target // size) if size else 1
    own_seed = f"{seed}|{lengths['source'].iloc[0]}"
    extra = fill_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(), round(target - passes * size), own_seed)
    return lengths.assign(passes=passes, extra=extra if size else 0)


def mix(documents: DataFrame, seed: int = 42) -> DataFrame:
    """How often the mix repeats each document: doc_id, size, source_size, target and copies.

    Empty and null texts have size 0, and a null source is a source.  Rows that share an id
    count one by one.  The same table and seed give the same mix.
    """
    draw = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = materialize(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        draw.alias("draw"), F.pmod(F.shiftrightunsigned(draw, 40), F.lit(SLICES)).cast("int").alias("slice"),
    ))
    by_length = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    goal = targets(by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")))
    schema = "source string, size long, n long, source_size long, target double, passes int, extra long"
    plans = (
        _join(by_length, goal, ["source"]).select("source", "size", "n", "source_size", "target")
        .groupBy("source").applyInPandas(lambda lengths: plan_source(lengths, seed), schema)
    )
    # A group of equal lengths is chosen slice by slice: whole slices first, then part of one.
    cells = sized.groupBy("source", "size", "slice").agg(F.count("*").alias("in_slice"))
    earlier = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)))
    cells = _join(cells, plans, ["source", "size"]).withColumn("extra", F.col("extra") - F.col("before"))
    chosen = _join(sized, cells, ["source", "size", "slice"])
    order = Window.partitionBy("source", "size", "slice").orderBy("draw", "doc_id")
    joins = (F.row_number().over(order) <= F.col("extra")).cast("int")
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("passes") + joins).alias("copies"))


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on equal keys, where null equals null; keeps one copy of the keys."""
    other = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(other, same).drop(*(f"_{k}" for k in keys))


def mixed_documents(documents: DataFrame, seed: int = 42) -> DataFrame:
    """The mix itself: each document's row as often as the mix repeats it."""
    copies = mix(documents, seed).groupBy("doc_id").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    share = F.floor(F.col("copies") / F.col("rows")).cast("int")
    repeated = documents.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    return repeated.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), share))).select("d.*")


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document below ``root``: its size, its source's size and target, and the words taken."""
    return mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
