"""Hard negatives: vectors of another label that an anchor scores almost as high as its positives.

The anchors of a block are joined by a spanning tree of short edges.  An anchor with children
in the tree is scored against every candidate.  For each child without children of its own, the
parent's score plus or minus the edge's length times the candidate's norm bounds the child's
score, so only candidates that can lie in the wanted window are scored again.  Nothing is
missed, since the bounds hold for all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.vector_blocks import GROUP, SEGMENT, matrix, same_width, whole_products
from payrisk.tables import materialize

POSITIVES, NEGATIVES = 5, 5
#: Whole steps in 1.
STEPS = 256
#: A negative's score is at least this many hundredths of the positive's.
LEAST_PERCENT = 80
#: Room for rounding in bounds, relative to the norms of both vectors.
SLACK = 1e-9


def labelled(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` and ``label`` of the rows that have all three, all components finite.

    Of rows that share an id, the smallest vector and then the smallest label count.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    return kept.groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("row")).select("vec_id", "row.*")


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's parent in a minimum spanning tree, and the edge's length.  The root, the first
    point, is its own parent."""
    n = len(points)
    parent, length = np.zeros(n, np.int64), np.full(n, np.inf)
    length[0], waiting, last = 0.0, np.arange(1, n), 0
    while len(waiting):
        distance = np.sqrt(((points[waiting] - points[last]) ** 2).sum(axis=1))
        nearer = distance < length[waiting]
        length[waiting[nearer]], parent[waiting[nearer]] = distance[nearer], last
        next_one = length[waiting].argmin()
        last = waiting[next_one]
        waiting = np.delete(waiting, next_one)
    return parent, length


def score_bounds(anchors: np.ndarray, parent: np.ndarray, length: np.ndarray, candidates: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, its number and the least and largest score that each candidate can have.

    Scores of anchors with children are exact, so there both are the same.
    """
    norms = np.sqrt((candidates**2).sum(axis=1))
    sizes = np.sqrt((anchors**2).sum(axis=1))
    children = [[] for _ in anchors]
    for child, above in enumerate(parent[1:], 1):
        children[above].append(child)
    for above, below in enumerate(children):
        if below or above == 0:
            exact = whole_products(anchors[above : above + 1], candidates)[0]
            yield above, exact, exact
            for child in below:
                if not children[child]:
                    reach = (length[child] + SLACK * (sizes[above] + sizes[child])) * norms + 1
                    yield child, exact - reach, exact + reach


def best_positives(own_id: int, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray, terms: np.ndarray, same: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of an anchor's k best among the candidates of its label, but for itself."""
    able = np.flatnonzero(same & (ids != own_id))
    if len(able) > k:
        able = able[high[able] >= np.partition(low[able], -k)[-k]]
    scores = whole_products(anchor[None, :], terms[able])[0]
    first = np.lexsort((ids[able], ~scores))[:k]
    return ids[able[first]], scores[first]


def window_negatives(anchor: np.ndarray, positives: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray, terms: np.ndarray, other: np.ndarray, k: int, percent: int = LEAST_PERCENT) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive's score, ids and scores of the k best candidates of another label that
    score at most as high and at least ``percent`` of it."""
    least = np.array([-(-int(s) * percent // 100) for s in positives])
    able = np.flatnonzero(other & (high >= least.min()) & (low <= positives.max()))
    scores = whole_products(anchor[None, :], terms[able])[0]
    order = np.lexsort((ids[able], ~scores))
    able, scores = able[order], scores[order]
    starts = np.searchsorted(~scores, ~positives, side="left")
    ends = np.searchsorted(~scores, ~least, side="right")
    return [(ids[able[a : min(b, a + k)]], scores[a : min(b, a + k)]) for a, b in zip(starts, ends, strict=True)]


def _place(name: str, n: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(n)).cast("int").alias(name)


def _each(name: str, n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)


def _terms(rows: pa.Table) -> np.ndarray:
    return np.floor(matrix(rows["embedding"]) * STEPS)


def _add_tree(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    parent, length = spanning_tree(_terms(rows))
    return rows.append_column("parent", pa.array(parent)).append_column("length", pa.array(length))


def _search(find: Callable[..., Iterator[tuple]], names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function for one block of candidates and one of anchors; ``find`` gives rows of ``names``."""

    def meet(rows: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if rows.num_rows and asking.num_rows:
            asking = asking.sort_by("vec_id")
            terms, anchors = same_width(_terms(rows), _terms(asking))
            ids, labels, asking_labels = (t[c].to_numpy() for t, c in ((rows, "vec_id"), (rows, "label"), (asking, "label")))
            for i, low, high in score_bounds(anchors, asking["parent"].to_numpy(), asking["length"].to_numpy(), terms):
                found += find(asking, i, anchors[i], low, high, ids, terms, labels == asking_labels[i])
        columns = zip(*found, strict=True) if found else [()] * len(names)
        return pa.table([pa.array(np.concatenate(c) if c else [], pa.int64()) for c in columns], names=names)

    return meet


def _first(found: DataFrame, keys: list[str], score: str, who: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), who)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives of each vector whose id is divisible by ``every``, for each of its positives.

    An anchor's positives are the vectors of its label with the highest inner product, in whole
    1/256 steps; a positive's negatives are those of other labels that score at most as high and
    at least 80% of it.  Returns anchor_id, positive_id, rank from 1, negative_id, positive_score
    and negative_score.  Equal scores go by the smaller id, and where there are fewer than
    asked for, all are returned.  A positive whose score is below zero has no negatives.  See
    :func:`labelled` for the rows that take part.
    """
    known = materialize(labelled(vectors))
    is_anchor = F.col("vec_id") % every == 0
    total, asked = known.agg(F.count("*"), F.count(F.when(is_anchor, 1))).first()
    segments, groups = max(1, ceil(total / SEGMENT)), max(1, ceil(asked / GROUP))
    chosen = known.where(is_anchor).select("*", _place("anchors", groups))
    anchors = materialize(chosen.groupBy("anchors").applyInArrow(_add_tree, f"vec_id long, embedding {known.schema['embedding'].dataType.simpleString()}, label {known.schema['label'].dataType.simpleString()}, anchors int, parent long, length double"))
    blocks = known.select("*", _place("segment", segments)).select("*", _each("anchors", groups)).groupBy("segment", "anchors")

    def meet(asking: DataFrame, find: Callable[..., Iterator[tuple]], names: list[str]) -> DataFrame:
        sent = asking.select("*", _each("segment", segments)).groupBy("segment", "anchors")
        return blocks.cogroup(sent).applyInArrow(_search(find, names), ", ".join(f"{n} long" for n in names))

    def find_positives(asking, i, anchor, low, high, ids, terms, same):
        own = asking["vec_id"][i].as_py()
        who, scores = best_positives(own, anchor, low, high, ids, terms, same, positives)
        yield np.full(len(who), own), who, scores

    def find_negatives(asking, i, anchor, low, high, ids, terms, same):
        own, given = asking["vec_id"][i].as_py(), asking["positives"][i].as_py()
        given = [p for p in given or [] if p["score"] >= 0]
        if given:
            scores = np.array([p["score"] for p in given])
            for p, (who, score) in zip(given, window_negatives(anchor, scores, low, high, ids, terms, ~same, negatives), strict=True):
                yield np.full(len(who), own), np.full(len(who), p["who"]), np.full(len(who), p["score"]), who, score

    best = _first(meet(anchors, find_positives, ["anchor_id", "who", "score"]), ["anchor_id"], "score", "who", positives)
    lists = best.groupBy("anchor_id").agg(F.collect_list(F.struct("who", "score")).alias("positives"))
    asking = materialize(anchors.join(lists, F.col("vec_id") == F.col("anchor_id"), "left").drop("anchor_id"))
    found = meet(asking, find_negatives, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
