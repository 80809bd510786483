"""Exact top-k search by inner product with block-at-a-time pruning.

Documents with similar vectors are put next to each other and cut into ranges.  A range's
largest and smallest value of each term bound every score in it.  A query visits ranges from
the highest bound on and stops when no bound reaches its k-th best score, so it scores few of
the ranges and still misses nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from payrisk.llm.vector_blocks import best_matches, whole_products
from payrisk.tables import read_table

K = 10
#: Documents of one range, and queries that are scored together.
RANGE, TOGETHER = 64, 256
#: Terms are whole 1/1024 steps.
STEPS = 1024


def to_terms(vectors: np.ndarray) -> np.ndarray:
    """Whole-number terms of vectors, kept as doubles."""
    return np.floor(vectors * STEPS)


def _neighbours_together(terms: np.ndarray) -> np.ndarray:
    """An order of documents that puts those with the same nearest pivot side by side."""
    pivots = terms[:: max(1, len(terms) // 128)]
    near = (terms @ pivots.T - (pivots**2).sum(axis=1) / 2).argmax(axis=1)
    return near.argsort(kind="stable")


def _top_of_all(ids: np.ndarray, terms: np.ndarray, query_ids: np.ndarray, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`top_k`, by scoring every pair: for terms whose sums are not exact in doubles."""
    out = []
    for own, query in zip(query_ids, asked, strict=True):
        scores, other = whole_products(query[None, :], terms)[0], np.flatnonzero(ids != own)
        best = other[np.lexsort((ids[other], ~scores[other]))[:k]]
        out.append((np.full(len(best), own), ids[best], scores[best]))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def top_k(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int = K) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest inner products of each query among ``vectors``, but for its own id.

    Equal scores go by the smaller id.  Returns query ids, ids and scores, one row per match.
    """
    terms, asked = to_terms(vectors), to_terms(queries)
    if np.abs(terms).max() * np.abs(asked).max() * terms.shape[1] >= 2**53:
        return _top_of_all(ids, terms, query_ids, asked, k)
    by_id = ids.argsort(kind="stable")
    order = by_id[_neighbours_together(terms[by_id])]
    ranges = -(-len(order) // RANGE)
    padded = np.concatenate([order, np.full(ranges * RANGE - len(order), -1)])
    index = terms[padded].reshape(ranges, RANGE, -1)
    names = np.where(padded < 0, -1, ids[padded]).reshape(ranges, RANGE)
    empty = (padded < 0).reshape(ranges, RANGE)
    high, low = index.max(axis=1), index.min(axis=1)
    out = []
    for start in range(0, len(asked), TOGETHER):
        q, own = asked[start : start + TOGETHER], query_ids[start : start + TOGETHER]
        bound = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
        visit = (-bound).argsort(axis=1, kind="stable")
        best = np.full((len(q), k), -np.inf)
        found = np.full((len(q), k), np.iinfo(np.int64).max)
        active = np.arange(len(q))
        for turn in range(ranges):
            active = active[bound[active, visit[active, turn]] >= best[active, -1]]
            if not len(active):
                break
            at = visit[active, turn]
            scores = np.matmul(index[at], q[active][:, :, None])[:, :, 0]
            scores[empty[at] | (names[at] == own[active][:, None])] = -np.inf
            scores = np.concatenate([best[active], scores], axis=1)
            who = np.concatenate([found[active], names[at]], axis=1)
            first = np.lexsort((who, -scores), axis=1)[:, :k]
            best[active] = np.take_along_axis(scores, first, axis=1)
            found[active] = np.take_along_axis(who, first, axis=1)
        real = np.isfinite(best)
        out.append((np.repeat(own, real.sum(axis=1)), found[real], best[real].astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def top_inner_products(vectors: DataFrame, every: int = 100, k: int = K) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the k others of highest inner product.

    Vectors that are null, empty or hold a null or non-finite component take no part.  With
    fewer than k others, all are returned; an empty table gives no rows.  Scores are exact; one
    beyond the longs counts as the nearest long.
    """
    return best_matches(vectors, every, k, lambda *given: top_k(*given, k=k), "long")


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding below ``root``."""
    return top_inner_products(read_table(spark, root, "embeddings"))
