"""Approximate nearest neighbours by cosine with a hash-prefix forest.

Each tree gives every vector a long string of hash bits, one per random hyperplane, and keeps
the strings in a sorted array.  A query descends to its longest matching prefix in each tree.
All trees then ascend together, one bit at a time, until the vectors below the prefixes are
enough; those are compared exactly.  Dense regions thus use long prefixes and sparse ones
short, without a length to tune.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.vector_blocks import best_matches
from payrisk.tables import read_table

K = 5
TREES, BITS = 24, 32
#: Vectors that the prefixes of all trees must hold together before a query stops ascending.
CANDIDATES = 10_000


def hash_strings(unit: np.ndarray, trees: int = TREES, bits: int = BITS) -> np.ndarray:
    """For each tree and vector, the signs of its products with the tree's hyperplanes as bits."""
    planes = np.random.default_rng(7).standard_normal((unit.shape[1], trees * bits))
    signs = (unit @ planes > 0).reshape(len(unit), trees, bits)
    return (signs * (1 << np.arange(bits - 1, -1, -1, dtype=np.int64))).sum(axis=2).T


def prefix_ranges(strings: np.ndarray, asked: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Where in a sorted array the strings lie that share 0, 1, ... bits with each query."""
    width = np.arange(bits, -1, -1)[:, None]
    low = asked[None, :] >> width << width
    return np.searchsorted(strings, low), np.searchsorted(strings, low + (1 << width))


def nearest(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int = K, candidates: int = CANDIDATES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest found for each query among ``vectors``, but for its own id.

    Equal vectors are kept once with their smallest ids, so copies do not crowd out others.
    """
    by_id = ids.argsort(kind="stable")
    distinct, group = np.unique(vectors[by_id], axis=0, return_inverse=True)
    members = by_id[group.ravel().argsort(kind="stable")]
    ends = np.bincount(group.ravel()).cumsum()
    starts = np.append(0, ends[:-1])
    size = np.sqrt((distinct**2).sum(axis=1))
    asked_size = np.sqrt((queries**2).sum(axis=1))
    centre = (distinct / size[:, None]).mean(axis=0)
    trees = hash_strings(distinct / size[:, None] - centre)
    asked = hash_strings(queries / asked_size[:, None] - centre)
    orders = trees.argsort(axis=1, kind="stable")
    found = [prefix_ranges(t[o], a) for t, o, a in zip(trees, orders, asked, strict=True)]
    low, high = (np.array([f[side] for f in found]) for side in (0, 1))
    enough = (high - low).sum(axis=0) >= min(candidates, len(distinct) * len(trees))
    depth = enough.shape[0] - 1 - enough[::-1].argmax(axis=0)
    out_q, out_v, out_s = [], [], []
    for i, (query, own) in enumerate(zip(queries, query_ids, strict=True)):
        at = depth[i]
        near = np.unique(np.concatenate([o[a:b] for o, a, b in zip(orders, low[:, at, i], high[:, at, i], strict=True)]))
        score = (distinct[near] * query).sum(axis=1) / (size[near] * asked_size[i])
        first = np.lexsort((ids[members[starts[near]]], -score))[: k + 1]
        who = [ids[members[starts[g] : min(ends[g], starts[g] + k + 1)]] for g in near[first]]
        scores = np.repeat(score[first], [len(w) for w in who])
        who = np.concatenate(who)
        scores, who = scores[who != own], who[who != own]
        best = np.lexsort((who, -scores))[:k]
        out_q.append(np.full(len(best), own))
        out_v.append(who[best])
        out_s.append(scores[best])
    return np.concatenate(out_q), np.concatenate(out_v), np.concatenate(out_s)


def nearest_neighbours(vectors: DataFrame, every: int = 50, k: int = K) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the k nearest others that the forest finds.

    Vectors that are null, empty, zero or hold a null or non-finite component take no part.
    With fewer than k others, all are returned; an empty table gives no rows.
    """
    pointing = vectors.where(F.exists("embedding", lambda x: x != 0))
    return best_matches(pointing, every, k, lambda *given: nearest(*given, k=k), "double")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding below ``root``."""
    return nearest_neighbours(read_table(spark, root, "embeddings"))
