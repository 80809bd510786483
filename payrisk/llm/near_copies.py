"""Near copies: documents whose sets of word n-grams have a Jaccard similarity above a threshold.

Copies of one text are joined into a class first.  Classes then meet by MinHash banding: each
band is a few minimum hashes, and classes that agree on a whole band are candidates.  Bands are
as long as they can be while the chance to miss a pair at the threshold stays below the target.
Each bucket of candidates
is verified exactly, on all n-grams, inside one task and without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.hashing import MIX, mixed, word_hashes
from payrisk.tables import materialize, read_table

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
TREES, DEPTH = 12, 6
#: Members of one bucket that are compared at a time; larger buckets are cut into such blocks.
BLOCK = 512


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix with which the forest finds a pair at ``similarity`` with chance ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def ngrams(words: list[bytes], known: dict[bytes, int], n: int = NGRAM_WORDS) -> np.ndarray:
    """The sorted set of hashed n-grams.  A shorter text is one n-gram; no words, none."""
    if not words:
        return np.zeros(0, np.uint64)
    h = word_hashes(words, known)
    count = max(len(h) - n + 1, 1)
    out = np.zeros(count, np.uint64)
    for i in range(min(n, len(h))):
        out = mixed((out + h[i : i + count]) * MIX)
    return np.unique(out)


def signature(grams: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """Minimum hashes of an n-gram set: ``depth`` of them for each tree."""
    seeds = mixed(np.arange(1, trees * depth + 1, dtype=np.uint64) * MIX)
    return np.array([((grams ^ s) * (s | np.uint64(1))).min() for s in seeds]).reshape(trees, depth)


def _texts(batch: pa.RecordBatch, known: dict[bytes, int]) -> Iterator[np.ndarray]:
    for text in batch["text"]:
        if len(known) > 500_000:
            known.clear()
        yield ngrams((text.as_py() or "").encode().split(), known)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each tree a hash of the text's prefix; null for a text without words."""
    length = prefix_length(SIMILARITY, RECALL)
    known: dict[bytes, int] = {}
    for batch in batches:
        rows = []
        for grams in _texts(batch, known):
            keys = np.zeros(TREES, np.uint64)
            if len(grams):
                # Each prefix's hashes are chained, so equal keys mean equal prefixes.
                for level in signature(grams, TREES, length).T:
                    keys = mixed((keys ^ level) * MIX)
            rows.append(keys.view(np.int64).tolist() if len(grams) else None)
        columns = [batch["doc_id"], batch["same"], pa.array(rows, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "same", "prefixes"])


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, int] = {}
    for batch in batches:
        grams = pa.array([g.tobytes() for g in _texts(batch, known)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["class_id"], grams], names=["class_id", "grams"])


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set of ``a`` shares with each set of ``b``."""
    def cells(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])

    (grams_a, row_a), (grams_b, row_b) = cells(a), cells(b)
    shared = np.intersect1d(grams_a, grams_b)
    out = np.zeros((len(a), len(b)), np.float32)
    at_a, at_b = np.searchsorted(shared, grams_a), np.searchsorted(shared, grams_b)
    has_a = (at_a < len(shared)) & (np.append(shared, 0)[at_a] == grams_a) if len(shared) else np.zeros(len(grams_a), bool)
    has_b = (at_b < len(shared)) & (np.append(shared, 0)[at_b] == grams_b) if len(shared) else np.zeros(len(grams_b), bool)
    at_a, row_a, at_b, row_b = at_a[has_a], row_a[has_a], at_b[has_b], row_b[has_b]
    by_a, by_b = at_a.argsort(kind="stable"), at_b.argsort(kind="stable")
    at_a, row_a, at_b, row_b = at_a[by_a], row_a[by_a], at_b[by_b], row_b[by_b]
    for start in range(0, len(shared), 4096):
        dense = []
        for at, row, n in ((at_a, row_a, len(a)), (at_b, row_b, len(b))):
            low, high = np.searchsorted(at, [start, start + 4096])
            part = np.zeros((n, 4096), np.float32)
            part[row[low:high], at[low:high] - start] = 1
            dense.append(part)
        out += dense[0] @ dense[1].T
    return out


def _verify(bucket: pa.Table) -> pa.Table:
    """The links between two blocks of a bucket: per class how many documents it is linked
    to, and the smallest class that it reaches here."""
    tree, side_a, side_b = (bucket[k][0].as_py() for k in ("tree", "block_a", "block_b"))
    ids = bucket["class_id"].to_numpy()
    copies = bucket["copies"].to_numpy()
    keys = np.array(bucket["prefixes"].to_pylist(), np.int64).reshape(len(ids), TREES)
    grams = [np.frombuffer(g.as_buffer(), np.uint64) for g in bucket["grams"]]
    block = bucket["block"].to_numpy()
    a, b = np.flatnonzero(block == side_a), np.flatnonzero(block == side_b)
    root = np.arange(len(ids))
    links = np.zeros(len(ids), np.int64)
    if len(a) and len(b):
        size = np.array([len(g) for g in grams], np.float32)
        both = _overlaps([grams[i] for i in a], [grams[i] for i in b])
        near = both >= SIMILARITY * (size[a][:, None] + size[b][None, :] - both) - 1e-3
        for t in range(tree):  # an earlier tree has counted pairs that meet there
            near &= keys[a, t][:, None] != keys[b, t][None, :]
        if side_a == side_b:
            np.fill_diagonal(near, False)
        links[a] += near @ copies[b]
        if side_a != side_b:
            links[b] += near.T @ copies[a]
        rank = ids.argsort().argsort()
        root = rank.copy()
        while near.any():
            before = root.copy()
            root[a] = np.minimum(root[a], np.where(near, root[b][None, :], len(ids)).min(axis=1))
            root[b] = np.minimum(root[b], np.where(near, root[a][:, None], len(ids)).min(axis=0))
            if (root == before).all():
                break
        root = ids.argsort()[root]
    some = links > 0
    return pa.table({"class_id": ids[some], "links": links[some], "reached": ids[root][some]})


def connect(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (a, b): each node with its smallest member.

    Rounds of two steps bring every node nearer to its smallest neighbour's star; the number
    of rounds grows with the logarithm of the longest path.  Each round is stored, so a lost
    executor costs one round at most.
    """
    stars = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        stars = materialize(
            large.join(small, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        )
        state = stars.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state


def _buckets(classes: DataFrame) -> DataFrame:
    """Classes that share a prefix in a tree, each with the pairs of blocks it takes part in.

    Buckets with the same members in several trees are kept in the first of them only; a
    bucket's size and two independent 64-bit digests of its members tell them apart.
    """
    placed = classes.select("class_id", "copies", "prefixes", F.posexplode("prefixes").alias("tree", "prefix"))
    digest = lambda name: F.bit_xor(F.xxhash64("class_id", F.lit(name))).alias(name)
    sizes = placed.groupBy("tree", "prefix").agg(F.count("*").alias("n"), digest("who"), digest("also"))
    shared = sizes.where("n > 1").groupBy("n", "who", "also").agg(F.min(F.struct("tree", "prefix")).alias("at")).select("n", "at.*")
    met = placed.join(shared, ["tree", "prefix"])
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = met.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("class_id", F.lit("block")), F.col("blocks")).cast("int"))
    other = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return other.select(
        "class_id", "copies", "prefixes", "tree", "prefix", "block",
        F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"),
    )


def near_copies(documents: DataFrame) -> DataFrame:
    """Per document: the class of near copies it is in and how many documents it is linked to.

    ``class_id`` is the smallest doc_id that links reach from the document; a document without
    links is its own class.  Similarity compares the sets of five-word sequences; texts of
    fewer words are compared whole, and null or blank texts have no copies.  Links count copies
    of the same text too, and a repeated row is a copy.  Rows without an id have a class only
    if a copy of their text has one.
    """
    same = F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = documents.select("doc_id", same.alias("same"), "text")
    seen = materialize(texts.mapInArrow(_prefixes, "doc_id long, same string, prefixes array<long>"))
    worded = seen.where("prefixes is not null")
    classes = materialize(
        worded.groupBy("same").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes"))
    )
    met = materialize(_buckets(classes.where("class_id is not null")))
    needed = met.select("class_id").distinct().join(classes.select("class_id", "same"), "class_id")
    found = (
        texts.withColumnRenamed("doc_id", "class_id").join(needed, ["class_id", "same"])
        .dropDuplicates(["class_id", "same"]).select("class_id", "text").mapInArrow(_grams, "class_id long, grams binary")
    )
    links = materialize(
        met.join(found, "class_id").groupBy("tree", "prefix", "block_a", "block_b")
        .applyInArrow(_verify, "class_id long, links long, reached long")
    )
    degree = links.groupBy("class_id").agg(F.sum("links").alias("links"))
    component = connect(links.select(F.col("class_id").alias("a"), F.col("reached").alias("b")))
    per_class = (
        classes.select("same", "class_id", "copies").join(degree, "class_id", "left")
        .join(component, F.col("class_id") == F.col("node"), "left")
        .select("same", F.coalesce("component", "class_id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    )
    alone = seen.where("prefixes is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return worded.select("doc_id", "same").join(per_class, "same").select("doc_id", "class_id", "links").union(alone)


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each class of near copies, the one with the smallest id.

    Documents without words or without an id all stay.
    """
    ids = near_copies(documents).where("doc_id = class_id").select("doc_id").distinct()
    named = documents.where("doc_id is not null").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(documents.columns).union(documents.where("doc_id is null"))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document below ``root``."""
    return near_copies(read_table(spark, root, "documents"))
