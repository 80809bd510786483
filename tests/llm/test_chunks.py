"""Dealing documents into chunks and exchanging hashes between very many of them.

All texts are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm import chunks, repeated_bytes, repeated_passages

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(300)]
    shared = [" ".join(rng.choices(words, k=40)) for _ in range(5)]
    rows = [(i * 7, " ".join([*rng.choices(words, k=rng.randint(0, 60)), rng.choice(shared), *rng.choices(words, k=20)])) for i in range(150)]
    return spark.createDataFrame(rows, SCHEMA)


def test_chunks_are_bounded_where_long_documents_are_neighbours(spark):
    sizes = [10] * 500 + [900] * 60 + [10] * 500 + [5_000, 10]
    rows = [(i, "x" * n) for i, n in enumerate(sizes)]
    placed, total = chunks.in_chunks(spark.createDataFrame([*rows, (None, "y")], SCHEMA), 2_000)
    assert total == sum(sizes) + 1
    found = placed.groupBy("chunk").agg(F.sum(F.length("text")).alias("size"), F.max(F.length("text")).alias("longest"),
                                        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).orderBy("chunk").collect()
    assert all(r["size"] <= 2_000 + r["longest"] for r in found)
    assert all(a["high"] < b["low"] for a, b in zip(found, found[1:]))
    assert len(found) <= total / 2_000 + 1


@pytest.mark.parametrize("module, remove", [
    (repeated_passages, repeated_passages.remove_repeated_passages), (repeated_bytes, repeated_bytes.remove_repeated_bytes)])
def test_merged_runs_give_the_same_result(documents, monkeypatch, module, remove):
    result = lambda: sorted((r["doc_id"], bytes(r["kept"], "utf8") if isinstance(r["kept"], str) else bytes(r["kept"])) for r in remove(documents).collect())
    want = result()
    assert len({len(kept) for _, kept in want}) > 10
    monkeypatch.setattr(module, "in_chunks", lambda rows, *_: chunks.in_chunks(rows, 4_000))
    monkeypatch.setattr(module, "bucket_bits", lambda hashes: 5)
    for direct in (5, 3):
        monkeypatch.setattr(module, "DIRECT_BITS", direct)
        assert result() == want


def _spread(seed):
    return np.sort(np.random.default_rng(seed).integers(0, 2**63, 500).astype(np.uint64) * np.uint64(2))


def test_rows_sent_grow_with_the_text(spark):
    """Four times the chunks and buckets: four times the rows, not sixteen."""
    sent = []
    for scale in (1, 4):
        bits, hashes = 3 + scale.bit_length() - 1, 64 * scale
        runs = spark.range(8 * scale).groupBy("id").applyInArrow(
            lambda rows: chunks.send_runs(rows["id"][0].as_py(), _spread(rows["id"][0].as_py()), 3), chunks.RUN_SCHEMA)
        near = runs.count()
        answers = chunks.shared_hashes(runs, bits, 3)
        assert answers.count() == near == hashes
        sent.append(near)
    assert sent[1] == 4 * sent[0]
