"""Substring deduplication: remove passages that an earlier document or place already has.

Every window of a fixed number of words gets a Rabin-Karp hash, and the hashes are compared
across the corpus.  All windows but a sequence's first are marked; marked windows that overlap
or touch merge into the longest intervals, which are cut from the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.chunks import DIRECT_BITS, EARLIER, RUN_SCHEMA, bucket_bits, in_chunks, read_answers, send_runs, shared_hashes
from payrisk.llm.hashing import REMEMBERED, window_hashes, word_hashes
from payrisk.tables import read_table

WINDOW = 20


class Windows:
    """The windows of a chunk's documents: their hashes and which are first in the chunk."""

    def __init__(self, rows: pa.Table, size: int):
        ids = rows["doc_id"].to_numpy(zero_copy_only=False)
        self.words = [t.as_buffer().to_pybytes().split() for t in rows["text"]]
        known: dict[bytes, int] = {}
        units = []
        for words in self.words:
            if len(known) > REMEMBERED:
                known.clear()
            units.append(word_hashes(words, known))
        lengths = np.array([len(w) for w in self.words])
        self.ends = lengths.cumsum()
        self.starts = self.ends - lengths
        hashes = window_hashes(np.concatenate(units), size)
        inside = np.repeat(self.ends, lengths)[: len(hashes)] - np.arange(len(hashes)) >= size
        self.at = np.flatnonzero(inside)
        # Places compare by document id and then by start.
        rank = np.unique(ids, return_inverse=True)[1].astype(np.int64)
        place = np.repeat(rank << 32, lengths)[self.at] + self.at - np.repeat(self.starts, lengths)[self.at]
        self.distinct, self.group = np.unique(hashes[self.at], return_inverse=True)
        first = np.full(len(self.distinct), np.iinfo(np.int64).max)
        np.minimum.at(first, self.group, place)
        self.repeats = place > first[self.group]


def _removed(windows: Windows, marked: np.ndarray, size: int) -> np.ndarray:
    """Which words a marked window covers."""
    change = np.zeros(int(windows.ends[-1]) + 1, np.int64)
    change[windows.at[marked]] += 1
    np.subtract.at(change, windows.at[marked] + size, 1)
    return change.cumsum()[:-1] > 0


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, the word intervals ``removed`` and the text that is ``kept``.

    A window repeats if its words also start in a document of smaller id, or earlier in the
    same one; windows are judged on the input.  Words are separated by ASCII white space, and
    kept words are joined by single spaces.  Null and short texts lose nothing.  Rows that
    share an id are compared by the place in their texts, so exact copies of a row fare alike.
    Distinct windows are told apart by 64 bits.
    """
    placed, total = in_chunks(documents)
    bits = bucket_bits(total // 6)

    def send(rows: pa.Table) -> pa.Table:
        return send_runs(rows["chunk"][0].as_py(), Windows(rows, size).distinct, min(bits, DIRECT_BITS))

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        windows = Windows(rows, size)
        marked = windows.repeats | (read_answers(answers) & EARLIER > 0)[windows.group]
        removed = _removed(windows, marked, size)
        spans, kept = [], []
        for words, start, end in zip(windows.words, windows.starts, windows.ends, strict=True):
            gone = removed[start:end]
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist()
            spans.append([{"start": a, "end": b} for a, b in edges])
            at, parts = 0, []
            for a, b in edges:
                parts += words[at:a]
                at = b
            kept.append(b" ".join(parts + words[at:]))
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.table({
            "doc_id": rows["doc_id"], "n_words": pa.array(windows.ends - windows.starts, pa.int64()),
            "removed": pa.array(spans, pa.list_(span)), "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    by_chunk = placed.groupBy("chunk")
    answers = shared_hashes(by_chunk.applyInArrow(send, RUN_SCHEMA), bits, DIRECT_BITS)
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_words long, removed array<struct<start: int, end: int>>, kept string"
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """For each document below ``root``: its words, how many repeat, and a digest of the rest."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )
