"""Find what repeats across a corpus by exchanging sorted runs of hashes between chunks.

Documents are dealt into chunks, which are ranges of their ids.  Each chunk sorts the hashes
of its own content, drops repeats, cuts the run by the hashes' leading bits and sends each
piece to its bucket.  A bucket holds all pieces of one range of hashes, so it sees which
hashes other chunks have too, and answers with a few bits per hash.  A piece holds a hash once
however often it repeats in the chunk, so frequent content makes no bucket large.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.ranking import running_totals
from payrisk.tables import materialize

#: Bytes of text in one chunk, and hashes in one bucket, on average.
CHUNK_BYTES, BUCKET_HASHES = 12_000_000, 2_000_000
#: Chunks send their hashes straight to at most this power of two of buckets.
DIRECT_BITS = 12
#: Documents whose sizes one task adds up, on average.
SIZED = 20_000
#: Bits of an answer: a chunk of smaller ids has the hash; one of larger ids has it.
EARLIER, LATER = 1, 2
#: Another bit: all chunks together have the hash more than MANY times.
OFTEN, MANY = 4, 1 << 14
RUN_SCHEMA = "bucket int, chunk int, run binary"
COUNTED_SCHEMA = RUN_SCHEMA + ", counts binary"


def in_chunks(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and ``chunk`` of every document, and the bytes of all texts.

    Chunks follow the order of ids.  A new one starts at the document that begins after each
    ``chunk_bytes`` of text, so none holds more than that and one document.  Their limits, eight
    bytes a chunk, are all that the driver keeps.  Rows without an id come after all others.
    """
    shared = documents.sparkSession.sparkContext.broadcast
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = materialize(texts.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("size")))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    upto = running_totals(sizes.where("doc_id is not null"), "doc_id", {"upto": F.col("size")}, descending=False, rows_per_bucket=SIZED)
    last = upto.groupBy(F.floor((F.col("upto") - F.col("size")) / chunk_bytes)).agg(F.max("doc_id").alias("last"))
    limits = shared(np.sort(last.toPandas()["last"].to_numpy(float))[:-1])

    @F.pandas_udf("int")
    def chunk(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits.value, ids.to_numpy(float), side="left").astype(np.int32))

    return texts.select("*", chunk("doc_id").alias("chunk")), total


def bucket_bits(hashes: int) -> int:
    """Leading bits that cut all hashes into buckets of about BUCKET_HASHES."""
    return max(3, ceil(hashes / BUCKET_HASHES).bit_length())


def send_runs(chunk: int, hashes: np.ndarray, bits: int, bucket: int = 0, known: int = 0) -> pa.Table:
    """A chunk's sorted distinct hashes as one row per bucket.

    If the hashes are those of one ``bucket`` by their first ``known`` bits, only the buckets
    inside it get a row.  Bytes of equal weight are put side by side: the leading ones hardly
    change along a sorted run, so the exchange's compression removes them.
    """
    buckets = np.arange(bucket << bits - known, bucket + 1 << bits - known)
    limits = np.searchsorted(hashes, buckets[1:].astype(np.uint64) << np.uint64(64 - bits))
    runs = [r.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes() for r in np.split(hashes, limits)]
    return pa.table({"bucket": buckets.astype(np.int32), "chunk": np.full(len(runs), chunk, np.int32), "run": pa.array(runs, pa.binary())})


def _hashes(run: pa.Scalar) -> np.ndarray:
    return np.frombuffer(run.as_buffer(), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def with_counts(runs: pa.Table, counts: np.ndarray) -> pa.Table:
    """Add how often the chunk has each hash, as a power of two, rounded up, in one byte."""
    limits = list(accumulate(len(r.as_buffer()) // 8 for r in runs["run"]))[:-1]
    powers = np.ceil(np.log2(counts)).astype(np.uint8)
    return runs.append_column("counts", pa.array([p.tobytes() for p in np.split(powers, limits)], pa.binary()))


def answer_runs(runs: pa.Table) -> pa.Table:
    """For each run of a bucket, a byte per hash that says which other chunks have it.

    If the runs have counts, it also says whether the hash occurs often.
    """
    order = runs["chunk"].to_numpy().argsort()
    pieces = [_hashes(runs["run"][int(i)]) for i in order]
    hashes = np.concatenate(pieces)
    by_hash = hashes.argsort(kind="stable")
    same = hashes[by_hash][1:] == hashes[by_hash][:-1]
    flags = np.zeros(len(hashes), np.uint8)
    flags[by_hash[1:]] |= same * np.uint8(EARLIER)
    flags[by_hash[:-1]] |= same * np.uint8(LATER)
    if "counts" in runs.column_names and len(hashes):
        powers = np.concatenate([np.frombuffer(runs["counts"][int(i)].as_buffer(), np.uint8) for i in order])[by_hash]
        first = np.flatnonzero(np.append(True, ~same))
        often = np.add.reduceat(np.exp2(powers, dtype=np.float64), first) > MANY
        flags[by_hash] |= np.repeat(often, np.diff(first, append=len(hashes))) * np.uint8(OFTEN)
    limits = list(accumulate(len(p) for p in pieces))[:-1]
    answers = pa.array([f.tobytes() for f in np.split(flags, limits)], pa.binary())
    return pa.table({"bucket": runs["bucket"].take(order), "chunk": runs["chunk"].take(order), "run": answers})


def read_answers(answers: pa.Table) -> np.ndarray:
    """The flags of a chunk's distinct hashes, in the order in which it sorted them."""
    order = answers["bucket"].to_numpy().argsort()
    return np.concatenate([np.zeros(0, np.uint8), *(np.frombuffer(answers["run"][int(i)].as_buffer(), np.uint8) for i in order)])


def shared_hashes(runs: DataFrame, bits: int, direct: int) -> DataFrame:
    """Exchange all chunks' runs and return the answers, one row per bucket and chunk.

    The chunks have cut their runs by the first ``bits`` bits, or ``direct`` if that is less.  In
    the second case, neighbouring chunks first merge their runs, and the merged run is cut by all
    ``bits``.  The more buckets there are, the more chunks merge, so that pieces keep their size
    and their number grows with the corpus, not with its square.
    """
    more = bits - direct
    if more <= 0:
        return runs.groupBy("bucket").applyInArrow(answer_runs, RUN_SCHEMA)
    counted = "counts" in runs.columns

    def merge(rows: pa.Table) -> pa.Table:
        hashes, group = np.unique(np.concatenate([_hashes(r) for r in rows["run"]]), return_inverse=True)
        merged = send_runs(rows["region"][0].as_py(), hashes, bits, rows["bucket"][0].as_py(), direct)
        if not counted:
            return merged
        powers = np.concatenate([np.frombuffer(c.as_buffer(), np.uint8) for c in rows["counts"]])
        return with_counts(merged, np.bincount(group, np.exp2(powers, dtype=np.float64), len(hashes)))

    def answer(rows: pa.Table, others: pa.Table) -> pa.Table:
        """What the chunks merged here have of each other, and what all others have."""
        rows = rows.sort_by("chunk")
        pieces = [_hashes(r) for r in rows["run"]]
        merged, flags = np.unique(np.concatenate(pieces)), read_answers(others)
        near = answer_runs(rows)
        both = [np.frombuffer(n.as_buffer(), np.uint8) | flags[np.searchsorted(merged, p)] for n, p in zip(near["run"], pieces, strict=True)]
        return near.set_column(2, "run", pa.array([f.tobytes() for f in both], pa.binary()))

    runs = runs.withColumns({"region": F.shiftright("chunk", more), "range": F.col("bucket")})
    merged = runs.groupBy("region", "range").applyInArrow(merge, COUNTED_SCHEMA if counted else RUN_SCHEMA)
    far = merged.groupBy("bucket").applyInArrow(answer_runs, RUN_SCHEMA)
    far = far.withColumns({"region": F.col("chunk"), "range": F.shiftright("bucket", more)})
    return runs.groupBy("region", "range").cogroup(far.groupBy("region", "range")).applyInArrow(answer, RUN_SCHEMA)
