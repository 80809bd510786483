"""Suffix-array deduplication: remove byte strings that a document of smaller id already has.

Sorting every suffix of a corpus would send each byte many times.  A sparse set of suffixes is
enough: those that start at an anchor, the sequence of GRAM bytes with the least hash inside a
string of LENGTH bytes.  Equal strings have equal anchors, so strings can only repeat where
suffixes from equal anchors meet.  Chunks first learn which anchors occur elsewhere; the
suffixes from those are sorted, exchanged as front-coded runs and merged, and the suffixes that
meet decide, with the bytes before them, which strings repeat.  Around an anchor that occurs
often, each string is a suffix of its own and goes where its hash says, so that only equal
strings must meet and no bucket takes all that surrounds a frequent line.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.chunks import (
    COUNTED_SCHEMA, DIRECT_BITS, EARLIER, LATER, OFTEN, RUN_SCHEMA, bucket_bits, in_chunks, read_answers, send_runs, shared_hashes,
    with_counts,
)
from payrisk.llm.hashing import MIX, mixed
from payrisk.llm.suffix_runs import common_prefix, front_code, front_decode, merge_runs
from payrisk.tables import read_table

LENGTH, GRAM = 50, 16
#: Anchors that one string may have, which is also the most strings that share an anchor.
PLACES = LENGTH - GRAM + 1
#: Suffixes take more room than hashes, so their buckets are smaller by this many halvings.
SUFFIX_BITS = 3
#: Bytes of text in one chunk, on average; its anchors and suffixes take about 30 times that.
CHUNK_BYTES = 5_000_000
#: Bytes hashed at a time, so that the arrays stay in the processor's cache.
PIECE = 1 << 18
NO_ANCHOR = np.uint64(2**64 - 1)
BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * MIX)
SUFFIX_SCHEMA = "bucket int, chunk int, docs binary, shared binary, lengths binary, rests binary, before_lengths binary, before binary"


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """Hashes of all sequences of GRAM bytes, each read as two numbers of eight bytes."""
    words = np.ndarray(len(raw) - 7, "<u8", np.ascontiguousarray(raw), strides=(1,)).astype(np.uint64)
    hashes = words[:-8] * MIX
    hashes ^= hashes >> np.uint64(32)
    hashes += words[8:]
    hashes *= MIX
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIX
    return hashes


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _anchors_of(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of LENGTH bytes that lie inside a document ending at ``ends``.

    Returns for each anchor its place, the first and last start of the strings that have it,
    and the hash of its bytes.
    """
    starts = len(raw) - LENGTH + 1
    if starts <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    hashes = _gram_hashes(raw)
    low_bits = np.uint64(PIECE * 2 - 1)
    least = hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width * 2 <= PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = PLACES - width
    least = np.minimum(least[: len(least) - rest], least[rest:])[:starts]
    # Strings that would cross the end of a document have no anchor.  No place is as large as this mark.
    crossing = (ends[:, None] - np.arange(1, LENGTH)).ravel()
    least[crossing[(crossing >= 0) & (crossing < starts)]] = NO_ANCHOR
    first = _run_starts(least)
    last = np.append(first[1:], starts) - 1
    inside = least[first] != NO_ANCHOR
    first, last = first[inside], last[inside]
    place = (least[first] & low_bits).astype(np.int64)
    # Least hashes are small; mixing spreads them evenly over the buckets.
    return place, first, last, mixed(hashes[place])


class Anchors:
    """The anchors of a chunk's documents, sorted by hash."""

    def __init__(self, rows: pa.Table):
        # The order of rows decides where pieces are cut, so it must be the same each time.
        self.rows = rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = [t.as_buffer().to_pybytes() for t in rows["text"]]
        self.raw = b"".join(texts)
        self.ends = np.cumsum([len(t) for t in texts])
        ids = rows["doc_id"].to_numpy(zero_copy_only=False)
        # A missing id comes after all others.
        self.ids = np.where(np.isnan(ids), np.iinfo(np.int64).max, ids).astype(np.int64) if ids.dtype.kind == "f" else ids
        data = np.frombuffer(self.raw, np.uint8)
        found = []
        # Pieces overlap by a string, so each string lies in exactly one of them.
        for start in range(0, len(data), PIECE):
            stop = min(start + PIECE + LENGTH - 1, len(data))
            ends = np.append(self.ends[(self.ends > start) & (self.ends < stop)], stop if stop < len(data) else len(data)) - start
            place, first, last, hashes = _anchors_of(data[start:stop], ends)
            found.append((place + start, first + start, last + start, hashes))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)]
        doc = self.ids[np.searchsorted(self.ends, columns[0], side="right")]
        order = columns[3].argsort(kind="stable")
        self.place, self.first, self.last, self.hashes, self.doc = (c[order] for c in (*columns, doc))
        #: Where each distinct hash starts, and for each anchor which of them it has.
        self.starts = _run_starts(self.hashes)
        self.group = np.repeat(np.arange(len(self.starts)), np.diff(self.starts, append=len(self.hashes)))

    def shared(self, answers: np.ndarray) -> np.ndarray:
        """Anchors that occur in another chunk or in several documents of this one."""
        if not len(answers):
            return np.zeros(0, np.int64)
        several = np.minimum.reduceat(self.doc, self.starts) < np.maximum.reduceat(self.doc, self.starts)
        return np.flatnonzero(((answers & (EARLIER | LATER) > 0) | several)[self.group])


class Suffixes:
    """A chunk's shared anchors as distinct pairs of suffix and bytes before it, by bucket.

    The suffix reaches to the end of the last string that has the anchor, and the bytes before
    it back to the start of the first.  An anchor that occurs often is replaced by its strings,
    each with itself as its anchor.
    """

    def __init__(self, anchors: Anchors, answers: np.ndarray, bits: int):
        at = anchors.shared(answers)
        often = (answers & OFTEN > 0)[anchors.group[at]]
        many, at = at[often], at[~often]
        strings = anchors.last[many] - anchors.first[many] + 1
        start = np.repeat(anchors.first[many] - strings.cumsum() + strings, strings) + np.arange(strings.sum())
        whole, data = np.zeros(len(start), np.uint64), np.frombuffer(anchors.raw, np.uint8)
        for i in range(LENGTH if len(start) else 0):
            whole = (whole + BYTE_HASHES[data[start + i]]) * MIX
        self.place, self.first, self.last = (np.append(c[at], start) for c in (anchors.place, anchors.first, anchors.last))
        self.doc = np.append(anchors.doc[at], np.repeat(anchors.doc[many], strings))
        hashes = np.append(anchors.hashes[at], mixed(whole))
        raw, numbers = anchors.raw, {}
        cuts = zip(
            (hashes >> np.uint64(64 - bits)).tolist(), self.first.tolist(), self.place.tolist(), (self.last + LENGTH).tolist(), strict=True,
        )
        number = [numbers.setdefault((bucket, raw[place:end], raw[first:place]), len(numbers)) for bucket, first, place, end in cuts]
        self.keys = sorted(numbers)
        rank = np.zeros(len(numbers), np.int64)
        rank[[numbers[k] for k in self.keys]] = np.arange(len(numbers))
        #: For each place, which of the keys it has.
        self.key_of = rank[np.array(number, np.int64)]
        self.docs = np.full(len(numbers), np.iinfo(np.int64).max)
        np.minimum.at(self.docs, self.key_of, self.doc)


def _merge(runs: pa.Table) -> pa.Table:
    """Merge a bucket's runs; per suffix, one bit for each string that a smaller id has."""
    rows = sorted(runs.to_pylist(), key=lambda r: r["chunk"])
    suffixes = [front_decode(r["shared"], r["lengths"], r["rests"]) for r in rows]
    docs = [np.frombuffer(r["docs"], "<i8").tolist() for r in rows]
    before = []
    for r in rows:
        ends = np.frombuffer(r["before_lengths"], np.uint8).cumsum(dtype=np.int64).tolist()
        before.append([r["before"][a:b] for a, b in zip([0, *ends], ends)])
    masks = [[0] * len(s) for s in suffixes]

    def decide(group: list[tuple[int, int]]) -> None:
        """Compare all strings around one anchor; equal surroundings are looked at once."""
        least: dict[tuple[bytes, bytes], int] = {}
        for run, i in group:
            around, doc = (suffixes[run][i], before[run][i]), docs[run][i]
            if least.setdefault(around, doc) > doc:
                least[around] = doc
        if len(least) == 1:
            (suffix, prior), first = next(iter(least.items()))
            strings = len(prior) + len(suffix) - LENGTH + 1
            every = (1 << strings) - 1 << len(prior) - strings + 1
            for run, i in group:
                if docs[run][i] > first:
                    masks[run][i] = every
            return
        if len(least) == 2:
            # Two surroundings have in common the strings that lie where both are equal.
            ((suffix, prior), one), ((suffix2, prior2), two) = least.items()
            after, ahead = common_prefix(suffix, suffix2), common_prefix(prior[::-1], prior2[::-1])
            low = max(LENGTH - after, 0)
            both = (1 << ahead + 1) - (1 << low) if low <= ahead else 0
            for run, i in group:
                doc, mask = docs[run][i], 0
                text, before_it = suffixes[run][i], before[run][i]
                own, other = (one, two) if text == suffix and before_it == prior else (two, one)
                if doc > own:
                    mask = (1 << len(before_it) + 1) - (1 << LENGTH - len(text))
                if doc > other:
                    mask |= both
                masks[run][i] = mask
            return
        holder: dict[bytes, int] = {}
        around_anchor = {}
        for (suffix, prior), doc in least.items():
            text, size = prior + suffix, len(prior)
            around_anchor[suffix, prior] = own = [(size - s, text[s : s + LENGTH]) for s in range(len(text) - LENGTH + 1)]
            for _, string in own:
                if holder.get(string, doc) >= doc:
                    holder[string] = doc
        for run, i in group:
            doc, mask = docs[run][i], 0
            for offset, string in around_anchor[suffixes[run][i], before[run][i]]:
                if holder[string] < doc:
                    mask |= 1 << offset
            masks[run][i] = mask

    group: list[tuple[int, int]] = []
    for run, i, share in merge_runs([(s, r["shared"]) for s, r in zip(suffixes, rows, strict=True)]):
        if share < GRAM and group:
            if len(group) > 1:
                decide(group)
            group = []
        group.append((run, i))
    if len(group) > 1:
        decide(group)
    return pa.table({
        "bucket": pa.array([r["bucket"] for r in rows], pa.int32()), "chunk": pa.array([r["chunk"] for r in rows], pa.int32()),
        "run": pa.array([np.array(m, "<u8").tobytes() for m in masks], pa.binary()),
    })


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Per document: ``n_bytes``, the byte intervals ``removed`` and the bytes ``kept``.

    A byte goes if a string of LENGTH bytes that covers it also starts in a document of smaller
    id; strings are judged on the input and never cross documents.  Null and short texts lose
    nothing, and rows that share an id do not count against each other.
    """
    placed, total = in_chunks(documents, CHUNK_BYTES)
    bits = bucket_bits(total // (PLACES // 2))
    suffix_bits = bits + SUFFIX_BITS

    def send(rows: pa.Table) -> pa.Table:
        found = Anchors(rows)
        runs = send_runs(rows["chunk"][0].as_py(), found.hashes[found.starts], min(bits, DIRECT_BITS))
        return with_counts(runs, np.diff(found.starts, append=len(found.hashes)))

    def send_suffixes(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = Suffixes(Anchors(rows), read_answers(answers), suffix_bits)
        chunk, out = rows["chunk"][0].as_py(), []
        for bucket, part in groupby(zip(found.keys, found.docs.tolist(), strict=True), key=lambda k: k[0][0]):
            keys, docs = zip(*part, strict=True)
            prior = [k[2] for k in keys]
            out.append((bucket, chunk, np.array(docs, "<i8").tobytes(), *front_code([k[1] for k in keys]), bytes(map(len, prior)), b"".join(prior)))
        types = [pa.int32()] * 2 + [pa.binary()] * 6
        names = [c.split()[0] for c in SUFFIX_SCHEMA.split(", ")]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 8, types, strict=True)], names=names)

    def cut(rows: pa.Table, both: pa.Table) -> pa.Table:
        anchors = Anchors(rows)
        is_hash = both["kind"].to_numpy() == 0
        found = Suffixes(anchors, read_answers(both.filter(pa.array(is_hash))), suffix_bits)
        masks = both.filter(pa.array(~is_hash)).sort_by("bucket")
        held = np.frombuffer(b"".join(masks["run"].to_pylist()), "<u8")[found.key_of]
        held = np.where(found.doc > found.docs[found.key_of], np.uint64(2**64 - 1), held)
        place, first, last = found.place, found.first, found.last
        repeated = np.zeros(len(anchors.raw) + LENGTH, np.int32)
        for offset in range(PLACES):
            start = place - offset
            hit = (held >> np.uint64(offset) & np.uint64(1)).astype(bool) & (first <= start) & (start <= last)
            repeated[start[hit] + LENGTH - 1] = 1
        # A byte goes if any of the LENGTH strings that cover it repeats.
        sums = np.append(np.zeros(1, np.int32), repeated.cumsum(dtype=np.int32))
        gone = sums[LENGTH : LENGTH + len(anchors.raw)] - sums[: len(anchors.raw)] > 0
        spans, kept, start = [], [], 0
        turns = np.flatnonzero(gone[1:] != gone[:-1]) + 1
        # Turns strictly inside a document; a run may also begin or end with it.
        low, high = (np.searchsorted(turns, x, side).tolist() for x, side in ((np.append(0, anchors.ends[:-1]), "right"), (anchors.ends, "left")))
        turns = turns.tolist()
        for end, a, b in zip(anchors.ends.tolist(), low, high, strict=True):
            edges = turns[a:b] if start < end else []
            if start < end and gone[start]:
                edges = [start, *edges]
            if len(edges) % 2:
                edges = [*edges, end]
            spans.append([{"start": a - start, "end": b - start} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            limits = [start, *edges, end]
            kept.append(b"".join(anchors.raw[a:b] for a, b in zip(limits[::2], limits[1::2], strict=True)))
            start = end
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table({
            "doc_id": anchors.rows["doc_id"], "n_bytes": pa.array(np.diff(anchors.ends, prepend=0), pa.int64()),
            "removed": pa.array(spans, pa.list_(span)), "kept": pa.array(kept, pa.binary()),
        })

    by_chunk = placed.groupBy("chunk")
    answers = shared_hashes(by_chunk.applyInArrow(send, COUNTED_SCHEMA), bits, DIRECT_BITS)
    suffixes = by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(send_suffixes, SUFFIX_SCHEMA)
    held = suffixes.groupBy("bucket").applyInArrow(_merge, RUN_SCHEMA)
    both = answers.withColumn("kind", F.lit(0)).union(held.withColumn("kind", F.lit(1)))
    return by_chunk.cogroup(both.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """For each document below ``root``: its bytes, how many repeat in how many runs, and a digest of the rest."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_bytes(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
