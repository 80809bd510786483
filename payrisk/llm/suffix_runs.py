"""Front-coded sorted runs of strings, and their merge into one sorted order.

A front-coded run stores for each string how many leading bytes it shares with the one before
and only the rest.  The merge tells the same of neighbours in the merged order, which is where
strings with a common beginning meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many leading bytes two strings share, given that ``known`` of them are equal."""
    size = min(len(a), len(b))
    rest = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (rest.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared lengths, rest lengths and rests of sorted strings below 256 bytes."""
    shared = bytes([0, *map(common_prefix, strings, strings[1:])][: len(strings)])
    rests = [s[n:] for s, n in zip(strings, shared, strict=True)]
    return shared, bytes(map(len, rests)), b"".join(rests)


def front_decode(shared: bytes, lengths: bytes, rests: bytes) -> list[bytes]:
    out, at, last = [], 0, b""
    for same, size in zip(shared, lengths, strict=True):
        last = last[:same] + rests[at : at + size]
        out.append(last)
        at += size
    return out


def merge_runs(runs: list[tuple[list[bytes], bytes]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs, each given with its shared lengths.

    Yields run, place in the run, and bytes shared with the string before, in sorted order; equal
    strings come in the order of their runs.  Python's sort recognises the runs and merges them, so
    the work for each string hardly grows with the number of runs.
    """
    strings = [s for run, _ in runs for s in run]
    shares = b"".join(shared for _, shared in runs)
    owner = [k for k, (run, _) in enumerate(runs) for _ in run]
    first = [0, *accumulate(len(run) for run, _ in runs)]
    last, before = b"", -1
    for i in sorted(range(len(strings)), key=strings.__getitem__):
        string, run = strings[i], owner[i]
        if i == before + 1 and i > first[run]:
            share = shares[i]  # its neighbour in the run came just before it
        elif string[:1] == last[:1]:
            share = common_prefix(string, last, 0)
        else:
            share = 0
        yield run, i - first[run], share
        last, before = string, i
