"""64-bit hashes of words and of windows over a sequence, as numpy arrays."""

from __future__ import annotations

import hashlib

import numpy as np

#: An odd multiplier with well spread bits.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Words whose hash is remembered; callers empty the memory beyond this.
REMEMBERED = 500_000


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the result's bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """64-bit hashes of words.  ``known`` remembers those seen, for words repeat."""
    for w in set(words).difference(known):
        known[w] = int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little")
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def window_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of all windows of ``size`` units, in order of their start.

    A window's hash is the polynomial of its units modulo 2^64.  It comes from the difference
    of two running sums, shifted back by the inverse of the multiplier's power at its start.
    """
    n = len(units)
    if n < size:
        return np.zeros(0, np.uint64)
    step = np.ones(n, np.uint64)
    step[1:] = MIX
    power = np.cumprod(step)
    step[1:] = np.uint64(pow(int(MIX), -1, 2**64))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(units * power, out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * np.cumprod(step)[: n - size + 1])
