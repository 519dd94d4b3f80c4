"""Hashed word shingles and minwise signatures, in numpy."""

from __future__ import annotations

import numpy as np

SHINGLE = 5

_rng = np.random.default_rng(20_240_501)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class WordHasher:
    """64-bit hashes of the words of a text, from running sums over its bytes."""

    def __init__(self) -> None:
        self.up, self.down = _powers(_BASE, 4096), _powers(_INVERSE, 4096)

    def __call__(self, text: str) -> np.ndarray:
        return self.of_bytes(text.encode("utf-8", "surrogatepass").lower())  # A-Z only: these are bytes

    def of_bytes(self, text: bytes) -> np.ndarray:
        raw = np.frombuffer(text, np.uint8)
        if len(raw) > len(self.up):
            self.up, self.down = _powers(_BASE, 2 * len(raw)), _powers(_INVERSE, 2 * len(raw))
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = ~_SPACE[raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[raw] * self.up[:len(raw)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[np.minimum(starts, len(self.down) - 1)]
                     + (ends - starts).astype(np.uint64))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run, no words give none."""
    n = len(words)
    if n == 0:
        return words
    size = min(n, SHINGLE)
    runs = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        runs += words[k:n - size + 1 + k] * _PLACE[k]
    return np.unique(mixed(runs))


def signature(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each hash function the smallest value over the set."""
    smallest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at:at + 2048, None] * factors
        part += offsets
        np.minimum(smallest, part.min(axis=0), out=smallest)
    return smallest
