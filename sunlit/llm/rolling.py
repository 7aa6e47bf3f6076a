"""Polynomial hashes over long arrays, and the anchors that equal windows share.

All arithmetic is modulo 2**64 in NumPy; any odd base has an inverse there, so the
hash of every slice comes from one array of prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    return _powers((size >> 20) + 1 << 20)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each hash over all of its bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


class PrefixHashes:
    """Hashes of all slices of an array of unsigned values."""

    def __init__(self, units: np.ndarray):
        self.power, self.inverse = powers(len(units) + 1)
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum((units.astype(np.uint64) + np.uint64(1)) * self.power[: len(units)], out=self.sums[1:])

    def slices(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.inverse[start]

    def grams(self, k: int) -> np.ndarray:
        """The hash of each run of ``k`` units, by its start."""
        n = max(0, len(self.sums) - k)
        return mix((self.sums[k:] - self.sums[:n]) * self.inverse[:n])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs of bytes other than space and 0x09-0x0D."""
    word = np.zeros(len(data) + 2, np.int8)
    word[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(word)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def window_anchors(grams: np.ndarray, valid: np.ndarray, span: int) -> np.ndarray:
    """For each window of ``span`` consecutive grams, the position of its least gram.

    Equal windows choose the same gram at the same offset, wherever they stand. ``valid``
    marks the windows to keep; the others get -1.
    """
    n = len(valid)
    if not n:
        return np.empty(0, np.int64)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = span - width
    if rest:
        least = np.minimum(least[: len(least) - rest], least[rest:])
    at = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    at[~valid] = -1
    return at


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and one past the last index of each run of equal values."""
    if not len(values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.r_[0, cuts], np.r_[cuts, len(values)]


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All integers of the given ranges, one range after the other."""
    length = length.astype(np.int64)
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start.astype(np.int64) - ends + length, length)


def covered(start: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the half-open ranges."""
    marks = np.zeros(size + 1, np.int64)
    np.add.at(marks, start, 1)
    np.add.at(marks, stop, -1)
    return np.cumsum(marks)[:size] > 0


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows whose sizes add up to at most ``most``, with one row at least."""
    ends, first = np.cumsum(sizes), 0
    while first < len(ends):
        held = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, held + most, side="right")), first + 1)
        yield first, last
        first = last
