"""A wavelet matrix: a sequence as bit planes that answer access, rank and select."""

from __future__ import annotations

import numpy as np


class BitPlane:
    """Packed bits with a running count of ones before each 64-bit word."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size
        self.before = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(words), out=self.before[1:])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        padded = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        padded[: len(packed)] = packed
        return cls(padded.view("<u8"), len(bits))

    @property
    def ones(self) -> int:
        return int(self.before[-1])

    def get(self, at: np.ndarray) -> np.ndarray:
        return ((self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)

    def select(self, k: np.ndarray, bit: bool) -> np.ndarray:
        """Position of the ``k``-th (from 0) one or zero."""
        before = self.before if bit else np.arange(len(self.before)) * 64 - self.before
        word = np.searchsorted(before, k, side="right") - 1
        bits = self.words[word] if bit else ~self.words[word]
        left, shift = k - before[word], np.zeros(len(k), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count((bits >> shift) & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = left >= low
            left = np.where(skip, left - low, left)
            shift += np.where(skip, np.uint64(width), np.uint64(0))
        return word * 64 + shift.astype(np.int64)


class WaveletMatrix:
    """Planes run from the highest bit to the lowest; each is stably split by the one above."""

    def __init__(self, planes: list[BitPlane], size: int):
        self.planes, self.size = planes, size
        self.zeros = [size - p.ones for p in planes]

    @classmethod
    def of(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        if bits <= 16:
            values = values.astype(np.uint16)
        for level in range(bits - 1, -1, -1):
            ones = (values & values.dtype.type(1 << level)) != 0
            planes.append(BitPlane.of(ones))
            values = np.concatenate([values[~ones], values[ones]])
        return cls(planes, len(values))

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        out, at = np.zeros(len(at), np.int64), at.astype(np.int64)
        for plane, zeros in zip(self.planes, self.zeros):
            one, rank = plane.get(at), plane.rank(at)
            out = out * 2 + one
            at = np.where(one, zeros + rank, at - rank)
        return out

    def descend(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where a value's occurrences before ``at`` end in the order below the last plane."""
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros)):
            one = (value >> (len(self.planes) - 1 - level)) & 1
            rank = plane.rank(at)
            at = np.where(one, zeros + rank, at - rank)
        return at

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value occurs before the given position."""
        return self.descend(value, at) - self.descend(value, np.zeros_like(at))

    def select(self, value: int, k: np.ndarray) -> np.ndarray:
        """Position of the ``k``-th (from 0) occurrence; ``k`` must be below the value's count."""
        at = k + self.descend(np.array([value]), np.array([0]))[0]
        for level in range(len(self.planes)):
            plane, zeros = self.planes[-1 - level], self.zeros[-1 - level]
            bit = bool((value >> level) & 1)
            at = plane.select(at - zeros if bit else at, bit)
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            bits = np.unpackbits(plane.words.view(np.uint8), count=self.size, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[~bits] = values[:zeros]
            above[bits] = values[zeros:] | values.dtype.type(1 << level)
            values = above
        return values
