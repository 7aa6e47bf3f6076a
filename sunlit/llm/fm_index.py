"""An FM-index over many short passages, searched for windows of a fixed length."""

from __future__ import annotations

import numpy as np

from .wavelet import WaveletMatrix


class FMIndex:
    """Passages as one sequence of symbols from 1 on; each passage ends with symbol 0.

    Suffixes are sorted by as many symbols as a backward search for ``window`` symbols
    can tell apart. The index keeps the Burrows-Wheeler transform as a wavelet matrix.
    """

    def __init__(self, symbols: np.ndarray, window: int):
        self.window, self.size = window, len(symbols)
        ranks, width = {1: symbols.astype(np.int64)}, 1
        while width <= window:
            ranks[2 * width] = self._join(ranks[width], ranks[width], width)
            width *= 2
        self.rows = np.argsort(ranks[width], kind="stable")
        self._ranks = ranks
        self._depths: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.bwt = WaveletMatrix.of(symbols[self.rows - 1], max(1, int(symbols.max(initial=0)).bit_length()))
        counts = np.bincount(symbols)
        self.first = np.cumsum(counts) - counts
        every = np.arange(len(counts))
        self.origin = self.bwt.descend(every, np.zeros_like(every))

    @staticmethod
    def _join(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        """Ranks of the pairs (left at i, right at i + shift)."""
        later = np.zeros_like(right)
        later[: len(right) - shift] = right[shift:] + 1
        return np.unique(left * (int(later.max(initial=0)) + 1) + later, return_inverse=True)[1]

    def same(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """For each row the block of rows that agree in ``depth`` symbols; the blocks' bounds."""
        if depth not in self._depths:
            width = 1 << (depth.bit_length() - 1)
            ranks = self._ranks[width]
            ids = (self._join(ranks, ranks, depth - width) if depth > width else ranks)[self.rows]
            new = np.r_[True, ids[1:] != ids[:-1]]
            self._depths[depth] = np.cumsum(new) - 1, np.r_[np.flatnonzero(new), len(ids)]
        return self._depths[depth]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the rows that start with the symbol and the old match."""
        both = self.bwt.descend(np.r_[symbol, symbol], np.r_[low, high])
        base = self.first[symbol] - self.origin[symbol]
        return both[: len(low)] + base, both[len(low) :] + base

    def matching_blocks(self, stream: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Matching statistics of streamed passages, cut off at the window's length.

        ``stream[start:stop]`` are the passages, in the index's symbols (-1: unknown).
        Returns for each place of the stream the block (see ``same(window)``) of the window
        that starts there, or -1 where the longest match is shorter.
        """
        found = np.full(len(stream), -1, np.int64)
        lane = np.arange(len(start))
        at = stop.copy()
        low, high = np.zeros(len(start), np.int64), np.full(len(start), self.size)
        length = np.zeros(len(start), np.int64)
        blocks = self.same(self.window)[0]
        while len(lane := lane[at[lane] > start[lane]]):
            at[lane] -= 1
            self._shorten(lane[length[lane] == self.window], low, high, length)
            todo = lane
            while len(todo):
                symbol = stream[at[todo]]
                a, b = self.extend(np.maximum(symbol, 0), low[todo], high[todo])
                fits = (a < b) & (symbol >= 0)
                ok, todo = todo[fits], todo[~fits]
                low[ok], high[ok] = a[fits], b[fits]
                length[ok] += 1
                todo = todo[length[todo] > 0]
                self._shorten(todo, low, high, length)
            full = lane[length[lane] == self.window]
            found[at[full]] = blocks[low[full]]
        return found

    def _shorten(self, lanes: np.ndarray, low: np.ndarray, high: np.ndarray, length: np.ndarray) -> None:
        """Drop the last symbol of the lanes' matches."""
        length[lanes] -= 1
        for depth in np.unique(length[lanes]):
            own = lanes[length[lanes] == depth]
            if depth:
                ids, bounds = self.same(int(depth))
                block = ids[low[own]]
                low[own], high[own] = bounds[block], bounds[block + 1]
            else:
                low[own], high[own] = 0, self.size
