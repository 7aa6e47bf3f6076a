"""Remove long byte strings that occur more than once, with a hash-compared suffix sort.

Around each repeated anchor (see ``passages``) the suffixes of the passages are sorted by
merging. Two suffixes are compared through polynomial prefix hashes: a binary search finds
how far they agree, and the next byte decides. Neighbours that agree for the whole length
are repeats, once their bytes have been compared as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .passages import Scan, Windows, shared_passages
from .rolling import PrefixHashes, covered, ranges, runs


class SuffixSort:
    """Sorts suffixes of ``data`` by their first ``length`` bytes, within groups."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length, self.hashes = data, length, PrefixHashes(data)

    def agree(self, a: np.ndarray, b: np.ndarray, size) -> np.ndarray:
        return self.hashes.slices(a, a + size) == self.hashes.slices(b, b + size)

    def less(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; ``or_equal`` decides for equal ones."""
        out = or_equal.copy()
        if len(rest := np.flatnonzero(~self.agree(a, b, self.length))):
            a, b = a[rest], b[rest]
            low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length - 1)
            while (low < high).any():
                middle = (low + high + 1) // 2
                same = self.agree(a, b, middle)
                low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
            out[rest] = self.data[a + low] < self.data[b + low]
        return out

    def sort(self, suffixes: np.ndarray, group_start: np.ndarray, group_size: np.ndarray) -> np.ndarray:
        """Order of the suffixes; each group stays in its own range."""
        order = np.arange(len(suffixes))
        start, size = np.repeat(group_start, group_size), np.repeat(group_size, group_size)
        width = 1
        while len(todo := np.flatnonzero(size > width)):
            local = todo - start[todo]
            run = local // width
            pair = start[todo] + (run & ~1) * width
            other = start[todo] + (run ^ 1) * width
            end = start[todo] + size[todo]
            low, high = np.minimum(other, end), np.minimum(other + width, end)
            first, mine = low.copy(), suffixes[order[todo]]
            from_right = (run & 1).astype(bool)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                before = self.less(suffixes[order[middle]], mine[open_], from_right[open_])
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            merged = order.copy()
            merged[pair + local % width + low - first] = order[todo]
            order, width = merged, 2 * width
        return order


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Each document without the bytes of ``length``-byte strings that also start elsewhere.

    Texts are UTF-8 bytes; matches don't cross documents, may overlap, may lie in one
    document and are judged on the input. Returns ``row`` (the other columns, whatever
    their names), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, as bytes because a cut may fall inside a character. Null texts are empty.
    Repeated rows count as separate documents.
    """

    def copies(group: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.bincount(group)

    def repeated(sent: dict) -> np.ndarray:
        ends, text, distinct = np.cumsum(sent["sizes"]), sent["data"].tobytes(), {}
        place = np.array([distinct.setdefault(text[a:b], len(distinct)) for a, b in zip(ends - sent["sizes"], ends)])
        index = np.unique(place, return_index=True)[1]
        del text, distinct
        times = np.bincount(place, weights=sent["notes"])
        begin, windows = (ends - sent["sizes"])[index], sent["windows"][index].astype(np.int64)
        first = np.cumsum(windows) - windows
        again = np.repeat(times > 1, windows)
        anchor = np.unique(sent["anchors"][index], return_inverse=True)[1]
        shift = np.repeat(sent["offsets"][index], windows) - ranges(np.zeros_like(windows), windows)
        key = np.repeat(anchor, windows) * length + shift
        order = np.argsort(key, kind="stable")
        a, b = runs(key[order])
        a, size = a[b - a > 1], (b - a)[b - a > 1]
        if len(a):
            chosen = order[ranges(a, size)]
            passage = np.repeat(np.arange(len(windows)), windows)
            suffix = (np.repeat(begin - first, windows) + np.arange(len(key)))[chosen]
            sorter, start = SuffixSort(sent["data"], length), np.cumsum(size) - size
            chosen_order = sorter.sort(suffix, start, size)
            suffix, chosen = suffix[chosen_order], chosen[chosen_order]
            left = np.setdiff1d(np.arange(len(suffix) - 1), start - 1)
            left = left[sorter.agree(suffix[left], suffix[left + 1], length)]
            left = left[verified(sent["data"], suffix[left], suffix[left + 1], passage[chosen[left]], passage[chosen[left + 1]])]
            again[chosen[left]] = again[chosen[left + 1]] = True
        return again[ranges(first[place], sent["windows"])].astype(np.int8)

    def verified(data: np.ndarray, a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Compare the bytes of matches; those of one pair of passages at one shift at once."""
        order = np.lexsort((a, b - a, q, p))
        joint = np.stack([p, q, b - a])[:, order]
        new = np.ones(len(order), bool)
        new[1:] = (joint[:, 1:] != joint[:, :-1]).any(axis=0) | (np.diff(a[order]) > length)
        edges = np.r_[np.flatnonzero(new), len(order)]
        good, view = np.ones(len(order), bool), memoryview(data)
        for i, j in zip(edges, edges[1:]):
            x, y = a[order[i]], b[order[i]]
            size = a[order[j - 1]] - x + length
            if view[x : x + size] != view[y : y + size]:
                for k in order[i:j]:
                    good[k] = view[a[k] : a[k] + length] == view[b[k] : b[k] + length]
        return good

    def cut(scan: Scan, place: np.ndarray, value: np.ndarray, own: np.ndarray) -> dict:
        starts = place[value > 0]
        removed = np.zeros(scan.size, bool)
        a, b = runs(starts - np.arange(len(starts)))
        if len(a):
            removed = covered(starts[a], starts[b - 1] + length, scan.size)
        sums = np.r_[0, np.cumsum(removed, dtype=np.int64)][scan.first]
        head = removed.copy()
        head[1:] &= ~removed[:-1]
        inner = scan.doc_start[(scan.doc_start < scan.size) & (scan.doc_stop > scan.doc_start)]
        head[inner] = removed[inner]
        spans = np.r_[0, np.cumsum(head, dtype=np.int64)][scan.first]
        out, bounds = scan.data[~removed].tobytes(), scan.first - sums
        return {
            "n_bytes": pa.array(np.diff(scan.first)),
            "n_removed": pa.array(np.diff(sums)),
            "n_spans": pa.array(np.diff(spans)),
            "kept": pa.array([out[i:j] for i, j in zip(bounds, bounds[1:])], pa.binary()),
        }

    spec = Windows(length, max(1, length * 3 // 4), words=False, mark="i1")
    return shared_passages(docs, id_col, text_col, spec, copies, repeated, cut, "n_bytes long, n_removed long, n_spans long, kept binary")
