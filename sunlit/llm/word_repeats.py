"""Remove word passages that an earlier document already holds, with FM-indexes.

The passages around repeated anchors (see ``passages``) are dealt to shards. Each shard
builds a compressed FM-index of its distinct passages; backward search over its wavelet
matrix gives the matching statistics of the streamed passages, and each match of at least
``window`` words reports the smallest document id in its suffix interval.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .fm_index import FMIndex
from .passages import NO_ID, Scan, Windows, shared_passages
from .rolling import PrefixHashes, covered, mix, ranges, word_bounds


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Each document without the words of windows that start in a document with a smaller id.

    Words are runs of bytes other than space and 0x09-0x0D. A window is ``window``
    consecutive words of one document; windows are judged on the input. Returns ``row``
    (the other columns, whatever their names), ``n_words``, ``n_removed`` and ``kept`` (the
    text without the removed runs of words; all else stays as it is). Null or empty texts
    have no words and keep ''. Rows with equal ids don't remove each other's words; a null
    id counts as the largest.
    """

    def smallest(group: np.ndarray, ids: np.ndarray) -> np.ndarray:
        out = np.full(int(group.max(initial=-1)) + 1, NO_ID)
        np.minimum.at(out, group, ids)
        return out

    def first_owner(sent: dict) -> np.ndarray:
        _, index, place = np.unique(sent["hashes"], return_index=True, return_inverse=True)
        owner, begin = smallest(place, sent["notes"]), np.cumsum(sent["sizes"]) - sent["sizes"]
        size = sent["sizes"][index]
        text = np.full(int(size.sum()) + len(size), 10, np.uint8)
        ends = np.cumsum(size + 1)
        text[ranges(ends - size - 1, size)] = sent["data"][ranges(begin[index], size)]
        start, stop = word_bounds(text)
        passage = np.searchsorted(ends, start, side="right")
        symbols = np.zeros(len(start) + len(size), np.int64)
        at = np.arange(len(start)) + passage
        symbols[at] = np.unique(mix(PrefixHashes(text).slices(start, stop)), return_inverse=True)[1] + 1
        words = np.bincount(passage, minlength=len(size))
        last = np.cumsum(words + 1) - 1
        index_of = FMIndex(symbols, window)
        whose = np.repeat(owner, words + 1)
        least = np.minimum.reduceat(whose[index_of.rows], index_of.same(window)[1][:-1])
        block = index_of.matching_blocks(symbols, last - words, last)
        value = np.where(block >= 0, least[block], NO_ID)
        return value[ranges((last - words)[place], sent["windows"])]

    def cut(scan: Scan, place: np.ndarray, value: np.ndarray, own: np.ndarray) -> dict:
        gone = place[value < own]
        removed = covered(gone, gone + window, scan.size)
        opens = np.zeros(scan.size + 1, bool)
        opens[scan.first] = True
        word = np.flatnonzero(removed)
        after = np.minimum(word + 1, max(0, scan.size - 1))
        goes_on = (after > word) & removed[after] & ~opens[after]
        keep = np.ones(len(scan.data), bool)
        keep[ranges(scan.start[word], np.where(goes_on, scan.start[after], scan.stop[word]) - scan.start[word])] = False
        sums = np.r_[0, np.cumsum(keep, dtype=np.int64)]
        counts = np.r_[0, np.cumsum(removed, dtype=np.int64)]
        out = scan.data[keep].tobytes()
        return {
            "n_words": pa.array(np.diff(scan.first)),
            "n_removed": pa.array(np.diff(counts[scan.first])),
            "kept": pa.array([out[a:b] for a, b in zip(sums[scan.doc_start], sums[scan.doc_stop])], pa.binary()).cast(pa.string()),
        }

    spec = Windows(window, max(1, window * 8 // 13), words=True, mark="<i8")
    return shared_passages(docs, id_col, text_col, spec, smallest, first_owner, cut, "n_words long, n_removed long, kept string")
