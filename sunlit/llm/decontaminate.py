"""Find and remove test items in training text with a generalised suffix automaton.

The automaton holds every word sequence of the test items. Training words are streamed
through it; the length of the longest match that ends at each word tells where windows of
the items occur.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rolling import covered, runs
from .storage import saved

#: Bytes of test items in one automaton, which goes to every executor; more take further passes.
MAX_ITEM_BYTES = 64 << 20
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return _WORD.findall((text or "").encode().lower())


class SuffixAutomaton:
    """Accepts every word sequence of the items; knows whose windows it has just read.

    A window is ``window`` consecutive words of an item, or a whole shorter item.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(name, [self.numbers.setdefault(w, len(self.numbers)) for w in own]) for name, own in items if own]
        for _, own in sequences:
            last = 0
            for word in own:
                last = self._add(last, word)
        self.owners: list[set[str]] = [set() for _ in self.link]
        self.short: list[dict[int, set[str]]] = [{} for _ in self.link]
        self.least = min([window, *(len(own) for _, own in sequences)])
        for name, own in sequences:
            state = 0
            for word in own:
                state = at = self.next[state][word]
                while self.length[at] >= window and name not in self.owners[at]:
                    self.owners[at].add(name)
                    at = self.link[at]
            if len(own) < window:
                self.short[state].setdefault(len(own), set()).add(name)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            for size, names in self.short[self.link[state]].items():
                self.short[state][size] = self.short[state].get(size, set()) | names

    def _add(self, last: int, word: int) -> int:
        """Extend the automaton by one word after the state ``last``."""
        old = self.next[last].get(word)
        if old is not None:
            return old if self.length[old] == self.length[last] + 1 else self._clone(last, word, old)
        new = self._state({}, 0, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            old = self.next[at][word]
            self.link[new] = old if self.length[old] == self.length[at] + 1 else self._clone(at, word, old)
        return new

    def _state(self, moves: dict[int, int], link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _clone(self, at: int, word: int, old: int) -> int:
        copy = self._state(dict(self.next[old]), self.link[old], self.length[at] + 1)
        self.link[old] = copy
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def hits(self, text: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a window of an item, and those items."""
        numbers = np.array(list(map(self.numbers.get, text, [-1] * len(text))), np.int64)
        starts, stops, items = [], [], set()
        first, last = runs(numbers >= 0)
        for a, b in zip(first, last):
            if b - a < self.least or numbers[a] < 0:
                continue
            state, length = 0, 0
            for i, word in enumerate(numbers[a:b].tolist(), int(a)):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state].get(word, 0)
                length = length + 1 if state else 0
                if length >= self.window:
                    at = state
                    while self.length[self.link[at]] >= self.window:
                        at = self.link[at]
                    items |= self.owners[at]
                    starts.append(i + 1 - self.window)
                    stops.append(i + 1)
                for size, names in self.short[state].items():
                    if size <= length:
                        items |= names
                        starts.append(i + 1 - size)
                        stops.append(i + 1)
        return covered(np.array(starts, np.int64), np.array(stops, np.int64), len(text)), items - {None}


def _groups(items: DataFrame, limit: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Ids and words of the items, in groups of up to ``limit`` bytes; at least one group."""
    group, size = [], 0
    for name, text in items.toLocalIterator():
        more = len((text or "").encode())
        if group and size + more > limit:
            yield group
            group, size = [], 0
        group.append((name, words(text)))
        size += more
    yield group


def remove_test_items(
    docs: DataFrame, items: DataFrame, window: int = 10, coverage: float = 0.5, text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Each document with its hits, and without the words that occurrences of windows cover.

    Returns ``row`` (the other columns, whatever their names), ``n_words``, ``n_hit``,
    ``items`` (ids as strings, sorted as strings), ``kept`` (the text without the hit runs
    of words; null stays null) and ``rejected`` (more than ``coverage`` of the words are
    hit). Items without words have no windows; equal items all count. Items without an id
    are removed from the texts too, but can't be named in ``items``. For each further
    ``MAX_ITEM_BYTES`` of items the texts are read once more.
    """
    def without(text: str, hit: np.ndarray) -> str:
        data = text.encode()
        bounds = [m.span() for m in _WORD.finditer(data.lower())]
        out, at = [], 0
        for a, b in zip(*runs(hit)):
            if hit[a]:
                out.append(data[at : bounds[a][0]])
                at = bounds[b - 1][1]
        return b"".join([*out, data[at:]]).decode()

    def hits(shared: Broadcast, batch: pa.RecordBatch) -> Iterator[tuple[str | None, np.ndarray, set[str]]]:
        """Each text with the words and items that this or an earlier group of items hits."""
        for text, before, names in zip(*(batch[c].to_pylist() for c in ("text", "hit", "items"))):
            hit, found = shared.value.hits(words(text))
            yield text, hit if before is None else hit | np.frombuffer(before, bool), found | set(names or ())

    def mark(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(hit.tobytes() if hit.any() else None, sorted(names)) for _, hit, names in hits(shared, batch)]
                columns = [pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], *columns], ["row", "text", "hit", "items"])

        return run

    def finish(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, n_hit, found, kept, rejected = [], [], [], [], []
                for text, hit, names in hits(shared, batch):
                    count = int(hit.sum())
                    n_words.append(len(hit))
                    n_hit.append(count)
                    found.append(sorted(names))
                    kept.append(without(text, hit) if count else text)
                    rejected.append(count > coverage * len(hit))
                columns = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(found, pa.list_(pa.string())), pa.array(kept, pa.string()), pa.array(rejected, pa.bool_())]
                yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", "n_words", "n_hit", "items", "kept", "rejected"])

        return run

    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"),
        F.col(text_col).alias("text"), F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("items"),
    )
    kind = rows.schema["row"].dataType.simpleString()
    send, last = docs.sparkSession.sparkContext.broadcast, None
    for group in _groups(items.select(F.col(item_id).cast("string"), item_text), MAX_ITEM_BYTES):
        if last:
            rows = saved(rows.mapInArrow(mark(last), f"row {kind}, text string, hit binary, items array<string>"), "marked")
            last.unpersist()
        last = send(SuffixAutomaton(group, window))
    return rows.mapInArrow(finish(last), f"row {kind}, n_words long, n_hit long, items array<string>, kept string, rejected boolean")
