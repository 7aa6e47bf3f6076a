"""Find the windows of text that documents share, through two keyed exchanges.

Documents are dealt to batches by their id. Every window of ``length`` units (words or
bytes) has an anchor: the run of ``k`` units in it with the least hash. Equal windows have
equal anchors, so:

1. each batch sends the distinct hashes of its anchors to buckets; a bucket answers which
   of them stand in more than one place;
2. each batch sends the distinct passages (neighbouring windows with one anchor) around
   those anchors to buckets chosen by the anchor; there an index compares them;
3. each batch applies the answers to its whole documents.

A passage that any number of documents share is sent once by each batch, so no task gets
a row for every copy. Where very many different passages hold one anchor, as at the end of
a header that many documents share, the batches first find out, from the hashes of their
windows, which windows stand in more than one place. Only these are sent, dealt by anchor
and the text around it, and compared like all others. No candidate is capped or dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rolling import PrefixHashes, mix, ranges, runs, window_anchors, word_bounds

#: Text of one batch (about), which a Python worker holds as a whole; texts are never cut.
BATCH_BYTES = 1 << 20
#: Text of the corpus for each bucket.
BUCKET_BYTES = 32 << 20
#: Bytes of passages that are compared at once; a bucket is worked off in such parts.
PART_BYTES = 1 << 20
#: An anchor with more different passages is first reduced to its repeated windows.
MANY_PASSAGES = 4096
_KEYS = "bucket int, batch int, keys binary, counts binary, again binary, anchors binary"
_WINDOWS = "bucket int, batch int, hashes binary, anchors binary, times binary"
_SENT = "bucket int, batch int, hashes binary, anchors binary, sizes binary, offsets binary, windows binary, notes binary, data binary"
_FOUND = "batch int, hashes binary, windows binary, marks binary, again binary, anchors binary"
NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` units; anchors of ``k`` units. ``words``: units are words, else bytes; ``mark``: type of a window's mark."""

    length: int
    k: int
    words: bool
    mark: str


class Scan:
    """The texts of one batch, their units, and the passages of windows with one anchor."""

    def __init__(self, texts: pa.ChunkedArray, spec: Windows):
        raw = [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]
        gap = b"\n" if spec.words else b""
        self.data = np.frombuffer(gap.join([*raw, b""]), np.uint8)
        sizes = np.array([len(t) for t in raw], np.int64)
        ends = np.cumsum(sizes + len(gap))
        self.doc_start, self.doc_stop = ends - sizes - len(gap), ends - len(gap)
        if spec.words:
            self.start, self.stop = word_bounds(self.data)
            units = mix(PrefixHashes(self.data).slices(self.start, self.stop))
            self.first = np.searchsorted(self.start, np.r_[self.doc_start, len(self.data)])
        else:
            self.start, self.stop, units = None, None, self.data
            self.first = np.r_[self.doc_start, len(self.data)]
        self.size = len(units)
        self.hashes = PrefixHashes(units)
        n = max(0, self.size - spec.length + 1)
        valid = np.zeros(n, bool)
        counts = np.maximum(np.diff(self.first) - spec.length + 1, 0)
        valid[ranges(self.first[:-1], counts)] = True
        grams = self.hashes.grams(spec.k)
        anchor = window_anchors(grams, valid, spec.length - spec.k + 1)
        first, last = runs(anchor)
        real = anchor[first] >= 0 if len(first) else np.zeros(0, bool)
        self.window, end = first[real], last[real]
        self.windows = end - self.window
        self.unit_stop = end - 1 + spec.length
        self.at = anchor[self.window]
        # The least hashes all have low high bits, by which buckets are chosen.
        self.key = mix(grams[self.at])
        self.doc = np.searchsorted(self.first, self.window, side="right") - 1

    def keep(self, which: np.ndarray) -> None:
        for name in ("window", "windows", "unit_stop", "at", "key", "doc"):
            setattr(self, name, getattr(self, name)[which])

    def passage_hashes(self) -> np.ndarray:
        size = (self.unit_stop - self.window).astype(np.uint64)
        return mix(self.hashes.slices(self.window, self.unit_stop) + size * np.uint64(0xC2B2AE3D27D4EB4F))

    def each_window(self, which: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, hash and passage of every window of the chosen passages."""
        passage = np.flatnonzero(which)
        place = ranges(self.window[passage], self.windows[passage])
        return place, mix(self.hashes.slices(place, place + length)), np.repeat(passage, self.windows[passage])

    def split(self, which: np.ndarray, again: np.ndarray, length: int) -> None:
        """Replace the chosen passages by runs of their windows whose hash is in ``again`` (sorted).

        The windows of a run reach back from the anchor about equally far, so they have a core
        of text in common. The run's key stands for anchor and core: equal windows have equal
        keys, and most passages that differ have different ones.
        """
        place, hashes, passage = self.each_window(which, length)
        hit = member(hashes, again)[0]
        place, passage, step = place[hit], passage[hit], max(1, length // 4)
        back = (self.at[passage] - place) // step
        breaks = (np.diff(place) != 1) | (np.diff(passage) != 0) | (np.diff(back) != 0)
        first, last = runs(np.cumsum(np.r_[False, breaks])[: len(place)])
        passage, back = passage[first], back[first]
        core = self.at[passage] - back * step
        key = mix(self.key[passage] ^ mix(self.hashes.slices(core, core - step + 1 + length) + back.astype(np.uint64)))
        new = {"window": place[first], "windows": last - first, "unit_stop": place[last - 1] + length, "at": self.at[passage], "key": key, "doc": self.doc[passage]}
        self.keep(~which)
        for name, values in new.items():
            setattr(self, name, np.concatenate([getattr(self, name), values]))

    def bytes_of(self, unit: np.ndarray) -> np.ndarray:
        return unit if self.start is None else self.start[unit]

    def byte_stops(self) -> np.ndarray:
        return self.unit_stop if self.stop is None else self.stop[self.unit_stop - 1]


def _bucket(key: np.ndarray, buckets: int) -> np.ndarray:
    return ((key >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _short(key: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and low half of each key; a clash only adds a candidate."""
    return (_bucket(key, buckets) << np.uint64(32)) | (key & np.uint64(0xFFFFFFFF))


def member(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in a sorted array, and where."""
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


def _joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(list(c), kinds[kind]) for (name, kind), c in zip(fields, columns)})


def shared_passages(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    spec: Windows,
    note: Callable[[np.ndarray, np.ndarray], np.ndarray],
    compare: Callable[[dict], np.ndarray],
    finish: Callable[[Scan, np.ndarray, np.ndarray], dict],
    result: str,
) -> DataFrame:
    """The documents' columns as struct ``row``, with the columns that ``finish`` adds.

    ``note(group, ids)`` gives for each distinct passage of a batch what its copies there
    come to (group: the passage of each copy, ids: its document's id). ``compare`` gets the
    passages of one bucket as arrays and gives a mark for each of their windows.
    ``finish`` gets the scan of a batch, the places of the windows in question and those
    values. ``result`` is the schema of what it returns.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    batches, buckets = partitions + size // BATCH_BYTES, partitions + size // BUCKET_BYTES
    mark = np.dtype(spec.mark)
    distinct_docs, many_passages = spec.words, MANY_PASSAGES
    dealt = docs.select(
        F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(batches)).cast("int").alias("batch"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"),
    )

    def send_keys(batch: pa.Table) -> pa.Table:
        scan = Scan(batch["text"], spec)
        keys = _short(scan.key, buckets)
        different, times = np.unique(keys[np.unique(scan.passage_hashes(), return_index=True)[1]], return_counts=True)
        if distinct_docs:
            order = np.lexsort((scan.doc, keys))
            keys, doc = keys[order], scan.doc[order]
            keys = keys[np.r_[True, (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])]] if len(keys) else keys
        keys, counts = np.unique(keys, return_counts=True)
        own, number = keys >> np.uint64(32), batch["batch"][0].as_py()
        many = np.minimum(counts, 2).astype("<u2")
        many[np.searchsorted(keys, different)] |= np.minimum(times, 0x3FFF).astype("<u2") << 2
        return _table(_KEYS, [(int(own[a]), number, keys[a:b].astype("<u4").tobytes(), many[a:b].tobytes(), b"", b"") for a, b in zip(*runs(own))])

    def repeated_keys(bucket: pa.Table) -> pa.Table:
        sizes = [len(k) // 4 for k in bucket["keys"].to_pylist()]
        keys, counts = _joined(bucket["keys"], "<u4"), _joined(bucket["counts"], "<u2")
        _, place = np.unique(keys, return_inverse=True)
        again = np.bincount(place, weights=counts & 3) > 1
        wide = np.bincount(place, weights=counts >> 2) > many_passages
        cuts, number = np.cumsum([0, *sizes]), bucket["bucket"][0].as_py()
        rows = []
        for batch, a, b in zip(bucket["batch"].to_pylist(), cuts, cuts[1:]):
            own = place[a:b][again[place[a:b]]]
            if len(own):
                rows.append((number, batch, keys[a:b][again[place[a:b]]].tobytes(), wide[own].tobytes(), b"", b""))
        return _table(_KEYS, rows)

    def keep_repeated(scan: Scan, repeated: pa.Table) -> np.ndarray:
        """Keep the passages of repeated anchors; which of these anchors have very many."""
        known = np.concatenate([np.frombuffer(k, "<u4").astype(np.uint64) | np.uint64(b << 32) for b, k in zip(repeated["bucket"].to_pylist(), repeated["keys"].to_pylist())])
        order = np.argsort(known)
        hit, at = member(_short(scan.key, buckets), known[order])
        scan.keep(hit)
        return _joined(repeated["counts"], bool)[order[at[hit]]]

    def send_windows(batch: pa.Table, repeated: pa.Table) -> pa.Table:
        """The distinct windows at anchors with very many passages."""
        if not batch.num_rows or not _joined(repeated["counts"], bool).any():
            return _table(_WINDOWS, [])
        scan = Scan(batch["text"], spec)
        _, hashes, passage = scan.each_window(keep_repeated(scan, repeated), spec.length)
        hashes, first, times = np.unique(hashes, return_index=True, return_counts=True)
        anchors, times = scan.key[passage[first]].astype("<u8"), np.minimum(times, 2).astype(np.uint8)
        own, number = _bucket(hashes, buckets), batch["batch"][0].as_py()
        return _table(_WINDOWS, [(int(own[a]), number, *(c[a:b].tobytes() for c in (hashes, anchors, times))) for a, b in zip(*runs(own))])

    def repeated_windows(sent: pa.Table) -> pa.Table:
        """For each batch, those of its windows that stand in more than one place."""
        hashes, anchors, times = (_joined(sent[c], t) for c, t in (("hashes", "<u8"), ("anchors", "<u8"), ("times", np.uint8)))
        _, place = np.unique(hashes, return_inverse=True)
        again = (np.bincount(place, weights=times) > 1)[place]
        cuts, rows = np.cumsum([0, *(len(h) // 8 for h in sent["hashes"].to_pylist())]), []
        for batch, a, b in zip(sent["batch"].to_pylist(), cuts, cuts[1:]):
            if len(own := a + np.flatnonzero(again[a:b])):
                rows.append((0, batch, b"", b"", hashes[own].tobytes(), np.unique(anchors[own]).tobytes()))
        return _table(_KEYS, rows)

    def send_passages(batch: pa.Table, repeated: pa.Table) -> pa.Table:
        if not batch.num_rows or not repeated.num_rows:
            return _table(_SENT, [])
        scan = Scan(batch["text"], spec)
        wide = keep_repeated(scan, repeated)
        if wide.any():
            scan.split(wide, np.unique(_joined(repeated["again"], "<u8")), spec.length)
        ids = batch["id"].combine_chunks().fill_null(NO_ID).to_numpy()
        hashes, first, group = np.unique(scan.passage_hashes(), return_index=True, return_inverse=True)
        notes = note(group, ids[scan.doc])
        scan.keep(first)
        order = np.argsort(_bucket(scan.key, buckets), kind="stable")
        scan.keep(order)
        begin = scan.bytes_of(scan.window)
        size, offset = scan.byte_stops() - begin, scan.bytes_of(scan.at) - begin
        own, number = _bucket(scan.key, buckets), batch["batch"][0].as_py()
        columns = [hashes[order].astype("<u8"), scan.key.astype("<u8"), size.astype("<i8"), offset.astype("<i4"), scan.windows.astype("<i4"), notes[order].astype("<i8")]
        rows = [(int(own[a]), number, *(c[a:b].tobytes() for c in columns), scan.data[ranges(begin[a:b], size[a:b])].tobytes()) for a, b in zip(*runs(own))]
        return _table(_SENT, rows)

    def compare_passages(bucket: pa.Table) -> pa.Table:
        kinds = {"hashes": "<u8", "anchors": "<u8", "sizes": "<i8", "offsets": "<i4", "windows": "<i4", "notes": "<i8", "data": np.uint8}
        all_of = {k: _joined(bucket[k], v) for k, v in kinds.items()}
        marks = in_parts(all_of)
        cuts = np.cumsum([0, *(len(h) // 8 for h in bucket["hashes"].to_pylist())])
        places = np.r_[0, np.cumsum(all_of["windows"], dtype=np.int64)]
        return _table(_FOUND, [(batch, all_of["hashes"][a:b].tobytes(), all_of["windows"][a:b].tobytes(), marks[places[a] : places[b]].tobytes(), b"", b"") for batch, a, b in zip(bucket["batch"].to_pylist(), cuts, cuts[1:])])

    def in_parts(sent: dict) -> np.ndarray:
        parts = len(sent["data"]) // PART_BYTES + 1
        part = ((sent["anchors"] & np.uint64(0xFFFFFFFF)) * np.uint64(parts)) >> np.uint64(32)
        begin, place = (np.cumsum(sent[c], dtype=np.int64) - sent[c] for c in ("sizes", "windows"))
        marks = np.empty(int(sent["windows"].sum()), mark)
        for number in range(parts):
            if len(own := np.flatnonzero(part == number)):
                some = {k: v[own] for k, v in sent.items() if k != "data"}
                some["data"] = sent["data"][ranges(begin[own], some["sizes"])]
                marks[ranges(place[own], some["windows"])] = compare(some)
        return marks

    def apply(batch: pa.Table, found: pa.Table) -> pa.Table:
        scan = Scan(batch["text"], spec)
        doc_ids = batch["id"].combine_chunks().fill_null(NO_ID).to_numpy()
        if len(anchors := np.unique(_joined(found["anchors"], "<u8"))):
            scan.split(member(scan.key, anchors)[0], np.unique(_joined(found["again"], "<u8")), spec.length)
        hashes, windows, marks = (_joined(found[c], t) for c, t in (("hashes", "<u8"), ("windows", "<i4"), ("marks", mark)))
        order = np.argsort(hashes)
        hit, at = member(scan.passage_hashes(), hashes[order])
        scan.keep(hit)
        at = order[at[hit]] if len(order) else at[hit]
        place = ranges(scan.window, scan.windows)
        value = marks[ranges((np.cumsum(windows, dtype=np.int64) - windows)[at], scan.windows)]
        return pa.table({"row": batch["row"], **finish(scan, place, value, np.repeat(doc_ids[scan.doc], scan.windows))})

    by_batch = dealt.groupBy("batch")
    repeated = by_batch.applyInArrow(send_keys, _KEYS).groupBy("bucket").applyInArrow(repeated_keys, _KEYS)
    windows = by_batch.cogroup(repeated.groupBy("batch")).applyInArrow(send_windows, _WINDOWS)
    again = windows.groupBy("bucket").applyInArrow(repeated_windows, _KEYS)
    sent = by_batch.cogroup(repeated.union(again).groupBy("batch")).applyInArrow(send_passages, _SENT)
    found = sent.groupBy("bucket").applyInArrow(compare_passages, _FOUND)
    nothing = [F.lit(b"").alias(c) for c in ("hashes", "windows", "marks")]
    found = found.union(again.select("batch", *nothing, "again", "anchors"))
    row = dealt.schema["row"].dataType.simpleString()
    return by_batch.cogroup(found.groupBy("batch")).applyInArrow(apply, f"row {row}, {result}")
