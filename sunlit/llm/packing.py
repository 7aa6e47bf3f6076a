"""Pack documents into sequences by the histogram of their lengths.

Whole sequences are cut from long documents first. The lengths of what remains form a
histogram of at most ``limit`` bins, so the packing is planned on the driver at any corpus
size: from the longest length down, each goes to the pack with most room left
(shortest pack first), as many equal packs at a time as there are documents or packs. When
none has room, as few packs are opened as can hold the rest of that length. The
resulting patterns are joined back to the documents by their rank within a length, and the
pieces' ids are brought together by sequence.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .encoding import documents_with_end, encoder
from .rolling import ranges, runs, slices
from .storage import saved

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, chunk long, place long"
_PLACED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_PARTS = ("doc_id", "start", "offset", "length", "doc_tokens")
#: Pieces that go to Spark at once.
_ROWS = 500
#: Bytes of text encoded at once; each word among them is looked up once.
_BATCH = 3 << 20
#: The writer of the pieces needs the memory that more words would take.
_CACHED_WORDS = 400_000


def plan_packs(histogram: dict[int, int], limit: int) -> list[tuple[int, int, int, int]]:
    """Where each piece goes: (length, first rank, first sequence, offset) of runs of equal packs.

    A run ends where the next one of its length begins. Packs of equal content are one
    range of sequences with one room, which is split when only some take a further piece.
    """
    rooms: list[tuple[int, int, int]] = []  # (-room, first sequence, packs)
    placed, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank, back = histogram[length], 0, []
        while left:
            if rooms and -rooms[0][0] >= length:
                room, first, packs = heapq.heappop(rooms)
                room = -room
            else:
                packs = -(-left // (limit // length))
                room, first = limit, sequences
                sequences += packs
            used = min(left, packs)
            placed.append((length, rank, first, limit - room))
            if used < packs:
                heapq.heappush(rooms, (-room, first + used, packs - used))
            if room > length:
                heapq.heappush(rooms, (length - room, first, used))
            left, rank = left - used, rank + used
    return placed


def _sequences(rows: pa.Table) -> pa.RecordBatch:
    """Whole sequences from their pieces, which are sorted by sequence and offset."""
    number, length = rows["sequence_id"].to_numpy(), rows["length"].to_numpy()
    first, last = runs(number)
    bounds = np.r_[first, last[-1:]]
    ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), "<i4")
    parts = pa.StructArray.from_arrays([rows[c].combine_chunks() for c in _PARTS], _PARTS)
    lists = (np.r_[0, np.cumsum(length)][bounds], pa.array(ids)), (bounds, parts)
    columns = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), values) for at, values in lists]
    return pa.RecordBatch.from_arrays([pa.array(number[first]), *columns], ["sequence_id", "ids", "pieces"])


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted pieces to sequences; the last one of a batch may go on in the next."""
    held: list[pa.RecordBatch] = []
    for whole in batches:
        for batch in (whole.slice(i, _ROWS) for i in range(0, whole.num_rows, _ROWS)):
            rows = pa.Table.from_batches([*held, batch])
            number = rows["sequence_id"].to_numpy()
            if done := int(np.searchsorted(number, number[-1])):
                yield _sequences(rows.slice(0, done))
            held = rows.slice(done).to_batches()
    if held:
        yield _sequences(pa.Table.from_batches(held))


def pack_documents(docs: DataFrame, definition: str, end_id: int = 1, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence: ``sequence_id``, its token ``ids`` (at most ``limit``) and ``pieces``.

    Every text (null: empty) is followed by ``end_id``, so each document has a piece.
    Repeated rows are packed each for itself. ``pieces`` lists, in the order of the ids,
    ``doc_id``, ``start`` (in the document), ``offset`` (in the sequence), ``length`` and
    ``doc_tokens``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, seen = TaskContext.get().partitionId(), np.zeros(limit + 1, np.int64)
        for whole in batches:
            sizes = pc.binary_length(whole["text"]).fill_null(0).to_numpy()
            for batch in (whole.slice(a, b - a) for a, b in slices(sizes, _BATCH)):
                tokens, bounds = documents_with_end(shared.value, batch["text"], end_id, _CACHED_WORDS)
                counts = np.diff(bounds)
                pieces = -(-counts // limit)
                doc = np.repeat(np.arange(len(counts)), pieces)
                start = ranges(np.zeros(len(counts), np.int64), pieces) * limit
                length = np.minimum(counts[doc] - start, limit)
                order = np.argsort(length, kind="stable")
                place = np.empty(len(length), np.int64)
                first = np.searchsorted(length[order], length[order])
                place[order] = np.arange(len(length)) - first
                place += seen[length]
                seen += np.bincount(length, minlength=limit + 1)
                at = bounds[doc] + start
                for i in range(0, len(at), _ROWS):
                    own = slice(i, i + _ROWS)
                    ids = [tokens[a : a + n].tobytes() for a, n in zip(at[own], length[own])]
                    columns = [batch["id"].take(pa.array(doc[own])), start[own], length[own], pa.array(ids, pa.binary()), counts[doc[own]], np.full(len(ids), number), place[own]]
                    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [f.split()[0] for f in _PIECES.split(", ")])

    pieces = saved(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, _PIECES), "pieces", compression="zstd")
    by_chunk = pieces.groupBy("length", "chunk").count()
    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = saved(by_chunk.select("length", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base")), "bases")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    packs = np.array(plan_packs(histogram, limit), np.int64).reshape(-1, 4)
    order = np.lexsort((packs[:, 1], packs[:, 0]))
    plan = docs.sparkSession.sparkContext.broadcast(packs[order])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # its cached words would take memory from the exchange
        length, rank, first, offset = plan.value.T
        keys = (length << 48) + rank
        for batch in batches:
            own = batch["rank"].to_numpy()
            run = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + own, side="right") - 1
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(first[run] + own - rank[run]), pa.array(offset[run])], [*names, "sequence_id", "offset"])

    ranked = pieces.join(bases, ["length", "chunk"]).select("doc_id", "start", "length", "ids", "doc_tokens", (F.col("place") + F.col("base")).alias("rank"))
    placed = ranked.mapInArrow(place, _PLACED).repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    parts = ", ".join(f"{c}: long" for c in _PARTS)
    return placed.mapInArrow(_assemble, f"sequence_id long, ids array<int>, pieces array<struct<{parts}>>")


def piece_checksums(sequences: DataFrame) -> DataFrame:
    """One row per piece of the packed sequences, with the crc32 of its ids (4 bytes each, low byte first)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = dict(zip(_PARTS, batch["pieces"].flatten().flatten()))
            data = memoryview(batch["ids"].flatten().to_numpy().astype("<i4")).cast("B")
            stops = 4 * np.cumsum(parts["length"].to_numpy())
            crc = [zlib.crc32(data[a:b]) for a, b in zip(np.r_[0, stops], stops)]
            number = np.repeat(batch["sequence_id"].to_numpy(), batch["pieces"].value_lengths().to_numpy())
            columns = [parts["doc_id"], parts["start"], parts["length"], pa.array(crc, pa.int64()), parts["doc_tokens"], pa.array(number), parts["offset"]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return sequences.mapInArrow(digest, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
