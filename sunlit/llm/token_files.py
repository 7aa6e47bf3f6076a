"""Token ids of a corpus in compressed files, each a wavelet matrix.

A file holds the ids of consecutive documents: the magic bytes, the length of a JSON
header, the header, then zstd-compressed blocks: document ids, their token counts, and one
bit plane for each bit of an id, highest first. ``TokenFile`` answers which id stands at a
place, how often an id occurs before a place, and where it occurs, from the one file.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .encoding import documents_with_end
from .storage import create_folder, write_file
from .wavelet import BitPlane, WaveletMatrix

MAGIC = b"TOKWM001"
#: Tokens after which a file is closed; a longer document has a file of its own.
FILE_TOKENS = 2_000_000


def pack_file(doc_ids: np.ndarray, valid: np.ndarray, counts: np.ndarray, tokens: np.ndarray, before: int, partition: int, bits: int) -> list[bytes]:
    matrix = WaveletMatrix.of(tokens, bits)
    blocks = [doc_ids.astype("<i8"), valid.astype(np.uint8), counts.astype("<i8"), *(p.words for p in matrix.planes)]
    packed = [pa.compress(b.tobytes(), "zstd", asbytes=True) for b in blocks]
    head = {"documents": len(doc_ids), "tokens": len(tokens), "before": before, "partition": partition, "sizes": [[len(p), b.nbytes] for p, b in zip(packed, blocks)]}
    text = json.dumps(head).encode()
    return [MAGIC, len(text).to_bytes(4, "little"), text, *packed]


class TokenFile:
    """One file, read back."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        at = 12 + int.from_bytes(data[8:12], "little")
        self.head, blocks = json.loads(data[12:at]), []
        for size, full in self.head["sizes"]:
            blocks.append(pa.decompress(data[at : at + size], full, "zstd", asbytes=True))
            at += size
        self.doc_ids, self.counts = np.frombuffer(blocks[0], "<i8"), np.frombuffer(blocks[2], "<i8")
        self.valid = np.frombuffer(blocks[1], np.uint8).astype(bool)
        size = self.head["tokens"]
        self.tokens = WaveletMatrix([BitPlane(np.frombuffer(b, "<u8"), size) for b in blocks[3:]], size)


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all texts' ids in ascending order of document id; one row per file.

    Each text (null: empty) is followed by ``end_id``. Null ids come first; rows with equal
    ids keep each its own entry, in any order. Columns: ``partition``, ``file``, ``tokens``.
    A repeated task writes the same files again under the same names.
    """
    create_folder(folder)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(json.loads(definition)["model"]["vocab"].values()).bit_length()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, number, before = TaskContext.get().partitionId(), 0, 0
        held: list[tuple] = []
        size = 0

        def close() -> pa.RecordBatch:
            nonlocal number, before, held, size
            ids, valid, counts, tokens = (np.concatenate(x) for x in zip(*held))
            name = f"part-{partition:06d}-{number:06d}.tokens"
            write_file(f"{folder}/{name}", pack_file(ids, valid, counts, tokens, before, partition, bits))
            number, before, held, size = number + 1, before + len(tokens), [], 0
            return pa.RecordBatch.from_pydict({"partition": [partition], "file": [name], "tokens": [len(tokens)]}, pa.schema([("partition", pa.int32()), ("file", pa.string()), ("tokens", pa.int64())]))

        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                tokens, bounds = documents_with_end(shared.value, part["text"], end_id)
                ids = part["id"]
                held.append((ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False), np.diff(bounds), tokens.astype(np.uint32)))
                size += len(tokens)
                if size >= FILE_TOKENS:
                    yield close()
        if held:
            yield close()

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange(partitions, "id").sortWithinPartitions("id")
    return ordered.mapInArrow(write, "partition int, file string, tokens long")


def read_token_files(spark: SparkSession, folder: str, partition_tokens: dict[int, int]) -> DataFrame:
    """One row per document of the files: id, place among all ids, count, and checksum of its ids.

    ``partition_tokens`` has the tokens of each partition that was written.
    """
    starts, total = {}, 0
    for partition in sorted(partition_tokens):
        starts[partition], total = total, total + partition_tokens[partition]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                file = TokenFile(data.as_py())
                tokens = memoryview(file.tokens.decode().astype("<u4")).cast("B")
                stops = np.cumsum(file.counts)
                begins = stops - file.counts
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.doc_ids, mask=~file.valid),
                        pa.array(begins + file.head["before"] + starts[file.head["partition"]]),
                        pa.array(file.counts),
                        pa.array([zlib.crc32(tokens[4 * a : 4 * b]) for a, b in zip(begins, stops)], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.tokens").load(folder).select("content")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
