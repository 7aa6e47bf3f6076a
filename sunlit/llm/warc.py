"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file starts with a version block that names the fields of all later header lines;
each header line ends with the length of the record after it. The converter makes up what
WARC needs and ARC lacks: record ids, ISO timestamps, record types and digests. Of records
with equal payloads the latest capture is written whole; the others become revisits of it.
Both formats may be plain or compressed with gzip, one member for each record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import create_folder, write_file

#: Number of fields in a header line, by version of the archive.
ARC_FIELDS = {b"1": 5, b"2": 10}


class ArcRecord(NamedTuple):
    number: int
    url: str
    ip: str
    date: str
    kind: str
    block: bytes


def plain(data: bytes) -> bytes:
    """The archive's bytes; read as a stream, as ``gzip.decompress`` copies the rest for each member."""
    return gzip.GzipFile(fileobj=io.BytesIO(data)).read() if data[:2] == b"\x1f\x8b" else data


def arc_records(data: bytes) -> Iterator[ArcRecord]:
    """All records of an archive; the version block is number 0. Raises ValueError on a broken one."""
    data, at, fields, number = plain(data), 0, 5, 0
    while at < len(data):
        if data[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].rstrip(b"\r")
        if number == 0:
            version = data[end + 1 : end + 2]
            if not line.startswith(b"filedesc:") or version not in ARC_FIELDS:
                raise ValueError("no ARC version block")
            parts = line.rsplit(b" ", 4 if len(line.split(b" ")) < 10 else 9)
            fields = ARC_FIELDS[version]
        else:
            parts = line.rsplit(b" ", fields - 1)
        if end < 0 or len(parts) < 5 or not parts[-1].isdigit() or end + 1 + int(parts[-1]) > len(data):
            raise ValueError(f"broken ARC record {number}")
        at = end + 1 + int(parts[-1])
        url, ip, date, kind = (p.decode("utf-8", "replace") for p in parts[:4])
        yield ArcRecord(number, url, ip, date, kind, data[end + 1 : at])
        number += 1


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Head (with the blank line) and payload of an HTTP response; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    at, size = min(((block.find(x), len(x)) for x in (b"\r\n\r\n", b"\n\n") if x in block), default=(len(block), 0))
    return block[: at + size], block[at + size :]


def record_id(archive: str, number: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}>"


def iso_date(date: str) -> str:
    """``yyyyMMddHHmmss`` as ISO 8601; missing places of a shorter date are the earliest ones."""
    digits = date + "00000101000000"[len(date) :]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def warc_record(archive: str, record: ArcRecord, revisit: dict | None) -> bytes:
    """The WARC record that stands for an ARC record."""
    head, payload = http_parts(record.block)
    fields = {"WARC-Record-ID": record_id(archive, record.number), "WARC-Date": iso_date(record.date)}
    if record.number == 0:
        kind, block, content = "warcinfo", f"converted-from: {archive}\r\n".encode(), "application/warc-fields"
    else:
        fields |= {"WARC-Target-URI": record.url, "WARC-IP-Address": record.ip, "WARC-Payload-Digest": f"sha1:{sha1(payload)}"}
        kind, block = ("response" if head else "resource"), record.block
        content = "application/http; msgtype=response" if head else record.kind
    if revisit:
        kind, block = "revisit", head
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": revisit["record_id"],
            "WARC-Refers-To-Target-URI": revisit["url"],
            "WARC-Refers-To-Date": iso_date(revisit["date"]),
        }
    fields |= {"WARC-Type": kind, "WARC-Block-Digest": f"sha1:{sha1(block)}", "Content-Type": content, "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def archives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def convert_archives(arcs: DataFrame, folder: str, least_payload: int = 0) -> DataFrame:
    """Write a ``.warc.gz`` into ``folder`` for each ARC archive (``path``, ``content``).

    Returns ``file`` and ``records``, and writes when that is evaluated. Payloads below
    ``least_payload`` bytes are never revisits. Ties in capture time go to the larger id.
    Without archives the folder is empty.
    """
    create_folder(folder)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for r in arc_records(content.as_py()):
                    if r.number:
                        payload = http_parts(r.block)[1]
                        rows.append((path, r.number, record_id(path, r.number), r.url, r.date, len(payload), hashlib.sha1(payload).digest()))
                kinds = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                columns = list(zip(*rows)) or [()] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["path", "number", "record_id", "url", "date", "size", "digest"])

    records = arcs.mapInArrow(index, "path string, number int, record_id string, url string, date string, size long, digest binary").where(F.col("size") >= least_payload)
    latest = records.groupBy("digest", "size").agg(F.max(F.struct("date", "record_id", "url")).alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    revisits = (
        records.join(latest, ["digest", "size"])
        .where("record_id <> kept.record_id")
        .groupBy("path")
        .agg(F.collect_list(F.struct("number", "kept.record_id", "kept.url", "kept.date")).alias("revisits"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, found in zip(batch["path"].to_pylist(), batch["content"], batch["revisits"].to_pylist()):
                known = {r["number"]: r for r in found or []}
                name = f"{path.rsplit('/', 1)[-1].removesuffix('.gz').removesuffix('.arc')}-{zlib.crc32(path.encode()):08x}.warc.gz"
                members = [gzip.compress(warc_record(path, r, known.get(r.number)), 1, mtime=0) for r in arc_records(content.as_py())]
                write_file(f"{folder}/{name}", members)
                yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([len(members)], pa.int64())})

    return arcs.join(revisits, "path", "left").mapInArrow(write, "file string, records long")


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of each record of an archive."""
    stream = io.BytesIO(plain(data))
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record")
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record with a target; ``payload`` is null in revisits, whose digest is the declared one."""
    schema = "record_id string, record_type string, url string, date string, http_head string, payload binary, payload_digest string, refers_to string"
    names = [f.split()[0] for f in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in warc_records(content.as_py()):
                    if "warc-target-uri" not in fields:
                        continue
                    head, payload = http_parts(block)
                    whole = fields["warc-type"] != "revisit"
                    digest = sha1(payload) if whole else fields["warc-payload-digest"].removeprefix("sha1:")
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"], head.decode("utf-8", "replace"), payload if whole else None, digest, fields.get("warc-refers-to")))
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "payload" else pa.string()) for c, n in zip(columns, names)], names)

    return archives(spark, folder).mapInArrow(read, schema)
