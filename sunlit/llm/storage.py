"""Files and tables in the folder that the driver and all executors share."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

#: A writer holds a whole row group in memory, also where rows are long.
_SMALL_BUFFERS = {"parquet.block.size": 16 << 20, "parquet.page.size": 128 << 10}


def shared_folder(spark: SparkSession, kind: str) -> str:
    """A new path below ``spark.checkpoint.dir``; in local mode without it, below TMPDIR."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        root = f"file://{tempfile.gettempdir()}/sunlit-{os.getpid()}"
    return f"{root.rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def saved(df: DataFrame, kind: str, **options: str) -> DataFrame:
    """The rows written to shared storage and read back, so that lost executors cost no rework."""
    path = shared_folder(df.sparkSession, kind)
    df.write.options(**_SMALL_BUFFERS, **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def create_folder(uri: str) -> None:
    """Make a folder, so that it can be read even if no task writes a file."""
    system, path = _located(uri)
    system.create_dir(path, recursive=True)


def write_file(uri: str, parts: list[bytes]) -> None:
    """Write a file whole or not at all; a repeated attempt replaces it by the same content."""
    system, path = _located(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    part = f"{os.path.dirname(path)}/_{os.path.basename(path)}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        for data in parts:
            out.write(data)
    system.move(part, path)
