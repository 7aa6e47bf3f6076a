"""Day-partitioned Parquet tables: create on first write, check the schema on
append, merge by key so a retried or repeated batch adds no rows.

Writes use dynamic partition overwrite: only the day partitions a batch
touches are rewritten, each as the old rows of that day minus the keys the
batch brings, plus the batch.  The merged rows are first written to the
session's checkpoint folder before the overwrite, which cuts the lineage to
the files being replaced.  Within a day, rows are range-partitioned and
sorted by the clustering columns so Parquet min/max statistics let readers
skip row groups; a tie-breaker column keeps a hot plant from landing in one
file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import written_once


class SchemaMismatch(ValueError):
    """An append whose columns or types differ from the existing table."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def table_names(spark: SparkSession, path: str) -> list[str]:
    """Data files and folders directly below ``path``."""
    fs, hpath = _fs_path(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [name for name in names if not name.startswith(("_", "."))]


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds data files or partition folders."""
    return bool(table_names(spark, path))


def was_finished(spark: SparkSession, path: str) -> bool:
    """True when the last write to the folder ``path`` ran to its end."""
    fs, marker = _fs_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(expected: T.StructType, actual: T.StructType) -> None:
    if _comparable(expected) != _comparable(actual):
        raise SchemaMismatch(f"table schema {_comparable(expected)} differs from batch schema {_comparable(actual)}")


def matched(rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """``rows`` whose ``keys`` occur (``left_semi``) or do not occur (``left_anti``) in ``others``; null equals null."""
    same = [F.col(f"own.{k}").eqNullSafe(F.col(f"other.{k}")) for k in keys]
    return rows.alias("own").join(others.select(*keys).distinct().alias("other"), same, how)


def merge_into_day_table(spark: SparkSession, batch: DataFrame, path: str, day_of: str,
                         keys: Sequence[str], cluster: Sequence[str] = (), tiebreak: Sequence[str] = (),
                         replace: bool = False) -> None:
    """Merge ``batch`` into the day-partitioned table at ``path``.

    ``day_of`` names the timestamp column whose UTC date is the partition.
    A batch row whose ``keys`` are already stored is dropped (``replace=False``:
    a rerun leaves the table unchanged) or replaces the stored row
    (``replace=True``: the newest version wins).  Either way writing a batch
    twice adds no rows.  The first write creates the table; later writes must
    carry exactly the table's columns and types.
    """
    table_schema = T.StructType(batch.schema.fields + [T.StructField("day", T.DateType())])
    rows = batch.withColumn("day", F.to_date(F.col(day_of)))
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        ordered = T.StructType([stored.schema[f.name] if f.name in stored.schema.names else f
                                for f in table_schema.fields])
        if set(stored.schema.names) != set(table_schema.names):
            raise SchemaMismatch(f"table columns {sorted(stored.schema.names)} differ from batch "
                                 f"{sorted(table_schema.names)}")
        check_schema(ordered, table_schema)
        # Days a batch touches are few (bounded by its time span), so they are
        # collected as literals: the stored read then prunes to those partitions.
        days = [r.day for r in rows.select("day").distinct().collect()]
        old = stored.filter(F.col("day").isin(days)).select(*table_schema.names)
        if replace:
            rows = matched(old, rows, keys, "left_anti").unionByName(rows)
        else:
            # A retry on another day may bring a stored key with a new partition day.
            rows = old.unionByName(matched(rows, stored, keys, "left_anti"))
        # The merged rows read the partitions about to be replaced: cut the
        # lineage first (a copy in the shared checkpoint folder).
        rows = written_once(rows, "merged")
    order = ["day", *cluster, *tiebreak]
    # Range partitioning over the clustering order: each file covers a
    # contiguous key range of one or two days; AQE sizes the partitions.
    laid_out = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    (laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def append_batch(rows: DataFrame, path: str, batch_id: int, day_of: str, schema: T.StructType,
                 cluster: Sequence[str] = ()) -> None:
    """Add a batch to a table as files of its own, by day; no earlier file is read or written.

    The files lie under the batch's id, so a batch that is written again replaces itself
    and adds no rows, even if its days have changed.  ``schema`` is the table's.
    """
    check_schema(schema, rows.schema)
    (rows.withColumn("day", F.to_date(F.col(day_of))).sortWithinPartitions("day", *cluster)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(f"{path}/batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches of a table, with ``batch_id`` and ``day``; a filter on the day skips its other files."""
    keys = [T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType())]
    return spark.read.schema(T.StructType([*schema.fields, *keys])).parquet(path)


def read_day_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
