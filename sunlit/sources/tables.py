"""Declared-schema readers for the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Reads pass the schema explicitly, so nothing is inferred and Catalyst can
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sensor readings (with ``received_at``)."""
    return read_table(spark, tables_dir, "readings", schemas.LANDED_READING)


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw broker messages: ``message_id``, ``publish_time``, ``value`` bytes."""
    return read_table(spark, tables_dir, "payloads", schemas.PAYLOAD)


def read_metric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored window metrics (one row per pane) from earlier runs."""
    return read_table(spark, tables_dir, "metric_rows", schemas.METRIC_ROW)


def read_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored dead-letter rows from earlier runs."""
    return read_table(spark, tables_dir, "dead_letters", schemas.DEAD_LETTER)
