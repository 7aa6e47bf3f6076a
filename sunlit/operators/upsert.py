"""Batch-by-batch merge of stored panes into a window-level table.

The target holds, per plant and true 15-minute window, mergeable
accumulators (pane count, reading count, count-weighted sums of the stored
means, extremes, latest ingestion).  It is kept by day: a batch reads the newest
version of the days it touches and writes new versions of these days alone, so its
work follows its own rows and not the length of the history.  Batches that share a day
are merged in date order; those that share none are merged at the same time.

All rows are first stored in a log, each row id once.  The log tells which rows are
known, so a replayed batch changes nothing, and what a stopped run left in it is
merged by the next run.  One job at a time may write a table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.windows import WINDOW
from ..sources.sinks import matched, table_names, was_finished

KEYS = ("plant_id", "bucket_start")
#: Batches merged at the same time.
_AT_ONCE = 8


def pane_accumulators(rows: DataFrame) -> DataFrame:
    """Accumulators of stored panes per plant and window."""
    n = F.col("reading_count")
    return rows.withColumn("bucket_start", F.window("window_start", WINDOW).start).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("panes"),
        F.sum(n).alias("reading_count"),
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.sum(F.col("avg_ghi") * n).alias("sum_ghi"),
        F.sum(F.col("avg_power_mw") * n).alias("sum_power"),
        F.sum(F.col("avg_module_temp_c") * n).alias("sum_temp"),
        F.max("max_power_mw").alias("max_power_mw"),
        F.min("min_power_mw").alias("min_power_mw"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )


def merge_accumulators(acc: DataFrame) -> DataFrame:
    return acc.groupBy(*KEYS).agg(
        F.sum("panes").alias("panes"), F.sum("reading_count").alias("reading_count"),
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"),
        F.sum("sum_ghi").alias("sum_ghi"), F.sum("sum_power").alias("sum_power"),
        F.sum("sum_temp").alias("sum_temp"), F.max("max_power_mw").alias("max_power_mw"),
        F.min("min_power_mw").alias("min_power_mw"), F.max("last_ingested").alias("last_ingested"),
    )


def finish(acc: DataFrame) -> DataFrame:
    rc = F.col("reading_count").cast("double")
    return acc.select(
        "plant_id", "bucket_start", "panes", "reading_count", "window_start", "window_end",
        (F.col("sum_ghi") / rc).alias("avg_ghi"), (F.col("sum_power") / rc).alias("avg_power_mw"),
        "max_power_mw", "min_power_mw", (F.col("sum_temp") / rc).alias("avg_module_temp_c"), "last_ingested")


def log_rows(spark: SparkSession, metric_rows: DataFrame, log: str) -> list[str]:
    """Store the rows that the log does not hold yet as its next run, by UTC ingestion date; returns all runs."""
    runs = [run for run in sorted(table_names(spark, log)) if was_finished(spark, f"{log}/{run}")]
    fresh = metric_rows.dropDuplicates(["event_id"])
    if runs:
        fresh = matched(fresh, spark.read.schema("event_id string").parquet(*(f"{log}/{run}" for run in runs)), ["event_id"], "left_anti")
    new = f"run{len(runs):05d}"
    dated = fresh.withColumn("batch", F.coalesce(F.to_date("ingestion_timestamp").cast("string"), F.lit("none")))
    _write_by(dated.repartitionByRange("batch", "event_id"), "batch", f"{log}/{new}")
    return [*runs, new]


def merge_batch(spark: SparkSession, batch: DataFrame, stored: list[str], new_version: str) -> None:
    """Merge a batch into the windows of the day folders ``stored``: new windows are added, others updated."""
    acc = pane_accumulators(batch)
    if stored:
        acc = merge_accumulators(spark.read.schema(acc.schema).parquet(*stored).unionByName(acc))
    _write_by(acc.withColumn("day", F.to_date("bucket_start")), "day", new_version)


def _write_by(rows: DataFrame, column: str, path: str) -> None:
    """Write a folder anew, also one that a stopped run left unfinished."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(column).parquet(path)


def _steps(touched: list[tuple[str, list[str]]]) -> list[list[tuple[str, list[str]]]]:
    """Batches with their days, dealt so that no step has a day twice and each day keeps its order."""
    steps, last = [], {}
    for name, days in touched:
        step = 1 + max((last.get(day, -1) for day in days), default=-1)
        last |= dict.fromkeys(days, step)
        steps += [[]] * (step == len(steps))
        steps[step] = [*steps[step], (name, days)]
    return steps


def upsert_in_daily_batches(spark: SparkSession, metric_rows: DataFrame, out_dir: str) -> DataFrame:
    """Apply ``metric_rows`` in batches by UTC ingestion date, in date order, to the table in ``out_dir``."""
    newest: dict[str, str] = {}  # folder of each day's latest version
    with ThreadPoolExecutor(_AT_ONCE) as pool:
        for run in log_rows(spark, metric_rows, f"{out_dir}/log"):
            logged = spark.read.schema(T.StructType([*metric_rows.schema, T.StructField("batch", T.StringType())])).parquet(f"{out_dir}/log/{run}")

            def merge(batch: str, days: list[str]) -> dict[str, str]:
                version = f"{out_dir}/target/{run}-{batch}"
                if not was_finished(spark, version):
                    merge_batch(spark, logged.filter(F.col("batch") == batch), [newest[d] for d in days if d in newest], version)
                return {day: f"{version}/day={day}" for day in days}

            # Batches and the days they touch: bounded by the time span, not the volume.
            touched = logged.groupBy("batch").agg(F.collect_set(F.to_date("window_start").cast("string")).alias("days"))
            for step in _steps(touched.orderBy("batch").collect()):
                for written in list(pool.map(lambda own: merge(*own), step)):
                    newest |= written
    windows = pane_accumulators(metric_rows.limit(0))
    return finish(spark.read.schema(windows.schema).parquet(*newest.values()) if newest else windows)
