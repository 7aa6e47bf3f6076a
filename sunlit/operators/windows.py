"""Per-plant event-time window aggregation.

The aggregate is split in two so it can be merged: ``window_partials`` keeps
counts, exact decimal sums, extremes and the observed time range per group;
``merge_partials`` adds partials of the same window (panes, micro-batches,
stored rows); ``finish_windows`` turns a partial into the rounded metrics.
Catalyst runs the first step as a map-side partial aggregate, so a plant that
holds a large share of all readings is reduced before the shuffle and spread
over its many windows after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import exact_mean, round_half_even, scaled, unscaled
from ..functions.windows import WINDOW, bucket_start_of

WINDOW_METRIC_COLUMNS = [
    "plant_id", "bucket_start", "bucket_end", "window_start", "window_end",
    "avg_ghi", "avg_power_mw", "max_power_mw", "min_power_mw", "avg_module_temp_c",
    "reading_count",
]

# Exact decimal sums kept by partial aggregates (decimals, see functions.numeric).
SUM_COLUMNS = {"lmd_ghi": "ghi_total", "power_mw": "power_total", "module_temp_c": "temp_total"}


def _partial_schema() -> T.StructType:
    return T.StructType([
        T.StructField("plant_id", T.StringType()), T.StructField("reading_count", T.LongType()),
        T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
        T.StructField("ghi_total", T.DecimalType(38, 18)), T.StructField("power_total", T.DecimalType(38, 18)),
        T.StructField("temp_total", T.DecimalType(38, 18)), T.StructField("max_power_mw", T.DoubleType()),
        T.StructField("min_power_mw", T.DoubleType()), T.StructField("bucket_start", T.TimestampType()),
        T.StructField("bucket_end", T.TimestampType()),
    ])


def partial_schema() -> T.StructType:
    """Schema of stored window partials (a new object each call, safe to extend)."""
    return _partial_schema()


def _partial_aggs(ts: str = "timestamp") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("reading_count"),
        F.min(ts).alias("window_start"),
        F.max(ts).alias("window_end"),
        F.sum(scaled("lmd_ghi")).alias("ghi_total"),
        F.sum(scaled("power_mw")).alias("power_total"),
        F.sum(scaled("module_temp_c")).alias("temp_total"),
        F.max("power_mw").alias("max_power_mw"),
        F.min("power_mw").alias("min_power_mw"),
    ]


def window_partials(readings: DataFrame, extra_keys: Sequence[Column | str] = (),
                    duration: str = WINDOW, slide: str | None = None,
                    key: str = "plant_id", ts: str = "timestamp") -> DataFrame:
    """Partial window aggregates per ``key`` and event-time window.

    ``slide`` gives overlapping windows (each reading lands in every window
    that contains it); without it windows are tumbling.
    """
    win = F.window(ts, duration, slide) if slide else F.window(ts, duration)
    grouped = readings.groupBy(F.col(key).alias("plant_id"), win.alias("w"), *extra_keys)
    return (grouped.agg(*_partial_aggs(ts))
            .withColumn("bucket_start", F.col("w.start"))
            .withColumn("bucket_end", F.col("w.end"))
            .drop("w"))


def merge_partials(partials: DataFrame, keys: Sequence[str] = ("plant_id", "bucket_start", "bucket_end"),
                   extra: Sequence[Column] = ()) -> DataFrame:
    """Merge partial aggregates of the same window: add, take extremes.  ``extra`` aggregates come last."""
    return partials.groupBy(*keys).agg(
        F.sum("reading_count").alias("reading_count"),
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.sum("ghi_total").alias("ghi_total"),
        F.sum("power_total").alias("power_total"),
        F.sum("temp_total").alias("temp_total"),
        F.max("max_power_mw").alias("max_power_mw"),
        F.min("min_power_mw").alias("min_power_mw"),
        *extra,
    )


def finish_windows(partials: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Exact means and half-even rounding: 2 decimals for GHI, 4 for power, 1 for temperature."""
    n = F.col("reading_count")
    return partials.select(
        "plant_id", "bucket_start", "bucket_end", "window_start", "window_end",
        round_half_even(exact_mean("ghi_total", n), 2).alias("avg_ghi"),
        round_half_even(exact_mean("power_total", n), 4).alias("avg_power_mw"),
        round_half_even("max_power_mw", 4).alias("max_power_mw"),
        round_half_even("min_power_mw", 4).alias("min_power_mw"),
        round_half_even(exact_mean("temp_total", n), 1).alias("avg_module_temp_c"),
        n.cast("long").alias("reading_count"),
        *keep,
    )


def window_metrics(readings: DataFrame, duration: str = WINDOW, slide: str | None = None) -> DataFrame:
    """One row per plant and window: count, observed time range, rounded means and extremes.

    All sensors and sensor types of a plant are pooled; repeated rows count again.
    """
    return finish_windows(window_partials(readings, duration=duration, slide=slide))


def pane_partials(readings: DataFrame, arrival: str = "received_at", pane_seconds: int = 60) -> DataFrame:
    """Discarding panes in batch: the rows of one plant and window that arrived in
    the same ``pane_seconds`` of arrival time (epoch-aligned).  Each pane keeps exact partial sums so a
    later merge reproduces the window exactly."""
    pane_time = bucket_start_of(F.col(arrival), pane_seconds).alias("pane_time")
    return window_partials(readings, extra_keys=[pane_time])


def pane_metrics(readings: DataFrame, arrival: str = "received_at", pane_seconds: int = 60) -> DataFrame:
    """Public pane rows: partial sums as doubles (exact decimal sums rounded once)."""
    p = pane_partials(readings, arrival, pane_seconds)
    return p.select(
        "plant_id", "bucket_start", "pane_time", "reading_count", "window_start", "window_end",
        unscaled("ghi_total").alias("sum_ghi"),
        unscaled("power_total").alias("sum_power_mw"),
        unscaled("temp_total").alias("sum_module_temp_c"),
        "max_power_mw", "min_power_mw",
    )


def stored_pane_rollup(metric_rows: DataFrame) -> DataFrame:
    """Merge stored metric rows (panes) into one row per plant and true window.

    Copies of a row (same ``event_id``) count once.  Means are weighted by
    ``reading_count``; nothing is rounded again.
    """
    bucket = F.window("window_start", WINDOW).start
    weighted = metric_rows.dropDuplicates(["event_id"]).withColumn("bucket_start", bucket)
    n = F.col("reading_count")
    out = weighted.groupBy("plant_id", "bucket_start").agg(
        F.count(F.lit(1)).alias("panes"),
        F.sum(n).alias("reading_count"),
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.sum(F.col("avg_ghi") * n).alias("_ghi"),
        F.sum(F.col("avg_power_mw") * n).alias("_power"),
        F.sum(F.col("avg_module_temp_c") * n).alias("_temp"),
        F.max("max_power_mw").alias("max_power_mw"),
        F.min("min_power_mw").alias("min_power_mw"),
    )
    rc = F.col("reading_count").cast("double")
    return out.select(
        "plant_id", "bucket_start", "panes", "reading_count", "window_start", "window_end",
        (F.col("_ghi") / rc).alias("avg_ghi"),
        (F.col("_power") / rc).alias("avg_power_mw"),
        "max_power_mw", "min_power_mw",
        (F.col("_temp") / rc).alias("avg_module_temp_c"),
    )
