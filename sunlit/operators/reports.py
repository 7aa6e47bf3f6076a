"""Operational reports over the stored metrics and dead-letter tables.

Every report takes an explicit ``as_of`` instead of reading the clock, so a
report is reproducible.  Look-back filters are plain range predicates on the
stored timestamp columns, which Spark pushes into the Parquet scan (and, on
day-partitioned tables, into partition pruning).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import seconds_between

DEFAULT_AS_OF = dt.datetime(2026, 5, 31, 23, 59, 59)
_SAMPLE_SALTS = 64


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """A UTC timestamp literal for ``as_of`` (datetime, or ISO text read as UTC)."""
    value = as_of or DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(value)))


def _between(col: str, start: Column, end: Column) -> Column:
    return (F.col(col) >= start) & (F.col(col) <= end)


def _look_back(as_of, seconds: int) -> tuple[Column, Column]:
    end = as_of_literal(as_of)
    return end - F.expr(f"INTERVAL {seconds} SECONDS"), end


def plant_activity(metric_rows: DataFrame, as_of=None, look_back_s: int = 3600) -> DataFrame:
    """Per plant: stored rows of the look-back, first and last window, plain mean power."""
    start, end = _look_back(as_of, look_back_s)
    return (metric_rows.filter(_between("window_start", start, end))
            .groupBy("plant_id").agg(
                F.count(F.lit(1)).alias("total_records"),
                F.min("window_start").alias("first_window"),
                F.max("window_start").alias("last_window"),
                F.avg("avg_power_mw").alias("avg_power"))
            .orderBy(F.desc("total_records")))


def plant_freshness(metric_rows: DataFrame, as_of=None, look_back_s: int = 3600) -> DataFrame:
    """Per plant: stored rows (panes) of the look-back and the latest window start."""
    start, end = _look_back(as_of, look_back_s)
    return (metric_rows.filter(_between("window_start", start, end))
            .groupBy("plant_id").agg(F.count(F.lit(1)).alias("windows"),
                                     F.max("window_start").alias("last_window")))


def anomaly_summary(metric_rows: DataFrame, as_of=None, look_back_s: int = 86400) -> DataFrame:
    """Per anomaly type (not ``none``) in the look-back: rows, mean and highest score."""
    start, end = _look_back(as_of, look_back_s)
    return (metric_rows.filter(_between("window_start", start, end) & (F.col("anomaly_type") != "none"))
            .groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("total"),
                                         F.avg("anomaly_score").alias("avg_score"),
                                         F.max("anomaly_score").alias("max_score"))
            .orderBy(F.desc("total")))


def anomalies_today(metric_rows: DataFrame, as_of=None) -> DataFrame:
    """Per anomaly type since midnight UTC of the as-of day: rows and mean score."""
    end = as_of_literal(as_of)
    start = F.date_trunc("day", end)
    return (metric_rows.filter(_between("window_start", start, end) & (F.col("anomaly_type") != "none"))
            .groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("total"),
                                         F.avg("anomaly_score").alias("avg_score"))
            .orderBy(F.desc("total")))


def plant_anomaly_rate(metric_rows: DataFrame, as_of=None, look_back_s: int = 7 * 86400) -> DataFrame:
    """Per plant over the look-back: rows, anomalous rows by type and their share."""
    start, end = _look_back(as_of, look_back_s)
    kind = F.col("anomaly_type")
    out = metric_rows.filter(_between("window_start", start, end)).groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(kind == "thermal_anomaly", 1)).alias("thermal"),
        F.count(F.when(kind == "irradiance_drop", 1)).alias("irradiance"),
        F.count(F.when(kind == "inverter_failure", 1)).alias("inverter"),
    )
    rate = (F.col("thermal") + F.col("irradiance") + F.col("inverter")).cast("double") / F.col("total_rows")
    return out.withColumn("anomaly_rate", rate)


def lag_alert(metric_rows: DataFrame, as_of=None, recent_s: int = 3600,
              stale_after_s: float = 600.0, lagging_after_s: float = 300.0) -> DataFrame:
    """Per plant: staleness of the latest window and the largest write delay of
    recent rows, flagged against the two limits."""
    end = as_of_literal(as_of)
    recent = F.col("window_end") >= end - F.expr(f"INTERVAL {recent_s} SECONDS")
    delay = seconds_between(F.col("ingestion_timestamp"), F.col("window_end"))
    out = metric_rows.filter(F.col("window_end") <= end).groupBy("plant_id").agg(
        F.max("window_end").alias("_latest"),
        F.max(F.when(recent, delay)).alias("max_write_delay_s"),
    )
    return out.select(
        "plant_id",
        seconds_between(end, F.col("_latest")).alias("staleness_s"),
        "max_write_delay_s",
    ).withColumn("stale", F.col("staleness_s") > stale_after_s).withColumn(
        "lagging", F.coalesce(F.col("max_write_delay_s") > lagging_after_s, F.lit(False)))


def bounded_samples(df: DataFrame, key: str, value: str, order: str, k: int = 3) -> DataFrame:
    """Up to ``k`` values of ``value`` per ``key`` from different rows.

    Rows are first spread over salted sub-groups, at most ``k`` kept from each,
    so no task ever holds a whole hot group and the final collection per key
    is bounded by ``k`` times the number of salts.
    """
    salt = F.pmod(F.xxhash64(F.col(order)), F.lit(_SAMPLE_SALTS))
    w = Window.partitionBy(key, "_salt").orderBy(order)
    few = (df.select(key, value, order).withColumn("_salt", salt)
           .withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= k))
    return few.groupBy(key).agg(F.slice(F.array_sort(F.collect_list(F.struct(order, value))), 1, k).alias("_s")) \
        .select(key, F.transform("_s", lambda s: s[value]).alias("samples"))


def dlq_summary(dead_letters: DataFrame, as_of=None, look_back_s: int = 3600, k: int = 3) -> DataFrame:
    """Per failed step in the look-back: count, first and last failure, up to k sample messages."""
    start, end = _look_back(as_of, look_back_s)
    recent = dead_letters.filter(_between("failure_timestamp", start, end))
    counts = recent.groupBy("failed_step").agg(
        F.count(F.lit(1)).alias("errors"),
        F.min("failure_timestamp").alias("first_error"),
        F.max("failure_timestamp").alias("last_error"))
    samples = bounded_samples(recent, "failed_step", "error_message", "event_id", k)
    # Both sides hold one row per failed step (a handful of values).
    return (counts.join(samples, "failed_step", "left")
            .select("failed_step", "errors", "first_error", "last_error", F.col("samples").alias("sample_errors"))
            .orderBy(F.desc("errors")))


def dlq_samples(dead_letters: DataFrame, as_of=None, look_back_s: int = 3600, k: int = 3) -> DataFrame:
    """Per failed step in the look-back: count and up to k sample messages."""
    s = dlq_summary(dead_letters, as_of, look_back_s, k)
    return s.select("failed_step", "errors", F.col("sample_errors").alias("samples"))


def dlq_rate_alert(dead_letters: DataFrame, threshold: int = 100) -> DataFrame:
    """Epoch-aligned UTC minutes with more than ``threshold`` failures."""
    return (dead_letters.groupBy(F.window("failure_timestamp", "1 minute").start.alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("failures"))
            .filter(F.col("failures") > threshold))


def dlq_daily_counts(dead_letters: DataFrame) -> DataFrame:
    """Per UTC day and failed step: failures and distinct error texts."""
    return dead_letters.groupBy(F.to_date("failure_timestamp").alias("day"), "failed_step").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("error_message").alias("distinct_errors"))
