"""Reading- and window-level analytics: de-duplication, coverage, quantiles,
episodes, rankings and per-plant model calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import WINDOW, WINDOW_SECONDS, seconds_between
from . import scoring

SENSOR_TYPES = ("irradiance", "inverter", "temperature", "weather")


def dedup_readings(readings: DataFrame, key: str = "event_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the earliest ``order`` (ties: any one, whole).

    ``min_by`` is a mergeable aggregate, so a heavily repeated id is reduced
    map-side before the shuffle instead of landing whole in one task.
    """
    cols = [c for c in readings.columns]
    best = F.min_by(F.struct(*cols), F.col(order))
    return readings.groupBy(key).agg(best.alias("_row")).select("_row.*")


def sensor_coverage(readings: DataFrame) -> DataFrame:
    """Per plant and window: distinct sensors in total and per sensor type, and rows.

    Two mergeable aggregates instead of several COUNT DISTINCTs: first one row
    per sensor (with the types it reported as), then counts per window.
    """
    win = F.window("timestamp", WINDOW)
    per_sensor = readings.groupBy("plant_id", win.start.alias("bucket_start"), "sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.max((F.col("sensor_type") == s).cast("int")).alias(s) for s in SENSOR_TYPES],
    )
    return per_sensor.groupBy("plant_id", "bucket_start").agg(
        F.count(F.lit(1)).alias("sensors"),
        *[F.sum(s).cast("long").alias(s) for s in SENSOR_TYPES],
        F.sum("rows").alias("readings"),
    )


def daily_plant_summary(scored: DataFrame) -> DataFrame:
    """Per plant and UTC day of ``bucket_start``: windows, anomalous windows by type,
    highest score and readings."""
    kind = F.col("anomaly_type")
    return scored.groupBy("plant_id", F.to_date("bucket_start").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(kind != "none", 1)).alias("anomalous"),
        F.count(F.when(kind == "thermal_anomaly", 1)).alias("thermal"),
        F.count(F.when(kind == "irradiance_drop", 1)).alias("irradiance"),
        F.count(F.when(kind == "inverter_failure", 1)).alias("inverter"),
        F.max("anomaly_score").alias("max_score"),
        F.sum("reading_count").alias("readings"),
    )


def anomaly_episodes(scored: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Maximal runs of consecutive windows of one plant with the same anomaly type.

    Gaps-and-islands over the anomalous windows only: a run continues while the
    previous anomalous window of the plant has the same type and starts exactly
    one window earlier.  The sort is per plant over its windows, whose number
    is bounded by the time span, not by the reading volume.
    """
    anomalous = scored.filter(F.col("anomaly_type") != "none").select(
        "plant_id", "anomaly_type", "bucket_start", "bucket_end", "anomaly_score")
    w = Window.partitionBy("plant_id").orderBy("bucket_start")
    prev_start = F.lag("bucket_start").over(w)
    prev_type = F.lag("anomaly_type").over(w)
    starts = ~(prev_start.isNotNull()
               & (prev_type == F.col("anomaly_type"))
               & (F.unix_micros("bucket_start") - F.unix_micros(prev_start) == window_seconds * 1_000_000))
    marked = anomalous.withColumn("_new", starts.cast("int"))
    numbered = marked.withColumn(
        "_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("plant_id", "_episode").agg(
        F.first("anomaly_type").alias("anomaly_type"),
        F.min("bucket_start").alias("episode_start"),
        F.max("bucket_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("anomaly_score").alias("max_score"),
    ).select("plant_id", "anomaly_type", "episode_start", "episode_end", "windows", "max_score")


def top_anomalous_plants(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` plants with most anomalous windows (ties by plant_id), ranked from 1."""
    per_plant = scored.groupBy("plant_id").agg(
        F.count(F.when(F.col("anomaly_type") != "none", 1)).alias("anomalous_windows"),
        F.max("anomaly_score").alias("max_score"),
    ).filter(F.col("anomalous_windows") > 0)
    # Distributed top-k (TakeOrderedAndProject); the rank is then numbered over
    # at most k rows.
    top = per_plant.orderBy(F.desc("anomalous_windows"), F.asc("plant_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("anomalous_windows"), F.asc("plant_id")))
    return top.select(rank.cast("int").alias("rank"), "plant_id", "anomalous_windows", "max_score")


def power_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per plant and UTC day: approximate median and 95th percentile of power and
    95th percentile of module temperature (relative rank error 1/accuracy)."""
    return readings.groupBy("plant_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("power_mw", [0.5, 0.95], accuracy).alias("_p"),
        F.percentile_approx("module_temp_c", 0.95, accuracy).alias("p95_module_temp_c"),
    ).select("plant_id", "day", "readings", F.col("_p")[0].alias("p50_power_mw"),
             F.col("_p")[1].alias("p95_power_mw"), "p95_module_temp_c")


def distinct_sensors_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per plant and UTC day: rows and a HyperLogLog++ estimate of distinct sensors."""
    return readings.groupBy("plant_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("sensor_id", rsd).alias("sensors"),
    )


def arrival_delay_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per plant: approximate 50th/99th percentile of arrival delay and the exact maximum."""
    delay = seconds_between(F.col("received_at"), F.col("timestamp"))
    return readings.select("plant_id", delay.alias("delay")).groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("delay", [0.5, 0.99], accuracy).alias("_p"),
        F.max("delay").alias("max_delay_s"),
    ).select("plant_id", "readings", F.col("_p")[0].alias("p50_delay_s"),
             F.col("_p")[1].alias("p99_delay_s"), "max_delay_s")


def with_plant_coefficient(metrics: DataFrame, default_k: float = scoring.POWER_PER_GHI) -> DataFrame:
    """Add ``k`` (least-squares fit of power on derated irradiance per plant) and
    ``calib_windows``.  Computed as a window aggregate over the plant, so the
    per-plant fit needs no join and no broadcast of a table that grows with the
    number of plants."""
    x = scoring.derated_irradiance()
    p = F.col("avg_power_mw")
    by_plant = Window.partitionBy("plant_id")
    use = x > 0
    sxp = F.sum(F.when(use, x * p)).over(by_plant)
    sxx = F.sum(F.when(use, x * x)).over(by_plant)
    n = F.count(F.when(use, 1)).over(by_plant)
    return (metrics.withColumn("calib_windows", n)
            .withColumn("k", F.when(n > 0, sxp / sxx))
            .withColumn("k_used", F.coalesce(F.col("k"), F.lit(default_k))))


def calibrate_expected_power(metrics: DataFrame) -> DataFrame:
    """Per plant with at least one window of positive derated irradiance:
    ``k = sum(x p) / sum(x^2)``, the windows used and ``k / 0.005``."""
    x = scoring.derated_irradiance()
    p = F.col("avg_power_mw")
    fit = metrics.filter(x > 0).groupBy("plant_id").agg(
        F.sum(x * p).alias("sxp"), F.sum(x * x).alias("sxx"), F.count(F.lit(1)).alias("windows"))
    return fit.select("plant_id", (F.col("sxp") / F.col("sxx")).alias("k"), "windows",
                      (F.col("sxp") / F.col("sxx") / scoring.POWER_PER_GHI).alias("ratio"))


def calibrated_classification(metrics: DataFrame) -> DataFrame:
    """Classify with each plant's fitted coefficient (0.005 where none can be fitted)."""
    fitted = with_plant_coefficient(metrics)

    def model(df: DataFrame):
        return scoring.expected_power(k=F.col("k_used"))

    return scoring.classify(fitted, model=model).select(
        "plant_id", "bucket_start", F.col("k_used").alias("k"), "predicted_power_mw", "anomaly_type", "anomaly_score")


def clock_skew(readings: DataFrame, max_skew_seconds: int = 900) -> DataFrame:
    """Readings whose event time lies more than ``max_skew_seconds`` after arrival."""
    skew = seconds_between(F.col("timestamp"), F.col("received_at"))
    return readings.withColumn("skew_seconds", skew).filter(F.col("skew_seconds") > float(max_skew_seconds))
