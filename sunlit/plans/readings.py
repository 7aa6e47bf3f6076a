"""Jobs over the landed ``readings`` table: windows, scoring and analytics.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, scoring, windows
from ..operators.formatting import format_metrics as shape_metrics
from ..session import apply_required_conf
from ..sources.tables import read_readings

CLASSIFIED_COLUMNS = windows.WINDOW_METRIC_COLUMNS + ["predicted_power_mw", "anomaly_type", "anomaly_score"]


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return read_readings(spark, tables_dir)


def window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and 15-minute window: count, time range, rounded means and extremes."""
    return windows.window_metrics(_readings(spark, tables_dir))


def sliding_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window metrics over 15-minute windows starting every 5 minutes."""
    return windows.window_metrics(_readings(spark, tables_dir), slide="5 minutes")


def classified_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.classify(windows.window_metrics(_readings(spark, tables_dir)))


def classify_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which plants had a fault in each 15-minute window, of what kind, how severe."""
    return classified_windows(spark, tables_dir).select(*CLASSIFIED_COLUMNS)


def expected_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected power per window from the rounded mean irradiance and temperature."""
    m = scoring.with_prediction(windows.window_metrics(_readings(spark, tables_dir)))
    return m.select("plant_id", "bucket_start", "avg_ghi", "avg_module_temp_c", "predicted_power_mw")


def thermal_anomaly(spark: SparkSession, tables_dir: str, threshold: float = scoring.THERMAL_THRESHOLD_C) -> DataFrame:
    """Thermal rule per window: mean module temperature above the threshold."""
    m = windows.window_metrics(_readings(spark, tables_dir))
    return scoring.rule_verdicts(m, scoring.thermal_rule(threshold)).select(
        "plant_id", "bucket_start", "avg_module_temp_c", "fired", "score")


def irradiance_drop(spark: SparkSession, tables_dir: str, min_ghi: float = scoring.IRRADIANCE_MIN_GHI) -> DataFrame:
    """Irradiance rule per window: low mean GHI while the plant still produces."""
    m = windows.window_metrics(_readings(spark, tables_dir))
    return scoring.rule_verdicts(m, scoring.irradiance_rule(min_ghi)).select(
        "plant_id", "bucket_start", "avg_ghi", "avg_power_mw", "fired", "score")


def inverter_failure(spark: SparkSession, tables_dir: str, max_deviation: float = scoring.INVERTER_DEVIATION) -> DataFrame:
    """Inverter rule per window: power deviates from expected by more than the threshold."""
    m = scoring.with_prediction(windows.window_metrics(_readings(spark, tables_dir)))
    return scoring.rule_verdicts(m, scoring.inverter_rule(max_deviation)).select(
        "plant_id", "bucket_start", "avg_power_mw", "predicted_power_mw", "fired", "score")


def anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per fired rule per window, losing rules included."""
    m = scoring.with_prediction(windows.window_metrics(_readings(spark, tables_dir)))
    return scoring.alerts(m)


def format_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored windows as metrics-table rows with a stable id and an ingestion time."""
    return shape_metrics(classified_windows(spark, tables_dir))


def pane_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discarding panes in batch: per plant, window and arrival minute, partial sums."""
    return windows.pane_metrics(_readings(spark, tables_dir))


def sensor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reporting sensors per plant and window, in total and per type."""
    return analytics.sensor_coverage(_readings(spark, tables_dir))


def daily_plant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-plant roll-up of scored windows."""
    return analytics.daily_plant_summary(classified_windows(spark, tables_dir))


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive anomalous windows of one plant and type."""
    return analytics.anomaly_episodes(classified_windows(spark, tables_dir))


def top_anomalous_plants(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k plants with the most anomalous windows."""
    return analytics.top_anomalous_plants(classified_windows(spark, tables_dir), k)


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id, the earliest arrival kept."""
    return analytics.dedup_readings(_readings(spark, tables_dir))


def power_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily power and temperature percentiles per plant."""
    return analytics.power_quantiles(_readings(spark, tables_dir))


def distinct_sensors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting sensors per plant and day."""
    return analytics.distinct_sensors_approx(_readings(spark, tables_dir))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-delay percentiles per plant, for choosing a watermark delay."""
    return analytics.arrival_delay_quantiles(_readings(spark, tables_dir))


def calibrate_expected_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plant least-squares coefficient of the expected-power formula."""
    return analytics.calibrate_expected_power(windows.window_metrics(_readings(spark, tables_dir)))


def calibrated_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification with each plant's fitted expected-power coefficient."""
    return analytics.calibrated_classification(windows.window_metrics(_readings(spark, tables_dir)))


def _vectorised_builtin(ghi, temp):
    """The expected-power formula written as a vectorised pandas function."""
    import numpy as np

    derate = 1.0 - np.maximum(temp - 25.0, 0.0) * 0.004
    return np.maximum((ghi * 0.005) * derate, 0.0)


def custom_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification with a caller-supplied model run as an Arrow-batched pandas UDF.

    Windows whose prediction fails are left out here and sent to the
    dead-letter output (see ``scoring.classify_with_failures``).
    """
    m = windows.window_metrics(_readings(spark, tables_dir))
    good, _ = scoring.classify_with_failures(m, model=scoring.pandas_model(_vectorised_builtin))
    return good.select(*CLASSIFIED_COLUMNS)


def custom_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification with a caller-supplied ordered rule list and thresholds.

    Here: a stricter inverter rule placed first, then thermal at 75 C and an
    irradiance rule at 100 W/m2.
    """
    rules = [scoring.inverter_rule(0.5), scoring.thermal_rule(75.0), scoring.irradiance_rule(100.0)]
    m = windows.window_metrics(_readings(spark, tables_dir))
    return scoring.classify(m, rules=rules).select(*CLASSIFIED_COLUMNS)


def clear_sky_model(metrics: DataFrame) -> Column:
    """Expected power from the share of clear-sky irradiance that reached the plant.

    The clear-sky value is a sine over 06:00 to 18:00 UTC.  At night it is 0 and the
    share is undefined, so this model fails for those windows.
    """
    hour = F.hour("bucket_start") + F.minute("bucket_start") / 60
    clear_sky = F.greatest(F.round(1000 * F.sin((hour - 6) * F.lit(math.pi / 12)), 6), F.lit(0.0))
    return F.col("max_power_mw") * (F.col("avg_ghi") / clear_sky)


def scoring_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter rows (step ``score``) of the windows for which the clear-sky model fails."""
    m = windows.window_metrics(_readings(spark, tables_dir))
    _, dlq = scoring.classify_with_failures(m, model=clear_sky_model)
    return dlq
