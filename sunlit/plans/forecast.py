"""Train a power forecast on past windows, store it, and judge it on later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import windows
from ..operators.forecast import PowerForecast
from ..session import apply_required_conf, new_scratch_dir, written_once
from ..sources.tables import read_readings


def power_forecast_job(spark: SparkSession, tables_dir: str, cutoff: str = "2026-05-31 00:00:00") -> DataFrame:
    """Windows from ``cutoff`` (UTC) on: measured power, the value before, and the stored model's forecast."""
    apply_required_conf(spark)
    folder = f"{new_scratch_dir(spark, 'forecast')}/model"
    metrics = written_once(windows.window_metrics(read_readings(spark, tables_dir)), "windows")
    later = F.col("bucket_start") >= F.lit(cutoff).cast("timestamp")
    PowerForecast.fit(metrics.where(~later)).save(folder)
    found = PowerForecast.load(spark, folder).forecast(metrics).where(later)
    return found.select("plant_id", "bucket_start", "avg_power_mw", "last_power_mw", "predicted_power_mw")
