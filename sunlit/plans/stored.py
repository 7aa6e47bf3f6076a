"""Reports over the stored ``metric_rows`` and ``dead_letters`` tables.

Each function takes ``(spark, tables_dir)`` plus report parameters with the
documented defaults and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports, windows
from ..session import apply_required_conf
from ..sources.tables import read_dead_letters, read_metric_rows


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return read_metric_rows(spark, tables_dir)


def _dlq(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return read_dead_letters(spark, tables_dir)


def plant_activity(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Is data arriving? Per plant, stored rows of the last hour."""
    return reports.plant_activity(_metrics(spark, tables_dir), as_of)


def plant_freshness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Is each plant still reporting? Rows of the last hour and the latest window."""
    return reports.plant_freshness(_metrics(spark, tables_dir), as_of)


def anomaly_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Anomalies of the last 24 hours by type."""
    return reports.anomaly_summary(_metrics(spark, tables_dir), as_of)


def anomalies_today(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Anomalies since midnight UTC by type."""
    return reports.anomalies_today(_metrics(spark, tables_dir), as_of)


def plant_anomaly_rate(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Share of anomalous stored rows per plant over the last seven days."""
    return reports.plant_anomaly_rate(_metrics(spark, tables_dir), as_of)


def lag_alert(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per plant write delay and staleness against the 5- and 10-minute limits."""
    return reports.lag_alert(_metrics(spark, tables_dir), as_of)


def stored_pane_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored panes merged into one row per plant and true 15-minute window."""
    return windows.stored_pane_rollup(_metrics(spark, tables_dir))


def dlq_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Dead-letter failures of the last hour by step, with samples."""
    return reports.dlq_summary(_dlq(spark, tables_dir), as_of)


def dlq_samples(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Dead-letter failures of the last hour per step, with up to three samples."""
    return reports.dlq_samples(_dlq(spark, tables_dir), as_of)


def dlq_rate_alert(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """Minutes with more than ``threshold`` failures."""
    return reports.dlq_rate_alert(_dlq(spark, tables_dir), threshold)


def dlq_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily dead-letter volume by failed step."""
    return reports.dlq_daily_counts(_dlq(spark, tables_dir))
