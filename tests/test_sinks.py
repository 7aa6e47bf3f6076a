"""Table writers: create on first write, refuse another schema, repeated batches add nothing."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from sunlit.operators import scoring, windows


NOON = dt.datetime(2031, 5, 6, 12, 0)


def shown(table):
    return sorted((r.plant_id, r.bucket_start.minute, r.reading_count, r.avg_power_mw) for r in table.collect())


def stored(spark, path):
    return shown(spark.read.parquet(path))


def test_windows_whose_model_or_rule_divides_by_zero_are_dead_letters(spark):
    rows = [("a", NOON, 1, 3.0, 500.0, 0.0), ("b", NOON, 1, 3.0, 500.0, 30.0)]
    metrics = spark.createDataFrame(rows, "plant_id string, bucket_start timestamp, reading_count long, "
                                          "avg_power_mw double, avg_ghi double, avg_module_temp_c double")
    good, bad = scoring.classify_with_failures(metrics, model=lambda df: F.col("avg_ghi") / F.col("avg_module_temp_c"))
    assert [r.plant_id for r in good.collect()] == ["b"]
    assert [json.loads(r.original_payload)["plant_id"] for r in bad.collect()] == ["a"]
    good, bad = scoring.classify_with_failures(metrics, rules=[scoring.thermal_rule(0.0)])
    assert [r.plant_id for r in good.collect()] == ["a"] and bad.count() == 1
