"""The power forecast beats the last value, and sees neither the future nor its own window."""

from pyspark.sql import functions as F

from sunlit.plans.forecast import power_forecast_job


def test_forecast_is_better_than_the_last_value(spark, sf001):
    rows = power_forecast_job(spark, sf001).collect()
    assert all(r.predicted_power_mw is not None and 0 <= r.predicted_power_mw <= 100 for r in rows)
    known = [r for r in rows if r.last_power_mw is not None]
    model, last = (sum(abs(r[c] - r.avg_power_mw) for r in known) for c in ("predicted_power_mw", "last_power_mw"))
    assert len(known) > 100 and model <= 0.9 * last


def test_later_readings_change_no_forecast(spark, sf0001, tmp_path):
    """Power is doubled from 10:00 on the last day: windows up to that one keep their forecast."""
    change = "2026-05-31 10:00:00"
    readings = spark.read.parquet(f"{sf0001}/readings.parquet")
    power = F.when(F.col("timestamp") >= change, F.col("power_mw") * 2).otherwise(F.col("power_mw"))
    readings.withColumn("power_mw", power).write.parquet(str(tmp_path / "readings.parquet"))
    before, after = ({(r.plant_id, str(r.bucket_start)): r.predicted_power_mw for r in power_forecast_job(spark, d).collect()} for d in (sf0001, str(tmp_path)))
    assert before.keys() == after.keys()
    assert all(before[k] == after[k] for k in before if k[1] <= change)
    assert any(before[k] != after[k] for k in before)


def test_no_history_gives_the_last_value(spark, sf0001):
    rows = power_forecast_job(spark, sf0001, cutoff="2000-01-01").collect()
    assert rows and all(r.predicted_power_mw == (r.last_power_mw or 0.0) for r in rows)
