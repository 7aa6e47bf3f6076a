"""Window aggregation, rounding, rules and classification on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunlit import schemas
from sunlit.functions.numeric import round_half_even
from sunlit.operators import analytics, scoring, windows


def reading(plant, minute, ghi, power, temp, sensor="s1", kind="inverter", arrival_minute=None):
    ts = dt.datetime(2024, 1, 1, 12, 0) + dt.timedelta(minutes=minute)
    arrival = ts + dt.timedelta(minutes=arrival_minute if arrival_minute is not None else 0, seconds=1)
    return ("e", plant, sensor, kind, ts, float(ghi), float(power), float(temp), 20.0, 500.0, 5.0, None, None,
            arrival)


def test_rounding_is_half_even_on_exact_value(spark):
    df = spark.createDataFrame([(2.675, 2), (0.125, 2), (1234.565, 2), (85.05, 1), (0.35, 1)], "x double, n int")
    got = [r[0] for r in df.select(F.when(F.col("n") == 2, round_half_even("x", 2))
                                    .otherwise(round_half_even("x", 1))).collect()]
    assert got == [2.67, 0.12, 1234.57, 85.0, 0.3]


def test_aggregate_case(spark):
    rows = [reading("mesa", 0, 431, 1.5, 22), reading("mesa", 0, 130, 0.25, 17), reading("mesa", 0, 0.000000000003, 0.5, 18)]
    m = windows.window_metrics(spark.createDataFrame(rows, schemas.LANDED_READING)).collect()
    assert len(m) == 1
    r = m[0]
    assert (r.reading_count, r.avg_ghi, r.avg_power_mw, r.max_power_mw, r.min_power_mw, r.avg_module_temp_c) == \
        (3, 187.0, 0.75, 1.5, 0.25, 19.0)
    assert r.window_start == r.window_end == dt.datetime(2024, 1, 1, 12, 0)


CLASSIFICATION = [
    (1000, 3.6, 95, "thermal_anomaly", 10 / 85),
    (900, 3, 35, "inverter_failure", 0.305556),
    (10, 2, 45, "inverter_failure", 1.0),
    (10, 0.05, 25, "irradiance_drop", 0.8),
    (0, 2, 25, "irradiance_drop", 1.0),
    (25, 0.0625, 25, "irradiance_drop", 0.5),
    (0, 0, 20, "none", 0.0),
    (800, 3, 25, "none", 0.0),
    (1000, 3.8, 85, "none", 0.0),
]


def test_classification_table(spark):
    df = spark.createDataFrame([(f"p{i}", float(g), float(p), float(t)) for i, (g, p, t, _, _) in
                                enumerate(CLASSIFICATION)], "plant_id string, avg_ghi double, avg_power_mw double, "
                                                            "avg_module_temp_c double")
    got = {r.plant_id: r for r in scoring.classify(df).collect()}
    for i, (_, _, _, kind, score) in enumerate(CLASSIFICATION):
        assert got[f"p{i}"].anomaly_type == kind, (i, got[f"p{i}"])
        assert got[f"p{i}"].anomaly_score == pytest.approx(score, abs=1e-6)


def test_single_rules(spark):
    df = spark.createDataFrame([(93.5,), (61.25,), (84.9,), (102.0,)], "avg_module_temp_c double")
    scores = [r.score for r in scoring.rule_verdicts(df, scoring.thermal_rule()).collect()]
    assert scores == pytest.approx([0.1, 0.0, 0.0, 0.2])
    capped = scoring.rule_verdicts(spark.createDataFrame([(131.0,)], "avg_module_temp_c double"),
                                   scoring.thermal_rule(40.0)).first().score
    assert capped == 1.0
    inv = spark.createDataFrame([(0.9, 3.6), (2.2, 2.0), (4.5, None), (2.6, 2.0)], "avg_power_mw double, predicted_power_mw double")
    assert [r.score for r in scoring.rule_verdicts(inv, scoring.inverter_rule()).collect()] == \
        pytest.approx([0.75, 0.0, 0.0, 0.3])


def test_merged_panes_equal_windows(spark, sf001):
    from sunlit.sources.tables import read_readings

    r = read_readings(spark, sf001)
    direct = windows.window_metrics(r)
    merged = windows.finish_windows(windows.merge_partials(windows.pane_partials(r)))
    assert direct.exceptAll(merged).count() == 0 and merged.exceptAll(direct).count() == 0


def test_episodes_follow_consecutive_windows(spark):
    start = dt.datetime(2024, 1, 1)
    q = dt.timedelta(minutes=15)
    rows = [("p", start + i * q, start + (i + 1) * q, kind, s) for i, (kind, s) in enumerate(
        [("thermal_anomaly", 0.1), ("thermal_anomaly", 0.3), ("none", 0.0), ("thermal_anomaly", 0.2),
         ("irradiance_drop", 0.5)])]
    rows.append(("p", start + 7 * q, start + 8 * q, "irradiance_drop", 0.4))
    df = spark.createDataFrame(rows, "plant_id string, bucket_start timestamp, bucket_end timestamp, "
                                     "anomaly_type string, anomaly_score double")
    got = sorted((r.episode_start, r.anomaly_type, r.windows, r.max_score)
                 for r in analytics.anomaly_episodes(df).collect())
    assert got == [(start, "thermal_anomaly", 2, 0.3), (start + 3 * q, "thermal_anomaly", 1, 0.2),
                   (start + 4 * q, "irradiance_drop", 1, 0.5), (start + 7 * q, "irradiance_drop", 1, 0.4)]


def test_dedup_keeps_earliest_arrival(spark):
    rows = [reading("p", 0, 1, 1, 1, arrival_minute=5), reading("p", 0, 2, 2, 2, arrival_minute=1)]
    out = analytics.dedup_readings(spark.createDataFrame(rows, schemas.LANDED_READING)).collect()
    assert len(out) == 1 and out[0].lmd_ghi == 2.0
