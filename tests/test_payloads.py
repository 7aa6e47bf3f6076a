"""Payload validation checked against a plain-Python statement of the contract."""

import datetime as dt
import json
import os

import pytest

from sunlit import schemas
from sunlit.operators import payloads as P
from sunlit.plans import payloads as PP

from . import python_contract as ref

BASE = {
    "event_id": "rd-77c1", "plant_id": "dune-04", "sensor_id": "roof/w/19", "sensor_type": "weather",
    "timestamp": "2025-08-17T09:42:31Z", "lmd_ghi": 618.25, "power_mw": 2.75, "module_temp_c": 51.5,
    "ambient_temp_c": 27.5, "dc_voltage": 811, "dc_current": 13.5,
}


def body(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k, None)
        else:
            d[k] = v
    return json.dumps(d).encode()


# Bodies for each accepted and rejected case of the contract.
CASES = {
    "base": (body(), True),
    "optional": (body(wind_speed_ms=5.0, humidity_pct=20.0), True),
    "bad_enum": (body(sensor_type="turbine"), False),
    "two_ranges": (body(lmd_ghi=1612.5, power_mw=-0.75), False),
    "extra_key": (body(extra_field=1), False),
    "unrelated": (b'{"foo": "bar"}', False),
    "on_bounds": (body(lmd_ghi=1500, power_mw=0, module_temp_c=-40, ambient_temp_c=65, dc_voltage=0,
                       dc_current=100, wind_speed_ms=None, humidity_pct=100), True),
    "padded": (body(plant_id=" \tplant-1  "), True),
    "number_text": (body(power_mw="5.0"), True),
    "dup_key": (b'{"event_id":"1","event_id":"2","plant_id":"p","sensor_id":"s","sensor_type":"inverter",'
                b'"timestamp":"2023-01-01T12:00:00Z","lmd_ghi":1,"power_mw":1,"module_temp_c":1,'
                b'"ambient_temp_c":1,"dc_voltage":1,"dc_current":1}', True),
    "offset": (body(timestamp="2023-01-01T12:00:00-04:00"), True),
    "far_east": (body(timestamp="2025-08-17T09:42:31+19:00"), True),
    "far_west": (body(timestamp="2025-08-17 09:42:31-2330"), True),
    "offset_of_a_day": (body(timestamp="2025-08-17T09:42:31+24:00"), False),
    "no_offset": (body(timestamp="2023-01-01T12:00:00"), True),
    "compact": (body(timestamp="20230101T120000"), True),
    "comma_fraction": (body(timestamp="2023-01-01 12:00:00,5+0130"), True),
    "date_only": (body(timestamp="2023-01-01"), True),
    "blank_plant": (body(plant_id="   "), False),
    "long_plant": (body(plant_id="p" * 51), False),
    "numeric_plant": (body(plant_id=7), False),
    "null_required": (body(power_mw=None), False),
    "missing_required": (body(dc_current=...), False),
    "nan": (body().replace(b'"power_mw": 2.75', b'"power_mw": NaN'), False),
    "capital_type": (body(sensor_type="Inverter"), False),
    "bare_year": (body(timestamp="2023"), False),
    "bare_time": (body(timestamp="12:00:00"), False),
    "feb_30": (body(timestamp="2023-02-30T00:00:00Z"), False),
    "week_date": (body(timestamp="2023-W01-2T00:00:00Z"), False),
    "utc_suffix": (body(timestamp="2023-01-01T12:00:00 UTC"), False),
    "empty": (b"", False),
    "blank": (b"  \n", False),
    "null": (b"null", False),
    "array": (b"[" + body() + b"]", False),
    "single_quotes": (b"{'a': 1}", False),
    "trailing": (body() + b" trailing", False),
    "two_objects": (body() + b"," + body(), False),
    "marker_spoof": (body()[:-1] + b', "x": ["#sunlit-end-a#"]}', False),
    "bad_utf8": (body().replace(b"dune-04", b"plant-\xff"), False),
    "cut": (body()[:40], False),
    "bool_measure": (body(power_mw=True), False),
    "text_not_number": (body(power_mw="five"), False),
}


@pytest.fixture(scope="module")
def case_frame(spark):
    rows = [(name, dt.datetime(2024, 1, 1), bytearray(raw)) for name, (raw, _) in CASES.items()]
    return spark.createDataFrame(rows, schemas.PAYLOAD)


def test_cases_route_as_declared(case_frame):
    got = {r.message_id: r for r in P.validate(case_frame).collect()}
    for name, (raw, expected) in CASES.items():
        assert got[name].valid == expected, (name, got[name].errors)
        assert ref.validate(raw)["valid"] == expected, name
        if not expected:
            assert got[name].errors and all(":" in e for e in got[name].errors), name
        else:
            assert got[name].errors == []


def test_case_values(case_frame):
    got = {r.message_id: r for r in P.validate(case_frame).collect()}
    assert got["padded"].plant_id == "plant-1"
    assert got["number_text"].power_mw == 5.0
    assert got["dup_key"].event_id == "2"
    assert got["offset"].timestamp == dt.datetime(2023, 1, 1, 16, 0)
    assert got["no_offset"].timestamp == dt.datetime(2023, 1, 1, 12, 0)
    assert got["base"].wind_speed_ms is None and got["base"].humidity_pct is None
    errs = " ".join(got["two_ranges"].errors)
    assert "lmd_ghi" in errs and "power_mw" in errs
    assert any(e.startswith("extra_field") for e in got["extra_key"].errors)


def _compare_with_python_contract(spark, tables_dir):
    df = spark.read.schema(schemas.PAYLOAD).parquet(os.path.join(tables_dir, "payloads.parquet"))
    checked = P.checked(df).select(
        "value", "utf8_ok", "is_object", "missing_keys", "unknown_keys", "wrong_type", "schema_ok", "strings_ok",
        "type_ok", "time_ok", "event_time", "out_of_range", "ranges_ok").collect()
    validated = P.validate(df).select("value", "valid").collect()
    assert len(validated) == df.count()
    mismatches = []
    for row in checked:
        expect = ref.validate(bytes(row.value))
        if row.utf8_ok != expect["utf8_ok"] or row.is_object != expect["is_object"]:
            mismatches.append(("parse", bytes(row.value)[:80]))
            continue
        if not row.is_object:
            continue
        for col in ("missing_keys", "unknown_keys", "wrong_type", "schema_ok", "type_ok", "time_ok",
                    "out_of_range", "ranges_ok"):
            if getattr(row, col) != expect[col]:
                mismatches.append((col, getattr(row, col), expect[col], bytes(row.value)[:120]))
        if row.time_ok and row.event_time != expect["event_time"]:
            mismatches.append(("event_time", row.event_time, expect["event_time"]))
    for row in validated:
        if row.valid != ref.validate(bytes(row.value))["valid"]:
            mismatches.append(("valid", bytes(row.value)[:120]))
    assert not mismatches, mismatches[:5]


def test_sf001_matches_python_contract(spark, sf001):
    _compare_with_python_contract(spark, sf001)


def test_odd_matches_python_contract(spark, data_root):
    _compare_with_python_contract(spark, os.path.join(data_root, "odd"))


def test_valid_plus_rejected_is_input(spark, sf001):
    v = PP.validate_payloads(spark, sf001)
    counts = {r.valid: r["count"] for r in v.groupBy("valid").count().collect()}
    total = spark.read.parquet(os.path.join(sf001, "payloads.parquet")).count()
    assert counts[True] + counts[False] == total


def test_dead_letter_rows_for_non_objects(spark, sf001):
    dlq = PP.format_dlq(spark, sf001)
    rows = dlq.collect()
    assert len({r.event_id for r in rows}) == len(rows)
    assert all(r.failed_step == "parse" and 0 < len(r.error_message) <= 500 for r in rows)
    assert all(len(r.original_payload) <= 10_000 for r in rows)
    again = {r.event_id for r in PP.format_dlq(spark, sf001).collect()}
    assert again == {r.event_id for r in rows}


def test_audit_counts_number_breaches_only(spark, case_frame):
    rows = {(r.field, r.rule): (r.violations, r.messages) for r in P.audit(case_frame).collect()}
    assert rows[("lmd_ghi", "above_max")] == (1, 1)
    assert rows[("power_mw", "below_min")] == (1, 1)
    assert rows[("dc_current", "missing")] == (2, 2)  # the key-less body and the one without it
    assert ("power_mw", "above_max") not in rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ordinary_messages_are_read_as_by_every_check(spark, data_root, folder):
    """Stored messages, and some with values near the limits of the short way."""
    body = {"event_id": " e ", "plant_id": "é", "sensor_id": "s", "sensor_type": "weather", "timestamp": "2024-02-29T23:59:59.123456+05:30",
            "lmd_ghi": 0, "power_mw": 12.25, "module_temp_c": -0.0, "ambient_temp_c": -1.5, "dc_voltage": 1e2, "dc_current": 99.9}
    changes = [{}, {"wind_speed_ms": None}, {"plant_id": " p"}, {"timestamp": "2023-02-29T00:00:00Z"}, {"timestamp": "0999-01-01T00:00:00"},
               {"timestamp": "2024-01-01T24:00:00Z"}, {"dc_current": 100.1}, {"humidity_pct": 101}, {"power_mw": None}, {"sensor_type": "Weather"}]
    texts = [json.dumps(body | c, ensure_ascii=False) for c in changes]
    texts += [texts[0] + " ", texts[0] + "x", texts[0].replace("}", ', "power_mw": 3}'), texts[0].replace("}", ', "power_mw": 300}'), texts[0].replace("12.25", "012.25")]
    stored = spark.read.schema(schemas.PAYLOAD).parquet(f"{data_root}/{folder}/payloads.parquet")
    made = spark.createDataFrame([(f"own{i}", None, bytearray(t, "utf-8")) for i, t in enumerate(texts)], stored.schema)
    payloads = stored.unionByName(made)
    fast, slow = (sorted(map(repr, f(payloads).drop("value").collect())) for f in (P.validate, P.validate_each))
    assert fast == slow
    assert P._read_ordinary(stored).where("_r is not null").count() > 0.5 * stored.count()
