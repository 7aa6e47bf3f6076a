"""A plain-Python statement of the payload contract, used as a brute-force
check of the Spark validation on small inputs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

TEXT = ("event_id", "plant_id", "sensor_id", "sensor_type", "timestamp")
MEASURES = {
    "lmd_ghi": (0, 1500), "power_mw": (0, 100), "module_temp_c": (-40, 120), "ambient_temp_c": (-50, 65),
    "dc_voltage": (0, 1500), "dc_current": (0, 100), "wind_speed_ms": (0, 100), "humidity_pct": (0, 100),
}
REQUIRED = TEXT + ("lmd_ghi", "power_mw", "module_temp_c", "ambient_temp_c", "dc_voltage", "dc_current")
ALLOWED = set(TEXT) | set(MEASURES)
TYPES = {"irradiance", "inverter", "temperature", "weather"}
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1C, 0x20))
EXT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})"
                 r"(?:[.,]([0-9]{1,6}))?)?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?")
COMPACT = re.compile(r"([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})")


def strip(s: str) -> str:
    return s.strip(WS)


def _reject_constant(name):
    raise ValueError(name)


def parse_object(raw: bytes):
    """(utf8_ok, dict or None)."""
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return True, None
    if not isinstance(value, dict):
        return True, None
    return True, value


def measure(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = strip(v)
        if DECIMAL.fullmatch(t):
            return float(t)
    return None


def event_time(v):
    if not isinstance(v, str):
        return None
    t = strip(v)
    m = EXT.fullmatch(t)
    try:
        if m:
            y, mo, d, h, mi, s, frac, zone = m.groups()
            micro = int((frac or "").ljust(6, "0") or 0)
            base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
            off = dt.timedelta(0)
            if zone and zone != "Z":
                sign = -1 if zone[0] == "-" else 1
                digits = zone[1:].replace(":", "")
                if int(digits[:2]) > 23 or int(digits[2:] or 0) > 59:
                    return None
                off = sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:] or 0))
            return base - off
        m = COMPACT.fullmatch(t)
        if m:
            return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None
    return None


def validate(raw: bytes) -> dict:
    utf8_ok, obj = parse_object(raw)
    out = {"utf8_ok": utf8_ok, "is_object": obj is not None}
    if obj is None:
        out["valid"] = False
        return out
    missing = sorted({k for k in REQUIRED if obj.get(k) is None})
    unknown = sorted(set(obj) - ALLOWED)
    wrong = sorted({k for k in TEXT if obj.get(k) is not None and not isinstance(obj[k], str)}
                   | {k for k in MEASURES if obj.get(k) is not None and measure(obj[k]) is None})
    ids = {k: (strip(obj[k]) if isinstance(obj.get(k), str) else None) for k in TEXT}
    strings_checked = all(obj.get(k) is None or isinstance(obj[k], str) for k in ("event_id", "plant_id", "sensor_id"))
    ok_e = ids["event_id"] is not None and len(ids["event_id"]) >= 1
    ok_p = ids["plant_id"] is not None and 1 <= len(ids["plant_id"]) <= 50
    ok_s = ids["sensor_id"] is not None and 1 <= len(ids["sensor_id"]) <= 100
    values = {k: (measure(obj[k]) if k in obj else None) for k in MEASURES}
    out_of_range = [k for k, (lo, hi) in MEASURES.items()
                    if values[k] is not None and not (lo <= values[k] <= hi)]
    ts = event_time(obj.get("timestamp"))
    type_ok = ids["sensor_type"] in TYPES
    out.update(
        missing_keys=missing, unknown_keys=unknown, wrong_type=wrong,
        schema_ok=not (missing or unknown or wrong),
        strings_checked=strings_checked, event_id_ok=ok_e, plant_id_ok=ok_p, sensor_id_ok=ok_s,
        strings_ok=strings_checked and ok_e and ok_p and ok_s,
        type_ok=type_ok, time_ok=ts is not None, event_time=ts,
        out_of_range=out_of_range, ranges_ok=not out_of_range,
        ids=ids, values=values,
    )
    out["valid"] = bool(out["schema_ok"] and out["strings_ok"] and type_ok and ts is not None and not out_of_range)
    return out


def finite(x):
    return x is not None and not math.isnan(x)
