"""Event-time bucket helpers: epoch-aligned, half-open windows in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = "15 minutes"
WINDOW_SECONDS = 900


def tumbling(ts: Column | str, duration: str = WINDOW) -> Column:
    """``struct<start, end>`` of the tumbling window holding ``ts``."""
    return F.window(ts, duration)


def bucket_start_of(ts: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    size = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microsecond precise."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6
