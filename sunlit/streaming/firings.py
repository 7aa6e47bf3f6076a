"""Window results before, at and after the watermark, each reading in one of them.

A window fires ``delay_s`` after new readings came: early while the watermark has not
reached its end, on time at the first firing after that, and late for what still comes
within the lateness allowed.  Each firing returns only the readings since the one before
(a pane), so the state is cleared and panes add up to the window.  Readings that come even
later are returned at once as ``dropped`` and belong to no pane.

Timers run on the clock of the cluster, so results appear even when no new data arrives.

Readings are first added up within a task. Windows are then dealt over a fixed number of
groups, whatever their plant; the state and the timer of a group serve all its open windows at once.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from ..functions.numeric import scaled
from ..operators.windows import SUM_COLUMNS, WINDOW

_STORE = "spark.sql.streaming.stateStore.providerClass"
_SUMS = tuple(SUM_COLUMNS.values())
#: A sum with 18 places as three whole numbers: units, 10^-9 and 10^-18.
_DIGITS = ("units", "nanos", "attos")
_KEYS = ["plant_id", "bucket"]
#: Type of each column of a pane and how two panes are joined.
_PANE = {"reading_count": ("long", "sum"), "first": ("long", "min"), "last": ("long", "max"),
         **{f"{c}_{d}": ("long", "sum") for c in _SUMS for d in _DIGITS},
         "max_power_mw": ("double", "max"), "min_power_mw": ("double", "min")}
_PANES = ", ".join(["plant_id string", "bucket long", *(f"{c} {kind}" for c, (kind, _) in _PANE.items())])
_FIRED = f"{_PANES}, firing string, pane long, fired_ms long"
#: What has fired of a window, and when its readings are due; no time without new ones.
_PROGRESS = {"panes": "max", "on_time": "max", "due": "min"}
#: Rows added up at once.
_ROWS = 200_000
_NEVER = np.iinfo(np.int64).max


@contextmanager
def timed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which timers need."""
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STORE, before)


def _merged(panes: pa.Table) -> pa.Table:
    """One row per plant and window."""
    how = {c: way for c, (_, way) in _PANE.items()} | {c: way for c, way in _PROGRESS.items() if c in panes.column_names}
    out = panes.group_by(_KEYS, use_threads=False).aggregate([*how.items()])
    return out.select([*_KEYS, *(f"{c}_{way}" for c, way in how.items())]).rename_columns([*_KEYS, *how])


def _partial_panes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Panes of the rows of a task, of a bounded number at a time."""
    held, count = [], 0
    for batch in batches:
        held, count = [*held, batch], count + batch.num_rows
        if count >= _ROWS:
            yield from _merged(pa.Table.from_batches(held)).to_batches()
            held, count = [], 0
    if count:
        yield from _merged(pa.Table.from_batches(held)).to_batches()


def _packed(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as stream:
        stream.write_table(table)
    return out.getvalue().to_pybytes()


class WindowFirings(StatefulProcessor):
    """State of a group of windows: of each, the readings since its last firing, and what has fired."""

    def __init__(self, window_ms: int, delay_ms: int, lateness_ms: int):
        self.window_ms, self.delay_ms, self.lateness_ms = window_ms, delay_ms, lateness_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.windows = handle.getValueState("windows", "table binary")

    def _ends(self, windows: pa.Table) -> np.ndarray:
        return windows["bucket"].to_numpy() // 1000 + self.window_ms

    @staticmethod
    def _rows(windows: pa.Table, kind, number, now: int):
        rows = windows.select([*_KEYS, *_PANE]).to_pandas()
        return rows.assign(firing=kind, pane=number, fired_ms=now)

    def handleInputRows(self, key, rows, timerValues) -> Iterator:
        kinds = {"string": pa.string(), "long": pa.int64(), "double": pa.float64()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in _PANES.split(", "))])
        new = _merged(pa.concat_tables(pa.Table.from_pandas(part, schema, preserve_index=False) for part in rows))
        now = timerValues.getCurrentProcessingTimeInMs()
        dropped = timerValues.getCurrentWatermarkInMs() >= self._ends(new) + self.lateness_ms
        if dropped.any():
            yield self._rows(new.filter(pa.array(dropped)), "dropped", -1, now)
            new = new.filter(pa.array(~dropped))
        if not new.num_rows:
            return
        for name, value in zip(_PROGRESS, (0, False, now + self.delay_ms)):
            new = new.append_column(name, pa.array([value] * new.num_rows))
        if held := self.windows.get():
            new = _merged(pa.concat_tables([pa.ipc.open_stream(held[0]).read_all(), new]))
        self.windows.update((_packed(new),))
        if not any(True for _ in self.handle.listTimers()):
            self.handle.registerTimer(now + self.delay_ms)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator:
        windows = pa.ipc.open_stream(self.windows.get()[0]).read_all()
        now, watermark, ends = timerValues.getCurrentProcessingTimeInMs(), timerValues.getCurrentWatermarkInMs(), self._ends(windows)
        due = windows["due"].fill_null(_NEVER).to_numpy()
        number, on_time = windows["panes"].to_numpy(), windows["on_time"].to_numpy()
        fires, waits = due <= now, (due > now) & (due < _NEVER)  # readings that wait came after the timer was set
        if fires.any():
            kind = np.where(on_time, "late", np.where(watermark >= ends, "on_time", "early"))
            yield self._rows(windows.filter(pa.array(fires)), kind[fires], number[fires], now)
        kept = waits | (watermark < ends + self.lateness_ms)
        if not kept.any():
            self.windows.clear()
            return
        reached = on_time | (~waits & (watermark >= ends))
        if fires.any() or not kept.all() or (reached != on_time).any():
            columns = {c: pc.if_else(pa.array(waits), windows[c], None) for c in [*_PANE, "due"]}
            columns |= {c: windows[c] for c in _KEYS} | {"panes": pa.array(number + fires), "on_time": pa.array(reached)}
            self.windows.update((_packed(pa.table({c: columns[c] for c in windows.column_names}).filter(pa.array(kept))),))
        self.handle.registerTimer(int(min(due[waits].min(initial=_NEVER), now + self.delay_ms)))

    def close(self) -> None:
        pass


def _digits(column: str, name: str) -> list[Column]:
    """An exact value as whole numbers, which add up without loss."""
    value, out = scaled(column), []
    for digits in _DIGITS:
        whole = F.floor(value)
        out.append(whole.cast("long").alias(f"{name}_{digits}"))
        value = (value - whole).cast("decimal(18,18)") * F.lit(10**9).cast("decimal(10,0)")
    return out


def _total(name: str) -> Column:
    """The exact sum again."""
    parts = [F.col(f"{name}_{d}").cast("decimal(19,0)") * F.lit(unit).cast(kind) for d, unit, kind in
             zip(_DIGITS, ("1", "0.000000001", "0.000000000000000001"), ("decimal(1,0)", "decimal(9,9)", "decimal(18,18)"))]
    return sum((p.cast("decimal(36,18)") for p in parts[1:]), parts[0].cast("decimal(36,18)")).cast("decimal(38,18)").alias(name)


def window_firings(readings: DataFrame, delay_s: float = 60, lateness_s: int = 300, watermark_s: int = 0,
                   duration: str = WINDOW, groups: int = 256) -> DataFrame:
    """Panes of a stream of readings as they fire, with exact partial sums.

    The watermark follows the latest event time by ``watermark_s``.  A task holds the open
    windows of one of the ``groups`` at a time.  Start the query inside ``timed_state``.
    """
    window = F.window("timestamp", duration)
    length = readings.sparkSession.range(1).select(F.expr(f"unix_millis(timestamp'1970-01-01 00:00:00Z' + interval {duration})")).first()[0]
    at = F.unix_micros("timestamp")
    rows = readings.withWatermark("timestamp", f"{watermark_s} seconds").select(
        "plant_id", F.unix_micros(window.start).alias("bucket"), F.lit(1).cast("long").alias("reading_count"), at.alias("first"), at.alias("last"),
        *(digits for c, n in SUM_COLUMNS.items() for digits in _digits(c, n)), F.col("power_mw").alias("max_power_mw"), F.col("power_mw").alias("min_power_mw"))
    panes = rows.mapInArrow(_partial_panes, _PANES).withColumn("group", F.pmod(F.xxhash64(*_KEYS), F.lit(groups)))
    processor = WindowFirings(length, int(delay_s * 1000), lateness_s * 1000)
    fired = panes.groupBy("group").transformWithStateInPandas(processor, _FIRED, "Append", "ProcessingTime")
    bucket = F.timestamp_micros("bucket")
    return fired.select(
        "plant_id", bucket.alias("bucket_start"), F.timestamp_micros(F.col("bucket") + length * 1000).alias("bucket_end"),
        "firing", "pane", F.timestamp_millis("fired_ms").alias("fired_at"), "reading_count",
        F.timestamp_micros("first").alias("window_start"), F.timestamp_micros("last").alias("window_end"),
        *map(_total, _SUMS), "max_power_mw", "min_power_mw")


def store_firings(fired: DataFrame, folder: str, every_s: float = 60) -> StreamingQuery:
    """Start writing panes to ``<folder>/firings``; continued from its checkpoint."""
    return (fired.writeStream.format("parquet").option("path", f"{folder}/firings")
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(processingTime=f"{every_s} seconds").start())


def stop_when_idle(query: StreamingQuery, batches: int = 3) -> None:
    """Stop a query after some batches in a row without input; windows have fired by then."""
    idle, seen = 0, -1
    while idle < batches:
        time.sleep(0.1)
        if query.exception():
            raise query.exception()
        progress = query.lastProgress
        if progress and progress["batchId"] != seen:
            seen = progress["batchId"]
            idle = idle + 1 if progress["numInputRows"] == 0 else 0
    query.stop()
