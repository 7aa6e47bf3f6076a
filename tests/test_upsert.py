"""Stored panes merged day by day; all rows here are made up for the test."""

import datetime as dt

import pytest

from sunlit import schemas
from sunlit.operators import upsert

NOON = dt.datetime(2031, 5, 6, 12)


def pane(number, start, later, count=1, power=2.0):
    """A pane of ``count`` readings, written ``later`` hours after its window's start."""
    at = NOON + dt.timedelta(hours=start)
    return (f"row{number}", "north", at, at + dt.timedelta(minutes=3), 500.0, power, power, power, 30.0, count, None,
            "none", 0.0, at + dt.timedelta(hours=later))


ROWS = [pane(1, 0, 1), pane(2, 24, 1), pane(3, 24, 23, 3, 6.0), pane(4, 72, 1), pane(3, 24, 23, 3, 6.0)]
WANT = [(0, 1, 1, 2.0), (24, 2, 4, 5.0), (72, 1, 1, 2.0)]


def shown(table):
    return sorted(((r.bucket_start - NOON).total_seconds() / 3600, r.panes, r.reading_count, r.avg_power_mw) for r in table.collect())


def test_a_batch_writes_only_the_days_it_touches(spark, tmp_path):
    table = upsert.upsert_in_daily_batches(spark, spark.createDataFrame(ROWS, schemas.METRIC_ROW), str(tmp_path))
    assert shown(table) == WANT
    written = sorted((p.parent.name[-10:], p.name) for p in tmp_path.glob("target/*/day=*"))
    assert written == [("2031-05-06", "day=2031-05-06"), ("2031-05-07", "day=2031-05-07"), ("2031-05-08", "day=2031-05-07"), ("2031-05-09", "day=2031-05-09")]


def test_replayed_batches_change_nothing_and_a_stopped_run_is_finished(spark, tmp_path, monkeypatch):
    rows, merge = spark.createDataFrame(ROWS, schemas.METRIC_ROW), upsert.merge_batch

    def stop(spark, batch, stored, version):
        if stored:
            raise RuntimeError("stopped")
        merge(spark, batch, stored, version)

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "merge_batch", stop)
        with pytest.raises(RuntimeError):
            upsert.upsert_in_daily_batches(spark, rows, str(tmp_path))
    for _ in range(2):
        assert shown(upsert.upsert_in_daily_batches(spark, rows, str(tmp_path))) == WANT
    more = spark.createDataFrame([pane(5, 24, 50, 4, 1.0), ROWS[0]], schemas.METRIC_ROW)
    assert shown(upsert.upsert_in_daily_batches(spark, more, str(tmp_path))) == [WANT[0], (24, 3, 8, 3.0), WANT[2]]
