"""Streaming jobs checked against a row-by-row simulation of arrival-ordered
batches, and against the late-data script of one key."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from sunlit import schemas

WINDOW = dt.timedelta(minutes=15)
EPOCH = dt.datetime(1970, 1, 1)


def bucket(ts):
    return EPOCH + ((ts - EPOCH) // WINDOW) * WINDOW


def simulate(rows, delay=dt.timedelta(minutes=5), skew=dt.timedelta(minutes=15)):
    """Replay rows batch by batch (equal arrival = one batch) as the jobs define it."""
    batches = defaultdict(list)
    for r in rows:
        batches[r["received_at"]].append(r)
    latest = None
    kept, dropped = Counter(), []
    for arrival in sorted(batches):
        wm = latest - delay if latest else None
        batch_max = None
        for r in batches[arrival]:
            if r["timestamp"] - r["received_at"] > skew:
                continue
            batch_max = r["timestamp"] if batch_max is None else max(batch_max, r["timestamp"])
            start = bucket(r["timestamp"])
            if wm is not None and start + WINDOW <= wm:
                dropped.append(r)
            else:
                kept[(r["plant_id"], start)] += 1
        if batch_max is not None:
            latest = batch_max if latest is None else max(latest, batch_max)
    final_wm = latest - delay
    final = {k: n for k, n in kept.items() if k[1] + WINDOW <= final_wm}
    return kept, final, dropped


@pytest.fixture(scope="module")
def sf0001_rows(spark, sf0001):
    df = spark.read.schema(schemas.LANDED_READING).parquet(os.path.join(sf0001, "readings.parquet"))
    return [r.asDict() for r in df.collect()]


def test_an_id_once_kept_never_returns(spark, tmp_path):
    """Its copy comes two batches later with a newer time, when the watermark has passed the first one."""
    from sunlit.streaming.dedup import DedupStream

    noon, step = dt.datetime(2024, 1, 1, 12, 0), DedupStream(str(tmp_path / "job"))
    batches = [[("a", 0), ("a", 0), ("b", 1)], [("c", 60)], [("a", 61), ("d", 61), ("late", 10)], []]
    for i, rows in enumerate(batches):
        made = [(k, "p", "s", "inverter", noon + dt.timedelta(minutes=m), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, None, None,
                 noon + dt.timedelta(minutes=60 + i)) for k, m in rows]
        for _ in range(2):  # a batch that is run again changes nothing
            step.process(spark.createDataFrame(made, schemas.LANDED_READING), i)
    assert sorted(r.event_id for r in step.read_output(spark).collect()) == ["a", "b", "c", "d"]
