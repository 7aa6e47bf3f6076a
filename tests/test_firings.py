"""Early, on-time and late firings of one window in one run of a live stream."""

import datetime as dt

import pyarrow as pa

from sunlit import schemas
from sunlit.operators import windows
from sunlit.session import new_scratch_dir
from sunlit.streaming import firings

NOON = dt.datetime(2024, 1, 1, 12)


def reading(number, minute, plant="p"):
    ts = NOON + dt.timedelta(minutes=minute)
    return (f"e{number}", plant, "s", "inverter", ts, 100.5 + number, 1.1 * number, 30.0, 20.0, 500.0, 5.0, None, None, ts)


def test_one_window_fires_early_on_time_and_late(spark):
    out = new_scratch_dir(spark, "firings-test")
    # Each list is a file that comes when the one before has been worked off. A reading at minute m moves the watermark to m.
    steps = [[1, 2], [3, 16], [4, 5], [30], [6]]
    rows = [[reading(10 * i + j, m) for j, m in enumerate(minutes)] for i, minutes in enumerate(steps)]
    for part in rows:  # every run goes on from the checkpoint of the one before
        spark.createDataFrame(part, schemas.LANDED_READING).coalesce(1).write.mode("append").parquet(f"{out}/in")
        source = spark.readStream.schema(schemas.LANDED_READING).parquet(f"{out}/in")
        with firings.timed_state(spark):
            query = firings.store_firings(firings.window_firings(source, delay_s=0.2), out, every_s=0.5)
            firings.stop_when_idle(query)
    stored = spark.read.parquet(f"{out}/firings")
    noon = sorted((r for r in stored.collect() if r.bucket_start == NOON), key=lambda r: r.fired_at)
    assert [(r.firing, r.reading_count) for r in noon] == [("early", 2), ("on_time", 1), ("late", 2), ("dropped", 1)]
    kept = [r for i in range(4) for r in rows[i]]
    want = windows.window_metrics(spark.createDataFrame(kept, schemas.LANDED_READING)).collect()
    merged = windows.finish_windows(windows.merge_partials(stored.where("firing <> 'dropped'"))).collect()
    assert sorted(map(tuple, merged)) == sorted(map(tuple, want))


def test_readings_of_a_task_are_added_up_before_the_state():
    names = [column.split()[0] for column in firings._PANES.split(", ")]
    rows = [{name: 1 for name in names} | {"plant_id": plant, "bucket": bucket, "first": i, "last": i}
            for i, (plant, bucket) in enumerate([("p", 0), ("q", 0), ("p", 0), ("p", 900)])]
    panes = pa.Table.from_batches(firings._partial_panes(pa.RecordBatch.from_pylist([row]) for row in rows)).to_pylist()
    assert sorted((p["plant_id"], p["bucket"], p["reading_count"], p["first"], p["last"], p["power_total_units"]) for p in panes) == [
        ("p", 0, 2, 0, 2, 2), ("p", 900, 1, 3, 3, 1), ("q", 0, 1, 1, 1, 1)]
