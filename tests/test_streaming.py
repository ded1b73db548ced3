"""Streams over a drop folder: a stop and restart gives the batch result.
The readings here are made up for the test."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from feederlens.sources.readings import clean_readings, normalized_readings
from feederlens.sources.schemas import METER_READINGS
from feederlens.streaming.readings_stream import (
    batch_hourly_load,
    read_closed_hours,
    run_hourly_load_stream,
    run_upsert_stream,
    start_upsert_stream,
    read_upserted,
)

T0 = dt.datetime(2025, 3, 10, 0, 0)


def _rows():
    at = lambda m: T0 + dt.timedelta(minutes=m)
    rows = []
    for meter in ("MT_1", " mt_2", "MT_3\t"):
        for k in range(1, 40):
            rows.append((meter, at(15 * k), float(k), "A", at(15 * k + 5)))
    rows.append(("MT_1", at(15), 99.0, "E", at(10)))
    rows.append(("MT_1", at(30), 7.0, "A", at(15 * 30)))
    rows.append(("MT_2", at(45), None, "A", at(50)))
    rows.append(("MT_3", at(60), float("nan"), "A", at(65)))
    return sorted(rows, key=lambda r: r[4])


def _write_slices(spark, folder, rows, start, parts):
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, METER_READINGS).coalesce(1).write.parquet(
                os.path.join(folder, f"slice_{start + i:03d}"))


def test_upsert_stream_survives_restart(spark):
    rows = _rows()
    base = tempfile.mkdtemp(prefix="stream-test-")
    drop, target = os.path.join(base, "drop"), os.path.join(base, "target")
    half = len(rows) // 2
    _write_slices(spark, drop, rows[:half], 0, 3)
    start_upsert_stream(spark, os.path.join(drop, "*"), target).awaitTermination()
    _write_slices(spark, drop, rows[half:], 3, 3)
    start_upsert_stream(spark, os.path.join(drop, "*"), target).awaitTermination()
    got = read_upserted(spark, target)
    ref = clean_readings(spark.createDataFrame(rows, METER_READINGS))
    assert got.count() == ref.count()
    assert got.exceptAll(ref).count() == 0


def test_hourly_stream_matches_batch(spark):
    rows = _rows()
    base = tempfile.mkdtemp(prefix="stream-test-")
    drop = os.path.join(base, "drop")
    _write_slices(spark, drop, rows, 0, 4)
    got = run_hourly_load_stream(spark, os.path.join(drop, "*"), os.path.join(base, "target"))
    ref = batch_hourly_load(spark.createDataFrame(rows, METER_READINGS))
    joined = got.join(ref.withColumnRenamed("load_total", "ref").withColumnRenamed("n_meters", "rn"), "hour_ts", "full")
    bad = joined.where(F.col("ref").isNull() | F.col("load_total").isNull() |
                       (F.abs(F.col("load_total") - F.col("ref")) > 1e-9) | (F.col("n_meters") != F.col("rn")))
    assert bad.count() == 0
    closed = os.path.join(base, "target", "closed_hours")
    emitted = spark.read.parquet(closed).groupBy("hour_ts").count()
    assert emitted.where("count > 1").count() == 0


def test_a_clock_set_ahead_makes_no_other_meter_late(spark):
    """Also stops and restarts the stream; every closed hour is written once, with its final load."""
    ahead = T0 + dt.timedelta(days=30)
    rows = sorted([*_rows(), ("MT_9", ahead, 5.0, "A", T0 + dt.timedelta(minutes=20))], key=lambda r: r[4])
    base = tempfile.mkdtemp(prefix="stream-test-")
    drop, target = os.path.join(base, "drop"), os.path.join(base, "target")
    _write_slices(spark, drop, rows[:60], 0, 2)
    run_hourly_load_stream(spark, os.path.join(drop, "*"), target)
    _write_slices(spark, drop, rows[60:], 2, 2)
    got = {r.hour_ts: (r.load_total, r.n_meters) for r in run_hourly_load_stream(spark, os.path.join(drop, "*"), target).collect()}
    assert got == {r.hour_ts: (r.load_total, r.n_meters) for r in batch_hourly_load(spark.createDataFrame(rows, METER_READINGS)).collect()}
    assert len(got) == 11 and got[ahead] == (5.0, 1)
    closed = [(r.hour_ts, (r.load_total, r.n_meters)) for r in spark.read.parquet(os.path.join(target, "closed_hours")).collect()]
    arrived = max(r[4] for r in rows)
    assert sorted(closed) == sorted((h, v) for h, v in got.items() if h + dt.timedelta(hours=3) <= arrived)


def test_merge_is_idempotent_and_equals_clean_load(spark):
    from feederlens.plans.ingest import read_store, upsert_readings
    from feederlens.sources.readings import normalized_readings

    rows = _rows()
    raw = spark.createDataFrame(rows, METER_READINGS)
    norm = normalized_readings(raw)
    store = os.path.join(tempfile.mkdtemp(prefix="merge-test-"), "store")
    cut = F.lit(T0 + dt.timedelta(hours=5)).cast("timestamp_ntz")
    upsert_readings(store, norm.where(F.col("received_at") < cut), spark)
    later = norm.where(F.col("received_at") >= cut)
    upsert_readings(store, later, spark)
    first = read_store(spark, store).collect()
    upsert_readings(store, later, spark)
    again = read_store(spark, store)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again.collect()))
    ref = clean_readings(raw)
    assert again.count() == ref.count() and again.exceptAll(ref).count() == 0


def test_a_timely_reading_in_a_late_file_counts_in_its_closed_hour(spark, tmp_path):
    at = lambda hour: T0 + dt.timedelta(hours=hour)
    drop, target = str(tmp_path / "drop"), str(tmp_path / "target")
    files = [[("MT_1", at(0.5), 1.0, "A", at(1))], [("MT_1", at(9.5), 2.0, "A", at(10))],
             [("MT_2", at(0.5), 5.0, "A", at(2)), ("MT_3", at(0.5), 9.0, "A", at(8))], [("MT_1", at(20), 4.0, "A", at(20.5))]]
    for n, rows in enumerate(files):
        _write_slices(spark, drop, rows, n, 1)
        got = run_hourly_load_stream(spark, os.path.join(drop, "*"), target)
        batch = batch_hourly_load(spark.createDataFrame([r for f in files[:n + 1] for r in f], METER_READINGS))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
    closed = {r.hour_ts: r.load_total for r in read_closed_hours(spark, target).collect()}
    assert closed == {at(0): 6.0, at(9): 2.0}


def test_readings_without_an_instant_survive_merge_refresh_and_stream(spark, tmp_path):
    from feederlens.plans.ingest import read_store, refresh_hourly, upsert_readings

    first = [("MT_1", None, 1.0, "A", T0), ("MT_2", None, 2.0, "A", T0), ("MT_1", T0, 3.0, "A", T0)]
    second = [("MT_1", None, 4.0, "A", T0 + dt.timedelta(hours=1)), ("MT_3", T0 + dt.timedelta(days=1), 5.0, "A", T0)]
    frame = lambda rows: spark.createDataFrame(rows, METER_READINGS)
    want = sorted(map(str, clean_readings(frame(first + second)).collect()))
    assert len(want) == 4
    upsert_readings(str(tmp_path / "store"), normalized_readings(frame(first)), spark)
    upsert_readings(str(tmp_path / "store"), normalized_readings(frame(second)), spark)
    assert sorted(map(str, read_store(spark, str(tmp_path / "store")).collect())) == want
    for part in (first, second):
        labels = refresh_hourly(spark, str(tmp_path / "refreshed"), normalized_readings(frame(part))).collect()
    assert sorted(map(str, read_store(spark, str(tmp_path / "refreshed/readings")).collect())) == want
    assert len(labels) == 25 and sum(r.load_total for r in labels) == 8.0
    _write_slices(spark, str(tmp_path / "drop"), first, 0, 1)
    _write_slices(spark, str(tmp_path / "drop"), second, 1, 1)
    assert sorted(map(str, run_upsert_stream(spark, str(tmp_path / "drop" / "*"), str(tmp_path / "target")).collect())) == want
