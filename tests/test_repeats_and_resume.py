"""Repeated and differing rows of stored predictions, and stages that must be rebuilt."""

import datetime

import pytest
from pyspark.sql import functions as F

from feederlens.plans import evaluation, jobs
from feederlens.plans.common import raw_readings


def test_a_repeat_counts_once_and_a_differing_row_stays(spark, sf001, tmp_path):
    runs = spark.read.parquet(f"{sf001}/score_runs.parquet").where("split = 'test'").limit(50).distinct()
    one = runs.limit(1)
    other = one.withColumn("y_pred", (1 - F.col("y_pred")).cast("tinyint"))
    runs.unionByName(one).unionByName(other).write.parquet(str(tmp_path / "score_runs.parquet"))
    got = evaluation.confusion_matrix(spark, str(tmp_path))
    total = sum(sum(r[c] for c in ("tn", "fp", "fn", "tp")) for r in got.collect())
    assert total == spark.read.parquet(str(tmp_path / "score_runs.parquet")).distinct().count()


def test_legacy_times_do_not_depend_on_the_session_zone(spark):
    from feederlens.sources.legacy import parse_cells

    lines = spark.createDataFrame([("f", 1, '"";"MT_1"'), ("f", 2, '"2025-03-30 02:30:00";1,5')], "file_name string, line_no long, line string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        assert parse_cells(lines).first()["reading_ts"] == datetime.datetime(2025, 3, 30, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_stage_of_another_input_or_a_stopped_run_is_rebuilt(spark, sf001, tmp_path, monkeypatch):
    full, part, out = tmp_path / "full", tmp_path / "part", str(tmp_path / "out")
    readings = raw_readings(spark, sf001)
    few = [r[0] for r in readings.select("meter_code").distinct().orderBy("meter_code").limit(4).collect()]
    readings.where(F.col("meter_code").isin(few)).write.parquet(str(full / "meter_readings.parquet"))
    readings.where(F.col("meter_code").isin(few[:2])).write.parquet(str(part / "meter_readings.parquet"))
    first = jobs.preprocess_hourly_job(spark, str(full), out).select("meter").distinct().count()
    second = jobs.preprocess_hourly_job(spark, str(part), out).select("meter").distinct().count()
    assert second < first
    windows = jobs.build_sequence_windows_job(spark, str(part), out)
    tables = {name: jobs.preprocessed(spark, out, name).count() for name in ("hourly_labels", "hourly_loads", "scaler", "scaled")}
    n_windows = windows.count()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.S, "threshold_summary", stop)
        with pytest.raises(RuntimeError):
            jobs.preprocess_hourly_job(spark, str(full), out, q=0.5)
    # The stopped rebuild had replaced some tables; readers still see the earlier version whole.
    assert tables == {name: jobs.preprocessed(spark, out, name).count() for name in tables} and windows.count() == n_windows
    assert jobs.preprocess_hourly_job(spark, str(full), out, q=0.5).select("meter").distinct().count() == first
    assert jobs.preprocessed(spark, out, "threshold").first()["percentile"] == 50
