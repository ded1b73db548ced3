"""Meter quality, contracted power, late refresh, run checks and the models on hourly loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feederlens.operators import evaluation as E
from feederlens.plans import boosting, evaluation, evaluation_sql, forecast, ingest, ingest_sql, jobs, splits
from feederlens.sources.readings import normalized_readings
from feederlens.sources.tables import read_table
from tests.oracle import assert_matches


@pytest.mark.parametrize("plan,sql,keys", [
    (ingest.contracted_power_breaches, ingest_sql.CONTRACTED_POWER_BREACHES_SQL, ["meter_id"]),
    (ingest.meter_hour_quality, ingest_sql.METER_HOUR_QUALITY_SQL, ["meter", "hour_ts"]),
    (ingest.refresh_hourly_labels, ingest_sql.REFRESH_HOURLY_SQL, ["hour_ts"]),
    (evaluation.tuned_decision_threshold, evaluation_sql.TUNED_DECISION_THRESHOLD_SQL, ["run_id"]),
    (evaluation.split_leakage_report, evaluation_sql.SPLIT_LEAKAGE_SQL, ["run_id", "split"]),
], ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_plan_matches_reference_sql(spark, request, which, plan, sql, keys):
    base = request.getfixturevalue(which)
    assert_matches(plan(spark, base), base, sql, keys, tol=1e-9)


def test_windows_cut_in_time_order_overlap_at_the_border(spark):
    # Made-up samples: one an hour, 70 for train, then 30 and 30.
    rows = [(1, "gcn", s, i - a, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i))
            for s, a, b in (("train", 0, 70), ("val", 70, 100), ("test", 100, 130)) for i in range(a, b)]
    df = spark.createDataFrame(rows, "run_id long, model string, split string, sample_index long, sample_ts timestamp_ntz")
    assert {(r.split, r.n, r.n_overlap, r.after_train) for r in E.split_leakage(df).collect()} == {("val", 30, 23, True), ("test", 30, 0, True)}


def test_repeated_refresh_changes_nothing(spark, sf001, tmp_path):
    rows = normalized_readings(read_table(spark, sf001, "meter_readings"))
    first = [tuple(r) for r in ingest.refresh_hourly(spark, str(tmp_path), rows).orderBy("t").collect()]
    assert first == [tuple(r) for r in ingest.refresh_hourly(spark, str(tmp_path), rows).orderBy("t").collect()]


def test_every_epoch_is_a_permutation(spark, sf001):
    rows = splits.epoch_batches(spark, sf001).checkpoint()
    per = rows.groupBy("run_id", "epoch").agg(F.count("*").alias("n"), F.countDistinct("position").alias("d"), F.countDistinct("sample_index").alias("s"),
                                              F.max("position").alias("last"), F.xxhash64(F.array_sort(F.collect_list(F.struct("position", "sample_index")))).alias("order"))
    assert per.count() > 0 and per.where("n != d or n != s or last != n - 1").isEmpty()
    assert per.where("n >= 20").groupBy("run_id").agg((F.countDistinct("order") - F.count("*")).alias("same")).where("same != 0").isEmpty()


def test_forecast_warns_better_than_chance(spark, sf01, tmp_path):
    out = forecast.congestion_forecast_job(spark, sf01, str(tmp_path))
    assert out.where("y_proba is null or y_proba < 0 or y_proba > 1").isEmpty()
    assert out.count() == out.select("t").distinct().count() > 0
    both = out.agg(F.sum("y_true"), F.count("*")).first()
    assert min(both[0], both[1] - both[0]) < 5 or E.roc_auc(out, [], "y_proba").first()["roc_auc"] >= 0.75


def test_importances_sum_to_one(spark, sf001, tmp_path):
    rows = boosting.preset_importance_job(spark, sf001, str(tmp_path), dict(boosting.B.PRESET, n_estimators=3)).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert [(-r.importance, r.meter) for r in rows] == sorted((-r.importance, r.meter) for r in rows)
    fixed = jobs.preprocessed(spark, str(tmp_path), "scaled").groupBy("meter").agg(F.min("value").alias("a"), F.max("value").alias("b")).where("a = b")
    constant = {r.meter for r in fixed.collect()}
    assert all(r.importance == 0 for r in rows if r.meter in constant)
