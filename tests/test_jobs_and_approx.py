"""Jobs and approximate queries checked against exact values, stated bounds and round trips."""

import gzip
import math
import os
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from feederlens.models import boosting as B
from feederlens.plans import graph as GP
from feederlens.plans import hourly as HP
from feederlens.plans import jobs as JB
from feederlens.plans import splits as SPL
from feederlens.plans.common import hourly


def _rank_bounds(sorted_vals, q, slack):
    m = len(sorted_vals)
    lo = min(max(math.floor((q - slack) * m), 1), m)
    hi = min(max(math.ceil((q + slack) * m), 1), m)
    return sorted_vals[lo - 1], sorted_vals[hi - 1]


def test_approx_threshold_within_rank_bounds(spark, sf01):
    row = HP.approx_congestion_threshold(spark, sf01).first()
    h = hourly(spark, sf01)
    prefix = sorted(r["load_total"] for r in h.totals().where(F.col("t") < h.prefix_hours).collect())
    assert row["m"] == len(prefix)
    lo, hi = _rank_bounds(prefix, 0.95, 0.01)
    assert lo <= row["threshold_approx"] <= hi


def test_approx_distinct_meters_within_five_percent(spark, sf01):
    approx = {r["day"]: r["meters_approx"] for r in HP.approx_distinct_meters_daily(spark, sf01).collect()}
    from feederlens.plans.common import raw_readings
    from feederlens.sources.readings import normalized_readings
    exact = {r["day"]: r["n"] for r in normalized_readings(raw_readings(spark, sf01))
             .groupBy(F.to_date("reading_ts").alias("day")).agg(F.count_distinct("meter").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_correlation_quantiles_and_edges(spark, sf01):
    exact_pairs = GP.pairwise_correlations(spark, sf01).collect()
    rs = sorted(float(r["r"]) for r in exact_pairs)
    row = GP.approx_correlation_quantiles(spark, sf01).first()
    for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q85", 0.85), ("q90", 0.9)):
        lo, hi = _rank_bounds(rs, q, 0.005)
        assert lo - 1e-6 <= row[name] <= hi + 1e-6
    approx = {(r["src_meter"], r["dst_meter"]): r["r_approx"] for r in GP.approx_correlation_edges(spark, sf01).collect()}
    exact = {(r["src_meter"], r["dst_meter"]): float(r["r"]) for r in exact_pairs}
    assert all(k in approx for k, v in exact.items() if v >= 0.87)
    assert all(exact[k] >= 0.83 and abs(exact[k] - v) <= 0.01 for k, v in approx.items())


def test_scaler_law(spark, sf001):
    fit = SPL.minmax_scaler_fit(spark, sf001).collect()
    grid = HP.fill_hour_gaps(spark, sf001).agg(F.min("value"), F.max("value")).first()
    assert all(grid[0] <= r["lo"] <= r["hi"] <= grid[1] for r in fit)


def _lines(folder, opener=open):
    """Lines of a folder's part files, one after the other."""
    return [line.rstrip("\n") for path in sorted(Path(folder).glob("part-*")) for line in opener(path, "rt")]


def test_wide_export_round_trip(spark, sf001, tmp_path):
    wide = JB.write_hourly_tables_job(spark, sf001, str(tmp_path)).collect()
    first, *_, total = header = _lines(tmp_path / "hourly_loads_csv", gzip.open)[0].split(",")
    assert (first, total) == ("datetime", "load_total_kw")
    got = {(r["datetime"], m): v for r in wide for m, v in zip(header[1:-1], r["kw"], strict=True)}
    grid = HP.fill_hour_gaps(spark, sf001).collect()
    assert got == {(r["hour_ts"], r["meter"]): r["value"] for r in grid}
    assert all(sum(r["kw"]) == pytest.approx(r["load_total_kw"]) for r in wide)
    times = [line.split(",")[0] for line in _lines(tmp_path / "hourly_loads_csv", gzip.open)[1:]]
    assert times == sorted(times) and len(times) == len(wide)


def test_window_files_are_in_time_order(spark, sf001, tmp_path):
    lines = SPL.export_flat_windows_job(spark, sf001, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "flat_window_lines")).orderBy("t").collect()
    assert lines.count() == len(stored) > 0
    for split in ("train", "val", "test"):
        assert _lines(tmp_path / "flat_windows" / f"split={split}") == [r["line"] for r in stored if r["split"] == split]


def test_resumed_windows_equal_one_run(spark, sf001):
    resumed = JB.resume_sequence_build(spark, sf001)
    whole = JB.build_sequence_windows(spark, sf001)
    assert resumed.count() == whole.count() and resumed.exceptAll(whole).count() == 0
    assert resumed.where(F.size("x") != 24).count() == 0


def test_trees_beat_the_majority_class(spark):
    # Made-up hours: the label is whether the sum of four features is high.
    rng = np.random.default_rng(4)
    x = rng.uniform(size=(400, 4))
    y = (x.sum(axis=1) > 2.4).astype(float)
    rows = [(i, x[i].tolist(), float(y[i]), "train" if i < 300 else "test") for i in range(400)]
    df = spark.createDataFrame(rows, "t long, f array<double>, label double, split string")
    from pyspark.ml.functions import array_to_vector
    df = df.select("t", array_to_vector("f").alias("features"), "label", "split")
    model = B.fit(df.where("split = 'train'"), dict(B.BASELINE, n_estimators=20))
    pred = B.predict(model, df.where("split = 'test'")).toPandas()
    accuracy = (pred.y_pred == pred.y_true).mean()
    majority = max(pred.y_true.mean(), 1 - pred.y_true.mean())
    assert accuracy > majority


def test_prediction_report_requires_prediction_columns(spark, tmp_path):
    # A made-up prediction table without the probability column.
    spark.createDataFrame([(1, "gbt", "test", 0, 0, 0)],
                          "run_id long, model string, split string, sample_index long, y_true tinyint, y_pred tinyint") \
        .write.parquet(str(tmp_path / "score_runs.parquet"))
    with pytest.raises(ValueError, match="prob_congestion"):
        JB.prediction_report_job(spark, str(tmp_path), str(tmp_path / "out")).collect()
