"""End-to-end checks on a planted fixture and on the failure cases.

The readings are made up for the test: twelve meters at 15-minute steps over
60 days, from a fixed seed.
"""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from feederlens.operators import features as FE
from feederlens.operators import graph as G
from feederlens.operators import splits as SP
from feederlens.plans import graph as GP
from feederlens.plans import hourly as HP
from feederlens.sources.schemas import METER_READINGS
from feederlens.sources.tables import read_table


def _planted_rows():
    rng = np.random.default_rng(42)
    steps = 60 * 96
    t0 = dt.datetime(2025, 1, 1)
    hours = np.arange(steps) / 4.0
    curve_a = 50 + 30 * np.sin(2 * np.pi * hours / 24)
    curve_b = 40 + 25 * np.sin(2 * np.pi * (hours - 8) / 24) ** 3
    series = {}
    for i in range(4):
        series[f"MT_A{i}"] = curve_a * (1 + 0.1 * i) + rng.normal(scale=1.0, size=steps)
        series[f"MT_B{i}"] = curve_b * (1 + 0.1 * i) + rng.normal(scale=1.0, size=steps)
    series["MT_MIRROR"] = 200 - curve_a + rng.normal(scale=1.0, size=steps)
    series["MT_NOISE"] = rng.normal(loc=20, scale=5, size=steps)
    series["MT_ZERO"] = np.zeros(steps)
    late = np.zeros(steps)
    late[int(steps * 0.8):] = 10 + rng.normal(size=steps - int(steps * 0.8))
    series["MT_LATE"] = late
    rows = []
    for name, values in series.items():
        for k in range(steps):
            if name == "MT_A1" and 499 <= k < 503:
                continue  # hour 125 (its :00, :15, :30 and :45 readings) is missing
            kw = None if (name == "MT_B2" and k % 997 == 0) else round(float(values[k]), 3)
            ts = t0 + dt.timedelta(minutes=15 * (k + 1))
            rows.append((name if k % 50 else f" {name.lower()}\t", ts, kw, "A", ts + dt.timedelta(minutes=7)))
    return rows


@pytest.fixture(scope="module")
def planted(spark):
    folder = tempfile.mkdtemp(prefix="planted-")
    spark.createDataFrame(_planted_rows(), METER_READINGS).write.parquet(os.path.join(folder, "meter_readings.parquet"))
    return folder


def test_planted_graph(spark, planted):
    nodes = {r["meter"] for r in GP.graph_nodes(spark, planted).collect()}
    assert "MT_ZERO" not in nodes and "MT_LATE" not in nodes and len(nodes) == 10
    edges = {(r["src_meter"], r["dst_meter"]) for r in GP.correlation_edges(spark, planted).collect()}
    a = {f"MT_A{i}" for i in range(4)}
    b = {f"MT_B{i}" for i in range(4)}
    assert {p for p in edges if set(p) <= a} and all(set(p) <= a or set(p) <= b for p in edges)
    assert len(edges) == 12
    comps = GP.connected_components(spark, planted).collect()
    by_meter = {r["meter"]: (r["component"], r["size"]) for r in comps}
    assert by_meter["MT_A0"][1] == 4 and by_meter["MT_B0"][1] == 4
    assert by_meter["MT_MIRROR"][1] == 1 and by_meter["MT_NOISE"][1] == 1
    degrees = GP.node_degrees(spark, planted).collect()
    assert sum(r["degree"] for r in degrees) == 2 * len(edges)


def test_planted_grid_and_labels(spark, planted):
    grid = HP.fill_hour_gaps(spark, planted)
    n_hours = 60 * 24 + 1  # 00:15 on day 1 through 00:00 on day 61
    assert grid.count() == 12 * n_hours
    missing = grid.where((F.col("meter") == "MT_A1") & (F.col("value") == 0.0)).count()
    assert missing >= 1
    labels = HP.congestion_hours(spark, planted)
    assert labels.count() == n_hours and labels.where("label = 1").count() > 0


def test_strict_validation_names_the_split(spark):
    df = spark.createDataFrame([(i, "train", 0) for i in range(10)] + [(10 + i, "val", i % 2) for i in range(6)],
                               "t long, split string, label int")
    with pytest.raises(ValueError, match="train"):
        SP.validate_splits(df, strict=True)


def test_graph_without_edge_fails(spark):
    edges = spark.createDataFrame([], "src_id int, dst_id int, r float")
    with pytest.raises(ValueError):
        G.edge_index(edges)


def test_node_without_series_is_named(spark):
    series = spark.createDataFrame([("MT_1", 0, 1.0)], "meter string, t long, value double")
    nodes = spark.createDataFrame([(0, "MT_1"), (1, "MT_9")], "node_id int, meter string")
    with pytest.raises(ValueError, match="MT_9"):
        FE.restrict_to_nodes(series, nodes)


def test_missing_prediction_column_fails(spark, tmp_path):
    spark.createDataFrame([(1, 0)], "run_id long, y_true int").write.parquet(str(tmp_path / "preds.parquet"))
    with pytest.raises(ValueError, match="prob_congestion"):
        read_table(spark, str(tmp_path), "preds", required=["y_true", "y_pred", "prob_congestion"])
