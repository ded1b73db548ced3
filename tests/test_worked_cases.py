"""Small worked cases with known answers. All inputs here are made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feederlens.functions.quantiles import exact_quantiles
from feederlens.functions.ranking import bucketed_rank, time_bucket
from feederlens.operators import evaluation as E
from feederlens.operators import features as FE
from feederlens.operators import correlation as R
from feederlens.operators import graph as G
from feederlens.operators import labels as L
from feederlens.operators.components import connected_components
from feederlens.operators.hourly import hourly_data
from feederlens.sources import legacy as LG
from feederlens.sources.readings import clean_readings
from feederlens.sources.schemas import METER_READINGS

T0 = dt.datetime(2025, 3, 10, 0, 0)


def readings(spark, rows):
    return spark.createDataFrame(rows, METER_READINGS)


def test_hourly_mean_counts_null_as_zero_and_fills_gaps(spark):
    at = lambda m: T0 + dt.timedelta(minutes=m)
    rows = [("MT_1", at(15), 2.0, "A", at(20)), ("MT_1", at(30), None, "A", at(35)),
            ("MT_1", at(45), 4.0, "A", at(50)), ("MT_1", at(60), 8.0, "A", at(65)),
            ("MT_1", at(180), 1.0, "A", at(185))]
    h = hourly_data(clean_readings(readings(spark, rows)))
    grid = sorted((r["t"], r["value"]) for r in h.grid().collect())
    assert grid == [(0, 2.0), (1, 8.0), (2, 0.0), (3, 1.0)]


def test_latest_version_wins_then_actual_then_larger(spark):
    at = lambda m: T0 + dt.timedelta(minutes=m)
    rows = [(" mt_1\t", at(15), 5.0, "E", at(20)), ("MT_1", at(15), 6.0, "A", at(90)),
            ("MT_1", at(15), 7.0, "E", at(90)), ("MT_1", at(15), float("nan"), "A", at(90)),
            ("MT_1", at(15), 6.0, "A", at(90))]
    out = clean_readings(readings(spark, rows)).collect()
    assert len(out) == 1 and out[0]["meter"] == "MT_1" and out[0]["kw"] == 6.0 and out[0]["quality"] == "A"


def test_percentile_threshold_and_strict_labels(spark):
    totals = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 10.0)], "t long, load_total double")
    thr = L.percentile_threshold(totals, F.lit(3), 0.95)
    out = totals.select("t", thr.alias("thr"), L.label_above(F.col("load_total"), thr).alias("label")).orderBy("t")
    rows = out.collect()
    assert rows[0]["thr"] == pytest.approx(9.2)
    assert [r["label"] for r in rows] == [0, 0, 1]
    flat = spark.createDataFrame([(i, 5.0) for i in range(3)], "t long, load_total double")
    thr2 = L.percentile_threshold(flat, F.lit(3), 0.95)
    assert flat.select(L.label_above(F.col("load_total"), thr2).alias("l")).where("l = 1").count() == 0


def test_sliding_window_offsets(spark):
    grid = spark.createDataFrame([("m", t, float(10 + t)) for t in range(5)], "meter string, t long, value double")
    labels = spark.createDataFrame([(t, 0) for t in range(5)], "t long, label int")
    out = sorted((r["t"], list(r["x"]), r["y_next"]) for r in FE.sliding_windows(grid, labels, 3).collect())
    assert out == [(3, [10.0, 11.0, 12.0], 13.0), (4, [11.0, 12.0, 13.0], 14.0)]


def test_minmax_scaling_zero_range(spark):
    fit = spark.createDataFrame([("a", 0, 1.0), ("a", 1, 2.0), ("b", 0, 3.0), ("b", 1, 3.0)],
                                "meter string, t long, value double")
    scaler = FE.minmax_fit(fit)
    apply = spark.createDataFrame([("a", 2, 3.0), ("b", 2, 3.0), ("b", 3, 5.0)], "meter string, t long, value double")
    got = sorted((r["meter"], r["t"], r["scaled"]) for r in FE.minmax_transform(apply, scaler).collect())
    assert got == [("a", 2, 2.0), ("b", 2, 0.0), ("b", 3, 2.0)]


def test_legacy_decimal_comma_and_empty_cell(spark):
    lines = spark.createDataFrame(
        [("f.txt", 1, '"";"MT_001";"MT_002"\r'), ("f.txt", 2, '"2011-01-01 00:15:00";2,5;\r'),
         ("f.txt", 3, '"2011-01-01 00:30:00";ERR;1,234,5'), ("f.txt", 4, "")],
        "file_name string, line_no long, line string")
    cells = LG.parse_cells(lines)
    got = {(r["meter"], r["reading_ts"].minute): r["kw"] for r in LG.legacy_readings(cells).collect()}
    assert got == {("MT_001", 15): 2.5, ("MT_002", 15): None}
    assert sorted(r["raw"] for r in LG.quarantined_cells(cells).collect()) == ["1,234,5", "ERR"]


def test_auc_worked_case(spark):
    df = spark.createDataFrame([(0, 0, 0.1), (0, 0, 0.4), (1, 1, 0.4), (1, 1, 0.8)],
                               "y_true int, y_pred int, prob_congestion double").withColumn("g", F.lit(1))
    assert E.roc_auc(df, ["g"]).first()["roc_auc"] == pytest.approx(0.875)
    assert E.pr_auc(df, ["g"]).first()["pr_auc"] == pytest.approx(0.916667, abs=1e-6)


def test_metrics_worked_cases(spark):
    conf = spark.createDataFrame([(1, 4662, 0, 174, 425), (2, 10, 0, 0, 0)], "g int, tn long, fp long, fn long, tp long")
    rows = {r["g"]: r for r in E.metrics_from_confusion(conf, ["g"]).collect()}
    assert round(rows[1]["accuracy"], 4) == 0.9669 and rows[1]["precision"] == 1.0
    assert round(rows[1]["recall"], 4) == 0.7095 and round(rows[1]["f1"], 4) == 0.8301
    assert rows[2]["accuracy"] == 1.0 and rows[2]["precision"] == 0.0 and rows[2]["f1"] == 0.0


def test_planted_correlation_graph(spark):
    a = [1.0, 2.0, 3.0, 4.0]
    rows = []
    for t in range(4):
        rows += [("A", t, a[t]), ("B", t, 2 * a[t]), ("C", t, 5.0 - a[t]), ("D", t, 0.0)]
    grid = spark.createDataFrame(rows, "meter string, t long, value double")
    nodes = G.graph_nodes(grid, F.lit(4))
    assert sorted(r["meter"] for r in nodes.collect()) == ["A", "B", "C"]
    vectors = R.standardized_vectors(grid, nodes, F.lit(4))
    pairs = R.pairwise_pearson(vectors, block=2)
    g = G.CorrelationGraph(nodes, pairs)
    edges = g.edges().collect()
    assert len(edges) == 1 and {edges[0]["src_id"], edges[0]["dst_id"]} == {0, 1}
    summary = {r["parametre"]: r["valeur"] for r in G.graph_summary(nodes, g.edges(), 0.85).collect()}
    assert summary["densite"] == pytest.approx(0.3333) and summary["noeuds_isoles"] == 1.0
    assert G.correlation_summary(nodes, R.pair_totals(vectors, 2)).first()["mean_r"] == pytest.approx(-2 / 9, abs=1e-6)
    comp = connected_components(nodes.select("node_id"), g.edges())
    assert comp.select("component").distinct().count() == 2


def test_bucketed_rank_matches_row_number(spark):
    rng = np.random.default_rng(7)
    vals = [(int(i), int(rng.integers(0, 2)), int(t)) for i, t in enumerate(rng.permutation(2000))]
    df = spark.createDataFrame(vals, "id long, g int, t long").repartition(16)
    ranked = bucketed_rank(df, ["t"], time_bucket("t", 64), ["g"], name="r").collect()
    for g in (0, 1):
        ts = sorted(r["t"] for r in ranked if r["g"] == g)
        got = {r["t"]: r["r"] for r in ranked if r["g"] == g}
        assert [got[t] for t in ts] == list(range(len(ts)))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=5000), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "r double")
    qs = [0.25, 0.5, 0.75, 0.85, 0.9]
    got = exact_quantiles(df, "r", qs, bins=64)
    assert got == pytest.approx(list(np.percentile(vals, [q * 100 for q in qs])), abs=1e-12)


def test_read_load_csv_decimal_comma(spark, tmp_path):
    # A made-up two-meter file in the wide export layout.
    f = tmp_path / "loads.txt"
    f.write_text('"";"MT_001";"MT_002"\n"2011-01-01 00:15:00";2,5;\n"2011-01-01 00:30:00";0;-1,25\n')
    got = sorted((r["series_id"], r["ts"].minute, r["value"]) for r in LG.read_load_csv(spark, str(f)).collect())
    assert got == [("MT_001", 15, 2.5), ("MT_001", 30, 0.0), ("MT_002", 15, None), ("MT_002", 30, -1.25)]
    bad = tmp_path / "bad.txt"
    bad.write_text('"";"MT_001"\n"2011-01-01 00:15:00";1.234,5\n')
    with pytest.raises(ValueError):
        LG.read_load_csv(spark, str(bad))


def test_wide_files_with_other_columns_keep_their_meters(spark, tmp_path):
    # Made-up files: swapped columns, one more meter, a repeated header, carriage returns and a short line.
    (tmp_path / "a.txt").write_text('"";"MT_1";"MT_2"\n"2011-01-01 00:15:00";1;2\n')
    (tmp_path / "b.txt").write_text('"t";"MT_2";"MT_1";"MT_3"\r\n"2011-01-01 00:30:00";20;10;30;\r\n"t";"MT_2";"MT_1";"MT_3"\r\n"2011-01-01 00:45:00";200\r\n\r\n')
    got = LG.read_load_csv(spark, str(tmp_path / "*.txt"))
    want = {("MT_1", 15, 1.0), ("MT_2", 15, 2.0), ("MT_1", 30, 10.0), ("MT_2", 30, 20.0), ("MT_3", 30, 30.0), ("MT_2", 45, 200.0), ("MT_1", 45, None), ("MT_3", 45, None)}
    assert {(r.series_id, r.ts.minute, r.value) for r in got.collect()} == want and got.count() == len(want)
    assert "MT_" not in got._jdf.queryExecution().toString()
    assert LG.read_load_csv(spark, str(tmp_path / "b.txt"), "MT_3").count() == 2
    (tmp_path / "c.txt").write_text('"";"MT_1"\n"2011-01-01 00:15:00";1;2\n')
    with pytest.raises(ValueError):
        LG.read_load_csv(spark, str(tmp_path / "c.txt"))


def test_select_and_align(spark):
    df = spark.createDataFrame([("MT_1", 0), ("XX_2", 0), ("MT_3", 1)], "meter string, t long")
    assert sorted(r["meter"] for r in FE.select_series(df, "MT_", ("MT_3",)).collect()) == ["MT_1"]
    feats = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 3.0)], "t long, f double")
    labels = spark.createDataFrame([(0, 1), (2, 0)], "t long, label int")
    kept, dropped = FE.align_features_labels(feats, labels)
    assert kept.count() == 2 and [r["t"] for r in dropped.collect()] == [1]


def test_exact_quantiles_refine_crowded_bins(spark, monkeypatch):
    from feederlens.functions import quantiles as Q

    monkeypatch.setattr(Q, "REFINE_LIMIT", 50)
    rng = np.random.default_rng(9)
    # Most values crowd into a narrow range next to one far outlier, with ties.
    vals = np.concatenate([np.round(rng.normal(0.3, 1e-4, size=3000), 7), [-1.0, 1.0, 0.3, 0.3]])
    df = spark.createDataFrame([(float(v),) for v in vals], "r double")
    qs = [0.25, 0.5, 0.75, 0.85, 0.9]
    got = Q.exact_quantiles(df, "r", qs, bins=8)
    assert got == pytest.approx(list(np.percentile(vals, [q * 100 for q in qs])), abs=1e-12)


def test_wide_file_to_congestion_labels(spark, tmp_path):
    from feederlens.sources.readings import from_long

    # A made-up wide file: two meters over three hours, one empty cell.
    f = tmp_path / "loads.txt"
    lines = ['"";"MT_001";"MT_002"']
    for h in range(3):
        for q in (15, 30, 45, 60):
            stamp = dt.datetime(2011, 1, 1, h, 0) + dt.timedelta(minutes=q)
            a = "" if (h, q) == (1, 30) else f"{h + 1},5"
            lines.append(f'"{stamp:%Y-%m-%d %H:%M:%S}";{a};{10 * (h + 1)}')
    f.write_text("\n".join(lines) + "\n")
    h = hourly_data(from_long(LG.read_load_csv(spark, str(f))))
    totals = sorted((r["t"], r["load_total"]) for r in h.totals().collect())
    # Hour 0 holds 00:15-00:45 (1.5 and 10 each); hour 1 holds 01:00 from the first block too.
    assert totals[0] == (0, pytest.approx(1.5 + 10.0))
    assert len(totals) == 4
    labels = L.congestion_hours(h).collect()
    assert {r["label"] for r in labels} <= {0, 1}


def test_curves_of_one_large_run_are_spread_over_tasks(spark):
    """Made-up scores, many tied and some null or beyond 0 and 1; a run without a number is a run too."""
    rng = np.random.default_rng(12)
    score = np.concatenate([np.round(rng.random(3000), 3), rng.random(1500), [-0.5, 1.5, 1.5, 0.0, 1.0]])
    label = (rng.random(len(score)) < score).astype(int)
    rows = [(None, float(s), int(y)) for s, y in zip(score, label, strict=True)] + [(None, None, 1), (2, 0.3, 0), (2, 0.4, 0), (3, None, 1)]
    df = spark.createDataFrame(rows, "run int, prob_congestion double, y_true int").repartition(3)
    levels = np.unique(score)[::-1]
    tp = np.array([((score >= s) & (label == 1)).sum() for s in levels])
    fp = np.array([((score >= s) & (label == 0)).sum() for s in levels])
    flat = np.r_[False, (np.diff(tp, 2, prepend=0)[1:] == 0) & (np.diff(fp, 2, prepend=0)[1:] == 0), False]
    want = [(0, None, 0.0, 0.0)] + [(i + 1, s, f / fp[-1], t / tp[-1]) for i, (s, f, t) in enumerate(zip(levels[~flat], fp[~flat], tp[~flat], strict=True))]
    got = E.roc_curve(df, ["run"]).where("run is null").orderBy("point")
    assert [(r.point, r.threshold) for r in got.collect()] == [w[:2] for w in want]
    assert np.allclose([(r.fpr, r.tpr) for r in got.collect()], [w[2:] for w in want])
    precision, recall = np.r_[(tp / (tp + fp))[::-1], 1], np.r_[(tp / tp[-1])[::-1], 0]
    curve = E.pr_curve(df, ["run"]).where("run is null").orderBy("point").collect()
    assert [r.point for r in curve] == list(range(len(levels) + 1)) and np.allclose([(r.precision, r.recall) for r in curve], np.c_[precision, recall])
    numbered = df.fillna({"run": 1})
    area = {r.run: r.pr_auc for r in E.pr_auc(numbered, ["run"]).collect()}
    assert area == {1: pytest.approx(-np.trapezoid(precision, recall)), 2: None, 3: None}
    wins = np.mean([(s > score[label == 0]).mean() + (s == score[label == 0]).mean() / 2 for s in score[label == 1]])
    assert {r.run: r.roc_auc for r in E.roc_auc(numbered, ["run"]).collect()} == {1: pytest.approx(wins), 2: None, 3: None}
    # Small partitions are joined otherwise.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spread = E.score_points(df.where("run is null"), ["run"]).groupBy(F.spark_partition_id()).count().collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(spread) == 8 and max(r["count"] for r in spread) < len(levels) / 4


def test_values_decide_which_text_columns_hold_dates(spark):
    # A made-up register; one text of "almost" isn't a calendar date.
    rows = [(3, "2025-01-02", "2025-02-28", "b", None, ""), (1, None, "2025-02-30", "a", None, "2025-01-01"), (2, "1969-12-31", None, "b", None, None), (4, None, "x", " b", None, "")]
    table = spark.createDataFrame(rows, "id int, day string, almost string, name string, nothing string, blank string").repartition(3)
    got = {(r.column_name, r.id): (r.kind, r.value) for r in FE.encode_text_columns(table, "id").collect()}
    want = {"day": ("date", [None, -86400, 1735776000, None]), "almost": ("code", [0, -1, 1, 2]), "name": ("code", [0, 1, 1, 2]),
            "nothing": ("empty", [None] * 4), "blank": ("code", [0, -1, 1, 1])}
    assert got == {(c, i + 1): (kind, v) for c, (kind, values) in want.items() for i, v in enumerate(values)}
    assert FE.encode_text_columns(table.limit(0), "id").count() == 0
