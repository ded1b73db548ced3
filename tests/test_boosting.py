"""The tree search, cross-validation, scoring and stored models, with few and small trees."""

import json

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from feederlens.models import boosting as B
from feederlens.models import trees
from feederlens.plans import boosting


@pytest.fixture
def scores(monkeypatch):
    """Made-up scores per trial: validation F1, then one for each of three folds; a fit only names its trial and fold."""
    table = [(0.5, [0.9, 0.9, 0.9]), (0.8, [0.7, 0.9, 0.8]), (0.8, [0.9, 0.4, 0.9]), (0.79, [1.0, 1.0, 1.0]), (0.8, [0.8, 1.0, 1.0]), (0.8, [1.0, 0.8, 1.0]), (0.1, [1.0] * 3)]
    drawn = iter(range(len(table)))
    monkeypatch.setattr(B, "sample_params", lambda rng, n: {**dict.fromkeys(B.SEARCHED, 0), "number": next(drawn)})
    monkeypatch.setattr(B, "fit", lambda data, params, seed: params["number"])
    monkeypatch.setattr(B, "predict", lambda number, data: (number, data))

    def score(pred):
        number, data = pred
        fold = None if "fold" not in data.columns else data.first()["fold"]
        return {"f1": table[number][0], "weighted_f1": None if fold is None else table[number][1][fold]}

    monkeypatch.setattr(B, "_scores", score)
    return table


def test_a_race_has_the_winner_of_a_full_search(spark, scores):
    hours = spark.createDataFrame([(t, t % 2) for t in range(12)], "t long, label int")
    rounds = []
    trials = B.race(hours, hours, len(scores), k=3, on_round=lambda now: rounds.append(sum(len(t["fold_f1"]) for t in now)))
    full = [(sum(folds) / 3 + val) / 2 for val, folds in scores]
    assert [t["trial"] for t in trials if t["is_winner"]] == [full.index(max(full))] == [3]
    best = max(full)
    for t, (val, folds), score in zip(trials, scores, full, strict=True):
        done = len(t["fold_f1"])
        assert t["val_f1"] == val and t["fold_f1"] == folds[:done]
        assert t["score"] == (pytest.approx(score) if done == 3 else None)
        assert done == 3 or B.race_score(folds[:done], val, 3) <= best
    assert [len(t["fold_f1"]) for t in trials] == [0, 3, 2, 3, 3, 3, 0]
    assert rounds == sorted(rounds) and rounds[0] == 0


def test_a_racing_search_logs_its_rounds_and_refits_the_winner(spark, sf001, tmp_path):
    trials = boosting.racing_search_job(spark, sf001, str(tmp_path), n_trials=2, n_estimators=1, refit_trees=2).collect()
    assert sorted(t.trial for t in trials) == [0, 1] and sum(t.is_winner for t in trials) == 1
    assert all(0 <= f <= 1 for t in trials for f in [*t.fold_f1, t.val_f1])
    assert spark.read.parquet(str(tmp_path / "rounds")).select("round").distinct().count() >= 2
    report = json.loads((tmp_path / "metrics.json").read_text())
    assert set(report["splits"]) == {"train", "val"} and boosting.load_model(str(tmp_path / "model")).getNumTrees == 2


def test_folds_cover_the_train_hours_and_score_between_0_and_1(spark, sf001, tmp_path):
    folds = boosting.gbt_cross_validate_job(spark, sf001, str(tmp_path), dict(B.BASELINE, n_estimators=1)).orderBy("fold").collect()
    train = spark.read.parquet(str(tmp_path / "features")).where("split = 'train'").count()
    assert [r.fold for r in folds] == [0, 1, 2, 3, 4] and sum(r.n for r in folds) == train
    assert max(r.n for r in folds) - min(r.n for r in folds) <= 2 and all(0 <= r.weighted_f1 <= 1 for r in folds)


def test_the_pipeline_scores_every_test_hour(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(B, "BASELINE", dict(B.BASELINE, n_estimators=1))
    out = boosting.gbt_baseline_job(spark, sf001, str(tmp_path), n_trials=0, refit_trees=2)
    feats = spark.read.parquet(str(tmp_path / "features"))
    assert out.join(feats.where("split = 'test'"), "t").where(F.col("y_true") == F.col("label")).count() == out.count() == feats.where("split = 'test'").count()
    assert out.where("y_proba < 0 or y_proba > 1 or y_pred != int(y_proba > 0.5)").isEmpty()
    model = boosting.load_model(str(tmp_path / "model"))
    again = B.predict(model, feats.where("split = 'test'")).select("t", "y_proba")
    assert again.exceptAll(out.select("t", "y_proba")).isEmpty()


def test_a_model_does_not_depend_on_how_its_hours_are_partitioned(spark):
    # Made-up hours: a high first value means congestion, mostly.
    hours = spark.range(120).selectExpr("id as t", "array(id * 7 % 120, id * 31 % 17, id % 5) as x", "double(id * 7 % 120 > 90 or id % 11 = 0) as label")
    hours = hours.select("t", array_to_vector(F.col("x").cast("array<double>")).alias("features"), "label")
    few, many = (B.fit(hours.repartition(n), dict(B.BASELINE, n_estimators=3)) for n in (1, 30))
    assert few.toDebugString.split("\n")[1:] == many.toDebugString.split("\n")[1:]
    assert B.packed(hours.repartition(30), 120).rdd.getNumPartitions() == 1


def test_trees_find_the_deciding_meter_among_many_whichever_task_holds_it(spark):
    # Made-up hours of 700 meters: only meter 600 tells whether an hour is congested, and meter 650 is its copy.
    values = "transform(sequence(0, 699), i -> double(if(i in (600, 650), id * 37 % 200, (id * (i + 3)) % 11)))"
    hours = spark.range(200).selectExpr("id as t", f"{values} as x", "double(id * 37 % 200 >= 150) as label", "'test' as split")
    hours = hours.withColumn("features", array_to_vector("x"))
    model = B.fit(hours, dict(B.BASELINE, n_estimators=12, colsample_bytree=1.0))
    assert model.gains()[600] == pytest.approx(1) and model.getNumTrees == 12
    assert B.predict(model, hours).where("y_pred != y_true").isEmpty()
    largest = trees.binned(hours).selectExpr("max(length(bins) + length(cuts))").first()[0]
    assert largest <= trees.BLOCK * (200 + 8 * trees.BINS)


def test_no_split_gains_more_than_the_highest_gain():
    rng = np.random.default_rng(3)
    sides = (np.arange(1, 255)[:, None] >> np.arange(8)) & 1
    worth = lambda g, h: g ** 2 / (h + trees.RIDGE) / 2
    for _ in range(50):
        g, h = weights = np.stack([rng.normal(size=8), rng.uniform(0.01, 0.25, 8)])
        gains = worth(sides @ g, sides @ h) + worth((1 - sides) @ g, (1 - sides) @ h) - worth(g.sum(), h.sum())
        assert trees.highest_gain(weights) == pytest.approx(max(gains.max(), 0))


def test_no_task_looks_for_splits_that_cannot_be_worth_it():
    label = np.arange(40) % 4 == 0
    params = dict(B.PRESET, n_estimators=3, gamma=20.0)
    nodes = list(trees.grow(None, label.astype(float), 5, params, 1))
    assert [(tree, node, feature) for tree, node, feature, *_ in nodes] == [(0, 1, -1), (1, 1, -1), (2, 1, -1)]


def test_a_race_bins_the_hours_of_a_fold_once_for_all_trials(spark, monkeypatch):
    # Made-up hours: a high first value means congestion.
    hours = spark.range(60).selectExpr("id as t", "array(double(id * 7 % 60), double(id % 5)) as x", "double(id * 7 % 60 > 40) as label", "'train' as split")
    hours = hours.withColumn("features", array_to_vector("x")).cache()
    calls, binned = [], trees.binned
    monkeypatch.setattr(trees, "binned", lambda rows: calls.append(1) or binned(rows))
    trials = B.race(hours, hours, n_trials=4, n_estimators=1, k=2)
    assert len(trials) == 4 and len(calls) == 3
