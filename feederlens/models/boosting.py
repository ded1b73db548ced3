"""Gradient-boosted trees on hourly meter features.

One feature vector per hour holds every meter's scaled value in meter-code
order; the label says whether the hour was congested. ``models.trees`` fits them with
the meters spread over tasks. Cross-validation folds and search trials are independent
fits, submitted concurrently from a thread pool so the cluster stays busy.

Parameters have their usual meaning for boosted trees: ``min_child_weight`` is the least
sum of second gradients on either side of a split, ``gamma`` the least gain of a split,
and ``colsample_bytree`` the share of the meters that a tree may use.
"""

from __future__ import annotations

import concurrent.futures as cf
import math
import random
import threading
from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederlens.models.trees import BinnedHours, BoostedTrees
from feederlens.operators import evaluation as E
from feederlens.operators.splits import stratified_folds

BASELINE = {"max_depth": 6, "learning_rate": 0.1, "n_estimators": 100, "subsample": 0.8,
            "colsample_bytree": 0.8, "min_child_weight": 1, "gamma": 0.0}
PRESET = {"max_depth": 7, "learning_rate": 0.05, "n_estimators": 200, "subsample": 0.9,
          "colsample_bytree": 0.85, "min_child_weight": 1, "gamma": 1.0}
SEED = 42
# Feature values in a partition of a fit: as few as this, up to PARTS partitions; beyond them, at most as many as that.
VALUES, PARTS = (1 << 20, 1 << 26), 8
SEARCHED = ("max_depth", "learning_rate", "subsample", "colsample_bytree", "min_child_weight", "gamma")


def hour_features(scaled: DataFrame, value_col: str = "scaled") -> DataFrame:
    """t, features (vector over meters in code order), label (double), split."""
    per_t = scaled.groupBy("t").agg(
        F.array_sort(F.collect_list(F.struct(F.col("meter"), F.col(value_col).alias("v")))).alias("cells"),
        F.first("label").alias("label"), F.first("split").alias("split"))
    return per_t.select("t", array_to_vector(F.transform("cells", lambda c: c["v"])).alias("features"),
                        F.col("label").cast("double").alias("label"), "split")


def feature_names(scaled: DataFrame) -> list[str]:
    """Meter codes in feature order (one name per feature, collected as metadata)."""
    return [r["meter"] for r in scaled.select("meter").distinct().orderBy("meter").collect()]


def packed(train: DataFrame, n_rows: int) -> DataFrame:
    """The hours in time order, in few partitions.

    Each partition sends a piece of every block of meters, however few its hours are. So
    partitions left over from joins cost far more than the hours.
    """
    first = train.select("features").first()
    values = n_rows * first["features"].size if first else 0
    parts = 1 + max(min(values // VALUES[0], PARTS - 1), values // VALUES[1])
    return train.repartitionByRange(int(parts), "t").sortWithinPartitions("t")


class TrainingHours:
    """Hours that several models are fitted to, maybe at once: they are binned by the first fit, for all."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._binned: BinnedHours | None = None
        self._lock = threading.Lock()

    def binned(self) -> BinnedHours:
        with self._lock:
            if self._binned is None:
                rows = packed(self.rows, self.rows.count()).cache()
                self._binned = BinnedHours.of(rows)
                rows.unpersist()
            return self._binned

    def release(self) -> None:
        if self._binned is not None:
            self._binned.held.unpersist()
            self._binned = None


def fit(train: DataFrame | TrainingHours, params: dict, seed: int = SEED) -> BoostedTrees:
    """A model of the training hours; how they are partitioned makes no difference to it."""
    if isinstance(train, TrainingHours):
        return train.binned().fit(params, seed)
    hours = TrainingHours(train)
    model = fit(hours, params, seed)
    hours.release()
    return model


def predict(model: BoostedTrees, df: DataFrame) -> DataFrame:
    """t, y_true, y_proba (probability of class 1), y_pred (y_proba above 0.5), split."""
    p1 = F.col("y_proba")
    return model.scored(df, "y_proba").select("t", F.col("label").cast("tinyint").alias("y_true"), p1,
                                              F.when(p1 > 0.5, 1).otherwise(0).cast("tinyint").alias("y_pred"), "split")


def _scores(pred: DataFrame) -> dict:
    conf = E.confusion(pred, [])
    w = E.weighted_f1(conf, []).first()
    m = E.metrics_from_confusion(conf, []).first()
    return {"weighted_f1": float(w["weighted_f1"]), "f1": float(m["f1"]), "accuracy": float(m["accuracy"]),
            "precision": float(m["precision"]), "recall": float(m["recall"]), "n": int(m["n"])}


def cross_validate(train: DataFrame, params: dict, k: int = 5, seed: int = SEED,
                   parallelism: int = 5) -> list[dict]:
    """Weighted F1 on each of k unshuffled stratified folds (contiguous within each class)."""
    folds = stratified_folds(train.select("t", "label"), k).select("t", "fold").cache()
    data = train.join(folds, "t").cache()

    def one(i: int) -> dict:
        model = fit(data.where(F.col("fold") != i), params, seed)
        s = _scores(predict(model, data.where(F.col("fold") == i)))
        return {"fold": i, "n": s["n"], "weighted_f1": s["weighted_f1"]}

    with cf.ThreadPoolExecutor(max_workers=max(1, int(parallelism))) as pool:
        out = list(pool.map(one, range(k)))
    data.unpersist()
    folds.unpersist()
    return out


def sample_params(rng: random.Random, n_estimators: int = 150) -> dict:
    """One draw from the search space (log-uniform learning rate)."""
    return {
        "max_depth": rng.randint(3, 12),
        "learning_rate": math.exp(rng.uniform(math.log(0.01), math.log(0.3))),
        "subsample": rng.uniform(0.6, 1.0),
        "colsample_bytree": rng.uniform(0.6, 1.0),
        "min_child_weight": rng.randint(1, 7),
        "gamma": rng.uniform(0.0, 5.0),
        "n_estimators": int(n_estimators),
    }


def search(train: DataFrame, val: DataFrame, n_trials: int = 50, n_estimators: int = 150, k: int = 5,
           seed: int = SEED, parallelism: int = 8, on_trial=None) -> list[dict]:
    """Seeded random search maximising (cross-validated weighted F1 + validation F1) / 2.

    ``on_trial`` is called with each finished trial's record (to append it to
    a log as the search goes).
    """
    rng = random.Random(seed)
    drawn = [sample_params(rng, n_estimators) for _ in range(int(n_trials))]

    def one(i: int) -> dict:
        p = drawn[i]
        cv = cross_validate(train, p, k, seed, parallelism=1)
        cv_f1 = sum(f["weighted_f1"] for f in cv) / len(cv)
        val_f1 = _scores(predict(fit(train, p, seed), val))["f1"]
        rec = {"trial": i, **{name: p[name] for name in SEARCHED},
               "cv_f1": cv_f1, "val_f1": val_f1, "score": (cv_f1 + val_f1) / 2}
        if on_trial is not None:
            on_trial(rec)
        return rec

    with cf.ThreadPoolExecutor(max_workers=max(1, int(parallelism))) as pool:
        return list(pool.map(one, range(int(n_trials))))


def race_score(fold_f1: Sequence[float], val_f1: float | None, k: int) -> float:
    """(Mean fold score + validation F1) / 2, where a score not measured yet counts as 1, the best it can be."""
    folds = sum([*fold_f1, *[1.0] * (k - len(fold_f1))]) / k
    return (folds + (1.0 if val_f1 is None else val_f1)) / 2


def race(train: DataFrame, val: DataFrame, n_trials: int = 50, n_estimators: int = 150, k: int = 5,
         seed: int = SEED, parallelism: int = 8, on_round: Callable[[list[dict]], None] | None = None) -> list[dict]:
    """The trials of ``search``, each stopped as soon as it can't win any more.

    All trials are first scored on the validation hours. The best of them goes
    through all folds; the others follow fold by fold, as long as they would still win
    with 1 for every missing score. So the winner is the one that a full search
    finds, the earliest trial on a tie. ``on_round`` gets all trials after each round
    of fits. Returns a record per trial: its parameters, ``fold_f1`` of the folds it
    finished, ``val_f1``, ``score`` (null unless it finished all) and ``is_winner``.
    """
    rng = random.Random(seed)
    params = [sample_params(rng, n_estimators) for _ in range(int(n_trials))]
    folds = stratified_folds(train.select("t", "label"), k).select("t", "fold")
    data = train.join(folds, "t").cache()
    all_hours, without = TrainingHours(train), [TrainingHours(data.where(F.col("fold") != i)) for i in range(k)]
    trials = [{"trial": i, **{name: p[name] for name in SEARCHED}, "fold_f1": [], "val_f1": None} for i, p in enumerate(params)]

    def on_val(trial: dict) -> None:
        trial["val_f1"] = _scores(predict(fit(all_hours, params[trial["trial"]], seed), val))["f1"]

    def on_fold(trial: dict, i: int) -> float:
        model = fit(without[i], params[trial["trial"]], seed)
        return _scores(predict(model, data.where(F.col("fold") == i)))["weighted_f1"]

    def rank(trial: dict) -> tuple[float, int]:
        return race_score(trial["fold_f1"], trial["val_f1"], k), -trial["trial"]

    def report() -> None:
        if on_round is not None:
            on_round(trials)

    with cf.ThreadPoolExecutor(max_workers=max(1, int(parallelism))) as pool:
        list(pool.map(on_val, trials))
        report()
        leader = max(trials, key=rank)
        leader["fold_f1"] = list(pool.map(lambda i: on_fold(leader, i), range(k)))
        report()
        for i in range(k):
            running = [t for t in trials if t is not leader and len(t["fold_f1"]) == i and rank(t) > rank(leader)]
            for trial, f1 in zip(running, pool.map(lambda t: on_fold(t, i), running), strict=True):
                trial["fold_f1"].append(f1)
            if running:
                report()
    for hours in (all_hours, *without):
        hours.release()
    data.unpersist()
    finished = [t for t in trials if len(t["fold_f1"]) == k]
    winner = max(finished, key=rank)
    return [{**t, "score": race_score(t["fold_f1"], t["val_f1"], k) if t in finished else None, "is_winner": t is winner} for t in trials]


def best_params(trials: Sequence[dict], n_estimators: int = 200) -> dict:
    """Winning trial's parameters (earliest trial on ties), refit size ``n_estimators``."""
    best = max(trials, key=lambda r: (r["score"], -r["trial"]))
    p = {name: best[name] for name in SEARCHED}
    p["n_estimators"] = int(n_estimators)
    return p


def importances(model: BoostedTrees, names: Sequence[str], spark) -> DataFrame:
    """meter, importance (normalised, summing to 1 unless all are 0), rank by importance then code."""
    vec = model.gains()
    rows = [(names[i], float(vec[i])) for i in range(len(names))]
    df = spark.createDataFrame(rows, "meter string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("meter"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
