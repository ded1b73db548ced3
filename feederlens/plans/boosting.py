"""Plans and jobs for the boosted-tree congestion classifier."""

from __future__ import annotations

import concurrent.futures as cf
import itertools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlens.models import boosting as B
from feederlens.models.trees import BoostedTrees
from feederlens.plans.jobs import preprocess_hourly_job
from feederlens.sources import storage
from feederlens.session import work_dir

TRIAL_SCHEMA = ("trial int, max_depth int, learning_rate double, subsample double, colsample_bytree double, "
                "min_child_weight int, gamma double, cv_f1 double, val_f1 double, score double")
RACE_SCHEMA = ("trial int, max_depth int, learning_rate double, subsample double, colsample_bytree double, "
               "min_child_weight int, gamma double, fold_f1 array<double>, val_f1 double")


def _features(spark: SparkSession, base_dir: str, out_dir: str):
    scaled = preprocess_hourly_job(spark, base_dir, out_dir)
    feats = B.hour_features(scaled)
    path = storage.join(out_dir, "features")
    feats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).cache(), B.feature_names(scaled)


def gbt_cross_validate_job(spark: SparkSession, base_dir: str, out_dir: str, params: dict | None = None,
                           k: int = 5) -> DataFrame:
    """Weighted F1 of the baseline classifier on each of k stratified folds of the train hours."""
    feats, _ = _features(spark, base_dir, out_dir)
    rows = B.cross_validate(feats.where(F.col("split") == "train"), params or B.BASELINE, k)
    return spark.createDataFrame([(r["fold"], r["n"], r["weighted_f1"]) for r in rows],
                                 "fold int, n bigint, weighted_f1 double")


def gbt_cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    return gbt_cross_validate_job(spark, base_dir, work_dir(spark, "gbt_cross_validate"))


def _trial_logger(spark: SparkSession, log_dir: str):
    def log(rec: dict) -> None:
        row = spark.createDataFrame([tuple(rec[c.split()[0]] for c in TRIAL_SCHEMA.split(", "))], TRIAL_SCHEMA)
        row.write.mode("overwrite").parquet(storage.join(log_dir, f"trial={rec['trial']:04d}"))
    return log


def gbt_search_job(spark: SparkSession, base_dir: str, out_dir: str, n_trials: int = 50,
                   n_estimators: int = 150, k: int = 5, parallelism: int = 8) -> DataFrame:
    """The logged search; each finished trial is written to the trial log at once."""
    feats, _ = _features(spark, base_dir, out_dir)
    log_dir = storage.join(out_dir, "trials")
    B.search(feats.where(F.col("split") == "train"), feats.where(F.col("split") == "val"),
             n_trials, n_estimators, k, parallelism=parallelism, on_trial=_trial_logger(spark, log_dir))
    return spark.read.schema(TRIAL_SCHEMA).parquet(log_dir).select(*[c.split()[0] for c in TRIAL_SCHEMA.split(", ")])


def racing_search_job(spark: SparkSession, base_dir: str, out_dir: str, n_trials: int = 50, n_estimators: int = 150,
                      refit_trees: int = 200, parallelism: int = 8) -> DataFrame:
    """Search tree settings, stopping each trial once it can't win; refit the winner on the train hours.

    Writes the trials after every round of fits under ``rounds``, so that a long
    search can be followed, then ``trials``, the refit ``model``, and its train and
    validation scores as ``metrics.json``. Returns the trials.
    """
    feats, _ = _features(spark, base_dir, out_dir)
    train, val = (feats.where(F.col("split") == split).cache() for split in ("train", "val"))
    rounds = itertools.count()
    table = lambda trials, schema: spark.createDataFrame([tuple(t[c.split()[0]] for c in schema.split(", ")) for t in trials], schema)
    log = lambda trials: table(trials, RACE_SCHEMA).write.parquet(storage.join(out_dir, "rounds", f"round={next(rounds):03d}"))
    trials = B.race(train, val, n_trials, n_estimators, parallelism=parallelism, on_round=log)
    params = dict(next(t for t in trials if t["is_winner"]), n_estimators=refit_trees)
    model = B.fit(train, params)
    model.save(spark, storage.join(out_dir, "model"))
    report = {"params": {name: params[name] for name in (*B.SEARCHED, "n_estimators")},
              "splits": {name: B._scores(B.predict(model, part)) for name, part in (("train", train), ("val", val))}}
    storage.write_text(spark, storage.join(out_dir, "metrics.json"), json.dumps(report, sort_keys=True))
    path = storage.join(out_dir, "trials")
    table(trials, f"{RACE_SCHEMA}, score double, is_winner boolean").write.parquet(path)
    return spark.read.parquet(path)


def short_racing_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """A racing search that takes minutes: 12 settings of 12 trees, the winner refit with 50."""
    return racing_search_job(spark, base_dir, work_dir(spark, "racing_search"), n_trials=12, n_estimators=12, refit_trees=50)


def gbt_baseline_job(spark: SparkSession, base_dir: str, out_dir: str, n_trials: int = 50,
                     search_trees: int = 150, refit_trees: int = 200, parallelism: int = 8) -> DataFrame:
    """Baseline fit, search, refit of the winner on train, and scoring of every split.

    Writes per-split predictions, the two-class probability table, feature
    importances, the trial log, the saved model and a JSON metrics report;
    returns the test predictions (t, y_true, y_pred, y_proba).
    """
    feats, names = _features(spark, base_dir, out_dir)
    train = feats.where(F.col("split") == "train")
    val = feats.where(F.col("split") == "val")
    log_dir = storage.join(out_dir, "trials")
    with cf.ThreadPoolExecutor(max_workers=1) as pool:
        baseline = pool.submit(B.fit, train, B.BASELINE)
        trials = B.search(train, val, n_trials, search_trees, parallelism=parallelism,
                          on_trial=_trial_logger(spark, log_dir)) if n_trials > 0 else []
        params = B.best_params(trials, refit_trees) if trials else dict(B.PRESET, n_estimators=refit_trees)
        model = B.fit(train, params)
    base_train = B._scores(B.predict(baseline.result(), train))
    model.save(spark, storage.join(out_dir, "model"))
    preds = B.predict(model, feats)
    pred_path = storage.join(out_dir, "predictions")
    preds.write.mode("overwrite").partitionBy("split").parquet(pred_path)
    preds = spark.read.parquet(pred_path)
    preds.select("split", "t", (1 - F.col("y_proba")).alias("prob_normal"), F.col("y_proba").alias("prob_congestion")) \
        .write.mode("overwrite").parquet(storage.join(out_dir, "probabilities"))
    B.importances(model, names, spark).write.mode("overwrite").parquet(storage.join(out_dir, "importances"))
    report = {"params": params, "baseline_train": base_train,
              "splits": {s: B._scores(preds.where(F.col("split") == s)) for s in ("train", "val", "test")}}
    storage.write_text(spark, storage.join(out_dir, "metrics.json"), json.dumps(report, sort_keys=True))
    return preds.where(F.col("split") == "test").select("t", "y_true", "y_pred", "y_proba")


def gbt_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return gbt_baseline_job(spark, base_dir, work_dir(spark, "gbt_baseline_job"))


def gbt_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return gbt_search_job(spark, base_dir, work_dir(spark, "gbt_search"))


def preset_importance_job(spark: SparkSession, base_dir: str, out_dir: str, params: dict | None = None) -> DataFrame:
    """Which meters drive the classifier with the preset settings; also stored under ``out_dir``."""
    feats, names = _features(spark, base_dir, out_dir)
    model = B.fit(feats.where(F.col("split") == "train"), params or B.PRESET)
    path = storage.join(out_dir, "importances")
    B.importances(model, names, spark).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("meter", "importance", "rank")


def preset_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return preset_importance_job(spark, base_dir, work_dir(spark, "preset_importance"))


def feature_importance_job(spark: SparkSession, base_dir: str, out_dir: str, **kwargs) -> DataFrame:
    """Importances of the refit model written by the baseline job."""
    gbt_baseline_job(spark, base_dir, out_dir, **kwargs)
    return spark.read.parquet(storage.join(out_dir, "importances")).select("meter", "importance", "rank")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_importance_job(spark, base_dir, work_dir(spark, "feature_importance"))


def load_model(path: str) -> BoostedTrees:
    return BoostedTrees.load(SparkSession.active(), path)


def gbt_preset_pipeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tree pipeline without the search: baseline fit, preset refit (200 trees), test scores."""
    return gbt_baseline_job(spark, base_dir, work_dir(spark, "gbt_preset_pipeline"), n_trials=0)
