"""Training histories and tuning logs: curves, checkpoints, leaderboards, winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def learning_curves(runs: DataFrame) -> DataFrame:
    """One row per run and epoch with train/val loss and F1; missing values stay null."""
    e = runs.select("run_id", F.explode("epochs").alias("e"))
    return e.select("run_id", F.col("e.epoch").alias("epoch"),
                    F.col("e.train.loss").alias("train_loss"), F.col("e.val.loss").alias("val_loss"),
                    F.col("e.train.f1").alias("train_f1"), F.col("e.val.f1").alias("val_f1"))


def best_epoch(runs: DataFrame) -> DataFrame:
    """Per run: epoch count and the first epoch with the best validation F1.

    Computed inside each row with array functions; no shuffle.
    """
    scored = F.filter("epochs", lambda e: e["val"]["f1"].isNotNull())
    best = F.array_max(F.transform(scored, lambda e: e["val"]["f1"]))
    first = F.array_min(F.transform(F.filter(scored, lambda e: e["val"]["f1"] == best), lambda e: e["epoch"]))
    return runs.select("run_id", F.size("epochs").cast("int").alias("n_epochs"),
                       first.cast("int").alias("best_epoch"), best.alias("best_val_f1"))


def tuning_leaderboard(trials: DataFrame, k: int = 10, model: str = "gcn") -> DataFrame:
    """Top k trials per study by test F1, test recall, train F1 (nulls last), then trial."""
    rows = trials.where(F.col("model") == model)
    w = Window.partitionBy("study").orderBy(
        F.col("test_metrics.f1").desc_nulls_last(), F.col("test_metrics.recall").desc_nulls_last(),
        F.col("train_metrics.f1").desc_nulls_last(), F.col("trial").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= int(k))
    return ranked.select("study", "rank", "trial_id", "trial",
                         F.col("params.hidden_channels").alias("hidden_channels"),
                         F.col("params.num_layers").alias("num_layers"),
                         F.col("params.dropout").alias("dropout"),
                         F.col("test_metrics.f1").alias("test_f1"),
                         F.col("test_metrics.recall").alias("test_recall"),
                         F.col("train_metrics.f1").alias("train_f1"))


def trial_score() -> F.Column:
    """Trees: mean of cross-validated and validation F1; networks: test F1."""
    return (F.when(F.col("model") == "gbt", (F.col("cv_f1") + F.col("val_f1")) / 2)
             .when(F.col("model") == "gcn", F.col("test_metrics.f1")))


def best_trial(trials: DataFrame) -> DataFrame:
    """Per study the highest score, the smallest trial number among ties."""
    scored = trials.withColumn("score", trial_score()).where(F.col("score").isNotNull())
    best = scored.groupBy("study").agg(F.max(F.struct(
        F.col("score"), (-F.col("trial")).alias("neg_trial"), F.col("trial_id"), F.col("trial"),
        F.col("model"))).alias("b"))
    return best.select("study", F.col("b.model").alias("model"), F.col("b.trial_id").alias("trial_id"),
                       F.col("b.trial").alias("trial"), F.col("b.score").alias("score"))
