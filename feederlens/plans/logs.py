"""Plans over training histories and tuning logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feederlens.operators import runs as R
from feederlens.sources.tables import read_table


def learning_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.learning_curves(read_table(spark, base_dir, "training_runs"))


def best_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.best_epoch(read_table(spark, base_dir, "training_runs"))


def tuning_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.tuning_leaderboard(read_table(spark, base_dir, "tuning_trials"), 10)


def best_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.best_trial(read_table(spark, base_dir, "tuning_trials"))
