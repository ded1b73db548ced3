"""Plans over stored per-sample predictions of model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feederlens.operators import evaluation as E
from feederlens.sources.tables import read_table

GROUP = ["run_id", "split"]


def predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored predictions, a run exported twice counted once."""
    runs = read_table(spark, base_dir, "score_runs", required=["y_true", "y_pred", "prob_congestion"])
    return runs.distinct()


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.confusion(predictions(spark, base_dir), GROUP)


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.metrics_from_confusion(E.confusion(predictions(spark, base_dir), GROUP), GROUP)


def weighted_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.weighted_f1(E.confusion(predictions(spark, base_dir), GROUP), GROUP)


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.roc_curve(predictions(spark, base_dir), GROUP)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.roc_auc(predictions(spark, base_dir), GROUP)


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.pr_curve(predictions(spark, base_dir), GROUP)


def pr_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.pr_auc(predictions(spark, base_dir), GROUP)


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.score_histogram(predictions(spark, base_dir), GROUP)


def prediction_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.prediction_diagnostics(predictions(spark, base_dir), GROUP)


def predictions_from_logits(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.predictions_from_logits(predictions(spark, base_dir), GROUP)


def weighted_cross_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.weighted_cross_entropy(predictions(spark, base_dir), ["run_id"], GROUP, 32)


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.compare_models(predictions(spark, base_dir))


def tuned_decision_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.tuned_thresholds(predictions(spark, base_dir))


def split_leakage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.split_leakage(predictions(spark, base_dir))
