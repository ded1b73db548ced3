"""Plans for splits, scaling, folds, batches, feature vectors and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlens.operators import features as FE
from feederlens.operators import labels as L
from feederlens.operators import splits as SP
from feederlens.operators.graph import graph_nodes
from feederlens.plans.common import hourly
from feederlens.session import work_dir
from feederlens.sources import storage
from feederlens.sources.tables import read_table

SEED = 42
WIDTH = 24


def _labels(spark, base_dir):
    h = hourly(spark, base_dir)
    return h, L.congestion_hours(h)


def stratified_hour_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 70/15/15 split of hours keeping class shares."""
    _, lab = _labels(spark, base_dir)
    return SP.stratified_split(lab, "t", "label", SEED).select("t", "hour_ts", "label", "split")


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    h, lab = _labels(spark, base_dir)
    return SP.chronological_split(lab, h.n_hours).select("t", "hour_ts", "label", "split", "sample_index")


def date_split(spark: SparkSession, base_dir: str) -> DataFrame:
    _, lab = _labels(spark, base_dir)
    return SP.date_split(lab, "2025-03-30 23:00:00", "2025-04-03 23:00:00").select("t", "hour_ts", "label", "split")


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return SP.class_distribution(stratified_hour_split(spark, base_dir))


def validate_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    return SP.validate_splits(stratified_hour_split(spark, base_dir))


def minmax_scaler_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    h, lab = _labels(spark, base_dir)
    train = SP.stratified_split(lab, "t", "label", SEED).where(F.col("split") == "train")
    return FE.minmax_fit(h.grid(), train).select("meter", "lo", "hi")


def minmax_scaled_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    h = hourly(spark, base_dir)
    grid = h.grid()
    scaler = FE.minmax_fit(grid.where(F.col("t") < h.prefix_hours))
    return FE.minmax_transform(grid, scaler).select("meter", "t", "value", "scaled")


def _window_samples(lab: DataFrame) -> DataFrame:
    return lab.where(F.col("t") >= WIDTH).select("t", "label")


def stratified_window_split(spark: SparkSession, base_dir: str) -> DataFrame:
    _, lab = _labels(spark, base_dir)
    return SP.stratified_split(_window_samples(lab), "t", "label", SEED).select("t", "label", "split")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    _, lab = _labels(spark, base_dir)
    return SP.class_weights(_window_samples(lab))


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    h, lab = _labels(spark, base_dir)
    train = lab.where(F.col("t") < h.prefix_hours)
    return SP.stratified_folds(train, 5).select("t", "label", "fold")


def assign_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = read_table(spark, base_dir, "score_runs").distinct()
    out = SP.assign_batches(runs, ["run_id", "split"], 32, SEED, epoch=1)
    return out.select("run_id", "split", "sample_index", "eval_batch", "train_batch")


def epoch_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training batches of every network run, in every epoch it trained for."""
    samples = read_table(spark, base_dir, "score_runs").where("model = 'gcn' and split = 'train' and sample_index is not null")
    config = F.struct("started_at", F.col("config.epochs").alias("epochs"), F.col("config.batch_size").alias("batch_size"),
                      F.coalesce("config.random_state", F.lit(SEED)).alias("random_state"))
    runs = read_table(spark, base_dir, "training_runs").groupBy("run_id").agg(F.max(config).alias("c"))
    return SP.epoch_batches(samples, runs.select("run_id", "c.*"))


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    h, lab = _labels(spark, base_dir)
    return FE.feature_vectors(h.grid(), lab)


def sliding_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    h, lab = _labels(spark, base_dir)
    return FE.sliding_windows(h.grid(), lab, WIDTH)


def export_flat_windows_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Flat window lines, also written as headerless text per window split.

    Each split's folder holds part files of consecutive target hours, so no
    single task writes a split.
    """
    h, lab = _labels(spark, base_dir)
    # Lines repeat the texts of a whole window: they are joined again where they are needed, a few per task.
    texts = storage.join(out_dir, "hour_texts")
    FE.hour_texts(h.grid()).write.mode("overwrite").parquet(texts)
    lines = FE.flat_window_lines(spark.read.parquet(texts), WIDTH)
    wsplit = SP.stratified_split(_window_samples(lab), "t", "label", SEED).select("t", "split")
    split_lines = lines.join(F.broadcast(wsplit), "t")
    split_lines.write.mode("overwrite").parquet(storage.join(out_dir, "flat_window_lines"))
    # The text lines carry no hour: files follow each other in time, and so do the lines of a split in a file.
    (split_lines.sortWithinPartitions("split", "t").select("split", "line")
                .write.mode("overwrite").partitionBy("split").text(storage.join(out_dir, "flat_windows")))
    return lines


def export_flat_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_flat_windows_job(spark, base_dir, work_dir(spark, "export_flat_windows"))


def graph_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    h, lab = _labels(spark, base_dir)
    grid = h.grid()
    nodes = graph_nodes(grid, h.prefix_hours)
    frames = FE.window_frames(grid, WIDTH).join(lab.select("t", "label"), "t", "inner")
    return FE.graph_samples(frames.withColumnRenamed("xs", "xd"), nodes)


def encode_meter_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    meters = read_table(spark, base_dir, "meters")
    out = FE.encode_attributes(
        meters, ["feeder_code", "client_class", "tariff"],
        {"commissioned_on": "commissioned_s", "decommissioned_on": "decommissioned_s", "valid_from": "valid_from_s"})
    return out.select("meter_id", "feeder_code_id", "client_class_id", "tariff_id",
                      "commissioned_s", "decommissioned_s", "valid_from_s")
