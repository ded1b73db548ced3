"""Declared schemas of the input tables, so no read ever infers types."""

from __future__ import annotations

from pyspark.sql import types as T

METRICS = T.StructType([
    T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
])

METER_READINGS = T.StructType([
    T.StructField("meter_code", T.StringType()),
    T.StructField("reading_ts", T.TimestampNTZType()),
    T.StructField("kw", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

METERS = T.StructType([
    T.StructField("meter_id", T.LongType()),
    T.StructField("meter_code", T.StringType()),
    T.StructField("feeder_code", T.StringType()),
    T.StructField("client_class", T.StringType()),
    T.StructField("tariff", T.StringType()),
    T.StructField("contracted_kw", T.DoubleType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("decommissioned_on", T.DateType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("legacy_export", T.BooleanType()),
    T.StructField("notes", T.StringType()),
])

LEGACY_LOAD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCORE_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("sample_index", T.LongType()),
    T.StructField("sample_ts", T.TimestampNTZType()),
    T.StructField("y_true", T.ByteType()),
    T.StructField("y_pred", T.ByteType()),
    T.StructField("prob_congestion", T.DoubleType()),
    T.StructField("logit_normal", T.DoubleType()),
    T.StructField("logit_congestion", T.DoubleType()),
])

TRIAL_PARAMS = T.StructType([
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()),
    T.StructField("min_child_weight", T.IntegerType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("hidden_channels", T.IntegerType()),
    T.StructField("num_layers", T.IntegerType()),
    T.StructField("dropout", T.DoubleType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("batch_size", T.IntegerType()),
])

TUNING_TRIALS = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("study", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("trial", T.IntegerType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("params", TRIAL_PARAMS),
    T.StructField("cv_f1", T.DoubleType()),
    T.StructField("val_f1", T.DoubleType()),
    T.StructField("train_metrics", METRICS),
    T.StructField("val_metrics", METRICS),
    T.StructField("test_metrics", METRICS),
])

RUN_CONFIG = T.StructType([
    T.StructField("in_channels", T.IntegerType()),
    T.StructField("hidden_channels", T.IntegerType()),
    T.StructField("num_gcn_layers", T.IntegerType()),
    T.StructField("dropout", T.DoubleType()),
    T.StructField("num_classes", T.IntegerType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("weight_decay", T.DoubleType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("max_train_batches", T.IntegerType()),
    T.StructField("random_state", T.IntegerType()),
])

EPOCH = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("train", METRICS),
    T.StructField("val", METRICS),
])

TRAINING_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("config", RUN_CONFIG),
    T.StructField("class_weights", T.ArrayType(T.DoubleType())),
    T.StructField("epochs", T.ArrayType(EPOCH)),
    T.StructField("test_metrics", METRICS),
])

CLEAN_READINGS = T.StructType([
    T.StructField("meter", T.StringType()),
    T.StructField("reading_ts", T.TimestampNTZType()),
    T.StructField("kw", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

TABLES = {
    "meter_readings": METER_READINGS,
    "meters": METERS,
    "legacy_load_lines": LEGACY_LOAD_LINES,
    "score_runs": SCORE_RUNS,
    "tuning_trials": TUNING_TRIALS,
    "training_runs": TRAINING_RUNS,
}
