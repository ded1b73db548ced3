"""An hour-ahead warning: will the next hour be congested?"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlens.operators import evaluation as E
from feederlens.operators.labels import congestion_hours
from feederlens.plans.common import hourly
from feederlens.session import work_dir
from feederlens.sources import storage

WIDTH = 24


def lagged_loads(labels: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per hour t >= ``width``: features from the ``width`` loads before it, the clock time and the weekday.

    Each hour's load is sent to the hours it can warn, so no task needs the whole series.
    """
    sent = labels.select("t", "load_total", F.explode(F.sequence(F.lit(1), F.lit(width))).alias("lag"))
    past = (sent.groupBy((F.col("t") + F.col("lag")).alias("t"))
                .agg(F.array_sort(F.collect_list(F.struct("lag", "load_total"))).alias("past")))
    one_of = lambda value, n: F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: (i == value).cast("double"))
    features = F.concat(F.transform("past", lambda p: p["load_total"]), one_of(F.hour("hour_ts"), 24), one_of(F.weekday("hour_ts"), 7))
    return (labels.join(past, "t").where(F.col("t") >= width)
                  .select("t", "hour_ts", array_to_vector(features).alias("features"), F.col("label").cast("double").alias("label")))


def congestion_forecast_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Fit the forecast on the first 70 % of hours and warn for the last 15 %.

    Stores the model, the forecasts and a report with the scores on val and test.
    """
    h = hourly(spark, base_dir)
    path = storage.join(out_dir, "features")
    part = F.when(F.col("t") < h.prefix_hours, "train").when(F.col("t") < h.prefix_hours + F.floor(0.15 * h.n_hours), "val")
    lagged_loads(congestion_hours(h)).withColumn("split", part.otherwise("test")).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    model = LogisticRegression(regParam=0.01).fit(rows.where("split = 'train'"))
    model.write().overwrite().save(storage.join(out_dir, "model"))
    chance = vector_to_array("probability")[1]
    forecasts = storage.join(out_dir, "forecasts")
    (model.transform(rows.where("split != 'train'"))
          .select("split", "t", "hour_ts", F.col("label").cast("tinyint").alias("y_true"),
                  F.when(chance > 0.5, 1).otherwise(0).cast("tinyint").alias("y_pred"), chance.alias("y_proba"))
          .write.mode("overwrite").parquet(forecasts))
    stored = spark.read.parquet(forecasts)
    scores = E.metrics_from_confusion(E.confusion(stored, ["split"]), ["split"]).join(E.roc_auc(stored, ["split"], "y_proba"), "split")
    report = {r["split"]: {k: r[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")} for r in scores.collect()}
    storage.write_text(spark, storage.join(out_dir, "metrics.json"), json.dumps(report, sort_keys=True))
    return stored.where("split = 'test'").drop("split")


def congestion_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return congestion_forecast_job(spark, base_dir, work_dir(spark, "congestion_forecast"))
