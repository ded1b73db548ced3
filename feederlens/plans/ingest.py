"""Plans that ingest readings: head-end feed, legacy exports, the register."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlens.functions import hour_start
from feederlens.operators import register as RG
from feederlens.operators.hourly import HourlyData, resample_mean
from feederlens.operators.labels import congestion_hours, label_above
from feederlens.plans.common import hourly
from feederlens.sources import legacy as LG
from feederlens.sources import storage
from feederlens.sources.readings import (
    clean_readings,
    feed_counts,
    latest_versions,
    normalized_readings,
    of_days,
    superseded_estimates,
    write_clean_readings,
)
from feederlens.sources.schemas import CLEAN_READINGS
from feederlens.sources.tables import read_table
from feederlens.session import work_dir

CLEAN_COLUMNS = ["meter", "reading_ts", "kw", "quality", "received_at"]


def ingest_meter_feed_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Clean the head-end feed and store it partitioned by reading day.

    Writes ``clean_readings`` and a one-row ``feed_counts`` (repeated and
    superseded rows) under ``out_dir`` and returns the stored clean table.
    """
    raw = read_table(spark, base_dir, "meter_readings")
    path = storage.join(out_dir, "clean_readings")
    write_clean_readings(clean_readings(raw), path)
    feed_counts(raw).write.mode("overwrite").parquet(storage.join(out_dir, "feed_counts"))
    return spark.read.schema(CLEAN_READINGS).parquet(path).select(*CLEAN_COLUMNS)


def ingest_meter_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_meter_feed_job(spark, base_dir, work_dir(spark, "ingest_meter_feed"))


def ingest_legacy_exports_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Parse legacy exports; store readings and quarantined cells; return the readings."""
    cells = LG.parse_cells(read_table(spark, base_dir, "legacy_load_lines"))
    readings_path = storage.join(out_dir, "legacy_readings")
    LG.legacy_readings(cells).write.mode("overwrite").parquet(readings_path)
    LG.quarantined_cells(cells).write.mode("overwrite").parquet(storage.join(out_dir, "quarantine"))
    return spark.read.parquet(readings_path).select("file_name", "meter", "reading_ts", "kw")


def ingest_legacy_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_legacy_exports_job(spark, base_dir, work_dir(spark, "ingest_legacy_exports"))


def unify_readings_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """One long readings table for all meters, with its source, stored by reading day."""
    feed = clean_readings(read_table(spark, base_dir, "meter_readings"))
    legacy = LG.legacy_readings(LG.parse_cells(read_table(spark, base_dir, "legacy_load_lines")))
    path = storage.join(out_dir, "readings")
    (LG.unify(feed, legacy).withColumn("reading_day", F.to_date("reading_ts"))
       .sortWithinPartitions("reading_day").write.mode("overwrite").partitionBy("reading_day").parquet(path))
    return spark.read.parquet(path).select("meter", "reading_ts", "kw", "source")


def unify_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return unify_readings_job(spark, base_dir, work_dir(spark, "unify_readings"))


STORE_SCHEMA = "meter string, reading_ts timestamp_ntz, kw double, quality string, received_at timestamp_ntz, " \
    "reading_day date"


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored clean table (partitioned by reading day)."""
    return spark.read.schema(STORE_SCHEMA).parquet(store_path).select(*CLEAN_COLUMNS)


def upsert_readings(store_path: str, incoming: DataFrame, spark: SparkSession) -> None:
    """Merge normalised incoming rows into the stored clean table by (meter, reading_ts).

    The store is partitioned by reading day. Only the days the incoming rows
    touch are read (partition pruning), re-decided with the cleaning rule
    against the incoming versions in a staging folder created by this call,
    and written back with a dynamic partition overwrite; other days are not
    rewritten. The winner rule is the cleaning rule, so a repeated merge
    leaves the table unchanged and the result equals one clean load.
    """
    inc = latest_versions(incoming).withColumn("reading_day", F.to_date("reading_ts"))
    exists = bool(storage.list_names(spark, store_path))
    if not exists:
        inc.write.mode("overwrite").partitionBy("reading_day").parquet(store_path)
        return
    days = [r["reading_day"] for r in inc.select("reading_day").distinct().collect()]
    if not days:
        return
    stored = of_days(spark.read.schema(STORE_SCHEMA).parquet(store_path), days)
    merged = latest_versions(stored.select(*CLEAN_COLUMNS).unionByName(inc.select(*CLEAN_COLUMNS)))
    staging = storage.join(store_path + "_staging", uuid.uuid4().hex)
    (merged.withColumn("reading_day", F.to_date("reading_ts"))
           .write.mode("overwrite").partitionBy("reading_day").parquet(staging))
    (spark.read.schema(STORE_SCHEMA).parquet(staging)
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("reading_day").parquet(store_path))
    storage.delete_own(spark, staging)


def upsert_late_readings_job(spark: SparkSession, base_dir: str, out_dir: str,
                             cutoff: str = "2025-04-05 00:00:00") -> DataFrame:
    """Initial load of rows received before the cut-off, then merge of the later arrivals."""
    norm = normalized_readings(read_table(spark, base_dir, "meter_readings"))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    store = storage.join(out_dir, "store")
    upsert_readings(store, norm.where(F.col("received_at") < cut), spark)
    upsert_readings(store, norm.where(F.col("received_at") >= cut), spark)
    return read_store(spark, store)


def upsert_late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return upsert_late_readings_job(spark, base_dir, work_dir(spark, "upsert_late_readings"))


def current_meter_register(spark: SparkSession, base_dir: str) -> DataFrame:
    return RG.current_register(read_table(spark, base_dir, "meters"))


def orphan_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return RG.orphan_readings(read_table(spark, base_dir, "meter_readings"), read_table(spark, base_dir, "meters"))


def feeder_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly load of every feeder, from the hourly grid and the registrations in force."""
    periods = RG.registration_periods(read_table(spark, base_dir, "meters"))
    return RG.feeder_hourly_load(hourly(spark, base_dir).grid(), periods).select(
        "feeder_code", "t", "hour_ts", "load_total", "n_meters")


def feeder_congestion_hours(spark: SparkSession, base_dir: str, q: float = 0.95) -> DataFrame:
    """Per feeder: its own q-percentile threshold over the first 70 % of hours, and 0/1 labels."""
    h = hourly(spark, base_dir)
    periods = RG.registration_periods(read_table(spark, base_dir, "meters"))
    loads = RG.feeder_hourly_load(h.grid(), periods)
    thr = (loads.where(F.col("t") < h.prefix_hours).groupBy("feeder_code")
                .agg(F.percentile("load_total", F.lit(float(q))).alias("threshold")))
    out = loads.join(thr, loads["feeder_code"].eqNullSafe(thr["feeder_code"]), "inner").drop(thr["feeder_code"])
    return out.select("feeder_code", "t", "hour_ts", "load_total", "threshold",
                      label_above(F.col("load_total"), F.col("threshold")).alias("label"))


def contracted_power_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meters that draw more than their contracted power, per registration."""
    means = hourly(spark, base_dir).means.withColumn("hour_ts", hour_start("h"))
    return RG.contracted_power_breaches(means, read_table(spark, base_dir, "meters"))


def meter_hour_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return superseded_estimates(read_table(spark, base_dir, "meter_readings"))


def refresh_hourly(spark: SparkSession, out_dir: str, incoming: DataFrame) -> DataFrame:
    """Merge normalised ``incoming`` rows into the stored readings, hourly cells and congestion labels.

    Only the days that the rows touch are cleaned and averaged again. A repeated
    refresh leaves all tables as they are. Returns the stored labels.
    """
    store, cells, labels = (storage.join(out_dir, name) for name in ("readings", "hourly_cells", "hourly_labels"))
    upsert_readings(store, incoming, spark)
    days = [r["day"] for r in incoming.select(F.to_date("reading_ts").alias("day")).distinct().collect()]
    touched = of_days(spark.read.schema(STORE_SCHEMA).parquet(store), days)
    (resample_mean(touched).withColumn("day", F.to_date(hour_start("h")))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(cells))
    stored = spark.read.schema("meter string, h long, value double, n_readings long, day date").parquet(cells)
    congestion_hours(HourlyData(stored)).write.mode("overwrite").parquet(labels)
    return spark.read.parquet(labels)


def refresh_hourly_job(spark: SparkSession, base_dir: str, out_dir: str, cutoff: str = "2025-04-05 00:00:00") -> DataFrame:
    """Loads and labels as of ``cutoff``, refreshed with what arrived later; per hour, both versions."""
    rows = normalized_readings(read_table(spark, base_dir, "meter_readings"))
    late = F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz")
    version = lambda labels, name: labels.select("hour_ts", F.col("load_total").alias(f"load_{name}"), F.col("label").alias(f"label_{name}"))
    # Stored apart: the refresh replaces the labels.
    before = storage.join(out_dir, "labels_before")
    version(refresh_hourly(spark, out_dir, rows.where(~late)), "before").write.mode("overwrite").parquet(before)
    after = version(refresh_hourly(spark, out_dir, rows.where(late)), "after")
    return after.join(spark.read.parquet(before), "hour_ts", "left").select("hour_ts", "load_before", "label_before", "load_after", "label_after")


def refresh_hourly_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_hourly_job(spark, base_dir, work_dir(spark, "refresh_hourly"))
