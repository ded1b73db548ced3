"""Plans over the hourly grid of clean head-end readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlens.operators import labels as L
from feederlens.operators import summaries as S
from feederlens.operators.hourly import hourly_data
from feederlens.plans.common import clean, hourly, raw_readings
from feederlens.sources.readings import normalized_readings


def resample_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean per meter over hours that hold readings."""
    h = hourly(spark, base_dir)
    return h.with_position(h.means).select("meter", "hour_ts", "value", "n_readings")


def fill_hour_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full meter-by-hour grid, empty hours 0."""
    return hourly(spark, base_dir).grid().select("meter", "t", "hour_ts", "value")


def hourly_total_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network total per grid hour."""
    return hourly(spark, base_dir).totals().select("t", "hour_ts", "load_total")


def congestion_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 95th percentile of the hourly total over the first 70 % of hours."""
    return L.congestion_threshold(hourly(spark, base_dir))


def congestion_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly total and 0/1 congestion label."""
    return L.congestion_hours(hourly(spark, base_dir))


def threshold_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.threshold_summary(hourly(spark, base_dir))


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.load_summary(hourly(spark, base_dir))


def zero_load_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.zero_load_hours(hourly(spark, base_dir))


def peak_hours_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.peak_hours_top_k(hourly(spark, base_dir), 24)


def congestion_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.congestion_episodes(hourly(spark, base_dir))


def per_meter_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.per_meter_labels(hourly(spark, base_dir))


def peak_quantile_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.peak_quantile_labels(hourly(spark, base_dir))


def missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_readings(spark, base_dir)
    c = clean(spark, base_dir)
    return S.missing_report(raw, c, hourly_data(c))


def meter_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.meter_coverage_report(clean(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.late_arrival_report(normalized_readings(raw_readings(spark, base_dir)))


def approx_distinct_meters_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct meters per reading day by HyperLogLog++ (2 % relative error target)."""
    rows = normalized_readings(raw_readings(spark, base_dir))
    return (rows.groupBy(F.to_date("reading_ts").alias("day"))
                .agg(F.approx_count_distinct("meter", 0.02).alias("meters_approx")))


def approx_congestion_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 95th percentile of prefix totals (GK sketch, rank error 1/10,000)."""
    h = hourly(spark, base_dir)
    prefix = h.totals().where(F.col("t") < h.prefix_hours)
    return prefix.agg(F.percentile_approx("load_total", 0.95, 10000).alias("threshold_approx"),
                      F.count(F.lit(1)).alias("m"))
