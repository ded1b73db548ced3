"""Shared loading steps of the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feederlens.operators.hourly import HourlyData, hourly_data
from feederlens.sources.readings import clean_readings
from feederlens.sources.tables import read_table


def raw_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "meter_readings")


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean head-end readings of ``base_dir``."""
    return clean_readings(raw_readings(spark, base_dir))


def hourly(spark: SparkSession, base_dir: str, ratio: float = 0.7) -> HourlyData:
    """Hourly cells of the clean readings of ``base_dir``."""
    return hourly_data(clean(spark, base_dir), ratio)
