"""Congestion thresholds and labels.

An hour is congested when its network total is strictly above a percentile
of the totals over the first hours (the calibration prefix). The exact
percentile interpolates linearly between order statistics; the set it runs
over has one value per hour, so it is bounded by the length of the period,
not by the number of meters or readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlens.functions.quantiles import exact_quantiles
from feederlens.operators.hourly import HourlyData
from feederlens.session import checkpoint_root


def percentile_threshold(totals: DataFrame, prefix_hours: Column, q: float = 0.95,
                         value_col: str = "load_total") -> Column:
    """Scalar: exact ``q`` percentile of ``value_col`` over rows with t < prefix_hours."""
    prefix = totals.where(F.col("t") < prefix_hours)
    return prefix.agg(F.percentile(F.col(value_col), F.lit(float(q)))).scalar()


def label_above(value: Column, threshold: Column) -> Column:
    """1 when value is strictly above the threshold, else 0, as tinyint."""
    return F.when(value > threshold, F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def congestion_hours(hourly: HourlyData, q: float = 0.95) -> DataFrame:
    """Per grid hour: t, hour_ts, load_total, label.

    Totals are stored once (a row per hour): summed again, they could differ in
    the last digit and move an hour across its own threshold.
    """
    checkpoint_root(hourly.means.sparkSession)
    totals = hourly.totals().checkpoint()
    thr = percentile_threshold(totals, hourly.prefix_hours, q)
    return totals.select("t", "hour_ts", "load_total",
                         label_above(F.col("load_total"), thr).alias("label"))


def congestion_threshold(hourly: HourlyData, q: float = 0.95) -> DataFrame:
    """One row: n_hours, prefix_hours, threshold."""
    totals = hourly.totals()
    thr = percentile_threshold(totals, hourly.prefix_hours, q)
    return hourly.bounds().select("n_hours", "prefix_hours", thr.alias("threshold"))


def per_meter_labels(hourly: HourlyData, q: float = 0.95) -> DataFrame:
    """A threshold per meter: its own ``q`` percentile over the prefix hours.

    The percentile is a grouped aggregate per meter whose group holds one
    value per prefix hour, bounded by the period length. Without prefix hours
    the threshold is null and no hour is labelled.
    """
    grid = hourly.grid()
    thr = (grid.where(F.col("t") < hourly.prefix_hours)
               .groupBy("meter").agg(F.percentile("value", F.lit(float(q))).alias("threshold")))
    out = grid.join(thr, "meter", "left")
    return out.select("meter", "t", "value", "threshold",
                      label_above(F.col("value"), F.col("threshold")).alias("label"))


def peak_quantile_labels(hourly: HourlyData, q: float = 0.95) -> DataFrame:
    """One network threshold: the ``q`` percentile of each meter's peak over the prefix."""
    prefix_means = hourly.means.where((F.col("h") - hourly.h_lo) < hourly.prefix_hours)
    # A meter's peak over the prefix includes the zero of any empty prefix hour.
    peaks = (prefix_means.groupBy("meter")
             .agg(F.max("value").alias("peak"), F.count(F.lit(1)).alias("cells")))
    meters = hourly.means.select("meter").distinct()
    peaks = meters.join(peaks, "meter", "left").select(
        "meter",
        F.when(F.col("cells").isNull(), F.lit(0.0))
         .when(F.col("cells") < hourly.prefix_hours, F.greatest(F.col("peak"), F.lit(0.0)))
         .otherwise(F.col("peak")).alias("peak"))
    # One value per meter: the exact quantile is found in two distributed
    # passes instead of one aggregate buffer holding every meter's peak.
    value = exact_quantiles(peaks, "peak", [q])[0]
    thr = F.lit(value).cast("double")
    grid = hourly.grid()
    return grid.select("meter", "t", "value", thr.alias("threshold"),
                       label_above(F.col("value"), thr).alias("label"))
