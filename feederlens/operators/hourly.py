"""Hourly resampling and the regular meter-by-hour grid.

The hour axis is whole hours since the epoch (``h``); ``t`` is the 0-based
position of an hour between the first and the last hour holding any clean
reading. A bucket is closed on the left, so a reading stamped 01:00 belongs
to hour 01:00. A missing kW counts as 0 before averaging (it lowers the mean),
and an hour with no reading is 0.

Only cells that hold readings are ever aggregated from the raw data; the
zero cells of the grid are produced per meter from the hour bounds, which are
scalar subqueries, so no step joins two data-sized tables without a key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlens.functions import hour_index, hour_start
from feederlens.session import checkpoint_root


def resample_mean(clean: DataFrame) -> DataFrame:
    """Mean kW per meter and hour over clean readings, null counting as 0.

    Columns: meter, h, value, n_readings. Hours without a reading are absent.
    The aggregate is partial before the shuffle, so a high-rate meter with
    many samples per hour is collapsed on the map side.
    """
    return (clean.withColumn("h", hour_index("reading_ts"))
                 .groupBy("meter", "h")
                 .agg(F.avg(F.coalesce(F.col("kw"), F.lit(0.0))).alias("value"),
                      F.count(F.lit(1)).alias("n_readings")))


@dataclass
class HourlyData:
    """Hourly cells with readings plus the scalar bounds of the hour axis."""

    means: DataFrame
    ratio: float = 0.7

    @property
    def h_lo(self) -> Column:
        return self.means.agg(F.min("h")).scalar()

    @property
    def h_hi(self) -> Column:
        return self.means.agg(F.max("h")).scalar()

    @property
    def n_hours(self) -> Column:
        return self.means.agg((F.max("h") - F.min("h") + 1).alias("n")).scalar()

    @property
    def prefix_hours(self) -> Column:
        """floor(ratio * N) in double arithmetic: the first hours used for fitting."""
        return self.means.agg(
            F.floor(F.lit(float(self.ratio)) * (F.max("h") - F.min("h") + 1)).alias("p")).scalar()

    def bounds(self) -> DataFrame:
        """One row: h_lo, h_hi, n_hours, prefix_hours."""
        return self.means.agg(F.min("h").alias("h_lo"), F.max("h").alias("h_hi")).select(
            "h_lo", "h_hi",
            (F.col("h_hi") - F.col("h_lo") + 1).alias("n_hours"),
            F.floor(F.lit(float(self.ratio)) * (F.col("h_hi") - F.col("h_lo") + 1))
             .cast("long").alias("prefix_hours"))

    def hour_axis(self) -> DataFrame:
        """Every grid hour once: h, t, hour_ts."""
        axis = self.bounds().select(F.explode(F.sequence("h_lo", "h_hi")).alias("h"))
        return axis.select("h", (F.col("h") - self.h_lo).alias("t"),
                           hour_start("h").alias("hour_ts"))

    def with_position(self, df: DataFrame) -> DataFrame:
        """Add t and hour_ts to a frame keyed by h."""
        return df.withColumn("t", F.col("h") - self.h_lo).withColumn("hour_ts", hour_start("h"))

    def grid(self) -> DataFrame:
        """Every meter at every grid hour: meter, h, t, hour_ts, value.

        Each meter expands to the full hour range in its own row (explode of
        a sequence), then the cells with readings are attached by an equi-join
        on (meter, h). Row count is meters times hours.
        """
        meters = self.means.select("meter").distinct()
        cells = meters.select("meter", F.explode(F.sequence(self.h_lo, self.h_hi)).alias("h"))
        joined = cells.join(self.means.select("meter", "h", "value"), ["meter", "h"], "left")
        out = joined.select("meter", "h", F.coalesce("value", F.lit(0.0)).alias("value"))
        return self.with_position(out).select("meter", "h", "t", "hour_ts", "value")

    def totals(self) -> DataFrame:
        """Network total per grid hour: h, t, hour_ts, load_total.

        Empty grid cells are 0 and add nothing, so the total is the sum over
        the cells with readings; hours without any reading get 0.
        """
        per_hour = self.means.groupBy("h").agg(F.sum("value").alias("load_total"))
        out = self.hour_axis().join(per_hour, "h", "left")
        return out.select("h", "t", "hour_ts",
                          F.coalesce("load_total", F.lit(0.0)).alias("load_total"))


def hourly_data(clean: DataFrame, ratio: float = 0.7, materialize: bool = True) -> HourlyData:
    """Hourly cells of clean readings, with the prefix ratio used for fitting.

    The cells are checkpointed (reliably, in the session's checkpoint folder)
    so that the hour bounds, totals, thresholds and grid built on them read
    one stored table instead of re-running the cleaning and resampling for
    every scalar subquery. The checkpoint also cuts lineage back to the raw
    readings, so a lost executor does not force a re-read of the raw feed.
    """
    means = resample_mean(clean)
    if materialize:
        checkpoint_root(clean.sparkSession)
        means = means.checkpoint(eager=True)
    return HourlyData(means, ratio)
