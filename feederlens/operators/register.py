"""The meter register: current registrations and reconciliation with readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederlens.functions import normalize_code


def current_register(meters: DataFrame) -> DataFrame:
    """Per normalised code the registration with the latest valid_from (then largest id)."""
    keyed = meters.withColumn("code", normalize_code("meter_code"))
    best = keyed.groupBy("code").agg(
        F.max(F.struct("valid_from", "meter_id", "feeder_code", "client_class", "tariff", "contracted_kw",
                       "commissioned_on", "decommissioned_on")).alias("b"),
        F.count(F.lit(1)).alias("n_registrations"))
    return best.select(F.col("code").alias("meter_code"), "b.meter_id", "b.feeder_code", "b.client_class",
                       "b.tariff", "b.contracted_kw", "b.commissioned_on", "b.decommissioned_on",
                       "n_registrations")


def orphan_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Codes that read but are not registered, and registered non-legacy codes that never read."""
    read_codes = (readings.groupBy(normalize_code("meter_code").alias("meter_code"))
                          .agg(F.count(F.lit(1)).alias("n_rows")))
    reg = (meters.groupBy(normalize_code("meter_code").alias("meter_code"))
                 .agg(F.bool_or(F.coalesce(F.col("legacy_export"), F.lit(False))).alias("any_legacy")))
    unregistered = read_codes.join(reg, "meter_code", "left_anti").select(
        "meter_code", F.lit("unregistered").alias("side"), "n_rows")
    silent = (reg.where(~F.col("any_legacy")).join(read_codes, "meter_code", "left_anti")
                 .select("meter_code", F.lit("silent").alias("side"), F.lit(0).cast("long").alias("n_rows")))
    return unregistered.unionByName(silent)


def registration_periods(meters: DataFrame, columns: tuple[str, ...] = ("feeder_code",)) -> DataFrame:
    """Per normalised code and registration: ``columns`` and the days [valid_from, valid_until) it is in force.

    A registration ends when the next one of its meter begins. Of several that
    begin on one day, the one with the largest id counts. A null ``valid_from``
    means from the beginning, a null ``valid_until`` until today.
    """
    keyed = meters.select(normalize_code("meter_code").alias("meter"), "valid_from", "meter_id", *columns)
    best = keyed.groupBy("meter", "valid_from").agg(F.max(F.struct("meter_id", *columns)).alias("b"))
    later = F.lead("valid_from").over(Window.partitionBy("meter").orderBy(F.col("valid_from").asc_nulls_first()))
    return best.select("meter", "valid_from", later.alias("valid_until"), "b.meter_id", *(f"b.{c}" for c in columns))


def feeder_hourly_load(grid: DataFrame, periods: DataFrame) -> DataFrame:
    """Per feeder and grid hour: summed meter values and the number of meters.

    Every hour of a meter is placed on the feeder of the registration in force
    at that hour. Hours without one (before the first registration, say), or
    with no known feeder, fall under a null feeder.
    """
    began = F.col("p.valid_from").isNull() | (F.col("g.hour_ts") >= F.col("p.valid_from").cast("timestamp_ntz"))
    lasts = F.col("p.valid_until").isNull() | (F.col("g.hour_ts") < F.col("p.valid_until").cast("timestamp_ntz"))
    placed = grid.alias("g").join(periods.alias("p"), (F.col("g.meter") == F.col("p.meter")) & began & lasts, "left")
    return placed.groupBy("p.feeder_code", "g.t", "g.hour_ts").agg(
        F.sum("g.value").alias("load_total"), F.count(F.lit(1)).alias("n_meters"))


def contracted_power_breaches(means: DataFrame, meters: DataFrame) -> DataFrame:
    """Per registration: its hours with readings, the highest, and how many are above the contracted power.

    ``means`` holds meter, hour_ts and value. An hour belongs to the registration
    in force on its day; hours before a meter's first one are left out.
    """
    periods = registration_periods(meters.where("valid_from is not null"), ("contracted_kw",)).alias("p")
    day = F.to_date("m.hour_ts")
    in_force = (day >= F.col("p.valid_from")) & (F.col("p.valid_until").isNull() | (day < F.col("p.valid_until")))
    hours = means.alias("m").join(periods, (F.col("m.meter") == F.col("p.meter")) & in_force)
    over = F.when(F.col("contracted_kw").isNotNull(), F.count_if(F.col("value") > F.col("contracted_kw")))
    return hours.groupBy("meter_id", "p.meter", "contracted_kw").agg(
        F.count(F.lit(1)).alias("n_hours"), F.max("value").alias("peak_kw"), over.alias("n_over"))
