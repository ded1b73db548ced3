"""Descriptive tables over the hourly grid and the clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederlens.functions import hour_index, hour_start, round_half_down
from feederlens.functions.ranking import bucketed_rank, time_bucket
from feederlens.operators.hourly import HourlyData
from feederlens.operators.labels import congestion_hours, percentile_threshold


def threshold_summary(hourly: HourlyData, q: float = 0.95, held_ratio: float = 0.3) -> DataFrame:
    """One row: percentile, threshold_kw, n_train_samples, n_congested_train,
    threshold_calibration_samples.

    The train count and its positive quota follow the stratified hour split:
    train = N - ceil(held_ratio * N) and round(P * train / N), halves down.
    """
    labels = congestion_hours(hourly, q)
    totals = hourly.totals()
    thr = percentile_threshold(totals, hourly.prefix_hours, q)
    agg = labels.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("long")).alias("p"))
    n_train = F.col("n") - F.ceil(F.lit(float(held_ratio)) * F.col("n"))
    return agg.select(
        F.lit(int(round(q * 100))).cast("int").alias("percentile"),
        thr.alias("threshold_kw"),
        n_train.cast("long").alias("n_train_samples"),
        round_half_down(F.col("p") * n_train / F.col("n")).alias("n_congested_train"),
        hourly.prefix_hours.cast("long").alias("threshold_calibration_samples"),
    )


def load_summary(hourly: HourlyData, q: float = 0.95) -> DataFrame:
    """One row describing the hourly data (totals, cell range, positive rate, period)."""
    labels = congestion_hours(hourly, q)
    cells = hourly.means.agg(F.min("value").alias("mn"), F.max("value").alias("mx"),
                             F.count(F.lit(1)).alias("filled"),
                             F.count_distinct("meter").alias("meters"))
    n_hours = hourly.n_hours
    has_empty = F.col("filled") < F.col("meters") * n_hours
    cell_stats = cells.select(
        F.when(has_empty, F.least("mn", F.lit(0.0))).otherwise(F.col("mn")).alias("min_value"),
        F.when(has_empty, F.greatest("mx", F.lit(0.0))).otherwise(F.col("mx")).alias("max_value"),
        F.col("meters").alias("n_meters"))
    hours = labels.agg(F.min("load_total").alias("min_total"), F.max("load_total").alias("max_total"),
                       F.avg("load_total").alias("mean_total"),
                       F.avg(F.col("label").cast("double")).alias("positive_rate"),
                       F.min("hour_ts").alias("first_hour"), F.max("hour_ts").alias("last_hour"))
    mn_v = cell_stats.select("min_value").scalar()
    mx_v = cell_stats.select("max_value").scalar()
    n_m = cell_stats.select("n_meters").scalar()
    return hours.select("min_total", "max_total", "mean_total", mn_v.alias("min_value"),
                        mx_v.alias("max_value"), "positive_rate", n_m.alias("n_meters"),
                        "first_hour", "last_hour")


def zero_load_hours(hourly: HourlyData) -> DataFrame:
    """Grid hours whose network total is exactly 0, with the meters that read then."""
    read = hourly.means.groupBy("h").agg(F.count(F.lit(1)).alias("n_meters_read"))
    totals = hourly.totals().where(F.col("load_total") == F.lit(0.0))
    out = totals.join(read, "h", "left")
    return out.select("t", "hour_ts", F.coalesce("n_meters_read", F.lit(0)).cast("long").alias("n_meters_read"))


def peak_hours_top_k(hourly: HourlyData, k: int = 24) -> DataFrame:
    """The k hours with the largest total, earliest first on ties, ranked 1..k.

    The limit is the feature here; Spark runs it as a distributed top-k
    (each partition keeps its best k before the merge).
    """
    top = hourly.totals().orderBy(F.desc("load_total"), F.asc("t")).limit(int(k))
    w = Window.orderBy(F.desc("load_total"), F.asc("t"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "t", "hour_ts", "load_total")


def congestion_episodes(hourly: HourlyData, q: float = 0.95) -> DataFrame:
    """Maximal runs of consecutive congested hours.

    Gaps and islands: among positive hours, t minus the hour's rank is
    constant within a run. The rank is bucketed, so no task sees all hours.
    """
    pos = congestion_hours(hourly, q).where(F.col("label") == 1)
    ranked = bucketed_rank(pos, ["t"], time_bucket("t"), name="r")
    runs = ranked.groupBy((F.col("t") - F.col("r")).alias("run")).agg(
        F.min("hour_ts").alias("start_ts"), F.max("hour_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_hours"),
        F.max(F.struct(F.col("load_total"), (-F.col("t")).alias("neg_t"), F.col("hour_ts"))).alias("pk"))
    return runs.select("start_ts", "end_ts", "n_hours", F.col("pk.load_total").alias("peak_total"),
                       F.col("pk.hour_ts").alias("peak_ts"))


def missing_report(raw: DataFrame, clean: DataFrame, hourly: HourlyData) -> DataFrame:
    """Rows and missing cells before and after hourly resampling (one row)."""
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    clean_stats = clean.agg(F.count(F.lit(1)).alias("clean_rows"),
                            F.count_if(F.col("kw").isNull()).alias("null_before"))
    filled = hourly.means.agg(F.count(F.lit(1)).alias("filled"),
                              F.count_distinct("meter").alias("meters"))
    meters = filled.select("meters").scalar()
    n_filled = filled.select("filled").scalar()
    n_hours = hourly.n_hours
    return clean_stats.select(
        raw_rows.alias("raw_rows"), "clean_rows", "null_before",
        meters.alias("meters"), n_hours.cast("long").alias("hours"),
        (meters * n_hours).cast("long").alias("grid_cells"),
        (meters * n_hours - n_filled).cast("long").alias("empty_cells"))


def meter_coverage_report(clean: DataFrame, late_ratio: float = 0.7) -> DataFrame:
    """Per meter: first and last reading, counts, late start and all-zero flags."""
    span = clean.agg(F.min("reading_ts").alias("s"), F.max("reading_ts").alias("e"))
    span_s = span.select("s").scalar()
    span_secs = span.select(F.timestamp_diff("MICROSECOND", "s", "e").alias("d")).scalar()
    per = clean.groupBy("meter").agg(
        F.min("reading_ts").alias("first_ts"), F.max("reading_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("kw").isNull()).alias("n_null"),
        F.count_if(F.col("kw").isNotNull()).alias("n_value"),
        F.count_if(F.col("kw") != F.lit(0.0)).alias("n_nonzero"))
    late_cut = F.lit(float(late_ratio)) * span_secs
    return per.select(
        "meter", "first_ts", "last_ts", "n_readings", "n_null",
        (F.timestamp_diff("MICROSECOND", span_s, F.col("first_ts")) > late_cut).alias("late_start"),
        ((F.col("n_value") > 0) & (F.col("n_nonzero") == 0)).alias("all_zero"))


def late_arrival_report(normalized: DataFrame, allowance_hours: int = 2) -> DataFrame:
    """Per reading day: rows, rows past the lateness allowance, and the longest delay.

    A row is late when it is received at or after the end of its hour plus the
    allowance. Every raw row counts, repeats included.
    """
    h_end = F.timestamp_add("HOUR", F.lit(int(allowance_hours) + 1), hour_start(hour_index("reading_ts")))
    rows = normalized.select(
        F.to_date("reading_ts").alias("day"),
        (F.col("received_at") >= h_end).alias("late"),
        F.floor(F.timestamp_diff("MICROSECOND", "reading_ts", "received_at") / F.lit(60_000_000))
         .alias("delay"))
    per = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.count_if("late").alias("n_late"),
                                  F.max("delay").alias("max_delay_minutes"))
    return per.select("day", "n_rows", "n_late",
                      (F.col("n_late") / F.col("n_rows")).alias("share_late"),
                      F.col("max_delay_minutes").cast("long").alias("max_delay_minutes"))
