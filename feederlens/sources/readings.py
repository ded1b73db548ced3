"""Clean head-end readings: one reading per meter and instant.

Raw feeds resend batches (exact repeats), send estimates that are later
replaced by actual values, and spell meter codes with stray white space and
mixed case. The cleaning rule keeps, per (meter, reading_ts), the row with the
latest ``received_at``; on a tie an actual (``A``) row beats an estimate, then
the larger kW wins, a null kW counting lowest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlens.functions import hour_index, hour_start, nan_to_null, normalize_code


def normalized_readings(raw: DataFrame) -> DataFrame:
    """Raw readings with normalised codes and NaN kW turned into null."""
    return raw.select(
        normalize_code("meter_code").alias("meter"),
        "reading_ts",
        nan_to_null("kw").alias("kw"),
        "quality",
        "received_at",
    )


def version_key() -> F.Column:
    """Sort key of a reading version: later receipt, then A over E, then larger kW.

    Struct ordering compares fields in order and puts null lowest, so the
    maximum of this key picks the winning version.
    """
    return F.struct(
        F.col("received_at").alias("received_at"),
        (F.col("quality") == F.lit("A")).cast("int").alias("is_actual"),
        F.col("kw").alias("kw"),
        F.col("quality").alias("quality"),
    )


def latest_versions(readings: DataFrame, keys: tuple[str, ...] = ("meter", "reading_ts")) -> DataFrame:
    """Keep the winning version per key among normalised readings.

    Aggregated partially before the shuffle: resent batches and
    repeated estimates collapse before the shuffle, so a key holding many
    copies never lands whole in one task.
    """
    best = readings.groupBy(*keys).agg(F.max(version_key()).alias("_v"))
    return best.select(
        *keys,
        F.col("_v.kw").alias("kw"),
        F.col("_v.quality").alias("quality"),
        F.col("_v.received_at").alias("received_at"),
    )


def of_days(readings: DataFrame, days: Collection[dt.date | None]) -> DataFrame:
    """Readings whose ``reading_day`` is one of ``days``; None selects those without a day. Prunes partitions."""
    known = [d for d in days if d is not None]
    chosen = F.col("reading_day").isin(known)
    return readings.where(chosen | F.col("reading_day").isNull() if None in days else chosen)


def clean_readings(raw: DataFrame) -> DataFrame:
    """One clean reading per (meter, reading_ts) from raw head-end rows."""
    return latest_versions(normalized_readings(raw))


def feed_counts(raw: DataFrame) -> DataFrame:
    """Row accounting of a cleaning run.

    One row: raw rows, distinct raw rows, clean rows, exact repeats
    (raw minus distinct) and superseded versions (distinct minus clean).
    Both levels of grouping are partial aggregates, so repeated batches
    collapse before each shuffle.
    """
    norm = normalized_readings(raw)
    copies = norm.groupBy(*norm.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = copies.groupBy("meter", "reading_ts").agg(
        F.sum("copies").alias("raw"), F.count(F.lit(1)).alias("versions"))
    totals = per_key.agg(
        F.sum("raw").cast("long").alias("raw_rows"),
        F.sum("versions").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("clean_rows"),
    )
    return totals.select(
        "raw_rows", "distinct_rows", "clean_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("distinct_rows") - F.col("clean_rows")).alias("superseded_rows"),
    )


def superseded_estimates(raw: DataFrame) -> DataFrame:
    """Per meter and hour with estimates: how many there are, and how many an actual reading replaced later.

    Exact repeats count once; several differing estimates of one instant count each.
    """
    rows = normalized_readings(raw)
    actual = rows.where("quality = 'A'").groupBy("meter", "reading_ts").agg(F.max("received_at").alias("replaced_at"))
    estimates = rows.where("quality = 'E'").distinct().join(actual, ["meter", "reading_ts"], "left")
    per_hour = estimates.groupBy("meter", hour_start(hour_index("reading_ts")).alias("hour_ts")).agg(
        F.count(F.lit(1)).alias("n_estimated"), F.count_if(F.col("replaced_at") > F.col("received_at")).alias("n_superseded"))
    return per_hour.withColumn("share_superseded", F.col("n_superseded") / F.col("n_estimated"))


def write_clean_readings(clean: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store clean readings partitioned by reading day.

    Each task sorts its rows by day before writing, so it opens one file per
    day it holds and the folder layout lets later reads prune by day.
    """
    (clean.withColumn("reading_day", F.to_date("reading_ts"))
          .sortWithinPartitions("reading_day", "meter", "reading_ts")
          .write.mode(mode).partitionBy("reading_day").parquet(path))


def from_long(df: DataFrame, ts: str = "ts", series: str = "series_id", value: str = "value") -> DataFrame:
    """Clean readings from a long table of already-final values (one row per series and instant).

    For sources without versions (a wide load file read with ``read_load_csv``,
    say): every row is an actual reading received at its own instant. Repeated
    keys are still resolved by the cleaning rule.
    """
    rows = df.select(
        normalize_code(F.col(series).cast("string")).alias("meter"),
        F.col(ts).cast("timestamp_ntz").alias("reading_ts"),
        nan_to_null(F.col(value).cast("double")).alias("kw"),
        F.lit("A").alias("quality"),
        F.col(ts).cast("timestamp_ntz").alias("received_at"))
    return latest_versions(rows)
