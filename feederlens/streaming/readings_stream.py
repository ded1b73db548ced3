"""Streaming ingest of head-end readings, without state in the stream.

Every micro-batch is first logged as it came, in a folder named after the batch
id; a batch replayed after a failure rewrites the same folder with the same rows.
What is derived from the log then depends on nothing else, so a stop at any point
loses and doubles nothing, and nothing has to be remembered between batches:

* the clean table is rebuilt for the reading days that the batch touches;
* the hourly load tests every row by itself for lateness, so a meter whose clock
  is wrong can't make others late. An hour is written by the batch in which its
  allowance passes on the arrival clock, and again if a file comes later that holds
  readings which had arrived in time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feederlens.functions import hour_index, hour_start
from feederlens.session import checkpoint_root
from feederlens.sources import storage
from feederlens.sources.readings import latest_versions, normalized_readings, of_days
from feederlens.sources.schemas import METER_READINGS

CLEAN_COLUMNS = ["meter", "reading_ts", "kw", "quality", "received_at"]
DAY_SCHEMA = "meter string, reading_ts timestamp_ntz, kw double, quality string, received_at timestamp_ntz, reading_day date"
LOG_SCHEMA = DAY_SCHEMA + ", epoch int"


def _start(spark: SparkSession, source_dir: str, target_dir: str, files_per_batch: int, available_now: bool, write) -> StreamingQuery:
    files = spark.readStream.schema(METER_READINGS).option("maxFilesPerTrigger", int(files_per_batch)).parquet(source_dir)
    writer = (normalized_readings(files).writeStream
              .option("checkpointLocation", storage.join(target_dir, "_checkpoint")).foreachBatch(write))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def _log(batch: DataFrame, batch_id: int, target_dir: str) -> DataFrame:
    """Store a micro-batch in its own folder, by reading day, and read it back."""
    path = storage.join(target_dir, "log", f"epoch={int(batch_id):09d}")
    (batch.select(*CLEAN_COLUMNS).withColumn("reading_day", F.to_date("reading_ts"))
          .write.mode("overwrite").partitionBy("reading_day").parquet(path))
    return batch.sparkSession.read.schema(DAY_SCHEMA).parquet(path)


def _logged(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(storage.join(target_dir, "log"))


def start_upsert_stream(spark: SparkSession, source_dir: str, target_dir: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start (or resume from its checkpoint) the upsert stream of ``source_dir`` into ``target_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in _log(batch, batch_id, target_dir).select("reading_day").distinct().collect()]
        touched = of_days(_logged(batch.sparkSession, target_dir), days)
        (latest_versions(touched).withColumn("reading_day", F.to_date("reading_ts"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("reading_day").parquet(storage.join(target_dir, "readings")))
    return _start(spark, source_dir, target_dir, files_per_batch, available_now, write)


def read_upserted(spark: SparkSession, target_dir: str) -> DataFrame:
    """The clean table: the winning version of every (meter, reading_ts)."""
    path = storage.join(target_dir, "readings")
    if not storage.exists(spark, path):
        return spark.createDataFrame([], DAY_SCHEMA).select(*CLEAN_COLUMNS)
    return spark.read.schema(DAY_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def run_upsert_stream(spark: SparkSession, source_dir: str, target_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process everything available in ``source_dir`` and return the clean table."""
    start_upsert_stream(spark, source_dir, target_dir, files_per_batch).awaitTermination()
    return read_upserted(spark, target_dir)


def _closes(allowance_hours: int) -> F.Column:
    """When the allowance of a reading's hour has passed."""
    return F.timestamp_add("HOUR", F.lit(int(allowance_hours) + 1), hour_start(hour_index("reading_ts")))


def hourly_load(readings: DataFrame, allowance_hours: int = 2) -> DataFrame:
    """hour_ts, load_total and n_meters from normalised readings that arrived within the allowance.

    Of several versions of a reading, the latest that was in time counts. The
    load sums the mean of every meter, a null reading as 0.
    """
    clean = latest_versions(readings.where(F.col("received_at") < _closes(allowance_hours)))
    per_meter = (clean.withColumn("h", hour_index("reading_ts")).groupBy("h", "meter")
                      .agg(F.avg(F.coalesce("kw", F.lit(0.0))).alias("value")))
    per_hour = per_meter.groupBy("h").agg(F.sum("value").alias("load_total"), F.count(F.lit(1)).alias("n_meters"))
    return per_hour.select(hour_start("h").alias("hour_ts"), "load_total", "n_meters")


def _clock_path(target_dir: str, batch_id: int) -> str:
    return storage.join(target_dir, "_clocks", f"{int(batch_id):09d}")


def _clock(spark: SparkSession, target_dir: str, batch_id: int) -> dt.datetime | None:
    """The latest arrival up to a batch."""
    text = storage.read_text(spark, _clock_path(target_dir, batch_id))
    return dt.datetime.fromisoformat(text) if text else None


def _at(moment: dt.datetime) -> F.Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def start_hourly_load_stream(spark: SparkSession, source_dir: str, target_dir: str, allowance_hours: int = 2,
                             files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the stream that writes each hour's load to ``closed_hours`` once its allowance has passed.

    ``read_closed_hours`` reads them. A reading counts if it was received within the
    allowance, also where the file that holds it comes later; its hour is then written anew.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        came = _log(batch, batch_id, target_dir)
        latest = came.agg(F.max("received_at")).first()[0]
        before = _clock(session, target_dir, batch_id - 1)
        clock = max((x for x in (before, latest) if x is not None), default=None)
        storage.write_text(session, _clock_path(target_dir, batch_id), clock.isoformat() if clock else "")
        if clock is None:
            return
        closes, gap = _closes(allowance_hours), dt.timedelta(hours=allowance_hours + 1)
        logged = _logged(session, target_dir)
        due = logged.where((F.col("reading_day") <= F.lit((clock - gap).date())) & (closes <= _at(clock)))
        if before:
            timely = came.where((closes <= _at(before)) & (F.col("received_at") < closes))
            late_files = timely.select("reading_day", hour_index("reading_ts").alias("h")).distinct().checkpoint()
            days = [r[0] for r in late_files.select("reading_day").distinct().collect()]
            again = of_days(logged, days).withColumn("h", hour_index("reading_ts")).join(late_files.select("h"), "h", "left_semi").drop("h")
            due = due.where((F.col("reading_day") >= F.lit((before - gap).date())) & (closes > _at(before))).unionByName(again)
        hourly_load(due, allowance_hours).write.mode("overwrite").parquet(storage.join(target_dir, "closed_hours", f"batch={int(batch_id):09d}"))

    checkpoint_root(spark)
    return _start(spark, source_dir, target_dir, files_per_batch, available_now, write)


def read_closed_hours(spark: SparkSession, target_dir: str) -> DataFrame:
    """The load of every hour whose allowance has passed, as written last."""
    path = storage.join(target_dir, "closed_hours")
    if not storage.exists(spark, path):
        return hourly_load(spark.createDataFrame([], DAY_SCHEMA))
    written = spark.read.schema("hour_ts timestamp_ntz, load_total double, n_meters long, batch int").parquet(path)
    last = written.groupBy("hour_ts").agg(F.max_by(F.struct("load_total", "n_meters"), "batch").alias("last"))
    return last.select("hour_ts", "last.load_total", "last.n_meters")


def run_hourly_load_stream(spark: SparkSession, source_dir: str, target_dir: str,
                           allowance_hours: int = 2, files_per_batch: int = 1) -> DataFrame:
    """Process everything available; return the hours written so far and the load up to now of those still open."""
    start_hourly_load_stream(spark, source_dir, target_dir, allowance_hours, files_per_batch).awaitTermination()
    closed = read_closed_hours(spark, target_dir)
    batches = storage.list_names(spark, storage.join(target_dir, "_clocks"))
    clock = _clock(spark, target_dir, int(batches[-1])) if batches else None
    if clock is None:
        return closed
    open_from = F.lit((clock - dt.timedelta(hours=allowance_hours + 1)).date())
    still_open = _logged(spark, target_dir).where((F.col("reading_day") >= open_from) & (_closes(allowance_hours) > _at(clock)))
    return closed.unionByName(hourly_load(still_open, allowance_hours))


def batch_hourly_load(raw: DataFrame, allowance_hours: int = 2) -> DataFrame:
    """The same hourly loads computed in one batch from raw readings."""
    return hourly_load(normalized_readings(raw), allowance_hours)
