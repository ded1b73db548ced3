"""Parsing the older metering system's semicolon text exports.

Each export file arrives as rows (file_name, line_no, line). Line 1 is a
header whose first cell names the time column and whose other cells name
meters by position; every other line is a quoted timestamp followed by one
kW cell per meter with a decimal comma. The parse is a plain DataFrame plan:
split the lines, explode cells with their position, join the header's meter
at that position, and validate each cell with a pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A kW cell: optional minus, digits, optional decimal comma and digits.
NUMBER_CELL = r"^-?[0-9]+(,[0-9]+)?$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_CELL = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _lines(raw: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), "\r$", "")
    return raw.select("file_name", "line_no", text.alias("text")).where(F.col("text") != "")


def _header(lines: DataFrame) -> DataFrame:
    """(file_name, pos, meter): the meter named by each header cell after the first."""
    head = lines.where(F.col("line_no") == 1)
    cells = head.select("file_name", F.posexplode(F.split("text", ";")).alias("pos", "cell"))
    return cells.where(F.col("pos") > 0).select(
        "file_name", "pos",
        F.upper(F.regexp_replace(F.regexp_replace("cell", '"', ""), r"^\s+|\s+$", "")).alias("meter"))


def parse_cells(raw: DataFrame) -> DataFrame:
    """Every data cell: file_name, line_no, meter, reading_ts, raw text, kw, is_valid."""
    lines = _lines(raw)
    data = lines.where(F.col("line_no") > 1)
    cells = data.select("file_name", "line_no", F.split("text", ";").alias("cells"))
    ts_text = F.regexp_replace(F.col("cells")[0], '"', "")
    exploded = cells.select(
        "file_name", "line_no",
        F.when(ts_text.rlike(TIME_CELL), ts_text.try_cast("timestamp_ntz")).alias("reading_ts"),
        F.posexplode(F.col("cells")).alias("pos", "raw"))
    exploded = exploded.where(F.col("pos") > 0)
    named = exploded.join(_header(lines), ["file_name", "pos"], "inner")
    is_empty = F.col("raw") == ""
    is_number = F.col("raw").rlike(NUMBER_CELL)
    kw = F.when(is_number, F.regexp_replace("raw", ",", ".").cast("double"))
    return named.select("file_name", "line_no", "meter", "reading_ts", "raw", kw.alias("kw"),
                        (is_empty | is_number).alias("is_valid"))


def quarantined_cells(cells: DataFrame) -> DataFrame:
    """Cells that are neither empty nor a number: file_name, line_no, meter, raw."""
    return cells.where(~F.col("is_valid")).select("file_name", "line_no", "meter", "raw")


def legacy_readings(cells: DataFrame) -> DataFrame:
    """One reading per (meter, reading_ts); a key given twice keeps the lowest line_no."""
    valid = cells.where(F.col("is_valid"))
    best = valid.groupBy("meter", "reading_ts").agg(
        F.min(F.struct("line_no", "file_name", "kw")).alias("b"))
    return best.select(F.col("b.file_name").alias("file_name"), "meter", "reading_ts", F.col("b.kw").alias("kw"))


def unify(feed_clean: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union of head-end and legacy readings; a key in both keeps the head-end row.

    One aggregate over the union (partial before the shuffle) instead of an
    anti join followed by a union.
    """
    both = feed_clean.select("meter", "reading_ts", "kw", F.lit(1).alias("prio"), F.lit("feed").alias("source")) \
        .unionByName(legacy.select("meter", "reading_ts", "kw", F.lit(0).alias("prio"), F.lit("legacy").alias("source")))
    best = both.groupBy("meter", "reading_ts").agg(F.max(F.struct("prio", "kw", "source")).alias("b"))
    return best.select("meter", "reading_ts", F.col("b.kw").alias("kw"), F.col("b.source").alias("source"))


def _wide_lines(spark, path: str) -> DataFrame:
    """Data lines of wide files: ``names`` from the header of the line's own file, and ``cells``, both by position.

    The header is the first line of each file; a line that repeats it is dropped.
    """
    read = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("order"), F.regexp_replace("value", "\r$", "").alias("line")).where("line != ''")
    heads = read.where("block = 0").groupBy("file").agg(F.min_by("line", "order").alias("head"))
    cells = lambda line: F.split(F.translate(line, '"', ""), ";")
    return (read.join(heads, "file").where("line != head")
                .select(cells("head").alias("names"), cells("line").alias("cells")))


def read_load_csv(spark, path: str, series_prefix: str | None = None) -> DataFrame:
    """Read wide load files (``;`` separator, decimal comma) into long readings.

    The first column is the time, whatever its name; every other column is a
    series (or only those starting with ``series_prefix``). Files may name other
    series, or the same ones in another order: each is read by its own header.
    A decimal-comma number becomes a double, an empty or missing cell is null, and
    any other text, or a number without a series, raises an error naming a bad
    cell, because a silent null would later be filled as zero. Cells hold no ``;``.
    Columns: ts, series_id, value.
    """
    lines = _wide_lines(spark, path)
    time = F.to_timestamp_ntz(F.col("cells")[0], F.lit(TIME_FORMAT)).alias("ts")
    pairs = F.arrays_zip("names", "cells")
    long = (lines.select(time, F.posexplode(pairs).alias("pos", "pair")).where("pos > 0")
                 .select("ts", F.col("pair")["names"].alias("series_id"), F.coalesce(F.col("pair")["cells"], F.lit("")).alias("raw")))
    if series_prefix is not None:
        long = long.where(F.col("series_id").startswith(series_prefix))
    value = F.when(F.col("raw").rlike(NUMBER_CELL), F.regexp_replace("raw", ",", ".").cast("double")).alias("value")
    parsed = long.select("ts", "series_id", "raw", value)
    bad = parsed.where("raw != '' and (value is null or series_id is null)").limit(1).collect()
    if bad:
        raise ValueError(f"cell {bad[0]['raw']!r} of series {bad[0]['series_id']} is not a number of a named series")
    return parsed.where("series_id is not null").select("ts", "series_id", "value")
