"""Scaling, feature vectors and sliding windows over the hourly grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederlens.functions.ranking import range_rank

# Characters of window lines that one task builds, and the fewest and most hours they may come from.
BLOCK_TEXT, BLOCK_HOURS = 1 << 26, (8, 240)


def minmax_fit(grid: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """Per meter lo and hi of ``value`` over the fitting hours.

    ``fit_rows`` holds the fitting hours' ``t`` (a semi join keeps the grid
    rows of those hours); when None every row of ``grid`` is used.
    """
    rows = grid if fit_rows is None else grid.join(fit_rows.select("t"), "t", "left_semi")
    return rows.groupBy("meter").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))


def minmax_transform(grid: DataFrame, scaler: DataFrame, out_col: str = "scaled") -> DataFrame:
    """(value - lo) / (hi - lo), unclipped; a zero range divides by 1, a meter without a range gives null."""
    joined = grid.join(scaler.select("meter", "lo", "hi"), "meter", "left")
    rng = F.col("hi") - F.col("lo")
    scaled = F.when(rng == 0, F.col("value") - F.col("lo")).otherwise((F.col("value") - F.col("lo")) / rng)
    return joined.withColumn(out_col, scaled).drop("lo", "hi")


def feature_vectors(grid: DataFrame, labels: DataFrame, value_col: str = "value") -> DataFrame:
    """One array per hour of every meter's value, in meter-code order, with the label.

    Each hour's group holds one value per meter: the feature row itself.
    """
    per_hour = grid.groupBy("t").agg(
        F.array_sort(F.collect_list(F.struct(F.col("meter"), F.col(value_col).alias("v")))).alias("cells"))
    out = per_hour.join(labels.select("t", "hour_ts", "label"), "t", "inner")
    return out.select("t", "hour_ts", F.transform("cells", lambda c: c["v"]).alias("features"), "label")


def window_frames(grid: DataFrame, width: int = 24, value_col: str = "value") -> DataFrame:
    """Per meter and target hour t >= width: xs = the ``width`` values before t,
    oldest first, and v = the value at t (double precision).

    A window frame over each meter's gap-free hours; the grid has exactly
    one row per hour, so ``width`` rows are ``width`` hours and the target
    hour is never inside its own window. A meter's partition holds one row
    per hour, bounded by the period length.
    """
    w = Window.partitionBy("meter").orderBy("t").rowsBetween(-int(width), -1)
    framed = grid.select("meter", "t", F.col(value_col).alias("v"),
                         F.collect_list(F.col(value_col)).over(w).alias("xs"))
    return framed.where(F.col("t") >= int(width))


def sliding_windows(grid: DataFrame, labels: DataFrame, width: int = 24,
                    value_col: str = "value") -> DataFrame:
    """meter, t, x (single precision), y_next, label for every target hour t >= width."""
    framed = window_frames(grid, width, value_col)
    out = framed.join(labels.select("t", "label"), "t", "inner")
    return out.select("meter", "t",
                      F.transform("xs", lambda x: x.cast("float")).alias("x"),
                      F.col("v").cast("float").alias("y_next"), "label")


def _six_decimals(x):
    """Text of a single-precision value with exactly six decimals, ties to even."""
    d = x.cast("float").cast("double")
    r = F.bround(d, 6)
    return F.when((d < 0) & (r == 0), F.lit("-0.000000")).otherwise(F.format_string("%.6f", r))


def hour_texts(grid: DataFrame, value_col: str = "value") -> DataFrame:
    """t and the text of every meter's value in that hour, in code order."""
    cells = F.array_sort(F.collect_list(F.struct(F.col("meter"), _six_decimals(F.col(value_col)).alias("s"))))
    return grid.groupBy("t").agg(cells.alias("cells")).select("t", F.array_join(F.transform("cells", lambda c: c["s"]), ",").alias("text"))


def flat_window_lines(hours: DataFrame, width: int = 24) -> DataFrame:
    """One text line per target hour, time-major: the ``hour_texts`` of the ``width`` hours before it.

    Hours are dealt in blocks, each with the hours before it that its lines need, so
    every line is joined inside its own block. The longer the lines, the fewer are in
    a block. Partitions follow each other in time with about a block in each, so a task
    that writes the lines holds few of them, however many meters there are.
    """
    last, longest = hours.agg(F.coalesce(F.max("t"), F.lit(0)), F.coalesce(F.max(F.length("text")), F.lit(0))).first()
    size = min(max(BLOCK_TEXT // (int(width) * longest + 1), BLOCK_HOURS[0]), BLOCK_HOURS[1])
    blocks = last // size + 1
    own = F.floor(F.col("t") / size)
    needed = F.sequence(own, F.least(F.floor((F.col("t") + int(width)) / size), F.lit(blocks - 1)))
    rows = hours.select("t", "text", own.alias("own"), F.explode(needed).alias("block")).repartitionByRange(blocks, "block")
    past = Window.partitionBy("block").orderBy("t").rowsBetween(-int(width), -1)
    return (rows.withColumn("line", F.array_join(F.collect_list("text").over(past), ","))
                .where((F.col("block") == F.col("own")) & (F.col("t") >= int(width))).select("t", "line"))


def _texts(table: DataFrame, columns: list[str], key: str) -> DataFrame:
    """A row per row of ``table`` and column: the key, column_name and text."""
    return table.select(key, *columns).unpivot([key], columns, "column_name", "text")


def text_codes(texts: DataFrame, key: str) -> DataFrame:
    """column_name, text and code: each column's distinct texts numbered from 0 by first appearance in ``key`` order.

    Of texts that appear first at the same key, the smaller one comes first. All columns are ranked together.
    """
    firsts = texts.where("text is not null").groupBy("column_name", "text").agg(F.min(key).alias("first"))
    ranked = range_rank(firsts.withColumn("order", F.struct("column_name", "first", "text")), "order").checkpoint()
    starts = ranked.groupBy("column_name").agg(F.min("rank").alias("start"))
    return ranked.join(starts, "column_name").select("column_name", "text", (F.col("rank") - F.col("start")).alias("code"))


def encode_attributes(meters: DataFrame, text_cols: list[str], date_cols: dict[str, str],
                      order_col: str = "meter_id") -> DataFrame:
    """Dates to epoch seconds and text to codes by first appearance (null -> -1)."""
    out = meters
    codes = text_codes(_texts(meters, text_cols, order_col), order_col)
    for col in text_cols:
        own = codes.where(F.col("column_name") == col).select(F.col("text").alias(col), F.col("code").alias(f"{col}_id"))
        out = out.join(own, col, "left").withColumn(f"{col}_id", F.coalesce(F.col(f"{col}_id"), F.lit(-1)).cast("int"))
    for src, dst in date_cols.items():
        out = out.withColumn(dst, (F.unix_date(F.col(src)).cast("long") * F.lit(86400)))
    return out


def encode_text_columns(table: DataFrame, key: str) -> DataFrame:
    """Numbers for a table in which every column but ``key`` is text: ``key``, column_name, kind and value.

    One aggregate over all texts decides what a column holds. It is a ``date`` if all
    its texts are calendar dates (yyyy-MM-dd), which become epoch seconds; null stays null.
    It is ``empty`` if all are null, and so are its values. Any other column is a
    ``code``: texts are numbered by first appearance in ``key`` order, and null is -1.
    """
    texts = _texts(table, [c for c in table.columns if c != key], key)
    day = F.when(F.col("text").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("text").try_cast("date"))
    kinds = texts.groupBy("column_name").agg(F.count("text").alias("n"), F.count(day).alias("days"))
    kind = F.when(F.col("n") == 0, "empty").when(F.col("days") == F.col("n"), "date").otherwise("code")
    kinds = kinds.select("column_name", kind.alias("kind"))
    codes = text_codes(texts.join(kinds.where("kind = 'code'"), "column_name", "left_semi"), key)
    value = F.when(F.col("kind") == "date", F.unix_date(day).cast("long") * 86400).when(F.col("kind") == "code", F.coalesce("code", F.lit(-1)))
    return (texts.join(kinds, "column_name").join(codes, ["column_name", "text"], "left")
                 .select(key, "column_name", "kind", value.cast("long").alias("value")))


def restrict_to_nodes(series: DataFrame, nodes: DataFrame, key: str = "meter") -> DataFrame:
    """Series rows of graph nodes, with node_id; fail naming up to five nodes without series."""
    missing = nodes.select(key).join(series.select(key).distinct(), key, "left_anti")
    names = [r[key] for r in missing.orderBy(key).limit(5).collect()]
    if names:
        raise ValueError(f"graph nodes without a series: {', '.join(names)}")
    return series.join(nodes.select(key, "node_id"), key, "inner")


def graph_samples(window_rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """One sample per target hour: every node's window in node_id order, and the label."""
    rows = restrict_to_nodes(window_rows, nodes)
    per_t = rows.groupBy("t").agg(
        F.array_sort(F.collect_list(F.struct("node_id", "xd"))).alias("nodes"),
        F.first("label").alias("label"))
    return per_t.select("t", F.transform("nodes", lambda n: n["xd"]).alias("x"), "label")


def select_series(df: DataFrame, prefix: str | None = None, exclude: tuple[str, ...] = (),
                  key: str = "meter") -> DataFrame:
    """Rows of the series whose name starts with ``prefix`` and is not in ``exclude``."""
    out = df
    if prefix is not None:
        out = out.where(F.col(key).startswith(prefix))
    if exclude:
        out = out.where(~F.col(key).isin(list(exclude)))
    return out


def align_features_labels(features: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Features joined to labels on t, and the feature rows dropped for lack of a label.

    Uses the features' own label column when present, else the label table.
    """
    if "label" in features.columns:
        return features, features.limit(0)
    kept = features.join(labels.select("t", "label"), "t", "inner")
    dropped = features.join(labels.select("t"), "t", "left_anti")
    return kept, dropped
