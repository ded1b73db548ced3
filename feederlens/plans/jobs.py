"""Batch jobs that store every stage of the pipeline under an output folder.

Each job writes Parquet tables (or text exports) under ``out_dir`` and reads
its next stage back from storage, so lineage stays short and a failed job
can resume from the last stored stage. Stored stages carry the parameters
that produced them; a stage is reused only when those parameters match, and
replaced only when its successor is complete.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlens.operators import evaluation as E
from feederlens.operators import correlation as R
from feederlens.operators import features as FE
from feederlens.operators import graph as G
from feederlens.operators import labels as L
from feederlens.operators import splits as SP
from feederlens.operators import summaries as S
from feederlens.operators.components import connected_components, with_component_sizes
from feederlens.operators.hourly import hourly_data
from feederlens.plans.graph import node_vectors, some_nodes, store_edges, stored
from feederlens.sources import storage, versions
from feederlens.sources.readings import clean_readings
from feederlens.sources.tables import read_table
from feederlens.session import work_dir

DEFAULTS = {"q": 0.95, "ratio": 0.7, "seed": 42, "held_ratio": 0.3, "test_ratio": 0.5, "width": 24}


def _params(**overrides) -> dict:
    p = dict(DEFAULTS)
    p.update(overrides)
    return p


def _with_input(spark: SparkSession, base_dir: str, params: dict) -> dict:
    """Parameters and input of a stage: a stored version is used again only if both are unchanged."""
    return {**params, "input": storage.fingerprint(spark, storage.join(base_dir, "meter_readings.parquet"))}


# ---------------------------------------------------------------- preprocessing

SCALED_COLUMNS = ["meter", "t", "hour_ts", "value", "scaled", "load_total", "label", "split"]


def preprocess_hourly_job(spark: SparkSession, base_dir: str, out_dir: str, **overrides) -> DataFrame:
    """Raw readings to labelled, split and scaled hourly tables.

    Stores ``hourly_loads`` (grid with the hour's total), ``hourly_labels``,
    ``threshold`` (one row), ``scaler`` (per meter lo, hi over the stratified
    train hours) and ``scaled`` partitioned by split (each split's folder is
    that split; the root is the full table). Fails unless labels are 0/1,
    every split holds both classes and the minority class has 3 rows. A stage of
    other parameters or readings is replaced once the new one is complete.
    """
    p = _params(**overrides)

    def write(root: str) -> None:
        store = lambda table, name: stored(table, root, name)
        h = hourly_data(clean_readings(read_table(spark, base_dir, "meter_readings")), p["ratio"])
        labels = store(L.congestion_hours(h, p["q"]), "hourly_labels")
        grid = store(h.grid().join(labels.select("t", "load_total"), "t", "inner"), "hourly_loads")
        store(S.threshold_summary(h, p["q"], p["held_ratio"]), "threshold")
        split = SP.stratified_split(labels, "t", "label", p["seed"], p["held_ratio"], p["test_ratio"])
        split = store(split.select("t", "split"), "hour_splits")
        SP.validate_splits(labels.join(split, "t"), strict=True)
        scaler = store(FE.minmax_fit(grid, split.where(F.col("split") == "train")), "scaler")
        scaled = FE.minmax_transform(grid, scaler).join(labels.select("t", "label"), "t").join(split, "t").select(*SCALED_COLUMNS)
        scaled.write.partitionBy("split").parquet(storage.join(root, "scaled"))

    root = versions.build(spark, storage.join(out_dir, "preprocess"), _with_input(spark, base_dir, p), write)
    return spark.read.parquet(storage.join(root, "scaled")).select(*SCALED_COLUMNS)


def preprocessed(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of the preprocessing stage stored under ``out_dir``."""
    return spark.read.parquet(storage.join(versions.current(spark, storage.join(out_dir, "preprocess")), name))


def preprocess_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return preprocess_hourly_job(spark, base_dir, work_dir(spark, "preprocess_hourly_job"))


def write_hourly_tables_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Wide export: a value per meter and the total of every hour, and the labels, as gzip CSV.

    The loads are written as lines of text, since a plan with a column per meter
    doesn't carry a million meters. Part files follow each other in time, and the
    first one starts with the header. Returns the loads read back from the export.
    """
    h = hourly_data(clean_readings(read_table(spark, base_dir, "meter_readings")))
    labels = L.congestion_hours(h)
    hours = FE.feature_vectors(h.grid(), labels).join(labels.select("t", "load_total"), "t")
    text = lambda name, kind="string": F.col(name).cast(kind)
    lines = hours.select("t", F.concat_ws(",", text("hour_ts"), text("features", "array<string>"), text("load_total")).alias("line"))
    names = h.means.agg(F.concat_ws(",", F.lit("datetime"), F.array_sort(F.collect_set("meter")), F.lit("load_total_kw")).alias("line"))
    loads = storage.join(out_dir, "hourly_loads_csv")
    (lines.unionByName(names.select(F.lit(-1).cast("long").alias("t"), "line")).orderBy("t").select("line")
          .write.mode("overwrite").option("compression", "gzip").text(loads))
    (labels.select(F.col("hour_ts").alias("datetime"), F.col("load_total").alias("load_total_kw"), "label")
           .orderBy("datetime").write.mode("overwrite")
           .option("header", True).option("compression", "gzip").csv(storage.join(out_dir, "hourly_labels_csv")))
    return read_hourly_loads(spark, loads)


def read_hourly_loads(spark: SparkSession, path: str) -> DataFrame:
    """Exported loads: datetime, ``kw`` (a value per meter, in the order of the header) and load_total_kw."""
    cells = spark.read.text(path).where("not startswith(value, 'datetime,')").select(F.split("value", ",").alias("c"))
    return cells.select(F.col("c")[0].cast("timestamp_ntz").alias("datetime"),
                        F.slice("c", F.lit(2), F.size("c") - 2).cast("array<double>").alias("kw"),
                        F.element_at("c", -1).cast("double").alias("load_total_kw"))


def write_hourly_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_hourly_tables_job(spark, base_dir, work_dir(spark, "write_hourly_tables"))


# ---------------------------------------------------------------- sequence windows

WINDOW_COLUMNS = ["meter", "t", "x", "y_next", "label", "split"]


def _window_table(spark: SparkSession, root: str, p: dict) -> DataFrame:
    """Windows of the stored scaled grid with the window split (not yet stored)."""
    scaled = preprocessed(spark, root, "scaled").select("meter", "t", "scaled")
    labels = preprocessed(spark, root, "hourly_labels")
    samples = labels.where(F.col("t") >= p["width"]).select("t", "label")
    wsplit = SP.stratified_split(samples, "t", "label", p["seed"], p["held_ratio"], p["test_ratio"])
    framed = FE.window_frames(scaled, p["width"], "scaled")
    return framed.join(wsplit, "t", "inner").select(
        "meter", "t", F.transform("xs", lambda v: v.cast("float")).alias("x"),
        F.col("v").cast("float").alias("y_next"), "label", "split")


def check_windows(windows: DataFrame, width: int) -> None:
    """Fail unless every window has ``width`` steps and every target hour has every meter."""
    bad = windows.where(F.size("x") != int(width)).limit(1).count()
    if bad:
        raise ValueError(f"stored windows do not all hold {width} steps")
    per_t = windows.groupBy("t").agg(F.count(F.lit(1)).alias("c"))
    if per_t.agg(F.countDistinct("c")).first()[0] > 1:
        raise ValueError("stored windows do not hold the same meters for every target hour")


def build_sequence_windows_job(spark: SparkSession, base_dir: str, out_dir: str,
                               splits: tuple[str, ...] = SP.SPLITS, **overrides) -> DataFrame:
    """Store windows, next-hour targets and labels per split; resume what is finished.

    A split already written with the same parameters is left untouched; one
    written with others is rebuilt beside it and replaced once complete.
    ``splits`` limits the run to some splits (a later run completes the others).
    """
    p = _params(**overrides)
    preprocess_hourly_job(spark, base_dir, out_dir, **overrides)
    built_from = _with_input(spark, base_dir, p)
    root_of = lambda split: storage.join(out_dir, "windows", f"split={split}")
    table = _window_table(spark, out_dir, p)
    for split in splits:
        rows = table.where(F.col("split") == split).drop("split")
        versions.build(spark, root_of(split), built_from, rows.write.parquet)
    done = {split: versions.current(spark, root_of(split), built_from) for split in SP.SPLITS}
    out = reduce(DataFrame.unionByName, (spark.read.parquet(folder).withColumn("split", F.lit(split)) for split, folder in done.items() if folder))
    check_windows(out, p["width"])
    return out.select(*WINDOW_COLUMNS)


def build_sequence_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_sequence_windows_job(spark, base_dir, work_dir(spark, "build_sequence_windows_job"))


def resume_sequence_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """A build stopped after its first split, then restarted to completion."""
    out_dir = work_dir(spark, "resume_sequence_build")
    build_sequence_windows_job(spark, base_dir, out_dir, splits=("train",))
    return build_sequence_windows_job(spark, base_dir, out_dir)


# ---------------------------------------------------------------- graph topology

def graph_topology_job(spark: SparkSession, base_dir: str, out_dir: str, threshold: float = 0.85,
                       ratio: float = 0.7) -> DataFrame:
    """Nodes, all pairs, edges, 0/1 adjacency rows, summary, degrees and components.

    Stored under ``out_dir/graph``; returns the named edge table. The dense
    adjacency holds n values per node (n squared in all), which is the
    stored form of the matrix; the edge table is its sparse form.
    """
    root = storage.join(out_dir, "graph")
    nodes, vectors = node_vectors(spark, base_dir, root, ratio)
    some_nodes(nodes)
    vectors = vectors.checkpoint()
    g = G.CorrelationGraph(nodes, stored(R.pairwise_pearson(vectors), root, "pairs"), threshold)
    edges = store_edges(g, root)
    stored(G.graph_summary(g.nodes, edges, threshold), root, "summary")
    degrees = stored(G.node_degrees(g.nodes, edges), root, "degrees")
    comp = stored(with_component_sizes(connected_components(g.nodes.select("node_id", "meter"), R.spanning_links(vectors, threshold))), root, "components")
    stats = degrees.agg(F.avg("degree").alias("mean_degree"), F.max("degree").alias("max_degree"), F.min("degree").alias("min_degree"))
    comps = comp.agg(F.count_distinct("component").alias("n_components"), F.max("size").alias("largest"))
    stored(stats.join(comps, how="inner"), root, "report")
    return edges.select("src_id", "dst_id", "src_meter", "dst_meter", "r")


def graph_topology(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph_topology_job(spark, base_dir, work_dir(spark, "graph_topology_job"))


# ---------------------------------------------------------------- prediction report

REPORT_GROUP = ["run_id", "split"]


def prediction_report_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Headline metrics per run and split, with confusion, curves and histogram beside them."""
    preds = read_table(spark, base_dir, "score_runs", required=["y_true", "y_pred", "prob_congestion"])
    preds = preds.distinct()
    root = storage.join(out_dir, "report")
    conf = E.confusion(preds, REPORT_GROUP)
    conf.write.mode("overwrite").parquet(storage.join(root, "confusion"))
    E.roc_curve(preds, REPORT_GROUP).write.mode("overwrite").parquet(storage.join(root, "roc_curve"))
    E.pr_curve(preds, REPORT_GROUP).write.mode("overwrite").parquet(storage.join(root, "pr_curve"))
    E.score_histogram(preds, REPORT_GROUP).write.mode("overwrite").parquet(storage.join(root, "score_histogram"))
    conf = spark.read.parquet(storage.join(root, "confusion"))
    metrics = (E.metrics_from_confusion(conf, REPORT_GROUP)
                .join(E.roc_auc(preds, REPORT_GROUP), REPORT_GROUP, "left")
                .select(*REPORT_GROUP, "n", "accuracy", "precision", "recall", "f1", "roc_auc"))
    metrics.write.mode("overwrite").json(storage.join(root, "metrics_json"))
    return spark.read.schema(
        "run_id bigint, split string, n bigint, accuracy double, precision double, recall double, "
        "f1 double, roc_auc double").json(storage.join(root, "metrics_json"))


def prediction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return prediction_report_job(spark, base_dir, work_dir(spark, "prediction_report_job"))
