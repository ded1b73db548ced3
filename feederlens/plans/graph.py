"""Plans over the meter correlation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlens.operators import graph as G
from feederlens.operators import components as CC
from feederlens.operators import correlation as R
from feederlens.plans.common import hourly
from feederlens.session import work_dir
from feederlens.sources import storage

THRESHOLD = 0.85
QUANTILES = (0.25, 0.50, 0.75, 0.85, 0.90)


def stored(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table under ``folder`` and read it back."""
    path = storage.join(folder, name)
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def some_nodes(nodes: DataFrame) -> DataFrame:
    """The node list itself; it is an error if it is empty."""
    if nodes.isEmpty():
        raise ValueError("the graph has no node: every meter is constant over the prefix")
    return nodes


def store_edges(g: G.CorrelationGraph, folder: str) -> DataFrame:
    """The named edge table, stored as ``edges``, with the 0/1 matrix beside it as ``adjacency``."""
    edges = stored(g.named(g.edges()), folder, "edges")
    stored(G.adjacency_rows(g.nodes, edges), folder, "adjacency")
    return edges


def node_vectors(spark: SparkSession, base_dir: str, folder: str | None = None, ratio: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """The nodes, stored as ``nodes`` under ``folder``, and their standardised series."""
    h = hourly(spark, base_dir, ratio)
    nodes = stored(G.graph_nodes(h.grid(), h.prefix_hours), folder or work_dir(spark, "graph"), "nodes")
    return nodes, R.standardized_vectors(h.grid(), nodes, h.prefix_hours)


def build_graph(spark: SparkSession, base_dir: str, threshold: float = THRESHOLD, exact: bool = True,
                least: float | None = THRESHOLD, folder: str | None = None, ratio: float = 0.7) -> G.CorrelationGraph:
    """Nodes and the pairs that correlate by ``least`` or more (None: all), for every later step.

    They are stored as ``nodes`` and ``pairs`` under ``folder``, a new work folder if not given.
    """
    folder = folder or work_dir(spark, "graph")
    nodes, vectors = node_vectors(spark, base_dir, folder, ratio)
    return G.CorrelationGraph(nodes, stored(R.pairwise_pearson(vectors, exact=exact, least=least), folder, "pairs"), threshold)


def linked_nodes(spark: SparkSession, base_dir: str, least: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """The nodes, and few links that connect them as all pairs do at every threshold from ``least`` on; both stored."""
    folder = work_dir(spark, "graph")
    nodes, vectors = node_vectors(spark, base_dir, folder)
    return nodes, stored(R.spanning_links(vectors, least), folder, "links")


def graph_nodes(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The graph's nodes, stored as ``nodes``."""
    h = hourly(spark, base_dir)
    return some_nodes(stored(G.graph_nodes(h.grid(), h.prefix_hours), folder or work_dir(spark, "graph"), "nodes"))


def pairwise_correlations(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Correlations of all pairs of nodes, stored as ``pairs``."""
    g = build_graph(spark, base_dir, least=None, folder=folder)
    return g.named(g.pairs)


def correlation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes, vectors = node_vectors(spark, base_dir)
    return G.correlation_summary(nodes, R.pair_totals(vectors))


def correlation_edges(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The graph's edges, stored as ``edges`` with the 0/1 matrix as ``adjacency``."""
    folder = folder or work_dir(spark, "graph")
    return store_edges(build_graph(spark, base_dir, folder=folder), folder)


def edge_index(spark: SparkSession, base_dir: str) -> DataFrame:
    g = build_graph(spark, base_dir)
    return G.edge_index(g.edges())


def node_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    g = build_graph(spark, base_dir)
    return G.node_degrees(g.nodes, g.edges())


def isolated_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    g = build_graph(spark, base_dir)
    return G.isolated_nodes(g.nodes, g.edges())


def graph_summary(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Five figures about the graph, stored as ``summary``."""
    folder = folder or work_dir(spark, "graph")
    g = build_graph(spark, base_dir, folder=folder)
    return stored(G.graph_summary(g.nodes, g.edges(), THRESHOLD), folder, "summary")


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes, links = linked_nodes(spark, base_dir)
    comp = CC.connected_components(nodes.select("node_id", "meter"), links)
    return CC.with_component_sizes(comp).select("node_id", "meter", "component", "size")


def largest_component(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes of the largest component (ties: the one holding the smallest node id)."""
    g = build_graph(spark, base_dir)
    edges = g.edges()
    comp = CC.with_component_sizes(CC.connected_components(g.nodes.select("node_id", "meter"), edges))
    best = comp.agg(F.max(F.struct(F.col("size"), (-F.col("component")).alias("neg")))).scalar()
    members = comp.where((F.col("size") == best["size"]) & (-F.col("component") == best["neg"]))
    inner = (edges.join(members.select(F.col("node_id").alias("src_id")), "src_id", "left_semi")
                  .join(members.select(F.col("node_id").alias("dst_id")), "dst_id", "left_semi"))
    return G.node_degrees(members.select("node_id", "meter"), inner)


def degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    g = build_graph(spark, base_dir)
    return G.degree_histogram(G.node_degrees(g.nodes, g.edges()), 30)


def correlation_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quantiles of all pair correlations, computed without storing a pair."""
    return _quantile_row(spark, R.pair_quantiles(node_vectors(spark, base_dir)[1], QUANTILES))


def _quantile_row(spark: SparkSession, values) -> DataFrame:
    names = ["q25", "q50", "q75", "q85", "q90"]
    schema = ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame([tuple(values)], schema)


def approx_correlation_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles from a Greenwald-Khanna sketch (rank error at most 1/10,000 of the pairs)."""
    pairs = R.pairwise_pearson(node_vectors(spark, base_dir)[1])
    q = F.percentile_approx(F.col("r").cast("double"), list(QUANTILES), 10000)
    row = pairs.agg(q.alias("q"))
    return row.select(*[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q85", "q90"])])


def approx_correlation_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges from single-precision block products: same pairs, r within about 1e-6."""
    g = build_graph(spark, base_dir, exact=False)
    named = g.named(g.edges())
    return named.select("src_meter", "dst_meter", F.col("r").cast("double").alias("r_approx"))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    g = build_graph(spark, base_dir, least=min(G.sweep_thresholds()))
    return G.threshold_sweep(g.nodes, g.pairs, G.sweep_thresholds())


def components_by_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components at each sweep threshold, all thresholds solved in the same rounds."""
    ths = G.sweep_thresholds()
    nodes, links = linked_nodes(spark, base_dir, min(ths))
    levels = spark.createDataFrame([(i, float(x)) for i, x in enumerate(ths)], "level int, threshold double")
    # A link reaching k thresholds is an edge at levels 0 .. k-1.
    reached = G.levels_reached(F.col("r"), ths)
    edges = (links.withColumn("k", reached).where(F.col("k") > 0)
                    .select(F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("level"), "src_id", "dst_id"))
    nodes = nodes.select(F.explode(F.sequence(F.lit(0), F.lit(len(ths) - 1))).alias("level"), "node_id")
    comp = CC.with_component_sizes(CC.connected_components(nodes, edges, group_cols=["level"]), ["level"])
    per = comp.groupBy("level").agg(F.count_distinct("component").alias("n_components"),
                                    F.max("size").alias("largest"))
    return levels.join(per, "level", "left").select(
        "threshold", F.coalesce("n_components", F.lit(0)).cast("long").alias("n_components"),
        F.coalesce("largest", F.lit(0)).cast("long").alias("largest"))


def gcn_normalized_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    g = build_graph(spark, base_dir)
    return G.normalized_adjacency(g.nodes, g.edges())
