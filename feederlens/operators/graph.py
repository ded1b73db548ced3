"""The meter correlation graph.

Nodes are meters that are not constant over the calibration prefix, numbered
0.. by meter code. Every pair of nodes gets the Pearson correlation of their
unscaled hourly values over the prefix, rounded to single precision, and an
undirected edge joins a pair whose correlation reaches the threshold
(compared in single precision, so a strong negative correlation never makes
an edge and there are no self-loops). ``operators.correlation`` computes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlens.functions.ranking import range_rank


def graph_nodes(grid: DataFrame, prefix_hours, key: str = "meter") -> DataFrame:
    """node_id, meter, lo, hi for meters whose prefix values are not all equal."""
    prefix = grid.where(F.col("t") < prefix_hours)
    stats = prefix.groupBy(key).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    kept = stats.where(F.col("lo") < F.col("hi"))
    ranked = range_rank(kept, key, name="node_id")
    return ranked.select(F.col("node_id").cast("int").alias("node_id"), key, "lo", "hi")


@dataclass
class CorrelationGraph:
    """Nodes and all pair correlations of a correlation graph."""

    nodes: DataFrame
    pairs: DataFrame
    threshold: float = 0.85

    def edges(self, threshold: float | None = None) -> DataFrame:
        """src_id < dst_id, r for pairs at or above the threshold (single precision)."""
        thr = self.threshold if threshold is None else threshold
        return self.pairs.where(F.col("r") >= F.lit(float(thr)).cast("float"))

    def named(self, pairs: DataFrame) -> DataFrame:
        """Attach src_meter and dst_meter to a pair table.

        Pairs can be as many as the square of the nodes, so the nodes are sent to the pairs.
        """
        names = lambda end: F.broadcast(self.nodes.select(F.col("node_id").alias(f"{end}_id"), F.col("meter").alias(f"{end}_meter")))
        out = pairs.join(names("src"), "src_id").join(names("dst"), "dst_id")
        return out.select("src_id", "dst_id", "src_meter", "dst_meter", "r")


def edge_index(edges: DataFrame, fail_if_empty: bool = True) -> DataFrame:
    """Both directions of every edge."""
    both = edges.select("src_id", "dst_id").unionByName(
        edges.select(F.col("dst_id").alias("src_id"), F.col("src_id").alias("dst_id")))
    if fail_if_empty and edges.isEmpty():
        raise ValueError("the graph has no edge")
    return both


def adjacency_rows(nodes: DataFrame, edges: DataFrame, width: int = 1024) -> DataFrame:
    """The 0/1 adjacency matrix, each node's row cut into blocks of ``width`` columns.

    Returns node_id, first_id (the node of the block's first column) and ``row``,
    one flag per column. A block looks only at the neighbours inside it, once each, so
    neither a hub node nor a large graph makes a single value large.
    """
    n = nodes.count()
    near = (edge_index(edges, fail_if_empty=False)
            .groupBy(F.col("src_id").alias("node_id"), (F.col("dst_id") - F.col("dst_id") % width).alias("first_id"))
            .agg(F.collect_list("dst_id").alias("near")))
    firsts = F.sequence(F.lit(0), F.lit(max(n - 1, 0)), F.lit(width))
    blocks = nodes.select("node_id", F.explode(firsts.cast("array<int>")).alias("first_id")).join(near, ["node_id", "first_id"], "left")

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, near = batch["first_id"].to_numpy(), batch["near"]
            starts = np.concatenate([[0], np.cumsum(np.minimum(width, n - first))])
            row, of = np.zeros(starts[-1], np.int8), pc.list_parent_indices(near).to_numpy()
            row[starts[of] + pc.list_flatten(near).to_numpy() - first[of]] = 1
            rows = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(row))
            yield pa.RecordBatch.from_arrays([batch["node_id"], batch["first_id"], rows], names=["node_id", "first_id", "row"])

    return blocks.select("node_id", "first_id", "near").mapInArrow(flags, "node_id int, first_id int, row array<tinyint>")


def node_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node_id, meter, degree (0 for isolated nodes)."""
    ends = edges.select(F.col("src_id").alias("node_id")).unionByName(edges.select(F.col("dst_id").alias("node_id")))
    deg = ends.groupBy("node_id").agg(F.count(F.lit(1)).alias("degree"))
    out = nodes.select("node_id", "meter").join(deg, "node_id", "left")
    return out.select("node_id", "meter", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))


def isolated_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes with no edge (anti join against both edge ends)."""
    ends = edges.select(F.col("src_id").alias("node_id")).unionByName(edges.select(F.col("dst_id").alias("node_id")))
    return nodes.select("node_id", "meter").join(ends, "node_id", "left_anti")


def correlation_summary(nodes: DataFrame, totals: DataFrame) -> DataFrame:
    """n_nodes, min_r, max_r, mean_r of the matrix with a zero diagonal, from the ``pair_totals``."""
    n = nodes.agg(F.count(F.lit(1))).scalar()
    return totals.select(
        n.alias("n_nodes"),
        F.when(n > 0, F.least(F.coalesce(F.col("low").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("min_r"),
        F.when(n > 0, F.greatest(F.coalesce(F.col("high").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("max_r"),
        F.when(n > 0, F.lit(2.0) * F.coalesce(F.col("total"), F.lit(0.0)) / (n * n)).alias("mean_r"))


def graph_summary(nodes: DataFrame, edges: DataFrame, threshold: float) -> DataFrame:
    """Five (parametre, valeur) rows: threshold, nodes, edges, density, isolated nodes."""
    n = nodes.agg(F.count(F.lit(1)).cast("double")).scalar()
    e = edges.agg(F.count(F.lit(1)).cast("double")).scalar()
    iso = isolated_nodes(nodes, edges).agg(F.count(F.lit(1)).cast("double")).scalar()
    density = F.when(n >= 2, F.round(e / (n * (n - 1) / 2), 4))
    one = nodes.sparkSession.range(1)
    return one.select(F.explode(F.array(
        F.struct(F.lit("seuil_correlation").alias("parametre"), F.lit(float(threshold)).alias("valeur")),
        F.struct(F.lit("n_noeuds").alias("parametre"), n.alias("valeur")),
        F.struct(F.lit("n_aretes").alias("parametre"), e.alias("valeur")),
        F.struct(F.lit("densite").alias("parametre"), density.alias("valeur")),
        F.struct(F.lit("noeuds_isoles").alias("parametre"), iso.alias("valeur")))).alias("row")
    ).select("row.parametre", "row.valeur")


def degree_histogram(degrees: DataFrame, bins: int = 30) -> DataFrame:
    """bins equal-width bins from min to max degree, last bin closed; mean degree on each row."""
    stats = degrees.agg(F.min("degree").cast("double").alias("mn"), F.max("degree").cast("double").alias("mx"),
                        F.avg("degree").alias("mean_degree"))
    lo = stats.select(F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))).scalar()
    hi = stats.select(F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))).scalar()
    mean = stats.select("mean_degree").scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.least(F.floor((F.col("degree") - lo) * F.lit(float(bins)) / (hi - lo)), F.lit(bins - 1)) + 1
    counts = degrees.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n_nodes"))
    axis = stats.select(F.explode(F.sequence(F.lit(1), F.lit(int(bins)))).alias("bin"))
    out = axis.join(counts, "bin", "left")
    return out.select("bin", (lo + (F.col("bin") - 1) * width).alias("lo"), (lo + F.col("bin") * width).alias("hi"),
                      F.coalesce("n_nodes", F.lit(0)).cast("long").alias("n_nodes"), mean.alias("mean_degree"))


def sweep_thresholds(start: float = 0.50, stop: float = 0.90, step: float = 0.05) -> list[float]:
    """Thresholds start, start+step, ... stop, rounded to two places."""
    n = int(round((stop - start) / step)) + 1
    return [round(start + i * step, 2) for i in range(n)]


def levels_reached(r: Column, thresholds: list[float]) -> Column:
    """How many of the (ascending) thresholds r reaches, compared in single precision."""
    th = [F.lit(float(x)).cast("float") for x in thresholds]
    return sum((F.when(r >= t, 1).otherwise(0) for t in th), F.lit(0))


def threshold_sweep(nodes: DataFrame, pairs: DataFrame, thresholds: list[float]) -> DataFrame:
    """Edges, density and isolated nodes at each threshold, in one pass over the pairs.

    Each pair is counted once by the number of thresholds it reaches; each
    node's strongest pair decides how many thresholds leave it connected. Two
    small aggregates (at most one row per threshold level) are all that is
    collected; no pair is joined to the threshold list.
    """
    per_level = {int(r["k"]): int(r["c"]) for r in
                 pairs.groupBy(levels_reached(F.col("r"), thresholds).alias("k"))
                      .agg(F.count(F.lit(1)).alias("c")).collect()}
    ends = pairs.select(F.col("src_id").alias("node_id"), "r").unionByName(
        pairs.select(F.col("dst_id").alias("node_id"), "r"))
    best = nodes.select("node_id").join(ends.groupBy("node_id").agg(F.max("r").alias("best")), "node_id", "left")
    node_levels = {int(r["k"]): int(r["c"]) for r in
                   best.groupBy(F.coalesce(levels_reached(F.col("best"), thresholds), F.lit(0)).alias("k"))
                       .agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(node_levels.values())
    rows = []
    for i, x in enumerate(thresholds):
        n_edges = sum(c for k, c in per_level.items() if k > i)
        isolated = sum(c for k, c in node_levels.items() if k <= i)
        density = n_edges / (n * (n - 1) / 2) if n >= 2 else None
        rows.append((float(x), n_edges, density, isolated))
    return nodes.sparkSession.createDataFrame(rows, "threshold double, n_edges bigint, density double, isolated bigint")


def normalized_adjacency(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """GCN propagation weights with self-loops: 1/sqrt((d_src+1)(d_dst+1)).

    Degrees, one per node, are sent to the edges, which can be as many as their square.
    """
    deg = node_degrees(nodes, edges).select("node_id", (F.col("degree") + 1).alias("d"))
    degree = lambda end, name: F.broadcast(deg.select(F.col("node_id").alias(end), F.col("d").alias(name)))
    loops = nodes.select(F.col("node_id").alias("src_id"), F.col("node_id").alias("dst_id"))
    directed = edge_index(edges, fail_if_empty=False).unionByName(loops)
    out = directed.join(degree("src_id", "ds"), "src_id").join(degree("dst_id", "dd"), "dst_id")
    return out.select("src_id", "dst_id", (F.lit(1.0) / F.sqrt(F.col("ds") * F.col("dd"))).alias("weight"))
