"""Connected components by alternating large-star and small-star rounds.

The algorithm of Kiveris et al. (2014): every round replaces the edge set
by one with the same components in which each node points closer to the
smallest node of its component; after convergence the graph is a set of
stars centred on those minima. Each step is an aggregate (minimum neighbour
per node, partial before the shuffle, so a high-degree node is never
gathered in one task) and an equi-join; the edge set is checkpointed every
round to cut lineage. ``group_cols`` run independent graphs side by side
(for example one per threshold) in the same jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlens.session import checkpoint_root


def _undirected(e: DataFrame, g: list[str]) -> DataFrame:
    return e.select(*g, "a", "b").unionByName(e.select(*g, F.col("b").alias("a"), F.col("a").alias("b")))


def _normalize(e: DataFrame, g: list[str]) -> DataFrame:
    return (e.where(F.col("a") != F.col("b"))
             .select(*g, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .distinct())


def _large_star(e: DataFrame, g: list[str]) -> DataFrame:
    und = _undirected(e, g)
    m = und.groupBy(*g, "a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    out = und.where(F.col("b") > F.col("a")).join(m, [*g, "a"]).select(*g, F.col("b").alias("a"), F.col("m").alias("b"))
    return _normalize(out, g)


def _small_star(e: DataFrame, g: list[str]) -> DataFrame:
    und = _undirected(e, g)
    smaller = und.where(F.col("b") < F.col("a"))
    m = smaller.groupBy(*g, "a").agg(F.min("b").alias("m"))
    to_min = smaller.join(m, [*g, "a"]).select(*g, F.col("b").alias("a"), F.col("m").alias("b"))
    self_edge = m.select(*g, "a", F.col("m").alias("b"))
    return _normalize(to_min.unionByName(self_edge), g)


def _signature(e: DataFrame, g: list[str]) -> tuple:
    """Number of edges and sum of their hashes: equal for equal edge sets."""
    return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*g, "a", "b").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "node_id",
                         src: str = "src_id", dst: str = "dst_id",
                         group_cols: Sequence[str] = ()) -> DataFrame:
    """Per node (and group): ``component`` = smallest node id in its component.

    Isolated nodes are their own component. Rounds go on until the edges stay
    the same, which takes a logarithmic number of them in practice.
    """
    checkpoint_root(nodes.sparkSession)
    g = list(group_cols)
    e = _normalize(edges.select(*g, F.col(src).alias("a"), F.col(dst).alias("b")), g).checkpoint(eager=True)
    before, after = None, _signature(e, g)
    while after != before:
        e = _small_star(_large_star(e, g), g).checkpoint(eager=True)
        before, after = after, _signature(e, g)
    und = _undirected(e, g)
    mins = und.groupBy(*g, "a").agg(F.least(F.col("a"), F.min("b")).alias("component"))
    out = nodes.join(mins.withColumnRenamed("a", node_col), [*g, node_col], "left")
    return out.withColumn("component", F.coalesce(F.col("component"), F.col(node_col)))


def with_component_sizes(components: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``size`` = nodes in the node's component."""
    g = list(group_cols)
    sizes = components.groupBy(*g, "component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, [*g, "component"], "inner")
