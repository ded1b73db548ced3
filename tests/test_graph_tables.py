"""The graph queries store the tables they find."""

import os
import tempfile
import time

import pytest

from feederlens.operators import graph as G
from feederlens.plans import graph
from feederlens.plans.jobs import graph_topology_job


@pytest.mark.parametrize("width", [2, 3, 1024])
def test_adjacency_blocks_form_the_matrix(spark, width):
    nodes = spark.createDataFrame([(i, f"M{i}") for i in range(5)], "node_id int, meter string")
    edges = spark.createDataFrame([(0, 1), (1, 4), (2, 4)], "src_id int, dst_id int")
    rows = {i: [] for i in range(5)}
    for r in G.adjacency_rows(nodes, edges, width).orderBy("node_id", "first_id").collect():
        assert r.first_id == len(rows[r.node_id])
        rows[r.node_id] += r.row
    assert rows == {0: [0, 1, 0, 0, 0], 1: [1, 0, 0, 0, 1], 2: [0, 0, 0, 0, 1], 3: [0] * 5, 4: [0, 1, 1, 0, 0]}


def test_rows_of_hubs_take_no_longer_than_their_length(spark):
    # A hundred nodes with 9,900 neighbours each: looking for every column among all neighbours takes minutes.
    nodes = spark.range(10_000).selectExpr("int(id) as node_id")
    edges = spark.range(100).selectExpr("int(id) as src_id", "explode(sequence(100, 9999)) as dst_id")
    began = time.monotonic()
    rows = G.adjacency_rows(nodes, edges, 10_000).where("node_id < 100")
    assert {r[0] for r in rows.selectExpr("aggregate(row, 0, (a, x) -> a + x)").collect()} == {9_900}
    assert time.monotonic() - began < 30


def test_stored_tables_hold_what_the_queries_return(spark, sf001):
    folder = tempfile.mkdtemp(prefix="graph-test-")
    read = lambda name: spark.read.parquet(os.path.join(folder, "graph", name))
    edges = graph_topology_job(spark, sf001, folder)
    n, n_edges = read("nodes").count(), edges.count()
    assert n > 1 and read("pairs").count() == n * (n - 1) // 2
    assert read("edges").count() == n_edges
    assert read("adjacency").selectExpr("sum(aggregate(row, 0, (a, x) -> a + x))").first()[0] == 2 * n_edges
    summary = {r.parametre: r.valeur for r in read("summary").collect()}
    assert (summary["n_noeuds"], summary["n_aretes"]) == (n, n_edges)
    assert read("degrees").agg({"degree": "sum"}).first()[0] == 2 * n_edges
    assert read("components").count() == n and read("report").count() == 1


def test_single_queries_store_their_table(spark, sf001):
    for query, name in ((graph.graph_nodes, "nodes"), (graph.pairwise_correlations, "pairs"),
                        (graph.correlation_edges, "edges"), (graph.graph_summary, "summary")):
        folder = tempfile.mkdtemp(prefix="graph-test-")
        returned = query(spark, sf001, folder).count()
        assert returned > 0 and spark.read.parquet(os.path.join(folder, name)).count() == returned


def test_pairs_are_not_shuffled_to_their_nodes(spark):
    nodes = spark.createDataFrame([(i, f"M{i}") for i in range(4)], "node_id int, meter string")
    pairs = spark.createDataFrame([(0, 1, 0.9), (1, 2, 0.95)], "src_id int, dst_id int, r float")
    g = G.CorrelationGraph(nodes, pairs)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        named, weights = g.named(g.edges()), G.normalized_adjacency(nodes, g.edges())
        assert sorted(map(tuple, named.select("src_meter", "dst_meter").collect())) == [("M0", "M1"), ("M1", "M2")]
        got = {(r.src_id, r.dst_id): r.weight for r in weights.collect()}
        assert got[1, 1] == pytest.approx(1 / 3) and got[3, 3] == 1 and got[0, 1] == got[1, 0] == pytest.approx(6 ** -0.5) and len(got) == 8
        for table, joins in ((named, 2), (weights, 2)):
            plan = table._jdf.queryExecution().optimizedPlan().toString()
            assert plan.count("strategy=broadcast") >= joins
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
