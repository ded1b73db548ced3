import pytest

from feederlens.operators import features as FE
from feederlens.plans import graph as GR
from feederlens.plans import graph_sql as GQ
from feederlens.plans import ingest as IN
from feederlens.plans import ingest_sql as IQ
from feederlens.plans import splits as SP
from feederlens.plans import splits_sql as SQ
from feederlens.plans import hourly_sql as HQ
from tests.oracle import assert_matches

SPLIT_CASES = [
    (SP.chronological_split, SQ.CHRONOLOGICAL_SPLIT_SQL, ["t"]),
    (SP.date_split, SQ.DATE_SPLIT_SQL, ["t"]),
    (SP.class_distribution, SQ.CLASS_DISTRIBUTION_SQL, ["split"]),
    (SP.validate_splits, SQ.VALIDATE_SPLITS_SQL, ["split"]),
    (SP.class_weights, SQ.CLASS_WEIGHTS_SQL, ["class"]),
    (SP.stratified_folds, SQ.STRATIFIED_FOLDS_SQL, ["t"]),
    (SP.feature_vectors, SQ.FEATURE_VECTORS_SQL, ["t"]),
    (SP.sliding_windows, SQ.SLIDING_WINDOWS_SQL, ["meter", "t"]),
    (SP.export_flat_windows, SQ.EXPORT_FLAT_WINDOWS_SQL, ["t"]),
    (SP.minmax_scaled_hours, SQ.MINMAX_SCALED_HOURS_SQL, ["meter", "t"]),
    (SP.graph_samples, SQ.GRAPH_SAMPLES_SQL, ["t"]),
    (SP.encode_meter_attributes, SQ.ENCODE_METER_ATTRIBUTES_SQL, ["meter_id"]),
]

GRAPH_CASES = [
    (GR.graph_nodes, GQ.GRAPH_NODES_SQL, ["node_id"]),
    (GR.pairwise_correlations, GQ.PAIRWISE_CORRELATIONS_SQL, ["src_id", "dst_id"]),
    (GR.correlation_edges, GQ.CORRELATION_EDGES_SQL, ["src_id", "dst_id"]),
    (GR.correlation_summary, GQ.CORRELATION_SUMMARY_SQL, ["n_nodes"]),
    (GR.edge_index, GQ.EDGE_INDEX_SQL, ["src_id", "dst_id"]),
    (GR.node_degrees, GQ.NODE_DEGREES_SQL, ["node_id"]),
    (GR.isolated_nodes, GQ.ISOLATED_NODES_SQL, ["node_id"]),
    (GR.graph_summary, GQ.GRAPH_SUMMARY_SQL, ["parametre"]),
    (GR.degree_histogram, GQ.DEGREE_HISTOGRAM_SQL, ["bin"]),
    (GR.correlation_quantiles, GQ.CORRELATION_QUANTILES_SQL, ["q25"]),
    (GR.threshold_sweep, GQ.THRESHOLD_SWEEP_SQL, ["threshold"]),
    (GR.gcn_normalized_adjacency, GQ.GCN_NORMALIZED_ADJACENCY_SQL, ["src_id", "dst_id"]),
    (GR.connected_components, GQ.CONNECTED_COMPONENTS_SQL, ["node_id"]),
    (GR.largest_component, GQ.LARGEST_COMPONENT_SQL, ["node_id"]),
    (GR.components_by_threshold, GQ.COMPONENTS_BY_THRESHOLD_SQL, ["threshold"]),
]

INGEST_CASES = [
    (IN.ingest_meter_feed, IQ.CLEAN_READINGS_SQL, ["meter", "reading_ts"]),
    (IN.upsert_late_readings, IQ.CLEAN_READINGS_SQL, ["meter", "reading_ts"]),
    (IN.ingest_legacy_exports, IQ.INGEST_LEGACY_EXPORTS_SQL, ["meter", "reading_ts"]),
    (IN.unify_readings, IQ.UNIFY_READINGS_SQL, ["meter", "reading_ts"]),
    (IN.current_meter_register, IQ.CURRENT_METER_REGISTER_SQL, ["meter_code"]),
    (IN.orphan_readings, IQ.ORPHAN_READINGS_SQL, ["meter_code"]),
    (IN.feeder_hourly_load, IQ.FEEDER_HOURLY_LOAD_SQL, ["feeder_code", "t"]),
    (IN.feeder_congestion_hours, IQ.FEEDER_CONGESTION_HOURS_SQL, ["feeder_code", "t"]),
]

ALL = SPLIT_CASES + GRAPH_CASES + INGEST_CASES


@pytest.mark.parametrize("plan,sql,keys", ALL, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in ALL])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_plan_matches_oracle(spark, request, which, plan, sql, keys):
    base = request.getfixturevalue(which)
    tol = 1e-6 if plan.__module__.endswith("graph") else 1e-9
    assert_matches(plan(spark, base), base, sql, keys, tol=tol)


def test_clean_readings_sql_is_shared():
    assert IQ.CLEAN_READINGS_SQL.startswith(HQ.HOURLY_CTES)


def test_long_window_lines_are_built_a_few_per_task(spark, monkeypatch):
    monkeypatch.setattr(FE, "BLOCK_TEXT", 1000)
    hours = spark.createDataFrame([(t, f"{t}.000000,{-t}.000000") for t in range(100)], "t long, text string")
    parts = FE.flat_window_lines(hours, 5).rdd.glom().collect()
    assert max(map(len, parts)) <= 2 * FE.BLOCK_HOURS[0]
    lines = [tuple(r) for part in parts for r in part]
    assert lines == [(t, ",".join(f"{p}.000000,{-p}.000000" for p in range(t - 5, t))) for t in range(5, 100)]
