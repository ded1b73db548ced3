"""Properties of splits, folds and batches on generated label tables."""

import pytest
from pyspark.sql import functions as F

from feederlens.operators import splits as SP


def _labels(spark, n, every):
    return spark.range(n).select(F.col("id").alias("t"),
                                 F.when(F.col("id") % every == 0, 1).otherwise(0).cast("tinyint").alias("label"))


@pytest.mark.parametrize("n,sizes", [(720, (504, 108, 108)), (35065, (24545, 5260, 5260))])
def test_stratified_sizes(spark, n, sizes):
    out = SP.stratified_split(_labels(spark, n, 19), seed=42)
    got = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert (got["train"], got["val"], got["test"]) == sizes


def test_stratified_membership_independent_of_partitioning(spark):
    base = _labels(spark, 5000, 7)
    one = SP.stratified_split(base.repartition(1), seed=42).select("t", "split")
    many = SP.stratified_split(base.repartition(16), seed=42).select("t", "split")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_stratified_keeps_class_quota(spark):
    out = SP.stratified_split(_labels(spark, 1000, 10), seed=3)
    pos = {r["split"]: r["n"] for r in out.where("label = 1").groupBy("split").agg(F.count("*").alias("n")).collect()}
    # 100 positives; train = 1000 - 300 = 700 -> 70; held 30, val 150 of 300 -> 15; test 15.
    assert pos == {"train": 70, "val": 15, "test": 15}


def test_chronological_sizes(spark):
    n = 35065
    out = SP.chronological_split(_labels(spark, n, 19), F.lit(n))
    got = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert (got["train"], got["val"], got["test"]) == (24545, 5259, 5261)
    starts = {r["split"]: r["m"] for r in out.groupBy("split").agg(F.min("sample_index").alias("m")).collect()}
    assert set(starts.values()) == {0}


def test_folds_are_contiguous_and_balanced(spark):
    out = SP.stratified_folds(_labels(spark, 503, 9), 5).collect()
    for label in (0, 1):
        rows = sorted((r["t"], r["fold"]) for r in out if r["label"] == label)
        folds = [f for _, f in rows]
        assert folds == sorted(folds)
        sizes = [folds.count(k) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_train_batches_partition_each_group(spark):
    samples = spark.range(100).select(F.lit(7).alias("run_id"), F.lit("train").alias("split"),
                                      F.col("id").alias("sample_index"))
    out = SP.assign_batches(samples, ["run_id", "split"], 32, seed=1)
    sizes = sorted(r["count"] for r in out.groupBy("train_batch").count().collect())
    assert sizes == [4, 32, 32, 32]
    assert out.select("eval_batch").distinct().count() == 4


def test_class_weights_worked_case(spark):
    rows = SP.class_weights(_labels(spark, 35065, 20).where(F.col("t") < 35065 - 0).withColumn(
        "label", F.when(F.col("t") < 1754, 1).otherwise(0))).collect()
    w = {r["class"]: (r["n_c"], r["weight"]) for r in rows}
    assert w[1][0] == 1228 and w[0][0] == 24545 - 1228
    assert w[0][1] == pytest.approx(0.526333, abs=1e-6) and w[1][1] == pytest.approx(9.993893, abs=1e-6)
