"""Property tests with generated inputs (Hypothesis)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feederlens.functions.ranking import bucketed_rank, hash_bucket
from feederlens.functions import seeded_order
from feederlens.operators import splits as SP

FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _round_half_down(x):
    return math.ceil(x - 0.5)


@FAST
@given(n=st.integers(min_value=3, max_value=400), every=st.integers(min_value=2, max_value=30),
       seed=st.integers(min_value=0, max_value=10_000))
def test_split_sizes_follow_the_quota_rule(spark, n, every, seed):
    df = spark.range(n).select(F.col("id").alias("t"),
                               F.when(F.col("id") % every == 0, 1).otherwise(0).cast("tinyint").alias("label"))
    p = len(range(0, n, every))
    held = math.ceil(0.3 * n)
    train = n - held
    test = math.ceil(0.5 * held)
    val = held - test
    train_pos = _round_half_down(p * train / n)
    val_pos = _round_half_down((p - train_pos) * val / held) if held else 0
    out = SP.stratified_split(df, seed=seed)
    got = {(r["split"], r["label"]): r["c"] for r in out.groupBy("split", "label").agg(F.count("*").alias("c")).collect()}
    assert got.get(("train", 1), 0) == train_pos and got.get(("val", 1), 0) == val_pos
    assert sum(v for (s, _), v in got.items() if s == "train") == train
    assert sum(v for (s, _), v in got.items() if s == "val") == val
    assert sum(got.values()) == n


@FAST
@given(n=st.integers(min_value=1, max_value=300), groups=st.integers(min_value=1, max_value=4),
       seed=st.integers(min_value=0, max_value=99))
def test_hash_ranks_are_dense_per_group(spark, n, groups, seed):
    df = spark.range(n).select(F.col("id").alias("k"), (F.col("id") % groups).alias("g"))
    keyed = df.withColumn("h", seeded_order(seed, "k"))
    ranked = bucketed_rank(keyed, ["h", "k"], hash_bucket("h"), ["g"], name="r").collect()
    for g in range(groups):
        rows = sorted((r["h"], r["k"], r["r"]) for r in ranked if r["g"] == g)
        assert [r for _, _, r in rows] == list(range(len(rows)))
