"""Correlations of all pairs, in blocks and slices, against plain matrix products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feederlens.operators import correlation as R


@pytest.fixture(scope="module")
def series():
    """Made-up loads of 300 meters over 600 hours: groups that share a rhythm, some of them mirrored, one constant pair and noise."""
    rng = np.random.default_rng(8)
    t = np.arange(600)
    rhythm = [np.sin(2 * np.pi * t / p + s) for p, s in ((24, 0), (24, 2), (12, 0), (168, 1), (8, 1), (100, 0))]
    x = np.array([5 + rhythm[i % 6] * (1 if i % 5 else -1) + 0.2 * rng.normal(size=600) for i in range(300)])
    x[40] = x[41]
    z = x - x.mean(axis=1, keepdims=True)
    return z / np.linalg.norm(z, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors(spark, series):
    return spark.createDataFrame([(i, z.tolist()) for i, z in enumerate(series)], "node_id int, z array<double>").repartition(4).checkpoint()


@pytest.mark.parametrize("block", [70, 1024])
def test_pairs_and_their_summaries_equal_a_matrix_product(vectors, series, block):
    i, j = np.triu_indices(len(series), 1)
    want = (series @ series.T)[i, j].astype(np.float32)
    got = R.pairwise_pearson(vectors, block).toPandas().sort_values(["src_id", "dst_id"])
    assert (got.src_id == i).all() and (got.dst_id == j).all() and np.allclose(got.r, want, atol=1e-7)
    totals = R.pair_totals(vectors, block).first()
    assert totals.n == len(want) and [totals.low, totals.high] == pytest.approx([want.min(), want.max()], abs=1e-7)
    assert totals.total == pytest.approx(want.sum(dtype=float), abs=1e-3)
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    assert R.pair_quantiles(vectors, qs, block) == pytest.approx(np.quantile(want.astype(float), qs), abs=1e-7)


def test_strong_pairs_are_found_with_few_products(vectors, series):
    full = series @ series.T
    i, j = np.triu_indices(len(series), 1)
    strong = full[i, j].astype(np.float32) >= np.float32(0.85)
    got = {(r.src_id, r.dst_id) for r in R.pairwise_pearson(vectors, 30, least=0.85).collect()}
    assert got == set(zip(i[strong].tolist(), j[strong].tolist(), strict=True)) and len(got) > 1000
    per = R.block_members(vectors, 0.85, 30).groupBy("bi", "bj").agg(F.sum(1 - F.col("side")).alias("a"), F.sum("side").alias("b"))
    multiplied = sum(r.a * (r.a - 1) / 2 if r.bi == r.bj else r.a * r.b for r in per.collect())
    assert multiplied < 0.3 * len(i)


def test_few_or_no_series(vectors):
    one, none = vectors.where("node_id = 3"), vectors.limit(0)
    for some in (one, none):
        assert R.pairwise_pearson(some).count() == 0 and R.pairwise_pearson(some, least=0.5).count() == 0
        assert R.pair_totals(some).first().n is None and R.pair_quantiles(some, [0.5]) == [None]


@pytest.mark.parametrize("block", [70, 1024])
def test_few_links_connect_what_all_strong_pairs_connect(spark, vectors, series, block):
    links = R.spanning_links(vectors, 0.5, block).toPandas()
    full = (series @ series.T).astype(np.float32)
    assert np.allclose(links.r, full[links.src_id, links.dst_id], atol=1e-7) and (links.src_id < links.dst_id).all()

    def smallest_reachable(linked):
        label, before = np.arange(len(series)), None
        while not np.array_equal(label, before):
            before, label = label, np.where(linked, label, len(series)).min(axis=1)
        return label

    for least in (0.5, 0.85, 0.95, 0.97):
        few = np.eye(len(series), dtype=bool)
        chosen = links[links.r >= np.float32(least)]
        few[chosen.src_id, chosen.dst_id] = few[chosen.dst_id, chosen.src_id] = True
        assert np.array_equal(smallest_reachable(few), smallest_reachable((full >= np.float32(least)) | np.eye(len(series), dtype=bool)))
    n_blocks = -(-len(series) // block)
    assert len(links) < n_blocks * (n_blocks + 1) / 2 * 2 * block
    assert len(links) < np.sum(np.triu(full, 1) >= 0.5) / 4
