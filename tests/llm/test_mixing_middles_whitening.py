"""Source mixing, fill-in-the-middle and whitening against plain versions."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feederlens.llm import middle_filling, mixing, queries, whitening


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest, free = {}, share * sum(sizes.values()), set(order)
    while True:
        level = rest / sum(weight[s] for s in free) if free else 0
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        rest -= sum(most * sizes[s] for s in full)
        free -= full


def test_mix_equals_a_plain_ranking(spark):
    rng = np.random.default_rng(1)
    data = [(i, " x" * int(n), str(s)) for i, (n, s) in enumerate(zip(rng.integers(0, 60, 400), rng.choice(list("abcdeé"), 400), strict=True))]
    data += [(400 + i, "w " * 30, "hot") for i in range(600)]
    data += [(1000, "a\x1cb c d", None), (1001, None, None), (None, "k l m", None), (None, "k l m", None), (1002, "\t\n ", ""), (1003, "long " * 9000, "b")]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string").withColumn("size", F.lit("clash")).withColumn("rank", F.lit(0))
    sized = [r.asDict() for r in mixing.sized_documents(docs).collect()]
    assert sorted(r["size"] for r in sized) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _ in data)
    sizes = {s: sum(r["size"] for r in sized if r["source"] == s) for s in {r["source"] for r in sized}}
    targets = plain_targets(sizes)
    want = []
    for source, total in sizes.items():
        certain = int(targets[source] / total) if total else 0
        left = round(targets[source]) - certain * total
        odds = lambda r: r["draw"] / (1 - r["draw"])
        for r in sorted((r for r in sized if r["source"] == source), key=lambda r: (odds(r), r["doc_id"] or -1)):
            extra = min(left, r["size"])
            left -= extra
            want.append((r["doc_id"] or -1, r["size"], total, certain * r["size"] + extra))
        assert left == 0
    got = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id or -1, r["size"], r.source_size, r.taken) for r in got) == sorted(want)
    assert {r.source: r.target for r in got} == pytest.approx(targets)
    assert all(r.taken <= 2 * r["size"] for r in got)
    assert len({(r.source, r.doc_id) for r in got if r["size"] and r.taken % r["size"]}) <= len(sizes)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert [r.taken for r in mixing.mix_sources(docs.where("text is null")).collect()] == [0]


def plain_middle(doc, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    h = [int(hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc, len(units), "plain", None, None, text
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < 20
    return doc, len(units), "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def test_middles_move_and_texts_come_back(spark, rows, tmp_path):
    texts = [t for _, t in rows] + ["<", "<P", "a<S>b", "<M", "Z" * 5000, "é\U0001F600\r\n1" * 4000, "[x]{y}@`~", "\x00a"]
    data = [*enumerate(texts), *((i, f"word {i}, <{i}> and <") for i in range(1000, 1300)), (None, "no id"), (7, texts[7]), (7, texts[7])]
    spark.createDataFrame([(*r, "clash", 1) for r in data], "doc_id long, text string, form string, n long").write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    want = [plain_middle(*r) for r in data]
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert sorted(map(str, (tuple(r) for r in middle_filling.rearranged_texts(docs).collect()))) == sorted(map(str, want))
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    got = sorted(map(str, (tuple(r) for r in queries.middles_moved(spark, str(tmp_path)).collect())))
    assert got == sorted(str((*w[:5], digest(w[5]), digest(t))) for w, (_, t) in zip(want, data, strict=True))
    assert middle_filling.rearranged_digests(docs.limit(0)).count() == 0


def test_updates_follow_the_scatter():
    rng = np.random.default_rng(3)
    for x in (rng.integers(-90, 90, (200, 12)), rng.integers(-1, 2, (300, 12)), np.repeat(rng.integers(-9, 9, (5, 12)), 7, axis=0), np.zeros((4, 12), int)):
        x = x.astype(np.int64) + whitening.SHIFT
        x[:, 3] = x[:, 4]
        total, other = whitening.Spectrum.empty(12), whitening.Spectrum.empty(12)
        total.add(x[:90])
        other.add(x[90:])
        if other.n:
            total.merge(other)
        c = x - x.mean(axis=0)
        assert total.n == len(x) and (total.sums == x.sum(axis=0)).all()
        assert np.allclose(total.vectors * total.values @ total.vectors.T, c.T @ c, atol=1e-8 * max(1, (c * c).sum()))
        assert np.allclose(total.vectors.T @ total.vectors, np.eye(12), atol=1e-12)


def test_whitened_vectors_equal_a_direct_decomposition(spark, tmp_path):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=(500, 40)) * np.linspace(0.05, 2, 40), np.repeat(rng.normal(size=(1, 40)), 300, axis=0)])
    data = [(i, v.tolist(), 1, "clash") for i, v in enumerate(x)]
    data += [(901, None, 1, ""), (902, [float("nan")] * 40, 1, ""), (903, [None] + [1.0] * 39, 1, ""), (904, [], 1, ""), (905, [1.0], 1, ""), (5, x[5].tolist(), 1, ""), (None, x[6].tolist(), 1, "")]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, n long, whitened string")
    table.repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = np.floor(64 * np.concatenate([x, x[5:7]])).astype(int) + 1_000_000
    n, c = len(whole), whole - whole.mean(axis=0)
    e, u = np.linalg.eigh(c.T @ c / n)
    e, u = e[::-1][:32], u[:, ::-1][:, :32]
    off = n * whole - whole.sum(axis=0)
    got = queries.whitened_components(spark, str(tmp_path)).toPandas()
    assert len(got) == 32 * n and (got.n == n).all() and got.identity_error.max() < 1e-9
    wide = got.dropna().drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = c[:800] @ u / np.sqrt(e)
    assert np.allclose(wide * np.sign(wide[0]), want * np.sign(want[0]), atol=1e-8)
    assert np.allclose(got.groupby("component").explained.first(), e / np.trace(c.T @ c / n), rtol=1e-9)
    assert (got.dropna().groupby("vec_id").deviation.first() == (off * off).sum(axis=1)[:800]).all()
    one = spark.createDataFrame(data[:1] * 3, table.schema)
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whitened_vectors(one).collect()] == [(3, 0, [])] * 3
    assert whitening.whitened_vectors(table.limit(0)).count() == 0
