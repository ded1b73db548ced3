"""Vector search against brute force, URL verdicts, and the corpus pipeline."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from feederlens.llm import url_filter, vector_dedup


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 32))
    x[100:160] = x[100] + 0.05 * rng.normal(size=(60, 32))
    x[200:203] = x[200]
    data = [(i, v.tolist()) for i, v in enumerate(x)]
    data += [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] + [1.0] * 31), (904, [])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    out = vector_dedup.near_duplicate_vectors(vectors, s=vector_dedup.GraphSettings(block=100)).checkpoint()
    got = {r.vec_id: r for r in out.collect()}
    assert len(got) == 905 and all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    assert sum(min(got[i].n_links, n) for i, n in enumerate(linked)) >= 0.9 * linked.sum()
    assert all(got[i].n_links <= n for i, n in enumerate(linked))
    assert {got[i].component_id for i in range(100, 160)} == {100} and {got[i].component_id for i in range(200, 203)} == {200}
    assert vector_dedup.link_recall(vectors.where("vec_id < 900"), out, 300) >= 0.9
    assert vector_dedup.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_both_ends_count_a_link(spark):
    """A chain of near vectors over several shards and blocks, and copies of one of them."""
    rng = np.random.default_rng(6)
    steps = np.cumsum(rng.normal(size=(700, 24)) * 0.09, axis=0) + 1
    x = np.concatenate([steps, rng.normal(size=(500, 24)), steps[40:41], steps[40:41]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = unit @ unit.T >= 0.95
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vector_dedup.near_duplicate_vectors(vectors, s=vector_dedup.GraphSettings(block=60)).orderBy("vec_id").toPandas()
    same = got.component_id.to_numpy()[:, None] == got.component_id.to_numpy()
    assert (got.n_links == (true & same).sum(axis=1) - 1).all() and got.n_links.sum() % 2 == 0
    assert got.n_links.sum() >= 0.99 * (true.sum() - len(x)) and (got[got.component_id != got.vec_id].n_links > 0).all()
    members = spark.createDataFrame([(i, 0, 1, v.tobytes()) for i, v in enumerate(unit[:1200])], "vec_id long, component long, copies long, unit binary")
    counted = {r.vec_id: r.n_links for r in vector_dedup.link_counts(members, 0.95, block=100).collect()}
    assert counted == {i: n for i, n in enumerate((true[:1200, :1200].sum(axis=1) - 1).tolist())}


def test_rules_and_aliases_decide_pages(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([
        (1, "http://A.net/x?q#f", '<link rel="canonical" href="https://b.biz/y">'), (2, "https://b.biz/y#top", ""),
        (3, "http://c.biz/", "<META http-equiv=refresh content='0; url=http://b.biz/y'>"),
        (4, "http://d.biz/", "<link href=http://www.example.net/en/1 rel=canonical>"), (5, "http://www.example.net/fr/", "<link rel=canonical href=http://d.biz/>"),
        (6, None, None), (7, "no scheme", None), (8, "http://net", None), (9, "http://inter.nets/", None), (1, "http://A.net/x?q#f", None)],
        "page_id long, url string, html string")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_pages(pages, rules).fillna("-", ["rule"]).collect())
    assert got == [(1, "a.net", "/x", "net/", "block"), (1, "a.net", "/x", "net/", "block"), (2, "b.biz", "/y", "-", "block"), (3, "c.biz", "/", "-", "block"),
                   (4, "d.biz", "/", "-", "allow"), (5, "www.example.net", "/fr/", "net/", "block"), (6, "", "", "-", "allow"), (7, "", "", "-", "allow"),
                   (8, "net", "", "-", "allow"), (9, "inter.nets", "/", "-", "allow")]
    assert url_filter.filter_pages(pages.limit(0), rules).count() == 0


def test_relative_targets_are_resolved_and_carry_a_block(spark):
    page = "http://A.net/x/y/z.html?q=1"
    targets = {"login.html": "a.net/x/y/login.html", "../w": "a.net/x/w", "../../../w?u=http://b.biz/": "a.net/w?u=http://b.biz/", "./": "a.net/x/y/", "..": "a.net/x/",
               "?p=1": "a.net/x/y/z.html?p=1", "/r/../s": "a.net/s", "//b.biz/t": "b.biz/t", "https://b.biz/u": "b.biz/u"}
    none = ["#top", "mailto:x@b.biz"]
    pages = spark.createDataFrame([(page, f'<link rel="canonical" href="{t}">') for t in [*targets, *none]], "url string, html string")
    assert sorted(r.target for r in url_filter.page_links(pages).collect()) == sorted(targets.values())
    bare = spark.createDataFrame([("http://c.biz", "<meta http-equiv=refresh content='0; url=in'>")], "url string, html string")
    assert [tuple(r) for r in url_filter.page_links(bare).collect()] == [("c.biz/", "c.biz/in")]
    rules = spark.createDataFrame([("c.biz", "/bad/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://c.biz/ok/1", "<link rel=canonical href=../bad/1>"), (2, "http://c.biz/ok/2", "")], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_filter.filter_pages(pages, rules).collect()} == {1: "block", 2: "allow"}


def test_aliases_match_in_any_spelling(spark):
    rules = spark.createDataFrame([("bad.biz", "/", "block")], "host string, path string, verdict string")
    links = [("http://a.biz/?x=1&y=2", "http://b1.biz/", "http://a.biz/?x=1&amp;y=2"), ("http://c.biz", "http://b2.biz/", "https://C.biz/"),
             ("http://d.biz:80/p", "http://b3.biz/", "http://d.biz/p"), ("https://e.biz?q", "http://b4.biz:80", "https://e.biz:443/?q")]
    pages = [(i, page, "<link rel=canonical href=http://bad.biz/1>") for i, (page, _, _) in enumerate(links)]
    pages += [(i + 10, other, f'<link rel="canonical" href="{target}">') for i, (_, other, target) in enumerate(links)]
    pages += [(20, "http://d.biz:8080/p", "")]
    got = url_filter.filter_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id for r in got if r.verdict == "allow"} == {20} and len(got) == 9


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf01, tmp_path):
    docs = first = spark.read.parquet(f"{sf01}/documents.parquet")
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf01).write.parquet(str(tmp_path / str(n)))
        docs = spark.read.parquet(str(tmp_path / str(n)))
        if n < 4:
            assert docs.columns == first.columns and docs.where("n_chars != length(text)").count() == 0
            assert docs.select("doc_id").distinct().count() == docs.count()
    clean = spark.read.parquet(f"{sf01}/labels.parquet").where("quality = 1")
    left = docs.select("doc_id").distinct().join(clean, "doc_id").count()
    assert left > 0.8 * clean.count()
    assert docs.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_copies_and_passages_are_judged_by_row(spark, tmp_path):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    copy, other, shared = words("a", 40), words("b", 40), words("s", 25)
    data = [(1, copy), (2, copy), (2, other), (3, words("c", 40)), (3, words("c", 40)), (None, copy), (None, words("d", 40)), (None, words("d", 40)),
            (4, f"{shared} {words('e', 30)}"), (4, f"{shared} {words('f', 30)}"), (None, f"{shared} {words('g', 30)}")]
    spark.createDataFrame([(i, t, len(t)) for i, t in data], "doc_id long, text string, n_chars long").write.parquet(str(tmp_path / "0"))
    corpus_pipeline.keep_distinct(spark, spark.read.parquet(str(tmp_path / "0")), "").write.parquet(str(tmp_path / "1"))
    kept = spark.read.parquet(str(tmp_path / "1"))
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, [data[0], *data[2:4], data[6], *data[8:]]))
    cut = corpus_pipeline.cut_repeats(spark, kept, "").collect()
    assert len(cut) == 7 and sum(shared in r.text for r in cut) == 1
    assert {(r.doc_id, r.text.split()[-1]) for r in cut} == {(r.doc_id, r.text.split()[-1]) for r in kept.collect()}


def test_stages_keep_own_columns_and_the_first_copy_of_a_passage(spark, tmp_path):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    own = {"n_words": -1, "ratio": -2, "kept": -3, "found": -4, "n_removed": -5}
    passage = words("s", 25)
    data = [(i, f"{passage} {words(f'w{i}x', 30)}") for i in range(1, 9)] + [(None, f"{passage} {words('none', 30)}"), (9, "Mail jo@example.org " + words("m", 30))]
    docs = spark.createDataFrame([(*r, *own.values()) for r in data], f"doc_id long, text string, {', '.join(f'{c} long' for c in own)}")
    spark.createDataFrame([(9, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_distinct, corpus_pipeline.cut_repeats, corpus_pipeline.hide_private):
        rows = stage(spark, docs, str(tmp_path)).collect()
        assert rows and all(r.asDict() | own == r.asDict() and set(r.asDict()) == set(docs.columns) for r in rows)
        if stage is corpus_pipeline.cut_repeats:
            # The unnamed row changes nothing about the order of the others.
            assert [r.doc_id for r in rows if passage in r.text] == [1] and len(rows) == len(data)
