"""Text operators against brute force, exact round trips and held-out accuracy."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feederlens.llm import bpe, language_id, ngram_join, packing, quality_rules, queries, resampling, substring_dedup, surrogates

VOCABULARY = os.environ["TOKENIZER_DIR"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _groups(rows, size=5, percent=80):
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 60])
def test_similarity_join_equals_brute_force(docs, rows, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, percent=percent).collect()}
    assert got == _groups(rows, percent=percent)


@pytest.mark.parametrize("block", [2000, 4])
def test_every_link_is_counted(docs, rows, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    links = {i: sum(i != j and bool(a) and 100 * len(a & b) >= 60 * len(a | b) for j, b in sets.items()) for i, a in sets.items()}
    got = {r.doc_id: r.n_links for r in ngram_join.similar_documents(docs, percent=60, count_links=True).collect()}
    assert max(links.values()) > 10 and got == links


def test_similarity_join_keeps_repeated_and_unnamed_rows(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(3, text), (3, text), (5, text.upper()), (None, text), (9, None)], "doc_id long, text string")
    got = sorted(map(str, map(tuple, ngram_join.similar_documents(docs).collect())))
    assert got == ["(3, 4, 3)", "(3, 4, 3)", "(5, 4, 3)", "(9, 0, 9)", "(None, None, None)"]


def test_passages_are_removed_as_by_brute_force(docs, rows):
    seen, expected = set(), {}
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            if window in seen:
                gone[j:j + 20] = [True] * 20
            seen.add(window)
        spans = [m.span() for m in WORD.finditer(text or "")]
        left = list(text or "")
        for j in range(len(words)):
            if gone[j]:
                stop = spans[j + 1][0] if j + 1 < len(words) and gone[j + 1] else spans[j][1]
                left[spans[j][0]:stop] = [""] * (stop - spans[j][0])
        expected[i] = (None if text is None else "".join(left), len(words), sum(gone))
    got = substring_dedup.remove_repeats(docs)
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got.collect()} == expected
    assert {"label", "score"} <= set(got.columns)


def test_lines_around_a_removed_passage_stay(spark):
    passage = "\n".join(f"w{i}" for i in range(20))
    data = [(1, f"def f():\n    return 1\n\n{passage}\n"), (2, f"# Title\n\n  {passage}\n\n- end\n")]
    got = substring_dedup.remove_repeats(spark.createDataFrame(data, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {1: data[0][1], 2: "# Title\n\n  \n\n- end\n"}


def test_digest_of_kept_words_ignores_spacing(spark, tmp_path):
    data = [(1, " one\n\ttwo  three\n"), (2, None)]
    spark.createDataFrame(data, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.kept_sha256 for r in queries.passages_removed(spark, str(tmp_path)).collect()}
    assert got == {1: hashlib.sha256(b"one two three").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_repeated_rows_of_a_document_do_not_remove_each_other(spark, rows):
    twice = [r for r in rows if r[0] == 7] * 2
    got = substring_dedup.remove_repeats(spark.createDataFrame(twice, "doc_id long, text string")).collect()
    assert [(r.n_words, r.n_removed) for r in got] == [(5000, 0)] * 2


def test_fault_counts_equal_brute_force(spark, docs, rows):
    trusted = spark.createDataFrame([(i,) for i in range(8, 50)], "doc_id long")
    for r in quality_rules.quality_verdicts(docs, trusted).collect():
        text = dict(rows)[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        often = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if often[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_quality_models_keep_good_and_drop_junk(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    trusted = labels.where("quality = 1 and toxic = 0 and doc_id % 2 = 0")
    rest = labels.where("doc_id % 2 = 1")
    kept = {r.quality: r.share for r in quality_rules.quality_verdicts(docs, trusted).join(rest, "doc_id")
            .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.95 and kept[0] < 0.1
    sample = resampling.importance_sample(docs, trusted, 0.8)
    assert sample.where("kept").count() == 800
    drawn = {r.quality: r.share for r in sample.join(rest, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert drawn[1] > drawn[0] + 0.5


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    out = language_id.identify_languages(docs.where("doc_id % 3 = 0").select("doc_id", "text", "lang"), docs.where("doc_id % 3 != 0"))
    assert out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify_languages(odd, docs).collect()} == {("und", 0.0)}


def test_ids_equal_the_library_and_decode_to_the_text(docs, rows):
    path = os.path.join(VOCABULARY, "byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=bpe.load_encoder(path).ranks, special_tokens={})
    encoded = bpe.encode_texts(docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: plain.encode_ordinary(t or "") for i, t in rows}
    assert {r.doc_id: bytes(r.decoded) for r in bpe.decode_ids(encoded, path).collect()} == {i: (t or "").encode() for i, t in rows}


def test_ordinary_words_are_joined_from_halves(monkeypatch):
    joined = []
    join = bpe.Encoder._join
    monkeypatch.setattr(bpe.Encoder, "_join", lambda self, left, right: joined.append(1) or join(self, left, right))
    encoder = bpe.Encoder(bpe.load_encoder(os.path.join(VOCABULARY, "byte_bpe_multi_50k.tiktoken")).ranks)
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abdeiklmnorstuvé", k=rng.randint(3, 16))) for _ in range(5000))
    assert encoder.encode(text) == encoder.encode_at_once(text) and len(joined) > 2000


@pytest.mark.parametrize("text", ["a" * 5001, "ab" * 3000, " " * 3000 + "x", "=-" * 900, "的一是在" * 700, "x\x1c \x85 y\xa0 z" * 90])
def test_long_matches_join_to_the_same_ids(text):
    encoder = bpe.load_encoder(os.path.join(VOCABULARY, "byte_bpe_multi_50k.tiktoken"))
    ids = encoder._plain.encode_ordinary(text)
    assert list(memoryview(encoder.encode(text)).cast("I")) == ids and encoder.decode(ids) == text.encode()


def test_every_token_is_packed_once(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(VOCABULARY, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    whole, filled = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, os.path.join(VOCABULARY, "byte_bpe_50k.tiktoken"), width=256).collect():
        ids = list(memoryview(bytes(r.ids)).cast("I"))
        assert len(ids) == r.length
        whole[r.doc_id].append((r.start, ids, r.doc_tokens))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        parts = sorted(whole[i])
        ids = [t for _, part, _ in parts for t in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1] and {n for *_, n in parts} == {len(ids)}
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_padding_does_not_depend_on_partitions(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', cast(20 + id * 37 % 300 as int))").alias("text"))
    ranks = os.path.join(VOCABULARY, "byte_bpe_50k.tiktoken")
    for parts in (1, 60):
        out = packing.pack_documents(docs.repartition(parts, "doc_id"), ranks).checkpoint()
        tokens, sequences = out.agg(F.sum("length"), F.countDistinct("sequence_id")).first()
        assert tokens > 0.99 * 2048 * (sequences - 1)
        assert out.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).where("n = all").count() == 3000
        inside = out.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
        assert inside.where("n != end or n > 2048").isEmpty()


def test_best_fit_takes_the_tightest_window():
    sizes = [random.Random(4).randint(1, 99) for _ in range(400)]
    room, expected = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [r for r in room if r >= sizes[i]]
        left = min(fits, default=100)
        if fits:
            room.remove(left)
        room.append(left - sizes[i])
        expected[i] = 100 - left
    placed = packing.best_fit(sizes, 100)
    assert [offset for _, offset in placed] == [expected[i] for i in range(len(sizes))] and len({w for w, _ in placed}) == len(room)


def test_surrogates_keep_format_distinctness_and_reference(spark):
    # Made-up personal data and credentials.
    old = ["Mail jo.doe7@mail.example.com or Mrs. Anna Berg, +1 (632) 555-4827.", "Mrs. Berg: 17.252.227.210, 4012888888881881, password=e1c093f22d3955ea",
           "again jo.doe7@mail.example.com and jo.doe8@mail.example.com", None, "", "nothing here"]
    docs = spark.createDataFrame(list(enumerate(old)), "doc_id long, text string")
    new = surrogates.replace_personal_data(docs, b"a key only for tests")
    text = {r.doc_id: r.text for r in new.collect()}
    for secret in ("doe7", "Berg", "555-4827", "17.252.227.210", "4012888888881881", "e1c093f22d3955ea"):
        assert not any(secret in (t or "") for t in text.values())
    assert re.search(r"Mrs\. \w+ (\w+)", text[0])[1] == re.search(r"Mrs\. (\w+)", text[1])[1]
    mails = re.findall(r"[\w.]+@\S+\.com", " ".join(t or "" for t in text.values()))
    assert mails[0] == mails[1] != mails[2]
    assert (text[3], text[4], text[5]) == (None, "", "nothing here")
    assert surrogates.collisions(docs, new).isEmpty()
    assert sorted(surrogates.permute(i, 99, b"k") for i in range(99)) == list(range(99))


@pytest.mark.parametrize("values", [
    # Made-up phone, card and network numbers.
    ["+1 (826) 555-4081", "190.137.223.204"], ["+1 826 555 4081", "190"], ["+44 20 7946 0958", "190.137.223.204"],
    ["+49 30 1234-5678", "2024"], ["+44 20 7946 0958", "4012 8888 8888 1881"], ["+1 (826) 555-4081", "4012888888881881"],
    ["4012888888881881", "190.137.223.204"], ["4012-8888-8888-1881", "190"], ["+33 1 23 45 67 89", "+1 (826) 555-4081"],
    ["+44 20 7946 0958", "826-555-4081"], ["190.137.223.204", "+49 89 123456"], ["+1-826-555-4081", "078-05-1120"]])
def test_adjacent_numbers_are_told_apart(spark, values):
    docs = spark.createDataFrame([(1, " ".join(values))], "doc_id long, text string")
    found = surrogates.replace_personal_data(docs, b"a key only for tests").first().found
    assert [docs.first().text[f.start:f.end] for f in found] == [v for v in values if len(v) > 4]


@pytest.mark.parametrize("name", ["Παπαδόπουλος", "Øæ", "O'Brien", "Đặng", "Հակոբյան", "王小明", "Ωμ", "Łódź", "D’Arcy-Ng"])
def test_names_of_all_scripts_are_replaced(spark, name):
    # Made-up people.
    docs = spark.createDataFrame([(1, f"Dr. {name}'s car"), (2, f"Dr. {name} left")], "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, b"a key only for tests").collect()}
    new = out[2].removeprefix("Dr. ").removesuffix(" left")
    assert out[1] == f"Dr. {new}'s car" and len(new) == len(name)
    assert all(a != b for a, b in zip(re.split("-", new), re.split("-", name), strict=True))
    assert [c.isupper() for c in new] == [c.isupper() for c in name]


def test_long_numbers_are_cards_only_with_a_right_check_digit(spark):
    # Made-up numbers: a time in milliseconds, and a card number.
    docs = spark.createDataFrame([(1, "at 1718000000123 paid by 4012888888881881")], "doc_id long, text string")
    out = surrogates.replace_personal_data(docs, b"a key only for tests").first()
    assert [f.kind for f in out.found] == ["card"] and out.text.startswith("at 1718000000123 paid by ")


def test_names_are_replaced_wherever_the_document_repeats_them(spark):
    # Made-up people.
    old = ["Berg's car. Mrs. Anna Berg called. Berg said that Anna Berg left Bergen, Herr Dr. Lee-Moss too. Moss!", "Berg without a title"]
    docs = spark.createDataFrame(list(enumerate(old)), "doc_id long, text string")
    new = surrogates.replace_personal_data(docs, b"a key only for tests")
    text = {r.doc_id: r.text for r in new.collect()}
    anna, berg, lee, moss = re.search(r"Mrs\. (\w+) (\w+) called.*Dr\. (\w+)-(\w+)", text[0]).groups()
    assert not {"Anna", "Berg", "Lee", "Moss"} & {anna, berg, lee, moss}
    assert text[0] == f"{berg}'s car. Mrs. {anna} {berg} called. {berg} said that {anna} {berg} left Bergen, Herr Dr. {lee}-{moss} too. {moss}!"
    assert text[1] == old[1] and surrogates.collisions(docs, new).isEmpty()


def test_empty_tables_give_empty_results(spark, docs):
    none, ranks = docs.limit(0), os.path.join(VOCABULARY, "byte_bpe_50k.tiktoken")
    ids = none.select("doc_id")
    for out in (ngram_join.similar_documents(none), substring_dedup.remove_repeats(none), quality_rules.quality_verdicts(none, ids),
                resampling.importance_sample(none, ids, 0.5), bpe.encode_texts(none, ranks), packing.pack_documents(none, ranks),
                language_id.identify_languages(none, none.withColumn("lang", F.lit("x"))), surrogates.replace_personal_data(none, b"a key only for tests")):
        assert out.count() == 0


def test_unnamed_and_repeated_rows_come_out_of_every_operator(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(None, text, "en"), (None, None, None), (4, text, "en"), (6, "", "de"), (6, None, "de"), (7, "12", "")] + [(5, text, "en")] * 80
    odd, ranks = spark.createDataFrame(rows, "doc_id long, text string, lang string"), os.path.join(VOCABULARY, "byte_bpe_50k.tiktoken")
    ids = odd.select("doc_id")
    for out in (ngram_join.similar_documents(odd), substring_dedup.remove_repeats(odd), quality_rules.quality_verdicts(odd, ids),
                resampling.importance_sample(odd, ids, 0.5), bpe.encode_texts(odd, ranks), packing.pack_documents(odd, ranks),
                language_id.identify_languages(odd, odd), language_id.identify_languages(odd, odd.where("doc_id = 5")),
                surrogates.replace_personal_data(odd, b"a key only for tests")):
        assert sorted(str(r.doc_id) for r in out.collect()) == sorted(str(r[0]) for r in rows)
