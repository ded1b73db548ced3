"""The corpus operators applied to a folder of tables, with their production settings.

Each function takes a session and a folder that holds ``documents``, ``labels``,
``pages`` and ``embeddings`` as Parquet. Vocabulary files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlens.llm import language_id, middle_filling, mixing, ngram_join, packing, quality_rules, resampling, substring_dedup, surrogates
from feederlens.llm import url_filter, vector_dedup, whitening
from feederlens.llm.bpe import decode_ids, encode_texts

# Host, start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled documents that are good and not toxic."""
    return table(spark, base_dir, "labels").where("quality = 1 and toxic = 0")


def surrogate_key(spark: SparkSession) -> bytes:
    """The key in ``spark.feederlens.surrogateKey``; without it, a new one that nobody can undo surrogates with."""
    set_key = spark.conf.get("spark.feederlens.surrogateKey", None)
    return set_key.encode() if set_key else secrets.token_bytes(32)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return ngram_join.similar_documents(table(spark, base_dir, "documents"), count_links=True)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a checksum of doc_id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def importance_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sample of the corpus that reads like its trusted documents, as large as the share of good ones among the labelled."""
    good = table(spark, base_dir, "labels").agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return resampling.importance_sample(table(spark, base_dir, "documents"), trusted_documents(spark, base_dir), good or 0.0)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fault counts and the quality verdict of every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return quality_rules.quality_verdicts(docs, trusted_documents(spark, base_dir)).drop("text")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(table(spark, base_dir, "documents").select("doc_id", "text"), ranks)
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    counted = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), "ids")
    return decode_ids(counted, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document are in passages that occur earlier, and a digest of the other words, joined by single spaces."""
    kept = substring_dedup.remove_repeats(table(spark, base_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D ]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the URL rules and the pages' aliases block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_pages(table(spark, base_dir, "pages"), rules)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    return with_checksums(pack(table(spark, base_dir, "documents")))


def pack(docs: DataFrame) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def with_checksums(packed: DataFrame) -> DataFrame:
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more, and the share of true links found, measured on 200 of them."""
    vectors = table(spark, base_dir, "embeddings")
    found = vector_dedup.near_duplicate_vectors(vectors).checkpoint()
    return found.withColumn("recall", F.lit(vector_dedup.link_recall(vectors, found)))


def private_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def middles_moved(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is rearranged for learning to fill in its middle, with digests of the output and of the text rebuilt from it."""
    return middle_filling.rearranged_digests(table(spark, base_dir, "documents"))


def whitened_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding in up to 32 uncorrelated components of variance 1, a row per component."""
    white = whitening.whitened_vectors(table(spark, base_dir, "embeddings"))
    each = white.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("at")].alias("explained"), "identity_error")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 5, 2, 1 and so on."""
    mixed = mixing.mix_sources(table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
