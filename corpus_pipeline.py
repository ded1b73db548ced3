"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base_dir), works on all rows its predecessor
kept, and returns a table that is stored before the next stage reads it. All but
the last return the columns of ``documents``. ``base_dir`` also holds ``labels``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlens.functions.ranking import range_rank
from feederlens.llm import ngram_join, quality_rules, queries, substring_dedup, surrogates
from feederlens.session import work_dir


def _in_place(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` after ``work``, which sees columns other than doc_id and text under names that it can't add itself."""
    names = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return work(docs.withColumnsRenamed(names)).select(*(F.col(names.get(c, c)).alias(c) for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = queries.trusted_documents(spark, base_dir)
    return _in_place(docs, lambda rows: quality_rules.quality_verdicts(rows, trusted).where("kept"))


def _row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number in the order of doc_id that only repeated rows share.

    That is doc_id itself where it names every row. If rows lack one or different texts
    share one, it is a rank by doc_id, those without one last, and then by a fingerprint of the text.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_order", order)
    ranks = range_rank(keyed.select("_order").distinct(), "_order", "_row")
    return keyed.join(ranks, "_order").drop("_order").checkpoint()


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row, of those with the smallest doc_id, of each group of near copies; rows without a doc_id come last."""
    rows = _row_keys(docs)
    groups = ngram_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("first")
    first = (groups.join(rows.select("_row", "doc_id").distinct(), "_row")
                   .groupBy("component_id").agg(F.min(order).alias("first")).select("first._row"))
    return rows.dropDuplicates(["_row"]).join(first, "_row", "left_semi").select(docs.columns)


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with one place left of each repeated passage, the first by doc_id; those with no words left go."""
    rows = _row_keys(docs).withColumnsRenamed({"doc_id": "_id", "_row": "doc_id"})
    cut = _in_place(rows, lambda own: substring_dedup.remove_repeats(own).where("n_words > n_removed"))
    return _with_length(cut.drop("doc_id").withColumnRenamed("_id", "doc_id").select(docs.columns))


def hide_private(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data and secrets."""
    key = queries.surrogate_key(spark)
    return _with_length(_in_place(docs, lambda rows: surrogates.replace_personal_data(rows, key)))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, in sequences of up to 2048 tokens."""
    return queries.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_distinct),
    ("repeated passages", cut_repeats),
    ("personal data", hide_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored under the shared work folder."""
    folder = work_dir(spark, "corpus")
    docs = queries.table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
