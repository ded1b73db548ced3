"""Mixing the sources of a corpus to target weights.

Each source gets a target in words. Every document is first taken as often as the
target surely allows, whole. The rest of the target is drawn by Pareto order
sampling: documents rank by their random odds over their inclusion odds, and the
first ones are taken until the target is full. Draws are a hash of the document,
so that reruns agree.

No source is sorted as a whole. Ranks fall into cells; words are summed per cell,
and only the cell in which the target gets full is put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederlens.functions.ranking import range_rank
from feederlens.session import checkpoint_root

CELLS = 1 << 16
_SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than space and the control characters 9 to 13; 0 for null."""
    marks = F.regexp_replace(F.btrim(text, F.lit(_SPACES)), r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words, and ``draw``, a random number between 0 and 1 that depends on doc_id and text only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return docs.select("doc_id", "source", word_count("text").alias("size"), ((bits + 0.5) / float(1 << 52)).alias("draw"))


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``: how many words the mix takes from each source.

    Sources in code point order, null last, weigh ``weights``, repeating. They share
    ``share`` times all words by weight, but none gets more than ``most`` times
    its size; the excess goes to the others by weight, until none is above.
    """
    ranked = range_rank(sources.withColumn("_order", F.struct(F.col("source").isNull(), "source")), "_order").drop("_order")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("most")).checkpoint()
    wanted = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, higher = 0.0, True
    while higher:
        full = F.col("most") <= level * F.col("weight")
        taken, open_weight = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        rest = (wanted - (taken or 0)) / open_weight if open_weight else level
        level, higher = max(level, rest), rest > level
    return ranked.select("source", "source_size", F.least(level * F.col("weight"), "most").alias("target"))


def _ranked(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with the columns of their source, their Pareto ``rank``, and the ``cell`` it falls into."""
    chance = F.col("quota") / F.greatest("source_size", F.lit(1))
    # Random odds over inclusion odds, q, as q / (1 + q): the same order, but never above 1.
    drawn, fair = F.col("draw") * (1 - chance), (1 - F.col("draw")) * chance
    joined = sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return joined.withColumn("rank", drawn / (drawn + fair)).withColumn("cell", F.floor(F.col("rank") * CELLS))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words a mix of ``share`` times the corpus takes from each document (``doc_id``, ``text``, ``source``).

    Returns a row per row of ``docs``: ``doc_id``, ``source``, ``size`` in words,
    ``source_size`` and ``target`` of its source, ``copies`` taken whole and
    ``taken``, all words taken. ``taken`` exceeds the whole copies by less than
    ``size`` for one document of a source at most, where its target gets full, so
    that the words of a source add up to its target, rounded. Null and blank texts
    have size 0. Null is a source of its own. Repeated rows are documents of their own.
    """
    checkpoint_root(docs.sparkSession)
    sized = sized_documents(docs).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    certain = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).otherwise(0)
    sources = (sources.withColumn("certain", certain)
                      .withColumn("quota", F.greatest(F.round("target").cast("long") - F.col("certain") * F.col("source_size"), F.lit(0))))
    ranked = _ranked(sized, sources)
    words = ranked.groupBy("source", "cell", "quota").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    edges = (words.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
                  .where("before < quota and before + words >= quota").select(F.col("source").alias("_source"), F.col("cell").alias("edge"), "before"))
    placed = _ranked(sized, sources.join(edges, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").checkpoint())

    at_edge = F.col("cell").eqNullSafe(F.col("edge"))
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("quota") - F.col("before") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    last = placed.where(at_edge).withColumn("drawn", F.greatest(F.least("size", left), F.lit(0)))
    others = placed.where(~at_edge).withColumn("drawn", F.when(F.col("cell") < F.col("edge"), F.col("size")).otherwise(0))
    whole = F.col("certain") + F.when((F.col("drawn") == F.col("size")) & (F.col("size") > 0), 1).otherwise(0)
    return others.unionByName(last).select(
        "doc_id", "source", "size", "source_size", "target", whole.cast("int").alias("copies"),
        (F.col("certain") * F.col("size") + F.col("drawn")).alias("taken"))
