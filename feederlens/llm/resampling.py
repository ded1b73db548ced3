"""Sampling of training documents by importance weights.

Two multinomial models of hashed n-grams, one of trusted documents and one of the
whole corpus, give each document a log weight: how much more likely the trusted
model makes it. Adding Gumbel noise to the log weights and taking the k largest
is sampling k documents without replacement in proportion to the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlens.functions.ranking import bucketed_rank
from feederlens.llm.ngram_models import NgramSettings, log_ratios, mean_ratio, sampled_ids
from feederlens.llm.text import map_columns

# A document counts as this many independent n-grams, whatever its length. Its real
# number would leave nothing to chance and prefer long documents.
EVIDENCE = 20.0


def importance_sample(docs: DataFrame, trusted: DataFrame, share: float, seed: int = 17,
                      settings: NgramSettings = NgramSettings()) -> DataFrame:
    """Sample ``share`` of the documents (rounded) by likeness to the ``trusted`` ones.

    Returns every document's ``doc_id``, ``log_weight``, ``draw`` (weight plus
    noise) and ``kept``. The noise depends only on doc_id and seed, so a repeated
    run draws the same sample. Null and empty texts have no weight and are
    drawn only after all others. Ties go to the smaller doc_id.
    """
    ids = sampled_ids(trusted, settings.trusted_rows)
    ratios = log_ratios(docs, ids, settings) if len(ids) else np.zeros(1 << settings.bits, np.int64)

    def weigh(batch: pa.RecordBatch) -> list[pa.Array]:
        weight = EVIDENCE * mean_ratio(batch["text"], ratios, settings)
        empty = np.array([not t.is_valid or t.as_buffer().size == 0 for t in batch["text"]], dtype=bool)
        return [pa.array(weight, mask=empty)]

    unit = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    drawn = (map_columns(docs.select("doc_id", "text"), weigh, "log_weight double").drop("text")
             .withColumn("draw", F.col("log_weight") - F.log(-F.log(unit)))
             .withColumn("_order", F.coalesce(-F.col("draw"), F.lit(1e300))).checkpoint())
    bucket = F.floor(F.greatest(F.lit(-4000.0), F.least(F.lit(4000.0), F.col("_order") * 50)))
    ranked = bucketed_rank(drawn, ["_order", "doc_id"], bucket, name="_rank")
    return ranked.select("doc_id", "log_weight", "draw", (F.col("_rank") < round(share * drawn.count())).alias("kept"))
