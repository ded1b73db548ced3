"""Multinomial models of hashed byte n-grams, shared by the quality operators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlens.llm.text import pieces, text_bytes

# Scores are whole multiples of 1 / SCALE, so sums don't depend on their order.
SCALE = 1 << 20


@dataclass(frozen=True)
class NgramSettings:
    """``size`` bytes per n-gram, 2 ** ``bits`` buckets, ``trusted_rows`` target documents at most."""

    size: int = 4
    bits: int = 16
    trusted_rows: int = 20_000


def buckets(raw: np.ndarray, offsets: np.ndarray, s: NgramSettings) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at every byte, and for each row [from, to) of its n-grams."""
    n = max(0, len(raw) - s.size + 1)
    key = np.zeros(n, np.uint64)
    for j in range(s.size):
        key = (key << np.uint64(8)) ^ raw[j:j + n]
    key = (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - s.bits)
    return key.astype(np.int32), np.stack([offsets[:-1], np.maximum(offsets[1:] - s.size + 1, offsets[:-1])])


def sampled_ids(labelled: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` doc_ids of a labelled table, the same ones each time."""
    rows = labelled.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()
    return np.array(sorted(r[0] for r in rows), dtype=np.int64)


def log_ratios(docs: DataFrame, trusted: np.ndarray, s: NgramSettings) -> np.ndarray:
    """Per bucket, log of its share in the trusted documents over its share in all, times SCALE.

    Counts cover all n-grams of all documents; add-one smoothing fills empty buckets.
    """
    width = 1 << s.bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(width, np.int64), np.zeros(width, np.int64)
        for batch in pieces(batches):
            data, offsets = text_bytes(batch["text"])
            key, span = buckets(data, offsets, s)
            step = np.bincount(span[0], minlength=len(data) + 1) - np.bincount(span[1], minlength=len(data) + 1)
            raw += np.bincount(key[np.cumsum(step)[:len(key)] > 0], minlength=width)
            for i in np.flatnonzero(np.isin(batch["doc_id"].to_numpy(zero_copy_only=False), trusted)):
                good += np.bincount(key[span[0, i]:span[1, i]], minlength=width)
        full = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(raw[full]), pa.array(good[full])], names=["b", "raw", "good"])

    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "b long, raw long, good long")
                .groupBy("b").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas())
    raw, good = np.ones(width), np.ones(width)
    raw[rows["b"]] += rows["raw"]
    good[rows["b"]] += rows["good"]
    return np.rint(np.log((good / good.sum()) / (raw / raw.sum())) * SCALE).astype(np.int64)


def mean_ratio(texts: pa.Array, ratios: np.ndarray, s: NgramSettings) -> np.ndarray:
    """Mean log ratio per n-gram of each text; 0 for texts shorter than one n-gram."""
    data, offsets = text_bytes(texts)
    key, span = buckets(data, offsets, s)
    total = np.concatenate([[0], np.cumsum(ratios[key])])
    count = span[1] - span[0]
    span = np.minimum(span, len(total) - 1)
    return (total[span[1]] - total[span[0]]) / np.maximum(count, 1) / SCALE
