"""Language identification with string kernels.

The kernel of two texts is the number of byte n-grams (of several lengths) that
occur in both, divided by the geometric mean of how many each has; how often one
occurs doesn't count. Nyström features, the kernel values with a few landmark
texts, feed one ridge regression per language against the rest. The kernel is
linear in n-gram presence, so landmarks and regressions fold into one matrix,
and texts are scored in batches by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederlens.llm.text import map_columns, pieces, text_bytes


@dataclass(frozen=True)
class KernelSettings:
    """N-gram ``sizes`` in 2 ** ``bits`` buckets; per language, ``rows`` texts to learn from, ``landmarks`` of them."""

    sizes: tuple[int, ...] = (1, 2, 3, 4)
    bits: int = 15
    rows: int = 1000
    landmarks: int = 64
    ridge: float = 0.1


def presence(texts: pa.Array, s: KernelSettings) -> Iterator[np.ndarray]:
    """Rows of 0 and 1, one per text in blocks of 64: which n-gram buckets it has."""
    raw, ends = text_bytes(texts)
    raw = np.where((raw > 64) & (raw < 91), raw + 32, raw).astype(np.uint64)
    for a in range(0, len(ends) - 1, 64):
        block = np.zeros((min(64, len(ends) - 1 - a), 1 << s.bits), np.uint8)
        for i, row in enumerate(block):
            text = raw[ends[a + i]:ends[a + i + 1]]
            key = np.zeros(len(text), np.uint64)
            for size in range(1, max(s.sizes) + 1):
                if size > len(text):
                    break
                key = (key[:len(text) - size + 1] << np.uint64(8)) + text[size - 1:]
                if size in s.sizes:
                    row[((key + np.uint64(size << 56)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - s.bits)] = 1
        yield block


def _scaled(bits: np.ndarray) -> np.ndarray:
    return bits / np.sqrt(np.maximum(bits.sum(axis=1, keepdims=True, dtype=np.float32), 1))


def _learn(bits: np.ndarray, language: np.ndarray, landmark: np.ndarray, s: KernelSettings) -> tuple[list[str], np.ndarray]:
    names = sorted(set(language))
    marks = _scaled(bits[landmark]).astype(np.float32)
    kernel = np.concatenate([_scaled(bits[i:i + 256]).astype(np.float32) @ marks.T for i in range(0, len(bits), 256)]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[landmark])
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    features = kernel @ root
    aims = np.where(language[:, None] == np.array(names), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    weight = (1 / np.unique(language, return_counts=True)[1])[np.searchsorted(names, language)][:, None]
    solved = np.linalg.solve(features.T @ (features * weight) + s.ridge * np.eye(features.shape[1]) / len(bits), features.T @ (aims * weight))
    return names, (marks.T @ (root @ solved)).astype(np.float32)


def learn_languages(labelled: DataFrame, s: KernelSettings = KernelSettings()) -> tuple[list[str], np.ndarray]:
    """Languages and the matrix that scores n-gram presence, from rows of doc_id, text and lang.

    Learns from at most ``s.rows`` texts per language. Only their n-gram
    presence, a fixed 2 ** bits bits each, comes to the driver. Rows without a
    doc_id, a language or a text teach nothing, and a repeated row counts once.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    named = labelled.where("doc_id is not null and lang is not null and length(text) > 0")
    ranks = named.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= s.rows)
    # The first of a document's repeated rows comes last here, so it decides.
    chosen = {r["doc_id"]: (r["lang"], r["n"] <= s.landmarks) for r in sorted(ranks.collect(), key=lambda r: (-r["n"], r["lang"]))}
    if not chosen:
        return [], np.zeros((1 << s.bits, 0), np.float32)
    ids = np.array(sorted(chosen), dtype=np.int64)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            batch = batch.filter(pa.array(np.isin(batch["doc_id"].to_numpy(), ids)))
            packed = [np.packbits(row).tobytes() for block in presence(batch["text"], s) for row in block]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], names=["doc_id", "bits"])

    rows = sorted({r["doc_id"]: bytes(r["bits"]) for r in
                   named.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                        .mapInArrow(bits, "doc_id long, bits binary").collect()}.items())
    matrix = np.unpackbits(np.frombuffer(b"".join(b for _, b in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return _learn(matrix, np.array([chosen[i][0] for i, _ in rows]), np.array([chosen[i][1] for i, _ in rows]), s)


def _has_letter(text: pa.StringScalar) -> bool:
    return text.is_valid and any(map(str.isalpha, text.as_py()))


def identify_languages(docs: DataFrame, labelled: DataFrame, s: KernelSettings = KernelSettings()) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document, from its whole text.

    ``labelled`` (doc_id, text, lang) is what to learn from. Texts that are null or
    have no letter are ``und`` with score 0, as are all texts when nothing is
    labelled. Ties go to the first language by name.
    """
    names, matrix = learn_languages(labelled, s)

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        if not names:
            return [pa.array(["und"] * batch.num_rows), pa.array(np.zeros(batch.num_rows))]
        got = np.concatenate([(b.astype(np.float32) @ matrix) / np.sqrt(np.maximum(b.sum(axis=1, keepdims=True, dtype=np.float32), 1))
                              for b in presence(batch["text"], s)])
        known = np.array([_has_letter(t) for t in batch["text"]], dtype=bool)
        best = got.argmax(axis=1)
        sure = np.clip((got[np.arange(len(got)), best].astype(np.float64) + 1) / 2, 0, 1)
        return [pa.array([names[b] if k else "und" for b, k in zip(best, known, strict=True)]), pa.array(np.where(known, sure, 0.0))]

    return map_columns(docs, score, "lang_pred string, score double")
