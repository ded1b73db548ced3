"""Removal of word passages that occur earlier in the corpus.

Every word that starts a run of ``length`` words is the start of a suffix. A
suffix tree cut off at that depth would hold, at each of its deepest nodes, all
places where one passage occurs, and only the first of them stays. The nodes are
built in memory-sized groups: the path from the root to a deepest node is a
64-bit fingerprint, and its leading bits, as many as there are partitions, choose the
group. A task first keeps only its own earliest suffix of each path, so a passage
found everywhere sends one entry per task, not one per document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlens.llm import exchange
from feederlens.llm.text import map_columns, pieces, sequences, split_words

_CUTS = "doc_id long, cuts array<int>"
_WORD = re.compile(rb"[^\x09-\x0D ]+")


def _send(keys: np.ndarray, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in zip(exchange.chunk_numbers(), pieces(batches), strict=False):
            batch = batch.take(np.argsort(batch["doc_id"].to_numpy(), kind="stable"))
            words = split_words(batch["text"])
            path, at = sequences(words, length)
            ids = batch["doc_id"].to_numpy()
            order = np.argsort(path, kind="stable")
            first, later = _places(path[order], ids[words.row[at[order]]], (at - words.first[words.row[at]])[order])
            docs = exchange.planes(ids.astype(np.int64))
            about = len(docs).to_bytes(8, "little") + docs + exchange.planes(words.first.astype(np.uint32))
            lead = np.sort(order[first])
            yield exchange.packed(chunk, path[lead], at[lead], keys, about)
            own = np.sort(at[order[later]]).astype(np.uint32)
            yield exchange.record(int(keys[chunk % len(keys)]), chunk, b"", exchange.planes(own), about)
    return run


def _places(path: np.ndarray, doc: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of suffixes in order of path, document and word: which lead their path, and which come later.

    A repeated row of the same document is at the same place as its leader, so it isn't later.
    """
    lead = np.ones(len(path), dtype=bool)
    lead[1:] = path[1:] != path[:-1]
    of = np.maximum.accumulate(np.where(lead, np.arange(len(path)), 0))
    return lead, (doc != doc[of]) | (word != word[of])


def _rows(about: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Document ids of a chunk in order, and the number of the first word of each."""
    cut = 8 + int.from_bytes(about[:8], "little")
    return exchange.from_planes(about[8:cut], np.int64), exchange.from_planes(about[cut:])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send back the suffixes whose path an earlier document or chunk has too."""
    path, parcel, owners, parcels = exchange.received(batches)
    order = np.argsort(path, kind="stable")
    same = path[order[1:]] == path[order[:-1]]
    many = np.zeros(len(path), dtype=bool)
    many[order[1:][same]] = many[order[:-1][same]] = True
    many = np.flatnonzero(many)
    path, parcel, owners = path[many], parcel[many], owners[many]
    doc, word = np.zeros(len(path), np.int64), owners.astype(np.int64)
    ends = np.searchsorted(parcel, np.arange(len(parcels) + 1))
    for k, (_, about) in enumerate(parcels):
        if ends[k] < ends[k + 1]:
            ids, first = _rows(about)
            mine = np.searchsorted(first, owners[ends[k]:ends[k + 1]], side="right") - 1
            doc[ends[k]:ends[k + 1]] = ids[mine]
            word[ends[k]:ends[k + 1]] -= first[mine]
    order = np.lexsort((word, doc, path))
    later = np.zeros(len(path), dtype=bool)
    later[order] = _places(path[order], doc[order], word[order])[1]
    for k, (chunk, _) in enumerate(parcels):
        mine = owners[ends[k]:ends[k + 1]][later[ends[k]:ends[k + 1]]]
        if len(mine):
            yield exchange.record(0, chunk, b"", exchange.planes(mine), b"")


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers of ``_later``, and the rows that chunks addressed to themselves."""
    held = []
    for batch in batches:
        own = np.array([h.as_buffer().size == 0 for h in batch["hashes"]], dtype=bool)
        yield batch.filter(pa.array(own))
        held.append(batch.filter(pa.array(~own)))
    yield from _later(iter(held))


def _cover(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in exchange.grouped(batches):
            ids, first = next(_rows(a.as_py()) for a in rows["about"] if a.as_buffer().size)
            starts = np.concatenate([exchange.from_planes(o.as_buffer()) for o in rows["owners"]]).astype(np.int64)
            size = int(first[-1]) + 1
            change = np.bincount(starts, minlength=size) - np.bincount(np.minimum(starts + length, size - 1), minlength=size)
            gone = np.cumsum(change[:-1]) > 0
            doc = np.repeat(np.arange(len(ids)), np.diff(first.astype(np.int64)))
            edge = np.ones(len(gone) + 1, dtype=bool)
            edge[1:-1] = (gone[1:] != gone[:-1]) | (doc[1:] != doc[:-1])
            edge = np.flatnonzero(edge)
            open_ = edge[:-1][gone[edge[:-1]]] if len(gone) else edge[:0]
            close = edge[1:][gone[edge[:-1]]] if len(gone) else edge[:0]
            mine = doc[open_]
            spans = np.stack([open_ - first[mine], close - first[mine]], axis=1).astype(np.int32).ravel()
            have, begin = np.unique(mine, return_index=True)
            ends = np.append(begin, len(mine)).astype(np.int32) * 2
            yield pa.RecordBatch.from_arrays([pa.array(ids[have]), pa.ListArray.from_arrays(pa.array(ends), pa.array(spans))],
                                             names=["doc_id", "cuts"])
    return run


def repeated_spans(docs: DataFrame, length: int = 20) -> DataFrame:
    """Per document with repeated passages: ``cuts``, the word numbers [from, to, from, to, ...] to remove."""
    parts = exchange.partition_count(docs.sparkSession)
    keys = exchange.partition_keys(docs.sparkSession, parts)
    sent = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(_send(keys, length), exchange.PACKED)
    back = sent.repartition(parts, "key").mapInArrow(_forward, exchange.PACKED)
    return back.repartition(parts, "chunk").sortWithinPartitions("chunk").mapInArrow(_cover(length), _CUTS)


def _cut(batch: pa.RecordBatch) -> list[pa.Array]:
    texts, counts, removed = [], [], []
    for text, cuts in zip(batch["text"], batch["_cuts"].to_pylist(), strict=True):
        raw = text.as_buffer().to_pybytes() if text.is_valid else b""
        if not cuts:
            counts.append(len(raw.split()))
            removed.append(0)
            texts.append(text.as_py())
            continue
        words = [m.span() for m in _WORD.finditer(raw)]
        kept, at, byte, gone = [], 0, 0, 0
        for a, b in sorted(zip(cuts[::2], cuts[1::2], strict=True)):
            a, b = max(a, at), min(b, len(words))
            if a < b:
                kept.append(raw[byte:words[a][0]])
                at, byte, gone = b, words[b - 1][1], gone + b - a
        counts.append(len(words))
        removed.append(gone)
        texts.append(b"".join([*kept, raw[byte:]]).decode())
    return [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove each word covered by a run of ``length`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one. Runs are judged on the input, so one pass finds all. A passage is cut
    from its first word to its last; line breaks, indentation and all else around
    it stay, and a text without cuts stays as it is. ``n_words`` and ``n_removed``
    are added, and other columns pass through. Texts shorter than
    ``length`` words keep all their words, as do rows without a doc_id. Repeated
    rows of one doc_id count as one document and come out alike.
    """
    cuts = repeated_spans(docs, length).groupBy("doc_id").agg(F.flatten(F.collect_list("cuts")).alias("_cuts"))
    joined = docs.drop("_cuts").join(cuts, "doc_id", "left")
    return map_columns(joined, _cut, "text string, n_words long, n_removed long").drop("_cuts")
