"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into full windows first. What is left of them, always shorter
than a window, is packed best-fit decreasing: longest first, each into the open
window where it leaves the least room. A segment tree over remaining capacities
finds that window. Each task packs the documents it reads, a few thousand at a time.
Windows that a task couldn't fill are opened again and packed together with those of
other tasks, so the padding doesn't depend on how the corpus is divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlens.llm.bpe import _encoder, read_ranks
from feederlens.llm.text import pieces
from feederlens.session import work_dir

END_OF_DOCUMENT = 1
# Tokens that wait for packing in a task, at most; bounds its memory.
WAITING = 8 << 20
# A window with a larger share of room than this is packed again with those of other tasks.
OPEN = 0.01
# Sequences of the second packing are numbered from here.
AGAIN = 1 << 62

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, roomy boolean"
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("roomy", pa.bool_())])


class RoomTree:
    """Open windows by remaining capacity; a node holds how many windows are below it."""

    def __init__(self, width: int) -> None:
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(width + 1)]

    def _add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += n
            at >>= 1

    def put(self, room: int, window: int) -> None:
        if room:
            self.windows[room].append(window)
            self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, window) for the least room of ``size`` or more."""
        at = size + self.leaves
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit(sizes: list[int], width: int) -> list[tuple[int, int]]:
    """(window, offset) of each size, packed best-fit decreasing; equal sizes keep their order."""
    tree, placed, windows = RoomTree(width), [(0, 0)] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take(sizes[i])
        if found is None:
            found = (width, windows)
            windows += 1
        room, window = found
        placed[i] = (window, width - room)
        tree.put(room - sizes[i], window)
    return placed


class Packer:
    """Collects pieces shorter than a window and packs them once enough wait; ``first`` numbers its first sequence."""

    def __init__(self, width: int, first: int) -> None:
        self.width, self.sequence, self.held = width, first, 0
        self.rows: list[tuple] = []
        self.waiting: list[tuple] = []

    def add(self, doc: int | None, start: int, ids: bytes, total: int) -> None:
        if len(ids) == 4 * self.width:
            self.rows.append((doc, start, self.width, ids, total, self.sequence, 0, False))
            self.sequence += 1
            return
        self.waiting.append((doc, start, ids, total))
        self.held += len(ids) // 4
        if self.held > WAITING:
            self.pack()

    def pack(self) -> None:
        placed = best_fit([len(w[2]) // 4 for w in self.waiting], self.width)
        filled = [0] * (max((w for w, _ in placed), default=-1) + 1)
        for (_, _, ids, _), (window, _) in zip(self.waiting, placed, strict=True):
            filled[window] += len(ids) // 4
        self.rows.extend((doc, start, len(ids) // 4, ids, total, self.sequence + window, offset, filled[window] < (1 - OPEN) * self.width)
                         for (doc, start, ids, total), (window, offset) in zip(self.waiting, placed, strict=True))
        self.sequence += len(filled)
        self.waiting.clear()
        self.held = 0

    def packed(self) -> pa.RecordBatch:
        """Pieces placed since the last call."""
        columns = list(zip(*self.rows, strict=True)) or [()] * len(_SCHEMA)
        self.rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)


def _pack_again(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(width, AGAIN + (TaskContext.get().partitionId() << 33))
        for batch in batches:
            for piece in zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")), strict=True):
                packer.add(*piece)
            yield packer.packed()
        packer.pack()
        yield packer.packed()
    return run


def pack_documents(docs: DataFrame, ranks_path: str, width: int = 2048, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut and pack the tokens of all documents into sequences of at most ``width`` tokens.

    A document is the ids of its whole text (none if null) and the id ``end``.
    Returns a row per piece: ``ids`` (little-endian 32-bit), where it starts in
    its document, and its ``sequence_id`` and ``offset`` there. Pieces fill a
    sequence from 0 without gaps. Repeated rows are packed as documents of their own.
    The first packing is stored in the shared work folder, so texts are encoded once.
    """
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path)
    mark = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(ranks), Packer(width, TaskContext.get().partitionId() << 33)
        for batch in pieces(batches):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = (encoder.encode_at_once(text.as_py()) if text.is_valid else b"") + mark
                for at in range(0, len(ids), 4 * width):
                    packer.add(doc, at // 4, ids[at:at + 4 * width], len(ids) // 4)
            yield packer.packed()
        packer.pack()
        yield packer.packed()

    path = work_dir(spark, "packing")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _PIECES).write.parquet(path)
    first = spark.read.schema(_PIECES).parquet(path)
    roomy = first.where("roomy")
    groups = -(-(roomy.agg(F.sum("length")).first()[0] or 0) // WAITING)
    again = roomy.repartition(max(1, groups), "sequence_id").mapInArrow(_pack_again(width), _PIECES)
    return first.where("not roomy").unionByName(again).drop("roomy")
