"""Words and word sequences of whole text columns as NumPy arrays.

A word is a run of bytes other than space and the control characters 9 to 13.
All functions work on one Arrow column at a time, without a Python object per
word, so they run inside ``mapInArrow`` at array speed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Texts are handled in pieces of about this many bytes, which bounds a task's memory.
PIECE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, seed: int = 0xBF58476D1CE4E5B9) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(seed | 1)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE[_SPACE] = 0
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column (null counts as empty) and the n + 1 offsets of its rows."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch[column]
        if pa.types.is_list(texts.type):
            ends = texts.offsets.to_numpy()[1:].astype(np.int64) * 4
            ends = ends - texts.offsets[0].as_py() * 4
        else:
            ends = text_bytes(texts)[1][1:]
        start = 0
        while start < batch.num_rows:
            floor = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, floor + limit, side="right")))
            stop = min(stop, start + 60_000)
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """Words of a column: byte range, row number and fingerprint of each; ``first`` holds row offsets."""

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray
    code: np.ndarray


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Words of every row; ``lower`` makes fingerprints ignore the case of A to Z."""
    raw, offsets = text_bytes(column)
    n = len(offsets) - 1
    solid = ~_SPACE[raw]
    before = np.zeros(len(raw) + 1, dtype=bool)
    before[1:] = solid
    edges = offsets[offsets < len(raw)]
    opens = solid & ~before[:-1]
    opens[edges] = solid[edges]
    start = np.flatnonzero(opens)
    after = np.zeros(len(raw) + 1, dtype=bool)
    after[:-1] = solid
    after[offsets] = False
    end = np.flatnonzero(solid & ~after[1:]) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    if len(start):
        inside = np.zeros(len(raw), np.int32)
        inside[start] = start
        inside = np.arange(len(raw), dtype=np.int32) - np.maximum.accumulate(inside)
        inside[~solid] = 0
        power = np.full(int(inside.max()) + 1, _BASE)
        power[0] = 1
        power = np.multiply.accumulate(power)
        code = mix(np.add.reduceat((_LOWER if lower else _BYTE)[raw] * power[inside], start))
    else:
        code = np.zeros(0, np.uint64)
    first = np.searchsorted(row, np.arange(n + 1))
    return Words(raw, start, end, row.astype(np.int64), first, code)


def sequences(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``length`` words inside one row, and the word each starts at."""
    n = len(words.code) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j, factor in enumerate(mix(np.arange(1, length + 1, dtype=np.uint64) * _BASE) | np.uint64(1)):
        total += words.code[j:j + n] * factor
    at = np.flatnonzero(words.row[:n] == words.row[length - 1:])
    return mix(total[at]), at


def map_columns(docs: DataFrame, work: Callable[[pa.RecordBatch], list[pa.Array]], added: str,
                by: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Run ``work`` on pieces of the table, cut by the size of column ``by``; it returns one array per column of ``added`` (DDL).

    Other columns pass through, without those in ``drop``. One of the same name as an added column is replaced.
    """
    fields = StructType.fromDDL(added).fields
    names = {f.name.lower() for f in fields} | {*drop}
    kept = [f for f in docs.schema.fields if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, by):
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *work(batch)],
                                             names=[f.name for f in [*kept, *fields]])

    return docs.mapInArrow(run, StructType([*kept, *fields]))
