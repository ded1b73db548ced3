"""Packed exchange of fingerprints between tasks.

Comparing every word sequence of a corpus with every other needs equal
fingerprints to meet in one task. One row per fingerprint would cost more in
row overhead than in data, so a task packs its fingerprints into one binary
value per receiving partition. ``owners`` says which row or word of the sending
chunk each fingerprint belongs to; answers go back to the chunk by number.

The chunks of a retried task must come out as before, so the input has to be a
stored table (or a checkpoint), not the output of an unordered shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKED = "key long, chunk long, hashes binary, owners binary, about binary"
ARROW = pa.schema([("key", pa.int64()), ("chunk", pa.int64()), ("hashes", pa.binary()),
                   ("owners", pa.binary()), ("about", pa.binary())])


def partition_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def partition_keys(spark: SparkSession, parts: int) -> np.ndarray:
    """For each of ``parts`` shuffle partitions, a key that Spark's hash partitioning sends there."""
    found: dict[int, int] = {}
    start, width = 0, 32 * parts
    while len(found) < parts:
        ids = spark.range(start, start + width, numPartitions=1)
        rows = ids.groupBy(F.pmod(F.hash("id"), F.lit(parts)).alias("p")).agg(F.min("id").alias("k")).collect()
        found = {r["p"]: r["k"] for r in rows} | found
        start += width
    return np.array([found[p] for p in range(parts)], dtype=np.int64)


def chunk_numbers() -> Iterator[int]:
    """Numbers for a task's chunks that no other task uses."""
    at = TaskContext.get().partitionId() << 24
    while True:
        yield at
        at += 1


def planes(values: np.ndarray) -> bytes:
    """Rising numbers as steps, the low bytes of all first; high bytes are mostly zero and compress away."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type = np.uint32) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


def upper_bytes(hashes: np.ndarray, size: int) -> bytes:
    """The upper ``size`` bytes of each fingerprint, which is less to send than all 8."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 8 - size:].tobytes()


def from_upper_bytes(data: bytes, size: int) -> np.ndarray:
    """Fingerprints from ``upper_bytes``, with zeros for what was left out."""
    if size == 8:
        return np.frombuffer(data, np.uint64)
    sent = np.frombuffer(data, np.uint8).reshape(-1, size)
    out = np.zeros((len(sent), 8), np.uint8)
    out[:, 8 - size:] = sent
    return out.view(np.uint64).ravel()


def record(*values: object) -> pa.RecordBatch:
    """One packed row: key, chunk, hashes, owners, about."""
    return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(values, ARROW, strict=True)], schema=ARROW)


def packed(chunk: int, hashes: np.ndarray, owners: np.ndarray, keys: np.ndarray, about: bytes, size: int = 8) -> pa.RecordBatch:
    """Rows that carry ``size`` bytes of ``hashes`` (with rising ``owners``) to the partitions chosen by their upper bits."""
    part = ((hashes >> np.uint64(32)) * np.uint64(len(keys))) >> np.uint64(32)
    part = part.astype(np.uint16 if len(keys) < 65536 else np.uint32)
    order = np.argsort(part, kind="stable")
    hashes, owners = hashes[order], owners[order]
    cuts = np.searchsorted(part[order], np.arange(len(keys) + 1))
    full = np.flatnonzero(cuts[1:] > cuts[:-1])
    columns = [keys[full], np.full(len(full), chunk),
               [upper_bytes(hashes[cuts[p]:cuts[p + 1]], size) for p in full],
               [planes(owners[cuts[p]:cuts[p + 1]].astype(np.uint32)) for p in full], [about] * len(full)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW, strict=True)], schema=ARROW)


def received(batches: Iterator[pa.RecordBatch], size: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, bytes]]]:
    """All fingerprints of a partition, the parcel each came in, its owner, and (chunk, about) of every parcel."""
    hashes, owners, parcels = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)], []
    for batch in batches:
        for chunk, h, o, about in zip(batch["chunk"].to_pylist(), batch["hashes"], batch["owners"], batch["about"], strict=True):
            hashes.append(from_upper_bytes(h.as_buffer(), size))
            owners.append(from_planes(o.as_buffer()))
            parcels.append((chunk, about.as_py()))
    sizes = [len(h) for h in hashes[1:]]
    return np.concatenate(hashes), np.repeat(np.arange(len(parcels), dtype=np.int32), sizes), np.concatenate(owners), parcels


def grouped(batches: Iterator[pa.RecordBatch], column: str = "chunk") -> Iterator[tuple[int, pa.Table]]:
    """Consecutive rows with the same value of ``column`` (rows must come sorted by it)."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        values = batch[column].to_numpy(zero_copy_only=False)
        if not len(values):
            continue
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and values[a] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = int(values[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield current, pa.Table.from_batches(held)
