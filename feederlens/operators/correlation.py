"""Pearson correlations between all pairs of hourly series.

Series are centred and scaled to unit length, so that a dot product is a correlation.
Nodes are cut into blocks, and a task multiplies one pair of blocks. Series come in
slices of time, whose products add up: the task holds two slices and the sums, however
long the series are. That allows large blocks, which keeps low how often a series is sent.
Whatever else is derived from the sums is derived a few rows at a time.

Where only strong pairs count, most products aren't needed. A few coefficients of an
orthonormal (Fourier) transform hold most of a series. With the length of the rest they
bound every correlation from above, and a series is sent only to where it may have a
strong partner. Summaries of all pairs are taken inside the tasks, so that no pair is stored.

Correlations are rounded to single precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlens.functions.ranking import range_rank
from feederlens.session import checkpoint_root

BLOCK, SLICE, COEFFICIENTS, STRIP = 6144, 256, 16, 256


def standardized_vectors(grid: DataFrame, nodes: DataFrame, prefix_hours, key: str = "meter") -> DataFrame:
    """Per node: node_id and z, its prefix values centred and scaled to unit length, in time order."""
    prefix = grid.where(F.col("t") < prefix_hours).join(nodes.select(key, "node_id"), key)
    cells = F.array_sort(F.collect_list(F.struct("t", "value")))
    series = prefix.groupBy("node_id").agg(F.transform(cells, lambda c: c["value"]).alias("z"))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = as_matrix(pa.chunked_array([batch["z"]]))
                z = z - z.mean(axis=1, keepdims=True)
                z /= np.maximum(np.linalg.norm(z, axis=1, keepdims=True), np.finfo(float).tiny)
                yield pa.RecordBatch.from_arrays([batch["node_id"], pa.array(list(z))], names=["node_id", "z"])

    return series.mapInArrow(scale, "node_id int, z array<double>")


def key_runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, pa.Table]]:
    """Consecutive rows with the same values of ``keys``, and those values."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[k].to_numpy() for k in keys], axis=1)
        for start, end in pairwise([0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(values)]):
            key = tuple(values[start].tolist())
            if held and key != last:
                yield last, pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(start, end - start))
    if held:
        yield last, pa.Table.from_batches(held)


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _coefficients(z: np.ndarray) -> np.ndarray:
    """An orthonormal transform of each row: cosine parts, then sine parts, by frequency."""
    f = np.fft.rfft(z, axis=1, norm="ortho")
    f[:, 1:(z.shape[1] + 1) // 2] *= math.sqrt(2)
    return np.concatenate([f.real, f.imag], axis=1)


def _signatures(vectors: DataFrame, size: int) -> DataFrame:
    """node_id, its ``size`` coefficients with the most energy over all nodes as ``lead``, and the length of the ``rest``."""
    def energy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = (_coefficients(as_matrix(pa.chunked_array([batch["z"]]))) ** 2).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "energy"])

    per = vectors.select("z").mapInArrow(energy, "at long, energy double").groupBy("at").agg(F.sum("energy").alias("energy"))
    chosen = [r["at"] for r in per.orderBy(F.desc("energy"), "at").limit(size).collect()]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lead = _coefficients(as_matrix(pa.chunked_array([batch["z"]])))[:, chosen]
                rest = np.sqrt(np.maximum(1 - (lead ** 2).sum(axis=1), 0))
                yield pa.RecordBatch.from_arrays([batch["node_id"], pa.array(list(lead)), pa.array(rest)], names=["node_id", "lead", "rest"])

    return vectors.mapInArrow(sign, "node_id int, lead array<double>, rest double")


def _dealt(nodes: DataFrame, blocks: int) -> DataFrame:
    """Each node once for every pair of blocks (bi <= bj) with its own; ``side`` tells which of the two that is."""
    other = F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("other")
    return nodes.select("*", other).select(
        F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj"), (F.col("block") > F.col("other")).cast("int").alias("side"),
        *(c for c in nodes.columns if c != "block"))


def _may_reach(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bi, bj), rows in key_runs(batches, "bi", "bj"):
            side, lead, rest = rows["side"].to_numpy(), as_matrix(rows["lead"]), rows["rest"].to_numpy()
            left, right = side == 0, side == (bi != bj)
            first, second = np.flatnonzero(left), np.flatnonzero(right)
            wanted = np.zeros(len(side), bool)
            for at in range(0, len(first), STRIP):
                some = first[at:at + STRIP]
                likely = lead[some] @ lead[second].T + np.outer(rest[some], rest[second]) >= least - 1e-6
                likely[some[:, None] == second] = False
                wanted[some] |= likely.any(axis=1)
                wanted[second] |= likely.any(axis=0)
            kept = np.flatnonzero(wanted)
            yield from rows.select(["bi", "bj", "side", "node_id"]).take(pa.array(kept)).to_batches()
    return run


def block_members(vectors: DataFrame, least: float | None = None, block: int = BLOCK) -> DataFrame:
    """Which nodes to multiply for each pair of blocks: bi, bj, side, node_id.

    With ``least`` and more than one block, similar nodes share a block, and nodes
    that can't correlate by ``least`` with any of the other block are left out.
    """
    blocks = -(-vectors.count() // block)
    at = lambda rank: (F.col(rank) / block).cast("int").alias("block")
    if least is None or blocks < 2:
        return _dealt(vectors.select("node_id", at("node_id")), blocks)
    signs = _signatures(vectors, COEFFICIENTS).checkpoint()
    size = F.transform("lead", lambda x: F.abs(x))
    strongest = F.array_position(size, F.array_max(size))
    order = F.struct(strongest, F.element_at("lead", strongest.cast("int")), "node_id")
    seats = range_rank(signs.withColumn("order", order), "order").select("node_id", at("rank"), "lead", "rest")
    return (_dealt(seats, blocks).repartition("bi", "bj").sortWithinPartitions("bi", "bj", "side", "node_id")
                                 .mapInArrow(_may_reach(least), "bi int, bj int, side int, node_id int"))


def _products(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nodes, other nodes and the matrix of their correlations, one pair of blocks at a time.

    A block with itself has the same nodes twice.
    """
    def finished() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        r = np.empty(total.shape, np.float32)
        for at in range(0, len(r), STRIP):
            r[at:at + STRIP] = np.nan_to_num(np.clip(total[at:at + STRIP], -1, 1))
        r += np.float32(0)
        return left, right, r

    tile, total = None, None
    for (bi, bj, _), rows in key_runs(batches, "bi", "bj", "slice"):
        side, ids, z = rows["side"].to_numpy(), rows["node_id"].to_numpy(), as_matrix(rows["z"]).astype(kind)
        first, second = side == 0, side == (bi != bj)
        if (bi, bj) != tile:
            if tile is not None:
                yield finished()
            tile, left, right = (bi, bj), ids[first], ids[second]
            total = np.zeros((len(left), len(right)), kind)
        one, other = z[first], z[second].T
        for at in range(0, len(one), STRIP):
            total[at:at + STRIP] += one[at:at + STRIP] @ other
    if tile is not None:
        yield finished()


def _pairs(left: np.ndarray, right: np.ndarray, r: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Node, other node and correlation of each pair once, some rows of the matrix at a time."""
    same = np.array_equal(left, right)
    for at in range(0, len(left), STRIP):
        part = r[at:at + STRIP]
        i, j = np.triu_indices(len(part), at + 1, part.shape[1]) if same else np.indices(part.shape).reshape(2, -1)
        a, b = left[at + i], right[j]
        yield np.minimum(a, b), np.maximum(a, b), part[i, j]


def _forest(left: np.ndarray, right: np.ndarray, r: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strongest links that hold a pair of blocks together: a maximum spanning forest of r >= ``least``.

    At every threshold from ``least`` on, they connect the same nodes as all pairs do.
    The forest grows node by node (Prim's algorithm).
    """
    same, rows = np.array_equal(left, right), len(left)
    ids = left if same else np.concatenate([left, right])
    to_left = r if same else np.ascontiguousarray(r.T)
    # Correlations lie in [-1, 1]: -2 is a node without a link to the tree, -3 one inside it.
    best, via, links = np.full(len(ids), -2, np.float32), np.zeros(len(ids), np.int64), []
    for _ in range(len(ids)):
        node = int(best.argmax())
        if best[node] > -2:
            links.append((node, via[node], best[node]))
        best[node] = -3
        reach, part = (r[node], slice(0 if same else rows, None)) if node < rows else (to_left[node - rows], slice(0, rows))
        better = (reach > best[part]) & (reach >= np.float32(least)) & (best[part] > -3)
        best[part][better] = reach[better]
        via[part][better] = node
    a, b, strength = (np.array(c) for c in zip(*links, strict=True)) if links else (np.zeros(0, int),) * 3
    return np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b]), strength.astype(np.float32)


def _over_blocks(vectors: DataFrame, members: DataFrame, work: Callable, schema: str, exact: bool = True) -> DataFrame:
    """Run ``work`` on the correlations of each pair of blocks; it yields tuples of the columns of ``schema``."""
    starts = F.sequence(F.lit(1), F.size("z"), F.lit(SLICE))
    slices = vectors.select("node_id", F.posexplode(F.transform(starts, lambda s: F.slice("z", s, SLICE))).alias("slice", "z"))
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for product in _products(batches, np.float64 if exact else np.float32):
            for columns in work(*product):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return (members.join(slices, "node_id").select("bi", "bj", "slice", "side", "node_id", "z")
                   .repartition("bi", "bj").sortWithinPartitions("bi", "bj", "slice", "side", "node_id").mapInArrow(run, schema))


def _over_pairs(vectors: DataFrame, members: DataFrame, work: Callable, schema: str, exact: bool = True) -> DataFrame:
    """Run ``work`` on node, other node and correlation of all pairs, many at a time; it returns the columns of ``schema``."""
    return _over_blocks(vectors, members, lambda *product: (work(*pairs) for pairs in _pairs(*product)), schema, exact)


def pairwise_pearson(vectors: DataFrame, block: int = BLOCK, exact: bool = True, least: float | None = None) -> DataFrame:
    """src_id < dst_id and r (float) of every pair of nodes, or of those with r >= ``least``.

    ``exact`` multiplies in double precision; otherwise in single precision, which
    halves memory and arithmetic and keeps r within about 1e-6.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.checkpoint()

    def strong(src: np.ndarray, dst: np.ndarray, r: np.ndarray) -> tuple[np.ndarray, ...]:
        keep = slice(None) if least is None else r >= np.float32(least)
        return src[keep], dst[keep], r[keep]

    return _over_pairs(vectors, block_members(vectors, least, block), strong, "src_id int, dst_id int, r float", exact)


def spanning_links(vectors: DataFrame, least: float, block: int = BLOCK) -> DataFrame:
    """src_id < dst_id and r (float) of few pairs that connect the same nodes as all pairs, at every threshold from ``least`` on.

    Each pair of blocks keeps fewer links than it has nodes, so their number doesn't grow with that of the strong pairs.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.checkpoint()
    return _over_blocks(vectors, block_members(vectors, least, block), lambda *product: [_forest(*product, least)], "src_id int, dst_id int, r float")


def pair_totals(vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row about all pairs: how many there are (``n``), and ``low``, ``high`` and ``total`` of their r; null without pairs."""
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.checkpoint()
    sums = lambda src, dst, r: ([len(r)], [r.min(initial=1)], [r.max(initial=-1)], [r.sum(dtype=float)])
    per_task = _over_pairs(vectors, block_members(vectors, None, block), sums, "n long, low float, high float, total double")
    return per_task.where("n > 0").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("total").alias("total"))


def _ordered(r: np.ndarray) -> np.ndarray:
    """32-bit numbers in the same order as the correlations."""
    bits = r.view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))


def pair_quantiles(vectors: DataFrame, qs: Sequence[float], block: int = BLOCK) -> list[float | None]:
    """Quantiles of r over all pairs, linear between order statistics; None without pairs.

    Tasks count pairs by the upper 16 of the 32 bits of r. A second pass counts the
    lower bits, only for the upper ones in which a wanted rank lies. That is exact, and
    neither pass sends more than 65,536 counts per task and wanted rank.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.checkpoint()
    members = block_members(vectors, None, block).checkpoint()

    def counts(of: Callable[[np.ndarray], np.ndarray]) -> dict[int, int]:
        tally = lambda src, dst, r: np.unique(of(_ordered(r)).astype(np.int64), return_counts=True)
        rows = _over_pairs(vectors, members, tally, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
        return dict(sorted((r["code"], r["n"]) for r in rows))

    def holding(counted: dict[int, int], rank: int) -> tuple[int, int]:
        """The code in which a rank lies, and the rank inside it."""
        for code, n in counted.items():
            if rank < n:
                return code, rank
            rank -= n
        raise IndexError(rank)

    upper = counts(lambda code: code >> 16)
    n = sum(upper.values())
    if not n:
        return [None] * len(qs)
    places = {q: (math.floor(q * (n - 1)), math.ceil(q * (n - 1))) for q in qs}
    inside = {rank: holding(upper, rank) for both in places.values() for rank in both}
    wanted = np.array(sorted({code for code, _ in inside.values()}), np.uint32)
    lower = counts(lambda code: code[np.isin(code >> 16, wanted)])

    def value(rank: int) -> float:
        top, left = inside[rank]
        code, _ = holding({c: k for c, k in lower.items() if c >> 16 == top}, left)
        bits = code ^ (1 << 31) if code >> 31 else ~code & 0xFFFFFFFF
        return float(np.uint32(bits).view(np.float32))

    return [value(a) + (q * (n - 1) - a) * (value(b) - value(a)) for q, (a, b) in places.items()]
