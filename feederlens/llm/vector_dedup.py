"""Near-duplicate search over embeddings with a flat proximity graph.

1. Centres fitted on a bounded sample cut the vectors into shards. Shards overlap:
   a vector also joins its next nearest one, so that no graph breaks off at a border.
   A shard that would be too large for a task is dealt into blocks.
2. Each block gets a flat graph: every vector keeps links to near ones in all
   directions, after dropping those that a nearer neighbour already leads to.
3. Every vector of the table is searched in the shards near it. The search walks
   greedily from the block's medoid and, once within range, goes on through all
   neighbours in range, however many they are.
4. Links join vectors into components. Inside each component, all cosines are
   computed in double precision, in blocks, so that both ends of a link count it.

Tasks return a spanning forest of the links and sums per vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlens.llm.exchange import grouped, partition_count
from feederlens.operators.components import connected_components
from feederlens.session import checkpoint_root


@dataclass(frozen=True)
class GraphSettings:
    """``sample`` vectors fit at most ``centres`` centres; a block holds about ``block`` vectors.

    ``degree`` and ``slack`` bound a graph's links, ``beam`` is the width of the
    greedy search, and every vector is searched in ``probes`` shards.
    """

    sample: int = 8192
    centres: int = 1024
    block: int = 600
    overlap: int = 2
    probes: int = 3
    degree: int = 24
    slack: float = 1.2
    beam: int = 16
    seed: int = 11


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be compared (same length, finite, not zero), and their vectors scaled to length 1."""
    lists = [v.values.to_numpy(zero_copy_only=False).astype(np.float64) if v.is_valid else np.zeros(0) for v in column]
    good = np.array([len(v) > 0 and bool(np.isfinite(v).all()) and bool(v.any()) for v in lists], dtype=bool)
    rows = np.flatnonzero(good)
    vectors = [lists[i] / np.abs(lists[i]).max() for i in rows]
    return rows, np.array([v / np.linalg.norm(v) for v in vectors])


def fit_centres(sample: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Spherical k-means with a few rounds from random vectors of the sample."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:n]]
    for _ in range(6):
        near = (sample @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, near, sample)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, total / np.maximum(size, 1e-9), centres)
    return centres


def flat_graph(x: np.ndarray, s: GraphSettings) -> tuple[np.ndarray, int]:
    """Robustly pruned neighbours of each vector (its own number fills free places), and the medoid."""
    near = x @ x.T
    np.fill_diagonal(near, -2)
    width = min(len(x) - 1, 3 * s.degree)
    links = np.repeat(np.arange(len(x))[:, None], s.degree + 1, axis=1)
    if width > 0:
        # The nearest ones, and some at random so that far regions stay reachable.
        wide = np.argpartition(-near, width - 1, axis=1)[:, :width]
        far = np.random.default_rng(s.seed).integers(0, len(x), (len(x), s.degree))
        pool = np.concatenate([wide, far], axis=1)
        to = np.take_along_axis(near, pool, axis=1)
        order = np.argsort(-to, axis=1, kind="stable")
        pool, to = np.take_along_axis(pool, order, axis=1), np.take_along_axis(to, order, axis=1)
        gap = np.sqrt(np.maximum(2 - 2 * to, 0))
        alive, each = to > -2, np.arange(len(x))
        for place in range(s.degree):
            first = alive.argmax(axis=1)
            some = alive[each, first]
            chosen = pool[each, first]
            links[some, place] = chosen[some]
            between = np.sqrt(np.maximum(2 - 2 * near[chosen[:, None], pool], 0))
            between[pool == chosen[:, None]] = 0
            alive &= (s.slack * between > gap) | ~some[:, None]
            alive[each, first] = False
    medoid = int((x @ x.mean(axis=0)).argmax())
    # A ring through all vectors keeps the graph in one piece.
    links[:, s.degree] = np.roll(np.arange(len(x)), -1)
    return links, medoid


def range_search(x: np.ndarray, links: np.ndarray, medoid: int, queries: np.ndarray, least: float, s: GraphSettings) -> np.ndarray:
    """For each query, which vectors of the graph have a cosine of ``least`` or more, as found by the walk."""
    rows = np.arange(len(queries))[:, None]
    score = np.full((len(queries), len(x)), -2.0)
    score[:, medoid] = queries @ x[medoid]
    done = np.zeros(score.shape, dtype=bool)
    step = min(4, len(x))
    while True:
        open_ = np.where(done, -2.0, score)
        best = np.argpartition(-open_, step - 1, axis=1)[:, :step]
        value = open_[rows, best]
        beam = np.partition(score, -min(s.beam, len(x)), axis=1)[:, -min(s.beam, len(x))]
        go = (value > -2) & ((value >= beam[:, None]) | (value >= least))
        if not go.any():
            return score >= least
        q, k = np.nonzero(go)
        node = best[q, k]
        done[q, node] = True
        q, node = np.repeat(q, links.shape[1]), links[node].ravel()
        new = score[q, node] == -2
        q, node = q[new], node[new]
        score[q, node] = np.einsum("ij,ij->i", queries[q], x[node])


def _forest(found: np.ndarray, queries: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that links reach from each query and each member, inside this batch."""
    top = np.iinfo(np.int64).max
    a, b = queries.copy(), members.copy()
    while True:
        low = np.minimum(a, np.where(found, b, top).min(axis=1))
        high = np.minimum(b, np.where(found, low[:, None], top).min(axis=0))
        if (low == a).all() and (high == b).all():
            return a, b
        a, b = low, high


def _search(least: float, s: GraphSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in grouped(batches, "cell"):
            rows = rows.combine_chunks()
            ids, role = rows["vec_id"].to_numpy(), rows["role"].to_numpy()
            x = np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in rows["unit"]])
            inside = role < 2
            if not inside.any():
                continue
            member = ids[inside]
            links, medoid = flat_graph(x[inside], s)
            asked = np.flatnonzero(~inside)
            for i in range(0, len(asked), 256):
                q = asked[i:i + 256]
                low, high = _forest(range_search(x[inside], links, medoid, x[q], least, s), ids[q], member)
                out = np.concatenate([np.stack([ids[q], low])[:, low < ids[q]], np.stack([member, high])[:, high < member]], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in out.astype(np.int64)], names=["vec_id", "low"])
    return run


def _count_links(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in grouped(batches, "cell"):
            ids, side, copies = (rows[c].to_numpy() for c in ("vec_id", "side", "copies"))
            x = np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in rows["unit"].combine_chunks()])
            left = side == 0
            right = ~left if side.any() else left
            linked = x[left] @ x[right].T >= least
            if not side.any():
                # Copies of a vector link with each other, but not with themselves.
                np.fill_diagonal(linked, True)
                n = linked @ copies - 1
            else:
                ids, n = np.concatenate([ids[left], ids[right]]), np.concatenate([linked @ copies[right], copies[left] @ linked])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n.astype(np.int64))], names=["vec_id", "n"])
    return run


def link_counts(members: DataFrame, least: float, block: int = 1024) -> DataFrame:
    """vec_id and n_links: how many vectors of the same ``component`` have a cosine of ``least`` or more with it.

    ``members`` holds distinct vectors (vec_id, component, copies, unit). Components are cut into
    blocks, and a task compares two of them.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("vec_id") / block).alias("blocks"), F.sum("copies").alias("size")).where("size > 1")
    own = F.pmod(F.xxhash64("vec_id"), "blocks").alias("own")
    dealt = (members.join(sizes, "component").select("component", "vec_id", "copies", "unit", "blocks", own)
                    .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    cells = dealt.select(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                         (F.col("own") > F.col("other")).cast("int").alias("side"), "vec_id", "copies", "unit")
    return (cells.repartition(partition_count(members.sparkSession), "cell").sortWithinPartitions("cell", "side", "vec_id")
                 .mapInArrow(_count_links(least), "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n_links")))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, s: GraphSettings = GraphSettings()) -> DataFrame:
    """Compare all rows of ``vectors`` (``vec_id``, ``embedding``) by cosine.

    Returns per vector ``vec_id``, ``n_links`` (others of its component with a
    cosine of ``least`` or more), ``component_id`` (smallest vec_id reached by links) and
    ``kept``, true for one vector of each component. Equal vectors are searched
    once. Vectors that are null, empty, zero, or hold null or non-finite values
    link with nothing. All vectors need the same number of dimensions.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = unit_vectors(batch["embedding"])
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(rows)), pa.array([v.tobytes() for v in x], pa.binary())],
                                             names=["vec_id", "unit"])

    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
                     .mapInArrow(units, "vec_id long, unit binary").checkpoint())
    distinct = usable.groupBy("unit").agg(F.min("vec_id").alias("first"), F.count("vec_id").alias("copies")).checkpoint()
    total = distinct.count()
    picked = [np.frombuffer(r["unit"], np.float64) for r in distinct.orderBy(F.xxhash64("first"), "first").limit(s.sample).select("unit").collect()]
    centres = fit_centres(np.array(picked), max(1, min(s.centres, total // s.block)), s.seed) if picked else np.zeros((1, 1))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in batch["unit"]])
                order = np.argsort(-(x @ centres.T), axis=1, kind="stable")[:, :max(s.probes, s.overlap)]
                yield pa.RecordBatch.from_arrays([batch["first"], batch["copies"], batch["unit"], pa.array(list(order.astype(np.int32)))],
                                                 names=["vec_id", "copies", "unit", "shards"])

    placed = distinct.mapInArrow(near, "vec_id long, copies long, unit binary, shards array<int>").checkpoint()
    seats = placed.select("vec_id", "copies", "unit", F.posexplode("shards").alias("rank", "shard"))
    sizes = seats.where(F.col("rank") < s.overlap).groupBy("shard").agg(F.ceil(F.count("vec_id") / (2 * s.block * s.overlap)).alias("blocks"))
    seats = seats.join(sizes, "shard")
    cell = lambda block: F.xxhash64("shard", block).alias("cell")
    members = (seats.where(F.col("rank") < s.overlap)
                    .select(cell(F.pmod(F.xxhash64("vec_id"), "blocks")), "vec_id", "unit", F.lit(0).alias("role")))
    asked = (seats.where(F.col("rank") < s.probes).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                  .select(cell(F.col("block")), "vec_id", "unit", F.lit(2).alias("role")))
    found = (members.unionByName(asked).repartition(partition_count(spark), "cell").sortWithinPartitions("cell", "role", "vec_id")
                    .mapInArrow(_search(least, s), "vec_id long, low long").distinct().checkpoint())
    reached = connected_components(placed.select("vec_id"), found, "vec_id", "vec_id", "low").checkpoint()
    counts = link_counts(placed.select("vec_id", "copies", "unit").join(reached, "vec_id"), least)
    per = reached.join(counts, "vec_id", "left").withColumnRenamed("vec_id", "first")
    mine = usable.join(distinct.select("unit", "first"), "unit").select("vec_id", "first").distinct().join(per, "first")
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(mine, "vec_id", "left")
                   .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                           F.coalesce("component", "vec_id").alias("component_id"))
                   .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def link_recall(vectors: DataFrame, result: DataFrame, queries: int = 200, least: float = 0.95) -> float:
    """Share of the true links of ``queries`` vectors that ``result`` counts, measured by comparing them with all rows."""
    rows = vectors.where("vec_id is not null").orderBy(F.xxhash64("vec_id"), "vec_id").limit(queries).select("vec_id", "embedding").toArrow()
    good, x = unit_vectors(rows["embedding"].combine_chunks())
    if not len(good):
        return 1.0
    ids = rows["vec_id"].to_numpy()[good]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            _, other = unit_vectors(batch["embedding"])
            if len(other):
                total += (x @ other.T >= least).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], names=["vec_id", "n"])

    true = vectors.select("embedding").mapInArrow(count, "vec_id long, n long").groupBy("vec_id").agg((F.sum("n") - 1).alias("n"))
    both = true.join(result, "vec_id").agg(F.sum(F.least("n", "n_links")), F.sum("n")).first()
    return both[0] / both[1] if both[1] else 1.0
