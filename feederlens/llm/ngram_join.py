"""Similarity join of texts on their sets of word n-grams, exact at a Jaccard threshold.

1. Count in how many documents each n-gram occurs. An n-gram found in one
   document can't be in an overlap, so a document in which too few n-grams occur
   elsewhere has no partner. Most documents leave here.
2. Order the n-grams of the rest from rare to common, the same everywhere. Two
   similar sets share one of the first few (the prefix), so only documents that
   share a prefix n-gram are compared.
3. Compare in turns. In each turn, the smallest documents of every prefix n-gram
   probe a prefix tree of the others, unless links already connect the two.
   Paths run from common to rare n-grams, so near copies share long stretches
   and their overlap with the probe is counted once. A subtree ends where the
   n-grams foreign to the probe exceed what the threshold allows. A document
   that has probed leaves the n-gram, and there are 64 times as many probes each
   turn, so the turns end after a logarithmic number. Pairs that can't reach the
   threshold with the n-grams from their common one on aren't compared. Members of a hot n-gram are spread over tasks.
4. On request, count every link. All links lie inside the connected groups, so
   the sets of each group are compared all with all, in blocks, and a task
   returns sums per document, not pairs.

Sets are compared by 56-bit fingerprints of their n-grams. Two documents of a
thousand n-grams each share one by mistake with a chance below one in 10 ** 10.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlens.llm import exchange
from feederlens.llm.text import mix, pieces, sequences, split_words
from feederlens.operators.components import connected_components
from feederlens.session import checkpoint_root

# Up to this many pairs (two ids each) are sent to the sets; more are joined by shuffling both.
FEW_PAIRS = 500_000
# Blocks in which links are counted hold about this many sets and n-grams at most.
BLOCK_SETS, BLOCK_GRAMS = 2_000, 1 << 20
# Bytes of each fingerprint that are sent and compared.
GRAM_BYTES = 7

_SETS = "doc_id long, n_shingles long, low long, high long, grams array<long>, prefix int"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text and the row of each, by row; a shorter text is one n-gram."""
    words = split_words(texts, lower=True)
    grams, at = sequences(words, size)
    rows = words.row[at]
    count = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            whole, start = sequences(words, n)
            mine = np.isin(words.row[start], short)
            grams, rows = np.append(grams, whole[mine]), np.append(rows, words.row[start][mine])
    order = np.argsort(grams)
    order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[new], rows[new]


def _send(keys: np.ndarray, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in zip(exchange.chunk_numbers(), pieces(batches), strict=False):
            grams, rows = shingle_sets(batch["text"], size)
            n = np.bincount(rows, minlength=batch.num_rows)
            ends = np.concatenate([[0], np.cumsum(n)])
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(grams, s), dtype=np.uint64)]) for s in (3, 5)]
            about = np.stack([batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64), n,
                              *((s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums)]).tobytes()
            yield exchange.packed(chunk, grams, rows, keys, b"", GRAM_BYTES)
            yield exchange.record(int(keys[chunk % len(keys)]), chunk, b"", b"", about)
    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send back the n-grams that occur in several documents, with their number."""
    grams, parcel, owners, parcels = exchange.received(batches, GRAM_BYTES)
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    cuts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1], [True]])) if len(ranked) else np.zeros(1, int)
    found = np.empty(len(grams), np.uint32)
    found[order] = np.repeat(np.diff(cuts), np.diff(cuts))
    ends = np.searchsorted(parcel, np.arange(len(parcels) + 1))
    for k, (chunk, about) in enumerate(parcels):
        s = slice(ends[k], ends[k + 1])
        keep = found[s] > 1
        if about or keep.any():
            yield exchange.record(0, chunk, exchange.upper_bytes(grams[s][keep], GRAM_BYTES), exchange.planes(owners[s][keep]),
                                  about or found[s][keep].tobytes())


def _collect(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in exchange.grouped(batches):
            grams, owners, found = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)]
            for h, o, about in zip(rows["hashes"], rows["owners"], rows["about"], strict=True):
                if h.as_buffer().size:
                    grams.append(exchange.from_upper_bytes(h.as_buffer(), GRAM_BYTES))
                    owners.append(exchange.from_planes(o.as_buffer()))
                    found.append(np.frombuffer(about.as_buffer(), np.uint32))
                else:
                    doc, n, low, high = np.frombuffer(about.as_buffer(), np.int64).reshape(4, -1)
            grams, owners, found = np.concatenate(grams), np.concatenate(owners), np.concatenate(found)
            shared, least = np.bincount(owners, minlength=len(doc)), -(-percent * n // 100)
            able = (n > 0) & (shared >= least)
            keep = able[owners]
            grams, owners, found = grams[keep], owners[keep], found[keep]
            order = np.lexsort((grams, found, owners))
            ends = np.concatenate([[0], np.cumsum(np.where(able, shared, 0))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(n), pa.array(low), pa.array(high), lists,
                 pa.array(np.where(able, shared - least + 1, 0).astype(np.int32))],
                names=["doc_id", "n_shingles", "low", "high", "grams", "prefix"])
    return run


def comparable_sets(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document its number of distinct n-grams and a 128-bit digest of the set.

    ``grams`` holds those that other documents have too, from rare to common,
    and ``prefix`` how many of the first must be looked at; both are empty for
    documents that can't have a partner.
    """
    spark = docs.sparkSession
    parts = exchange.partition_count(spark)
    keys = exchange.partition_keys(spark, parts)
    sent = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_send(keys, size), exchange.PACKED)
    back = sent.repartition(parts, "key").mapInArrow(_count, exchange.PACKED)
    return back.repartition(parts, "chunk").sortWithinPartitions("chunk").mapInArrow(_collect(percent), _SETS)


def tree_matches(probe: np.ndarray, size: int, members: list[tuple[int, int, np.ndarray]], percent: int) -> list[int]:
    """Keys of the ``members`` (key, set size, path) whose sets reach the threshold with the probe's.

    The members in path order are a prefix tree in depth-first order: what a
    member has in common with the one before it is the stretch they share.
    """
    probe = np.sort(probe)
    allowed = size * (100 - percent) // percent
    hits, before, overlap, closed = [], np.zeros(0, np.int64), np.zeros(1, np.int64), None
    for key, n, path in sorted(members, key=lambda m: m[2].astype(">i8").tobytes()):
        short = min(len(before), len(path))
        differs = before[:short] != path[:short]
        depth = int(differs.argmax()) if differs.any() else short
        if closed is not None and depth >= closed:
            continue
        depth = min(depth, len(overlap) - 1)
        rest = path[depth:]
        inside = probe[np.minimum(np.searchsorted(probe, rest), len(probe) - 1)] == rest
        overlap = np.concatenate([overlap[:depth + 1], overlap[depth] + np.cumsum(inside)])
        foreign = np.arange(len(overlap)) - overlap > allowed
        closed = int(foreign.argmax()) if foreign.any() else None
        before = path
        both = int(overlap[-1])
        if closed is None and 100 * both >= percent * (size + n - both):
            hits.append(key)
    return hits


def _probe(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe: tuple[int, int, np.ndarray] | None = None
        for batch in batches:
            pivots, docs = batch["pivot"].to_pylist(), batch["doc"].to_pylist()
            sizes, kinds, grams = batch["n"].to_pylist(), batch["kind"].to_pylist(), batch["grams"]
            values = grams.values.to_numpy(zero_copy_only=False)
            ends = grams.offsets.to_numpy()
            found: list[tuple[int, int]] = []
            members: list[tuple[int, int, np.ndarray]] = []
            for i, doc in enumerate(docs):
                path = values[ends[i]:ends[i + 1]][::-1]
                if kinds[i] == 0:
                    if members:
                        found += [(m, probe[0]) for m in tree_matches(probe[2], probe[1], members, percent)]
                        members = []
                    probe = (pivots[i], sizes[i], path.copy())
                else:
                    members.append((doc, sizes[i], path))
            if members:
                found += [(m, probe[0]) for m in tree_matches(probe[2], probe[1], members, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["doc", "pivot"])
    return run


def _contested(seats: DataFrame, percent: int) -> DataFrame:
    """Keep n-grams whose documents aren't all connected yet, and documents that can reach the threshold there."""
    kinds = seats.groupBy("gram").agg(F.min("label").alias("a"), F.max("label").alias("b"), F.min("n").alias("least")).where("a < b")
    able = F.lit(100 + percent) * F.col("rest") >= F.lit(percent) * (F.col("n") + F.col("least"))
    return seats.join(kinds.select("gram", "least"), "gram").where(able).drop("least")


def similar_links(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Links (doc, pivot) that connect every pair of similar sets, directly or through other links.

    ``sets`` is a stored table with a row per distinct set: doc, n, grams, prefix.
    Copies inside a connected group aren't linked all with all.
    """
    spark = sets.sparkSession
    parts = exchange.partition_count(spark)
    # ``rest`` is how many n-grams of the document, this one included, an overlap from here on can have.
    seats = (sets.select("doc", "n", F.col("doc").alias("label"), F.size("grams").alias("rest"),
                         F.posexplode(F.slice("grams", F.lit(1), F.col("prefix"))).alias("at", "gram"))
                 .withColumn("rest", F.col("rest") - F.col("at")).drop("at"))
    seats = _contested(seats, percent).checkpoint()
    links = spark.createDataFrame([], "doc long, pivot long")
    turn = 0
    while not seats.isEmpty():
        share = F.pmod(F.xxhash64("doc"), F.lit(1 << min(6 * turn, 60)))
        first = (seats.groupBy("gram", share.alias("share"))
                      .agg(F.min(F.struct("doc", "n", "label", "rest")).alias("p"))
                      .select("gram", F.col("p.doc").alias("pivot"), F.col("p.n").alias("m"),
                              F.col("p.label").alias("other"), F.col("p.rest").alias("left")))
        close = (F.lit(100 + percent) * F.least("rest", "left") >= F.lit(percent) * (F.col("n") + F.col("m")))
        pairs = (seats.join(first, "gram").where((F.col("label") != F.col("other")) & close)
                      .select("doc", "pivot", "label", "other").distinct()
                      .withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(parts))).checkpoint())
        body = sets.select("doc", "n", "grams")
        sent = F.broadcast if pairs.count() <= FEW_PAIRS else lambda rows: rows
        probes = (sent(pairs.select("pivot", "part").distinct()).join(body.withColumnRenamed("doc", "pivot"), "pivot")
                       .select("pivot", "part", F.col("pivot").alias("doc"), F.lit(0).alias("kind"), "n", "grams"))
        others = sent(pairs.select("pivot", "part", "doc")).join(body, "doc").select("pivot", "part", "doc", F.lit(1).alias("kind"), "n", "grams")
        found = (probes.unionByName(others).repartition(parts, "pivot", "part").sortWithinPartitions("pivot", "part", "kind")
                       .select("pivot", "doc", "kind", "n", "grams").mapInArrow(_probe(percent), "doc long, pivot long").checkpoint())
        links = links.unionByName(found)
        merged = (found.join(pairs, ["doc", "pivot"])
                       .groupBy(F.greatest("label", "other").alias("label")).agg(F.min(F.least("label", "other")).alias("to")))
        left = seats.join(first.select("gram", F.col("pivot").alias("doc")), ["gram", "doc"], "left_anti").join(merged, "label", "left")
        seats = _contested(left.select("doc", "n", F.coalesce("to", "label").alias("label"), "rest", "gram"), percent).checkpoint()
        turn += 1
    return links


def overlaps(grams: np.ndarray, owner: np.ndarray, sets: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many n-grams each set of ``left`` has in common with each of ``right``; ``owner`` numbers the ``sets``."""
    order = np.argsort(grams, kind="stable")
    new = np.diff(grams[order], prepend=grams[order[:1]]) != 0
    column, owner = np.cumsum(new), owner[order]
    often = np.bincount(column)[column] > 1
    column, owner = column[often], owner[often]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    both = np.zeros((len(left), len(right)), np.float32)
    width = 1024
    cuts = np.searchsorted(column, np.arange(0, (int(column[-1]) if len(column) else -1) + 1 + width, width))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        has = np.zeros((sets, width), np.float32)
        has[owner[a:b], column[a:b] - k * width] = 1
        both += has[left] @ has[right].T
    return both


def _count_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in exchange.grouped(batches, "task"):
            side, n, copies = (rows[c].to_numpy().astype(np.int64) for c in ("side", "n", "copies"))
            lists = rows["grams"].combine_chunks()
            owner = np.repeat(np.arange(len(n)), np.diff(lists.offsets.to_numpy()))
            within = side[0] == 2
            left = np.arange(len(n)) if within else np.flatnonzero(side == 0)
            right = left if within else np.flatnonzero(side == 1)
            both = overlaps(lists.flatten().to_numpy(), owner, len(n), left, right)
            linked = (100 + percent) * both.astype(np.int64) >= percent * (n[left][:, None] + n[right])
            if within:
                np.fill_diagonal(linked, False)
            found = np.zeros(len(n), np.int64)
            found[left] = linked @ copies[right]
            if not within:
                found[right] = copies[left] @ linked
            yield pa.RecordBatch.from_arrays([rows["doc"].combine_chunks(), pa.array(found)], names=["doc", "found"])
    return run


def link_counts(sets: DataFrame, groups: DataFrame, percent: int = 80) -> DataFrame:
    """Number of documents (``found``) whose set differs from that of ``doc`` but is similar; those without any may be missing.

    ``sets`` is as for ``similar_links``; ``groups`` has the component of each
    set and ``copies``, the number of documents that have it. A group of several
    blocks sends each set once per block.
    """
    parts = exchange.partition_count(sets.sparkSession)
    sized = groups.join(sets.select("doc", F.size("grams").alias("size")), "doc")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_GRAMS)).cast("int")
    shared = sized.groupBy("component").agg(F.count("*").alias("members"), blocks.alias("blocks")).where("members > 1")
    seats = (sized.join(shared, "component").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .select("doc", "copies", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                          F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side")).checkpoint())
    sent = F.broadcast(seats) if seats.count() <= FEW_PAIRS else seats
    return (sent.join(sets.select("doc", "n", "grams"), "doc").select("task", "side", "doc", "n", "copies", "grams")
                .repartition(parts, "task").sortWithinPartitions("task").mapInArrow(_count_links(percent), "doc long, found long")
                .groupBy("doc").agg(F.sum("found").alias("found")))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, count_links: bool = False) -> DataFrame:
    """Groups of documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are
    compared without regard to the case of A to Z. Returns per document
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that
    links reach. Texts with fewer words than ``size`` are one n-gram; null and
    empty texts have none and stay alone. Repeated rows come out alike, and rows
    without a doc_id with nulls. An empty table gives an empty result.
    ``count_links`` adds ``n_links``, the number of other documents that are similar.
    """
    checkpoint_root(docs.sparkSession)
    sets = comparable_sets(docs.where("doc_id is not null"), size, percent).checkpoint()
    digest = ["n_shingles", "low", "high"]
    able = sets.where("prefix > 0")
    kinds = able.groupBy(*digest).agg(F.min("doc_id").alias("first"))
    distinct = (able.join(kinds.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                    .select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "grams", "prefix")
                    .dropDuplicates(["doc"]).checkpoint())
    links = similar_links(distinct, percent)
    reached = connected_components(distinct.select("doc"), links, "doc", "doc", "pivot")
    reached = reached.select(F.col("doc").alias("first"), "component")
    grouped = able.select("doc_id", *digest).join(kinds, digest).join(reached, "first")
    columns = ["doc_id", "n_shingles", F.col("component").alias("component_id")]
    if count_links:
        copies = able.select("doc_id", *digest).distinct().groupBy(*digest).agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
        groups = copies.select("first", "copies").join(reached, "first").withColumnRenamed("first", "doc").checkpoint()
        found = groups.join(link_counts(distinct, groups, percent), "doc", "left")
        total = F.col("copies") - 1 + F.coalesce("found", F.lit(0))
        grouped = grouped.join(found.select(F.col("doc").alias("first"), total.alias("n_links")), "first")
        columns.append("n_links")
    grouped = grouped.select(*columns)
    alone = sets.where("prefix = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"),
                                            *([F.lit(0).cast("long").alias("n_links")] if count_links else []))
    unnamed = docs.where("doc_id is null").select(*(F.lit(None).cast("long").alias(c) for c in alone.columns))
    return grouped.unionByName(alone).unionByName(unnamed)
