"""Boosted trees whose features are spread over tasks, for tables with few rows and very many features.

Hours are few, meters are many. So each task takes some of the features for all hours
and finds the best splits among them. For every level of a tree, tasks return only these
splits and which hours go left. What is sent for a level doesn't grow with the features.

Trees are grown on first and second gradients of the logistic loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feederlens.operators.correlation import as_matrix, key_runs

# Features in a block, and bins of a feature.
BLOCK, BINS = 256, 32
# Added to the second gradients of a leaf, which draws its value to 0.
RIDGE = 1.0
NODE_SCHEMA = "tree int, node int, feature int, threshold double, gain double, value double"


def binned(rows: DataFrame) -> DataFrame:
    """A row per block of features: the first one, ``cuts`` between their bins, and ``bins``, a byte per hour (in the order of t) and feature."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(pa.chunked_array([batch["x"]]))
                for start in range(0, x.shape[1], BLOCK):
                    part = np.ascontiguousarray(x[:, start:start + BLOCK])
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * part.shape[1], pa.int32()), pa.array(part.ravel()))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), start)), batch["t"], lists], names=["start", "t", "x"])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (start,), rows in key_runs(batches, "start"):
            columns = as_matrix(rows["x"]).T
            cuts = np.full((len(columns), BINS - 1), np.inf)
            bins = np.empty(columns.shape, np.uint8)
            for i, column in enumerate(columns):
                values = np.unique(column)
                if len(values) > BINS:
                    values = np.unique(np.sort(column)[np.arange(BINS) * len(column) // BINS])
                cuts[i, :len(values) - 1] = values[1:]
                bins[i] = np.searchsorted(values[1:], column, side="right")
            yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([cuts.tobytes()]), pa.array([bins.tobytes()])], names=["start", "cuts", "bins"])

    pieces = rows.select("t", vector_to_array("features").alias("x")).mapInArrow(cut, "start long, t long, x array<double>")
    return pieces.repartition("start").sortWithinPartitions("start", "t").mapInArrow(code, "start long, cuts binary, bins binary")


def _held(blocks: Iterator[Row], hours: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features, their bins and cuts of all blocks of a task."""
    rows = sorted(blocks, key=lambda r: r["start"])
    if rows:
        bins = [np.frombuffer(r["bins"], np.uint8).reshape(-1, hours) for r in rows]
        ids = np.concatenate([r["start"] + np.arange(len(b)) for r, b in zip(rows, bins, strict=True)])
        yield ids, np.concatenate(bins), np.concatenate([np.frombuffer(r["cuts"]).reshape(-1, BINS - 1) for r in rows])


def _best_split(bins: np.ndarray, used: np.ndarray, weights: np.ndarray, least: float) -> tuple[float, int, int]:
    """Gain, feature and bin of a node's best split; ``weights`` are the two gradients of its hours, ``used`` tells which features may split."""
    cells = (bins + np.arange(len(bins))[:, None] * BINS).ravel()
    g, h = (np.bincount(cells, np.tile(w, len(bins)), len(bins) * BINS).reshape(-1, BINS).cumsum(axis=1) for w in weights)
    all_g, all_h = weights.sum(axis=1)
    gain = (g ** 2 / (h + RIDGE) + (all_g - g) ** 2 / (all_h - h + RIDGE) - all_g ** 2 / (all_h + RIDGE)) / 2
    gain[(h < least) | (all_h - h < least) | ~used[:, None]] = 0
    at = int(gain.argmax())
    return float(gain.flat[at]), at // BINS, at % BINS


def highest_gain(weights: np.ndarray) -> float:
    """What a split of these hours can gain at most, whatever the features.

    The best of all ways to part them divides them by the ratio of their two gradients,
    as the gain is convex in the sums of either side.
    """
    g, h = weights[:, np.argsort(weights[0] / weights[1])].cumsum(axis=1)
    gain = (g ** 2 / (h + RIDGE) + (g[-1] - g) ** 2 / (h[-1] - h + RIDGE) - g[-1] ** 2 / (h[-1] + RIDGE)) / 2
    return float(gain[:-1].max(initial=0))


def _splits(held: RDD, nodes: dict[int, np.ndarray], weights: np.ndarray, wanted: np.ndarray, params: dict) -> dict[int, tuple]:
    """Per node that is worth a split: gain, feature, threshold and the hours that go left.

    Of equal gains, the first feature has its way, whichever task holds it.
    """
    def best(parts: Iterator[tuple]) -> Iterator[tuple]:
        for ids, bins, cuts in parts:
            used = np.unpackbits(packed, count=n_features).astype(bool)[ids]
            for node, inside in nodes.items():
                gain, i, b = _best_split(bins[:, inside], used, weights[:, inside], params["min_child_weight"])
                if gain > params["gamma"]:
                    yield node, (gain, -int(ids[i]), float(cuts[i, b]), np.packbits(bins[i] <= b).tobytes())

    packed, n_features = np.packbits(wanted), len(wanted)
    found: dict[int, tuple] = {}
    for node, split in held.mapPartitions(best).collect() if nodes else []:
        found[node] = max(split, found.get(node, split))
    return {node: (gain, -feature, threshold, np.unpackbits(np.frombuffer(left, np.uint8), count=weights.shape[1]).astype(bool))
            for node, (gain, feature, threshold, left) in found.items()}


def grow(held: RDD, label: np.ndarray, n_features: int, params: dict, seed: int) -> Iterator[tuple]:
    """The nodes of all trees, level by level.

    Tasks are only asked about nodes that some split might be worth, since each level costs a Spark job.
    """
    score = np.zeros(len(label))
    for tree in range(int(params["n_estimators"])):
        rng = np.random.default_rng([seed, tree])
        p = 1 / (1 + np.exp(-score))
        weights = np.stack([p - label, p * (1 - p)])
        drawn = rng.random(len(label)) < params["subsample"]
        wanted = np.zeros(n_features, bool)
        wanted[rng.permutation(n_features)[:max(1, int(params["colsample_bytree"] * n_features))]] = True
        level, depth = {1: np.ones(len(label), bool)}, 0
        while level:
            inside = {node: np.flatnonzero(hours & drawn) for node, hours in level.items()} if depth < params["max_depth"] else {}
            heavy = {node: at for node, at in inside.items() if len(at) > 1 and weights[1, at].sum() >= 2 * params["min_child_weight"]}
            heavy = {node: at for node, at in heavy.items() if highest_gain(weights[:, at]) * (1 + 1e-9) > params["gamma"]}
            splits, below = _splits(held, heavy, weights, wanted, params), {}
            for node, hours in level.items():
                if node in splits:
                    gain, feature, threshold, left = splits[node]
                    below |= {2 * node: hours & left, 2 * node + 1: hours & ~left}
                    yield tree, node, feature, threshold, gain, 0.0
                else:
                    g, h = weights[:, hours & drawn].sum(axis=1)
                    value = float(-params["learning_rate"] * g / (h + RIDGE))
                    score[hours] += value
                    yield tree, node, -1, 0.0, 0.0, value
            level, depth = below, depth + 1


@dataclass
class BoostedTrees:
    """Fitted trees: a row per node as in NODE_SCHEMA. Node 1 is a tree's root, 2i and 2i + 1 are below node i.

    Hours with a value below the threshold go to 2i. A leaf has feature -1 and a value.
    """

    nodes: list[tuple]
    n_features: int

    @property
    def getNumTrees(self) -> int:
        return len({n[0] for n in self.nodes})

    @property
    def toDebugString(self) -> str:
        return "\n".join([f"{self.getNumTrees} trees of {self.n_features} features", *map(str, self.nodes)])

    def gains(self) -> np.ndarray:
        """What the splits of each feature gain, as a share of all gains; all 0 if no tree splits."""
        inner = [n for n in self.nodes if n[2] >= 0]
        total = np.bincount(np.array([n[2] for n in inner], int), [n[4] for n in inner], self.n_features)
        return total / max(total.sum(), np.finfo(float).tiny)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = spark.createDataFrame(self.nodes, NODE_SCHEMA).withColumn("n_features", F.lit(self.n_features))
        rows.coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTrees:
        rows = spark.read.parquet(path).orderBy("tree", "node").collect()
        return BoostedTrees([tuple(r)[:-1] for r in rows], rows[0]["n_features"])

    def scored(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the probability of class 1, from the vectors ``features``."""
        chosen = sorted({n[2] for n in self.nodes if n[2] >= 0}) or [0]
        place = {feature: i for i, feature in enumerate(chosen)}
        trees: dict[int, dict[int, tuple]] = {}
        for tree, node, feature, threshold, _, value in self.nodes:
            trees.setdefault(tree, {})[node] = (place.get(feature), threshold, value)

        def probability(x: pd.Series) -> pd.Series:
            x = np.stack(x.to_numpy())
            total = np.zeros(len(x))
            for tree in trees.values():
                reached = [(1, np.arange(len(x)))]
                while reached:
                    node, at = reached.pop()
                    column, threshold, value = tree[node]
                    if column is None:
                        total[at] += value
                    else:
                        left = x[at, column] < threshold
                        reached += [(2 * node, at[left]), (2 * node + 1, at[~left])]
            return pd.Series(1 / (1 + np.exp(-total)))

        sliced = VectorSlicer(inputCol="features", outputCol="_chosen", indices=chosen).transform(rows)
        return sliced.withColumn(name, F.pandas_udf(probability, "double")(vector_to_array("_chosen"))).drop("_chosen")


@dataclass
class BinnedHours:
    """Training hours as ``grow`` takes them, for any number of fits."""

    held: RDD
    label: np.ndarray
    n_features: int

    @staticmethod
    def of(rows: DataFrame) -> BinnedHours:
        """From the hours ``rows`` (t, features, label); ``t`` names an hour."""
        label = np.array([r["label"] for r in rows.select("t", "label").orderBy("t").collect()], float)
        first = rows.select("features").first()
        hours = len(label)
        held = binned(rows).rdd.mapPartitions(lambda blocks: _held(blocks, hours)).persist(StorageLevel.MEMORY_AND_DISK)
        held.count()
        return BinnedHours(held, label, first["features"].size if first else 0)

    def fit(self, params: dict, seed: int) -> BoostedTrees:
        return BoostedTrees(list(grow(self.held, self.label, self.n_features, params, seed)), self.n_features)
