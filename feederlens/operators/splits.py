"""Train / validation / test splits, folds, batches and class weights.

Stratified splits reproduce exact quota sizes: with n samples and P
positives, held = ceil(0.3n), train = n - held, test = ceil(0.5 held) and
val = held - test. Train receives round(P train / n) positives and val
round(Ph val / held) of the Ph held-out positives (halves rounded down);
test receives the rest. Which samples of a class go where follows a seeded
64-bit hash of the sample key, ranked with a bucketed rank, so membership is
reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlens.functions import round_half_down, safe_div, seeded_order
from feederlens.functions.ranking import bucketed_rank, hash_bucket, time_bucket

SPLITS = ("train", "val", "test")


def _quotas(samples: DataFrame, label: str, held_ratio: float, test_ratio: float) -> dict[str, Column]:
    """Scalar quota expressions of the stratified split."""
    agg = samples.agg(F.count(F.lit(1)).alias("n"),
                      F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0)).alias("p"))
    n = F.col("n")
    held = F.ceil(F.lit(float(held_ratio)) * n)
    train = n - held
    test = F.ceil(F.lit(float(test_ratio)) * held)
    val = held - test
    train_pos = round_half_down(safe_div(F.col("p") * train, n))
    held_pos = F.col("p") - train_pos
    val_pos = round_half_down(safe_div(held_pos * val, held))
    q = agg.select(train.alias("train"), val.alias("val"), train_pos.alias("train_pos"),
                   val_pos.alias("val_pos"))
    return {c: q.select(c).scalar() for c in ("train", "val", "train_pos", "val_pos")}


def stratified_split(samples: DataFrame, key: str = "t", label: str = "label", seed: int = 42,
                     held_ratio: float = 0.3, test_ratio: float = 0.5) -> DataFrame:
    """Add ``split`` (train, val, test) keeping class shares by exact quotas."""
    q = _quotas(samples, label, held_ratio, test_ratio)
    keyed = samples.withColumn("_h", seeded_order(seed, key))
    ranked = bucketed_rank(keyed, ["_h", key], hash_bucket("_h"), [label], name="_r")
    is_pos = F.col(label) == 1
    n_train = F.when(is_pos, q["train_pos"]).otherwise(q["train"] - q["train_pos"])
    n_val = F.when(is_pos, q["val_pos"]).otherwise(q["val"] - q["val_pos"])
    split = (F.when(F.col("_r") < n_train, F.lit("train"))
              .when(F.col("_r") < n_train + n_val, F.lit("val"))
              .otherwise(F.lit("test")))
    return ranked.withColumn("split", split).drop("_h", "_r")


def chronological_split(samples: DataFrame, n: Column, train_ratio: float = 0.7,
                        val_ratio: float = 0.15) -> DataFrame:
    """Split by position t: first floor(0.7N) train, next floor(0.15N) val, rest test.

    ``sample_index`` is the position inside the split; it is arithmetic on t,
    so no ranking is needed.
    """
    n_train = F.floor(F.lit(float(train_ratio)) * n)
    n_val = F.floor(F.lit(float(val_ratio)) * n)
    t = F.col("t")
    split = F.when(t < n_train, "train").when(t < n_train + n_val, "val").otherwise("test")
    start = F.when(t < n_train, F.lit(0)).when(t < n_train + n_val, n_train).otherwise(n_train + n_val)
    return samples.withColumn("split", split).withColumn("sample_index", (t - start).cast("long"))


def date_split(samples: DataFrame, train_end: str, val_end: str, ts_col: str = "hour_ts") -> DataFrame:
    """Split by inclusive end timestamps for training and validation."""
    ts = F.col(ts_col)
    te = F.lit(train_end).cast("timestamp_ntz")
    ve = F.lit(val_end).cast("timestamp_ntz")
    return samples.withColumn("split", F.when(ts <= te, "train").when(ts <= ve, "val").otherwise("test"))


def _split_dimension(samples: DataFrame) -> DataFrame:
    """The three split names as a tiny table derived from the samples' session."""
    spark = samples.sparkSession
    return spark.createDataFrame([(s, i) for i, s in enumerate(SPLITS)], "split string, split_order int")


def class_distribution(split_df: DataFrame, label: str = "label") -> DataFrame:
    """Count and share of each class per split, zero counts included."""
    counts = split_df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 0).alias("n_neg"),
        F.count_if(F.col(label) == 1).alias("n_pos"))
    out = _split_dimension(split_df).join(counts, "split", "left")
    n = F.coalesce("n", F.lit(0))
    return out.select("split", n.alias("n"),
                      F.coalesce("n_neg", F.lit(0)).alias("n_neg"),
                      F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
                      safe_div(F.coalesce("n_neg", F.lit(0)), n, None).alias("share_neg"),
                      safe_div(F.coalesce("n_pos", F.lit(0)), n, None).alias("share_pos"))


def validate_splits(split_df: DataFrame, label: str = "label", min_minority: int = 3,
                    strict: bool = False) -> DataFrame:
    """Per split: counts, has_both, ok. In strict mode raise naming failing splits."""
    overall = split_df.agg(
        F.count_if(~F.col(label).isin(0, 1) | F.col(label).isNull()).alias("bad"),
        F.least(F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)).alias("minority"))
    bad = overall.select("bad").scalar()
    minority = overall.select("minority").scalar()
    dist = class_distribution(split_df, label)
    has_both = (F.col("n_neg") > 0) & (F.col("n_pos") > 0)
    out = dist.select("split", "n", "n_neg", "n_pos", has_both.alias("has_both"),
                      (has_both & (bad == 0) & (minority >= int(min_minority))).alias("ok"))
    if strict:
        failing = [r["split"] for r in out.where(~F.col("ok")).select("split").collect()]
        if failing:
            raise ValueError(f"splits fail validation: {', '.join(failing)}")
    return out


def class_weights(samples: DataFrame, label: str = "label", held_ratio: float = 0.3) -> DataFrame:
    """Loss weights n_train / (2 n_c) from the stratified train quotas; ones if a class is absent."""
    agg = samples.agg(F.count(F.lit(1)).alias("n"),
                      F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0)).alias("p"))
    n_train = F.col("n") - F.ceil(F.lit(float(held_ratio)) * F.col("n"))
    q = agg.select(n_train.cast("long").alias("n_train"),
                   round_half_down(safe_div(F.col("p") * n_train, F.col("n"))).alias("n_pos"))
    q = q.withColumn("n_neg", F.col("n_train") - F.col("n_pos"))
    rows = q.select(F.explode(F.array(
        F.struct(F.lit(0).cast("tinyint").alias("class"), F.col("n_neg").alias("n_c")),
        F.struct(F.lit(1).cast("tinyint").alias("class"), F.col("n_pos").alias("n_c")))).alias("c"),
        "n_train", "n_neg", "n_pos")
    absent = (F.col("n_neg") == 0) | (F.col("n_pos") == 0)
    return rows.select(F.col("c.class").alias("class"), F.col("c.n_c").alias("n_c"),
                       F.when(absent, F.lit(1.0))
                        .otherwise(F.col("n_train") / (F.lit(2.0) * F.col("c.n_c"))).alias("weight"))


def stratified_folds(samples: DataFrame, k: int = 5, label: str = "label") -> DataFrame:
    """k contiguous folds within each class in time order, larger folds first."""
    ranked = bucketed_rank(samples, ["t"], time_bucket("t"), [label], name="_r")
    sizes = samples.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    joined = ranked.join(sizes, label, "inner")
    base = F.floor(F.col("_nc") / F.lit(k))
    extra = F.col("_nc") - base * F.lit(k)
    big = base + 1
    r = F.col("_r")
    fold = F.when(r < extra * big, F.floor(r / big)).otherwise(
        extra + F.floor(F.try_divide((r - extra * big).cast("double"), base.cast("double"))))
    return joined.withColumn("fold", fold.cast("int")).drop("_r", "_nc")


def assign_batches(samples: DataFrame, group_cols: list[str], batch_size: int = 32,
                   seed: int = 42, epoch: int = 1, index_col: str = "sample_index") -> DataFrame:
    """Evaluation batches in index order and shuffled training batches per group.

    The shuffled order is a seeded hash of (seed, epoch, group, index), so a
    new epoch gives a new order and every run gives the same one.
    """
    keyed = samples.withColumn("_h", seeded_order(seed, F.lit(int(epoch)), *group_cols, index_col))
    ranked = bucketed_rank(keyed, ["_h", index_col], hash_bucket("_h"), group_cols, name="_pos")
    return (ranked.withColumn("eval_batch", F.floor(F.col(index_col) / F.lit(batch_size)).cast("long"))
                  .withColumn("train_batch", F.floor(F.col("_pos") / F.lit(batch_size)).cast("long"))
                  .drop("_h", "_pos"))


def epoch_batches(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """The shuffled training batch of every sample in every epoch of a run.

    ``samples`` holds run_id and sample_index, ``runs`` a row per run with epochs,
    batch_size and random_state. The order is a hash seeded by run and epoch.
    """
    runs = runs.where("epochs >= 1 and batch_size >= 1").select(
        "run_id", "batch_size", "random_state", F.explode(F.sequence(F.lit(1), F.col("epochs"))).alias("epoch"))
    keyed = samples.select("run_id", "sample_index").distinct().join(runs, "run_id").withColumn(
        "_h", F.xxhash64("random_state", "epoch", "run_id", "sample_index"))
    ranked = bucketed_rank(keyed, ["_h", "sample_index"], hash_bucket("_h"), ["run_id", "epoch"], name="position")
    return ranked.select("run_id", "epoch", "sample_index", "position",
                         F.floor(F.col("position") / F.col("batch_size")).cast("long").alias("batch"))
