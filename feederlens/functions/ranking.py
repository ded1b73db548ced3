"""Positions within ordered groups without a single-task window.

A window with no partition key, or one keyed by a binary label, runs in one
or two tasks. ``bucketed_rank`` instead cuts the order into buckets with a
monotone bucket expression, counts each bucket (a partial aggregate), turns
the counts into offsets with a window over the small count table, and numbers
rows inside each bucket. Every step is distributed and the result does not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**10 buckets over the full signed 64-bit range of a hash key.
HASH_BUCKET_SHIFT = 54


def hash_bucket(key: Column | str) -> Column:
    """Monotone bucket of a 64-bit hash key: its top ten bits (1,024 buckets)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.shiftright(k, HASH_BUCKET_SHIFT)


def time_bucket(t: Column | str, width: int = 256) -> Column:
    """Monotone bucket of a non-negative position: floor(t / width)."""
    c = F.col(t) if isinstance(t, str) else t
    return F.floor(c / F.lit(int(width)))


def bucketed_rank(df: DataFrame, order_cols: Sequence[str], bucket: Column,
                  partition_cols: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Add ``name`` = 0-based position of each row within ``partition_cols``
    when ordered by ``order_cols``.

    ``bucket`` must never decrease along that order. The order columns must
    make the order total (add a key column to break ties).
    """
    parts = list(partition_cols)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = b.join(offsets, [*parts, "_bucket"], "inner")
    inside = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
    return (joined.withColumn(name, (F.col("_offset") + F.row_number().over(inside) - 1).cast("long"))
                  .drop("_bucket", "_offset"))


def range_rank(df: DataFrame, order_col: str, name: str = "rank", n_parts: int | None = None) -> DataFrame:
    """0-based rank of each row by ``order_col`` (which must be unique).

    Rows are range-partitioned on the column, so partition ids rise with it
    and serve as the monotone bucket of ``bucketed_rank``. The partitioned
    rows are checkpointed (reliably, in the session's checkpoint folder) so
    that both uses of the partition ids see the same partitioning.
    """
    from feederlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    parts = n_parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (df.repartitionByRange(parts, order_col)
                .withColumn("_pid", F.spark_partition_id())
                .checkpoint(eager=True))
    return bucketed_rank(ranged, [order_col], F.col("_pid"), name=name).drop("_pid")


def running_sums(df: DataFrame, partition_cols: Sequence[str], bucket: Column, order: Column, sums: dict[str, str]) -> DataFrame:
    """Add running totals within ``partition_cols`` without ordering a whole partition in one task.

    For each ``name: column`` of ``sums``, ``name`` is the sum of the column over the rows up
    to this one in ``order``, and ``name_total`` that over all rows. ``bucket`` must never
    decrease along ``order``: sums per bucket become offsets, and only buckets are put in order.
    Null is a partition of its own.
    """
    parts = list(partition_cols)
    rows = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = rows.groupBy(*parts, "_bucket").agg(*(F.sum(column).alias(name) for name, column in sums.items()))
    offsets = per_bucket.select(
        *(F.col(c).alias(f"_of_{c}") for c in [*parts, "_bucket"]), *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_{name}") for name in sums),
        *(F.sum(name).over(Window.partitionBy(*parts)).alias(f"{name}_total") for name in sums))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*parts, "_bucket"]))
    inside = Window.partitionBy(*parts, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(offsets, same).select(
        *df.columns, *((F.col(f"_{name}") + F.sum(column).over(inside)).alias(name) for name, column in sums.items()), *(f"{name}_total" for name in sums))
