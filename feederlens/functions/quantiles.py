"""Exact quantiles of a large column without gathering it in one task.

The aggregate ``percentile`` keeps every value of a group in one buffer. For
columns whose length grows with the data (all node pairs of a graph, say),
``exact_quantiles`` finds the same values in two distributed passes:

1. count values in 65,536 equal-width bins between the minimum and maximum
   (a partial aggregate whose result has a fixed size);
2. locate the bins holding the order statistics needed for linear
   interpolation, and rank only the distinct values inside those bins; a
   bin holding too many values is binned again over its own range.

Only the fixed-size bin counts and the few order statistics reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BINS = 1 << 16


# A target bin with more distinct values than this is binned again.
REFINE_LIMIT = 200_000


def _rank_values(v: DataFrame, lo: float, hi: float, bins: int, wanted: set[int], offset: int,
                 located: dict[int, float], depth: int = 0) -> None:
    """Find the values at the 0-based ranks ``wanted`` among values in [lo, hi].

    ``offset`` is the number of values below ``lo``. Bins whose value count
    exceeds REFINE_LIMIT are binned again within their own range.
    """
    if lo == hi:
        for k in wanted:
            located[k] = float(lo)
        return
    width = (hi - lo) / bins
    binned = v.where((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi))).withColumn(
        "b", F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int"))
    counts = sorted((int(r["b"]), int(r["c"]), float(r["mn"]), float(r["mx"])) for r in
                    binned.groupBy("b").agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"),
                                            F.max("v").alias("mx")).collect())
    start = offset
    plain: list[int] = []
    for b, c, mn, mx in counts:
        inside = {k for k in wanted if start <= k < start + c}
        if inside:
            if c > REFINE_LIMIT and mn < mx and depth < 8:
                _rank_values(v, mn, mx, bins, inside, start, located, depth + 1)
            else:
                plain.append(b)
        start += c
    if not plain:
        return
    starts, acc = {}, offset
    for b, c, _, _ in counts:
        starts[b] = acc
        acc += c
    inside = binned.where(F.col("b").isin(plain)).groupBy("b", "v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    for r in inside.withColumn("before", F.coalesce(F.sum("c").over(w), F.lit(0))).collect():
        first = starts[int(r["b"])] + int(r["before"])
        last = first + int(r["c"])
        for k in wanted:
            if first <= k < last:
                located[k] = float(r["v"])


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float],
                    bins: int = DEFAULT_BINS) -> list[float | None]:
    """Quantiles of ``col`` (nulls ignored), linear between order statistics.

    Matches the ``percentile`` aggregate and NumPy's default method: for n
    values and quantile q the position is q(n-1), interpolated between the
    values at floor and ceil of it. Returns None for each q when the column
    has no value.
    """
    v = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, lo, hi = int(stats["n"]), stats["lo"], stats["hi"]
    if n == 0:
        return [None for _ in qs]
    wanted: set[int] = set()
    for q in qs:
        pos = q * (n - 1)
        wanted.add(int(math.floor(pos)))
        wanted.add(min(int(math.ceil(pos)), n - 1))
    located: dict[int, float] = {}
    _rank_values(v, float(lo), float(hi), bins, wanted, 0, located)
    out: list[float | None] = []
    for q in qs:
        pos = q * (n - 1)
        k0, k1 = int(math.floor(pos)), min(int(math.ceil(pos)), n - 1)
        if k0 == k1:
            out.append(located[k0])
        else:
            out.append((k1 - pos) * located[k0] + (pos - k0) * located[k1])
    return out
