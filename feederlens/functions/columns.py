"""Scalar column helpers. All of them compile to JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The origin of the hour axis, as a naive timestamp literal.
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped from both ends of meter codes: space, tab, line feed,
# vertical tab, form feed, carriage return.
CODE_WHITESPACE = " \t\n\x0b\x0c\r"


def normalize_code(c: Column | str) -> Column:
    """Meter code with leading and trailing white space removed, upper-cased."""
    return F.upper(F.btrim(_col(c), F.lit(CODE_WHITESPACE)))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def hour_index(c: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 of a naive timestamp (floored)."""
    return F.timestamp_diff("HOUR", F.expr(EPOCH_NTZ), _col(c))


def hour_start(h: Column | str) -> Column:
    """Naive timestamp of the start of hour number ``h`` since the epoch."""
    return F.timestamp_add("HOUR", _col(h), F.expr(EPOCH_NTZ))


def safe_div(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or ``default`` when the denominator is zero or null."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(default))


def round_half_down(x: Column) -> Column:
    """Nearest integer, halves rounded down (2.5 -> 2, 3.5 -> 3)."""
    return F.ceil(x - F.lit(0.5)).cast("long")


def seeded_order(seed: int, *cols: Column | str) -> Column:
    """A pseudo-random but reproducible 64-bit sort key for a row.

    It depends only on the seed and the given key columns, never on
    partitioning or execution order.
    """
    return F.xxhash64(F.lit(int(seed)), *[_col(c) for c in cols])
