"""Column expressions shared by the operators."""

from feederlens.functions.columns import (
    EPOCH_NTZ,
    hour_index,
    hour_start,
    nan_to_null,
    normalize_code,
    round_half_down,
    safe_div,
    seeded_order,
)

__all__ = [
    "EPOCH_NTZ",
    "hour_index",
    "hour_start",
    "nan_to_null",
    "normalize_code",
    "round_half_down",
    "safe_div",
    "seeded_order",
]
