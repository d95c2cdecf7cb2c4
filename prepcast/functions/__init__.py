"""Column expressions shared by the operators."""

from prepcast.functions.columns import (
    as_date,
    batch_round,
    clock_after,
    clock_before,
    clock_at_or_before,
    factor_values,
    next_batch,
    slot_of,
    weekday,
)

__all__ = [
    "as_date",
    "batch_round",
    "clock_after",
    "clock_before",
    "clock_at_or_before",
    "factor_values",
    "next_batch",
    "slot_of",
    "weekday",
]
