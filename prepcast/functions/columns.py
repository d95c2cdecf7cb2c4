"""Scalar column expressions: dates, slots, clock comparisons and batches.

Every expression is a built-in Spark function, so it stays inside whole-stage
code generation. Decisions use integers: forecasts in tenths of a unit, factors
in 1/10,000 (basis points) and targets in 1/100,000 of a unit (``UNIT``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from prepcast.settings import UNIT


def as_date(value) -> Column:
    """A date literal from a ``date`` or ISO string; columns pass through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value)


def weekday(business_date: Column | str) -> Column:
    """Weekday with Sunday = 1 through Saturday = 7."""
    return F.dayofweek(F.col(business_date) if isinstance(business_date, str) else business_date)


def slot_of(minute: Column | str, minutes: int = 10) -> Column:
    """Slot number within the hour: ``minute div minutes``."""
    col = F.col(minute) if isinstance(minute, str) else minute
    return F.floor(col / F.lit(minutes)).cast("int")


def clock_before(hour: Column, slot: Column, ref_hour: Column, ref_slot: Column) -> Column:
    """``(hour, slot) < (ref_hour, ref_slot)`` compared lexicographically."""
    return (hour < ref_hour) | ((hour == ref_hour) & (slot < ref_slot))


def clock_after(hour: Column, slot: Column, ref_hour: Column, ref_slot: Column) -> Column:
    """``(hour, slot) > (ref_hour, ref_slot)`` compared lexicographically."""
    return (hour > ref_hour) | ((hour == ref_hour) & (slot > ref_slot))


def clock_at_or_before(hour: Column, slot: Column, ref_hour: Column, ref_slot: Column) -> Column:
    """``(hour, slot) <= (ref_hour, ref_slot)`` compared lexicographically."""
    return ~clock_after(hour, slot, ref_hour, ref_slot)


def next_batch(x: Column, batch: int = 4, unit: int = UNIT) -> Column:
    """The next whole number of batches above ``x`` units: never under one batch."""
    return F.lit(batch) * (F.floor(x / F.lit(batch * unit)).cast("long") + F.lit(1))


def batch_round(x: Column, batch: int = 4, unit: int = UNIT) -> Column:
    """Cook order for a need of ``x``: whole batches above one unit, one item
    above half a unit, otherwise nothing. Not a ceiling: exactly one batch of
    need cooks two batches."""
    return (
        F.when(x > F.lit(unit), next_batch(x, batch, unit))
        .when(F.lit(2) * x > F.lit(unit), F.lit(1).cast("long"))
        .otherwise(F.lit(0).cast("long"))
    )


# Divisors applied to the coefficient outside opening hours, in the order the
# planning rule applies them: before opening, after an overnight close, after a
# same-day close.
BEFORE_DIVISOR = 80
AFTER_OVERNIGHT_DIVISOR = 30
AFTER_CLOSE_DIVISOR = 20


def factor_values(coefficient: float) -> dict[tuple[bool, bool, bool], int]:
    """``factor_bp`` for each combination of the three damping divisions.

    The coefficient is divided as a double by every divisor that applies, then
    rounded half to even to four decimals on its exact binary value (Python's
    ``round``), then scaled to basis points. Spark's ``round`` and ``bround``
    work on the decimal text and can differ, so the values are fixed here and
    enter the plan as literals.
    """
    values = {}
    for before in (False, True):
        for after_overnight in (False, True):
            for after_close in (False, True):
                x = float(coefficient)
                if before:
                    x = x / BEFORE_DIVISOR
                if after_overnight:
                    x = x / AFTER_OVERNIGHT_DIVISOR
                if after_close:
                    x = x / AFTER_CLOSE_DIVISOR
                values[(before, after_overnight, after_close)] = int(round(round(x, 4) * 10000))
    return values


def factor_column(
    divide_before: Column,
    divide_overnight: Column,
    divide_close: Column,
    coefficient: float | Column,
) -> Column:
    """``factor_bp`` from the three division flags.

    With a float coefficient the eight outcomes are literals. With a column of
    coefficients (a sweep), each distinct coefficient must be listed, so pass
    a dict ``{coefficient: column}`` through :func:`factor_column_sweep`.
    """
    values = factor_values(coefficient)
    expr = None
    for (b, o, c), bp in values.items():
        cond = (divide_before == F.lit(b)) & (divide_overnight == F.lit(o)) & (divide_close == F.lit(c))
        expr = F.when(cond, F.lit(bp)) if expr is None else expr.when(cond, F.lit(bp))
    return expr.cast("long")


def factor_column_sweep(
    divide_before: Column,
    divide_overnight: Column,
    divide_close: Column,
    coefficient_col: Column,
    coefficients: list[float],
) -> Column:
    """``factor_bp`` where each row carries one of several ``coefficients``."""
    expr = None
    for c in coefficients:
        for (b, o, k), bp in factor_values(c).items():
            cond = (
                (coefficient_col == F.lit(float(c)))
                & (divide_before == F.lit(b))
                & (divide_overnight == F.lit(o))
                & (divide_close == F.lit(k))
            )
            expr = F.when(cond, F.lit(bp)) if expr is None else expr.when(cond, F.lit(bp))
    return expr.cast("long")
