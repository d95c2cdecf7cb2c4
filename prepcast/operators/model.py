"""Model steps: trailing denominator, horizon padding, hours factor, slot numbering.

Windows here order a series by ``business_date, hour, slot`` (so 01:00 sorts
before 11:00 of the same business date) and partition by the series key only,
which the dense demand table is already clustered on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepcast.functions.columns import (
    clock_after, clock_at_or_before, clock_before, factor_column, factor_column_sweep, factor_values,
)
from prepcast.functions.joins import broadcast_bounded
from prepcast.operators.demand import SERIES, distinct_slots
from prepcast.operators.seasonal import SEASONAL_STEPS
from prepcast.sqltext import with_steps

ORDER = ["business_date", "hour", "slot"]
# Largest store dimension broadcast to the forecast rows.
MAX_BROADCAST_STORES = 5_000_000


def series_order(series: list[str] = SERIES):
    """Window over one series in time order."""
    return Window.partitionBy(*series).orderBy(*ORDER)


def trailing_denominator(forecast: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """``denominator = 2 * (a[i-2] + a[i-1] + a[i])`` of ``forecast_tenths``; a
    missing earlier row counts 0."""
    w = series_order(series).rowsBetween(-2, 0)
    return forecast.withColumn("denominator", (F.lit(2) * F.sum("forecast_tenths").over(w)).cast("long"))


def pad_horizon(forecast: DataFrame, n: int = 46, series: list[str] = SERIES) -> DataFrame:
    """Numbers each series from ``seq = 0`` and appends ``n`` copies of its
    last row, so look-ahead windows never run past the end."""
    w = series_order(series)
    numbered = forecast.select(
        *series, *ORDER, "forecast_tenths", (F.row_number().over(w) - 1).cast("long").alias("seq"),
        F.lead(F.lit(False), 1, True).over(w).alias("_last"),
    )
    copies = F.sequence(F.lit(0), F.when(F.col("_last"), F.lit(n)).otherwise(F.lit(0)))
    return numbered.withColumn("_k", F.explode(copies)).select(
        *series, (F.col("seq") + F.col("_k")).alias("seq"), *ORDER, "forecast_tenths", (F.col("_k") > 0).alias("is_padding"))


def opening_flags(df: DataFrame, rule: str = "as_written") -> DataFrame:
    """Adds ``is_open`` and the three damping flags from the store's hours.

    ``rule='as_written'`` compares the close with the opening slot and damps
    every slot before opening; ``rule='corrected'`` compares with the closing
    slot and spares open after-midnight slots of overnight stores.
    """
    h, s = F.col("hour"), F.col("slot")
    oh, os_, ch, cs = F.col("open_hour"), F.col("open_slot"), F.col("close_hour"), F.col("close_slot")
    overnight = F.col("overnight")
    before = clock_before(h, s, oh, os_)
    within = clock_at_or_before(h, s, ch, cs)
    is_open = F.when(overnight, ~before | within).otherwise(~before & within)
    if rule == "as_written":
        after = clock_after(h, s, ch, os_)
        div_before = before
    elif rule == "corrected":
        after = clock_after(h, s, ch, cs)
        div_before = before & ~is_open
    else:
        raise ValueError(f"unknown hours rule {rule!r}")
    return (
        df.withColumn("is_open", is_open)
        .withColumn("_div_before", div_before)
        .withColumn("_div_overnight", overnight & after & (h < 9))
        .withColumn("_div_close", ~overnight & after)
    )


def factor_from_flags(df: DataFrame, coefficient: float | None = 0.78,
                      coefficients: list[float] | None = None, name: str = "factor_bp") -> DataFrame:
    """Sets ``factor_bp`` from the damping flags, for one coefficient or, with
    ``coefficients``, for the value in each row's ``coefficient`` column."""
    args = (F.col("_div_before"), F.col("_div_overnight"), F.col("_div_close"))
    if coefficients is not None:
        col = factor_column_sweep(*args, F.col("coefficient"), coefficients)
    else:
        col = factor_column(*args, coefficient)
    return df.withColumn(name, col).drop("_div_before", "_div_overnight", "_div_close")


def _with_opening_flags(forecast: DataFrame, stores: DataFrame, rule: str) -> DataFrame:
    hours = ["open_hour", "open_slot", "close_hour", "close_slot", "overnight"]
    dim = broadcast_bounded(stores.select("store_id", *hours), MAX_BROADCAST_STORES)
    return opening_flags(forecast.join(dim, "store_id"), rule).drop(*hours)


def hours_damping(forecast: DataFrame, stores: DataFrame, rule: str = "as_written") -> DataFrame:
    """Marks open slots and numbers how the store's hours damp a coefficient, whatever it is.

    ``damping`` is the place of the slot's factor among the
    :func:`~prepcast.functions.columns.factor_values` of any coefficient.
    """
    flags = ["_div_before", "_div_overnight", "_div_close"]
    before, overnight, close = (F.col(c).cast("long") for c in flags)
    return _with_opening_flags(forecast, stores, rule).withColumn(
        "damping", 4 * before + 2 * overnight + close).drop(*flags)


def hours_factor(
    forecast: DataFrame,
    stores: DataFrame,
    coefficient: float = 0.78,
    rule: str = "as_written",
    coefficients: list[float] | None = None,
) -> DataFrame:
    """Damps the coefficient outside each store's opening hours and marks open slots.

    Rows of stores without hours drop out (inner join). The store dimension is
    broadcast when its size is within bounds, keeping the forecast rows where
    they are.
    """
    return factor_from_flags(_with_opening_flags(forecast, stores, rule), coefficient, coefficients)


def store_slot_factors(stores: DataFrame, slots: DataFrame, coefficient: float = 0.78) -> DataFrame:
    """Factor and open flag of every store on every distinct slot, by both rules."""
    cells = distinct_slots(slots).select(F.array_sort(F.collect_list(F.struct("hour", "slot")))).scalar()
    grid = stores.select("*", F.inline(cells))
    written = factor_from_flags(opening_flags(grid, "as_written"), coefficient)
    both = factor_from_flags(
        opening_flags(written.withColumnRenamed("is_open", "_open_w"), "corrected"),
        coefficient, name="factor_bp_corrected",
    )
    return both.select(
        "store_id", "hour", "slot", "factor_bp", F.col("_open_w").alias("is_open"),
        "factor_bp_corrected", F.col("is_open").alias("is_open_corrected"),
    )


def slot_sequence(forecast: DataFrame, offset: int = 39, length: int | None = 878,
                  series: list[str] = SERIES) -> DataFrame:
    """Numbers each series from 0 in time order and keeps ``offset <= seq < offset + length``."""
    numbered = forecast.withColumn("seq", (F.row_number().over(series_order(series)) - 1).cast("long"))
    cond = F.col("seq") >= offset
    if length is not None:
        cond = cond & (F.col("seq") < offset + length)
    return numbered.where(cond)


# Reference SQL ---------------------------------------------------------------

def _factor_case(coefficient: float, before: str, overnight_after: str, close_after: str) -> str:
    parts = []
    for (b, o, c), bp in factor_values(coefficient).items():
        parts.append(
            f"WHEN ({before}) = {str(b).upper()} AND ({overnight_after}) = {str(o).upper()} "
            f"AND ({close_after}) = {str(c).upper()} THEN {bp}"
        )
    return "CASE " + " ".join(parts) + " END"


_BEFORE = "(f.hour < h.open_hour OR (f.hour = h.open_hour AND f.slot < h.open_slot))"
_WITHIN = "NOT (f.hour > h.close_hour OR (f.hour = h.close_hour AND f.slot > h.close_slot))"
_AFTER_W = "(f.hour > h.close_hour OR (f.hour = h.close_hour AND f.slot > h.open_slot))"
_AFTER_C = "(f.hour > h.close_hour OR (f.hour = h.close_hour AND f.slot > h.close_slot))"
_OPEN = f"CASE WHEN h.overnight THEN (NOT {_BEFORE}) OR {_WITHIN} ELSE (NOT {_BEFORE}) AND {_WITHIN} END"


def hours_factor_step(name: str, rule: str, coefficient: float = 0.78) -> tuple[str, str]:
    after = _AFTER_W if rule == "as_written" else _AFTER_C
    before = _BEFORE if rule == "as_written" else f"{_BEFORE} AND NOT ({_OPEN})"
    case = _factor_case(coefficient, before, f"h.overnight AND {after} AND f.hour < 9",
                        f"NOT h.overnight AND {after}")
    return (name, f"""
SELECT f.*, CAST({case} AS BIGINT) AS factor_bp, {_OPEN} AS is_open
FROM forecast f JOIN store_hours h ON h.store_id = f.store_id
""")


DENOMINATOR_STEP = ("denominators", """
SELECT *, CAST(2 * SUM(forecast_tenths) OVER (PARTITION BY store_id, product_group
          ORDER BY business_date, hour, slot ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS denominator
FROM forecast
""")

MODEL_STEP = ("model", """
SELECT f.store_id, f.product_group, f.business_date, f.hour, f.slot, f.day_of_week,
       DATE '2016-05-01' AS target_week, f.forecast_tenths, d.denominator, f.factor_bp, f.is_open,
       f.qty_mean, f.qty_std, f.qty_var
FROM factors f JOIN denominators d
  ON d.store_id = f.store_id AND d.product_group = f.product_group
 AND d.business_date = f.business_date AND d.hour = f.hour AND d.slot = f.slot
""")

MODEL_STEPS = [*SEASONAL_STEPS, hours_factor_step("factors", "as_written"), DENOMINATOR_STEP, MODEL_STEP]

TRAILING_DENOMINATOR_SQL = with_steps([*SEASONAL_STEPS, DENOMINATOR_STEP], """
SELECT store_id, product_group, business_date, hour, slot, forecast_tenths, denominator FROM denominators
""")
PAD_HORIZON_SQL = with_steps([*SEASONAL_STEPS, ("numbered", """
SELECT store_id, product_group, business_date, hour, slot, forecast_tenths,
       CAST(row_number() OVER (PARTITION BY store_id, product_group
                               ORDER BY business_date, hour, slot) - 1 AS BIGINT) AS seq
FROM forecast
""")], """
SELECT store_id, product_group, seq, business_date, hour, slot, forecast_tenths, FALSE AS is_padding
FROM numbered
UNION ALL
SELECT n.store_id, n.product_group, CAST(n.seq + k.i AS BIGINT), n.business_date, n.hour, n.slot,
       n.forecast_tenths, TRUE
FROM numbered n
JOIN (SELECT store_id, product_group, MAX(seq) AS top FROM numbered GROUP BY ALL) m
  ON m.store_id = n.store_id AND m.product_group = n.product_group AND m.top = n.seq
CROSS JOIN range(1, 47) k(i)
""")
HOURS_FACTOR_SQL = with_steps([*SEASONAL_STEPS, hours_factor_step("factors", "as_written")], """
SELECT store_id, product_group, business_date, hour, slot, forecast_tenths, factor_bp, is_open FROM factors
""")
HOURS_FACTOR_CORRECTED_SQL = with_steps([*SEASONAL_STEPS, hours_factor_step("factors", "corrected")], """
SELECT store_id, product_group, business_date, hour, slot, forecast_tenths, factor_bp, is_open FROM factors
""")
BUILD_WEEKLY_MODEL_SQL = with_steps(MODEL_STEPS, "SELECT * FROM model")
SLOT_SEQUENCE_SQL = with_steps(SEASONAL_STEPS, """
SELECT store_id, product_group, seq, business_date, hour, slot, forecast_tenths FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id, product_group
                                    ORDER BY business_date, hour, slot) - 1 AS BIGINT) AS seq
  FROM forecast WHERE business_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-07'
) WHERE seq >= 39 AND seq < 917
""")


def _store_slot_factors_sql(coefficient: float = 0.78) -> str:
    written = hours_factor_step("w", "as_written", coefficient)[1].replace("FROM forecast f", "FROM grid f")
    corrected = hours_factor_step("c", "corrected", coefficient)[1].replace("FROM forecast f", "FROM grid f")
    from prepcast.operators.demand import HOURS_STEP, SLOTS_STEP
    return with_steps([HOURS_STEP, SLOTS_STEP,
                       ("grid", "SELECT h.store_id, s.hour, s.slot FROM store_hours h CROSS JOIN slots s"),
                       ("w", written), ("c", corrected)], """
SELECT w.store_id, w.hour, w.slot, w.factor_bp, w.is_open,
       c.factor_bp AS factor_bp_corrected, c.is_open AS is_open_corrected
FROM w JOIN c ON c.store_id = w.store_id AND c.hour = w.hour AND c.slot = w.slot
""")


STORE_SLOT_FACTORS_SQL = _store_slot_factors_sql()
