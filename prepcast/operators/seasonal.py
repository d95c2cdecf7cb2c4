"""Seasonal statistics over same-weekday history and the week-ahead forecast.

A slot's frame is the slot itself and up to 13 earlier occurrences of the same
store, product group, weekday and clock slot, counted in rows: a date without
any sale is absent from the calendar and skipped. The window partitions are
tiny (one per weekday slot and series) and their partitioning key contains the
series key, so they reuse the layout of the dense demand table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from prepcast.operators.demand import DEMAND_STEPS, SERIES
from prepcast.sqltext import with_steps


# What the seasonal frame says beyond the mean; plans do not read it.
DISPERSION = ["qty_mean", "qty_std", "qty_var"]


def _same_weekday_slot(series: list[str]):
    # Rows are compared by the first column first: the clock tells more of them apart than the week.
    return Window.partitionBy("hour", "slot", "day_of_week", *series).orderBy("business_date")


def trailing(total: Column, order: WindowSpec, first: int, last: int = 0) -> Column:
    """A sum or count over the rows from ``first`` to ``last`` of each row, counted from it (0).

    It is the difference of two running totals: each row is added up once or twice, not
    again for every row whose frame holds it.
    """
    until = total.over(order.rowsBetween(Window.unboundedPreceding, last))
    before = total.over(order.rowsBetween(Window.unboundedPreceding, first - 1))
    return F.coalesce(until, F.lit(0)) - F.coalesce(before, F.lit(0))


def seasonal_stats(demand: DataFrame, weeks: int = 14, series: list[str] = SERIES) -> DataFrame:
    """Adds ``avg_tenths`` (truncated mean in tenths) and the frame's
    ``qty_mean``, ``qty_std`` and ``qty_var`` (population) to each demand row."""
    ws, q, first = _same_weekday_slot(series), F.col("qty"), 1 - weeks
    n, s, ss = F.col("_n"), F.col("_s"), F.col("_ss")
    return (
        demand.select(
            "*", trailing(F.sum(q), ws, first).alias("_s"), trailing(F.sum(q * q), ws, first).alias("_ss"),
            F.nullif(trailing(F.count(q), ws, first), F.lit(0)).alias("_n"))
        .withColumn("qty_mean", s / n)
        .withColumn("qty_var", (n * ss - s * s) / (n * n))
        .withColumn("avg_tenths", F.expr("10 * _s div _n").cast("long"))
        .withColumn("qty_std", F.sqrt("qty_var"))
        .drop("_s", "_ss", "_n")
    )


def demand_profile(stats: DataFrame, days_before: int = 8, days_after: int = 8) -> DataFrame:
    """Rows dated ``T - days_before`` to ``T + days_after`` with their averages
    (0 where a row has none); ``T`` is each row's ``target_week``."""
    t = F.col("target_week")
    return stats.where(
        F.col("business_date").between(F.date_sub(t, days_before), F.date_add(t, days_after))
    ).withColumn("avg_tenths", F.coalesce("avg_tenths", F.lit(0).cast("long")))


def week_ahead_forecast(profile: DataFrame, shift_days: int = 7, series: list[str] = SERIES) -> DataFrame:
    """Moves each profile row's average ``shift_days`` forward as its forecast.

    Forecasts for ``T`` to ``T+6`` come from rows dated before ``T`` only.
    The frame statistics travel with the row, so the model can report the
    dispersion behind each forecast.
    """
    cols = [c for c in DISPERSION if c in profile.columns]
    return profile.select(
        *series,
        F.date_add("business_date", shift_days).alias("business_date"),
        "hour", "slot", "day_of_week",
        F.col("avg_tenths").alias("forecast_tenths"),
        *cols,
    )


def target_week_rows(df: DataFrame, days: int = 7) -> DataFrame:
    """Rows dated ``T`` to ``T + days - 1``."""
    t = F.col("target_week")
    return df.where(F.col("business_date").between(t, F.date_add(t, days - 1)))


def demand_anomalies(
    demand: DataFrame, k: int = 3, min_obs: int = 4, history: int = 14, series: list[str] = SERIES
) -> DataFrame:
    """Rows whose demand lies far from up to ``history`` earlier same-weekday rows.

    With count ``n``, sum ``s`` and sum of squares ``ss`` of the history, a row
    is flagged when ``n >= min_obs`` and ``(n*qty - s)^2 > k^2 * (n*ss - s^2)``,
    all in integers.
    """
    ws, q = _same_weekday_slot(series), F.col("qty")
    scored = demand.select("*", *[
        trailing(total, ws, -history, -1).cast("long").alias(name)
        for name, total in (("n", F.count(q)), ("s", F.sum(q)), ("ss", F.sum(q * q)))])
    dev = F.col("n") * q - F.col("s")
    spread = F.col("n") * F.col("ss") - F.col("s") * F.col("s")
    return scored.where((F.col("n") >= min_obs) & (dev * dev > F.lit(k * k) * spread))


# Reference SQL ---------------------------------------------------------------

AVERAGES_STEP = ("averages", """
SELECT *,
       CAST(SUM(10 * qty) OVER w // COUNT(qty) OVER w AS BIGINT) AS avg_tenths,
       AVG(qty) OVER w AS qty_mean,
       VAR_POP(qty) OVER w AS qty_var,
       STDDEV_POP(qty) OVER w AS qty_std
FROM demand
WINDOW w AS (PARTITION BY store_id, product_group, day_of_week, hour, slot
             ORDER BY business_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
""")

PROFILE_STEP = ("profile", """
SELECT store_id, product_group, business_date, hour, slot, day_of_week, qty,
       COALESCE(avg_tenths, 0) AS avg_tenths, qty_mean, qty_std, qty_var
FROM averages WHERE business_date BETWEEN DATE '2016-04-23' AND DATE '2016-05-09'
""")

FORECAST_STEP = ("forecast", """
SELECT store_id, product_group, CAST(business_date + 7 AS DATE) AS business_date, hour, slot,
       day_of_week, avg_tenths AS forecast_tenths, qty_mean, qty_std, qty_var
FROM profile
""")

SEASONAL_STEPS = [*DEMAND_STEPS, AVERAGES_STEP, PROFILE_STEP, FORECAST_STEP]

SEASONAL_AVERAGE_SQL = with_steps(SEASONAL_STEPS, """
SELECT store_id, product_group, business_date, hour, slot, day_of_week, qty, avg_tenths FROM averages
""")
SEASONAL_DISPERSION_SQL = with_steps(SEASONAL_STEPS, """
SELECT store_id, product_group, business_date, hour, slot,
       qty_mean, qty_std, qty_var
FROM averages
""")
DEMAND_PROFILE_SQL = with_steps(SEASONAL_STEPS, """
SELECT store_id, product_group, business_date, hour, slot, day_of_week, qty, avg_tenths FROM profile
""")
WEEK_AHEAD_FORECAST_SQL = with_steps(SEASONAL_STEPS, """
SELECT store_id, product_group, business_date, hour, slot, day_of_week, forecast_tenths FROM forecast
""")
NEXT_WEEK_SLOT_FORECAST_SQL = with_steps(SEASONAL_STEPS, """
SELECT store_id, product_group, business_date, hour, slot, day_of_week, forecast_tenths FROM forecast
WHERE business_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-07'
""")
DEMAND_ANOMALIES_SQL = with_steps(DEMAND_STEPS, """
SELECT store_id, product_group, business_date, hour, slot, qty, n, s, ss FROM (
  SELECT *, COUNT(qty) OVER h AS n, COALESCE(SUM(qty) OVER h, 0) AS s,
         COALESCE(SUM(qty * qty) OVER h, 0) AS ss
  FROM demand
  WINDOW h AS (PARTITION BY store_id, product_group, day_of_week, hour, slot
               ORDER BY business_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
WHERE n >= 4 AND (n * qty - s) * (n * qty - s) > 9 * (n * ss - s * s)
""")
