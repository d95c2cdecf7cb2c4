"""Production planning: targets from the model, batch rounding and the ledger.

Within a series ``q[i]`` is actual demand, ``a[i]`` the forecast in tenths,
``f[i]`` the factor in basis points, ``t`` the slot served and ``m = t + lead``
the model row used for it. A look-ahead past the series end repeats its last
row; demand before its start is 0. Targets are in 1/100,000 of a unit.

Targets are window expressions. The ledger is a true recurrence (rounding and
top-ups depend on the carried stock), so it runs slot by slot, for many series at
once as NumPy arrays; a series is one target week of slots, bounded whatever the
sales volume, and the series key is the existing partitioning.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepcast.functions.columns import batch_round as batch_round_col
from prepcast.functions.columns import next_batch
from prepcast.operators.demand import SERIES
from prepcast.operators.model import ORDER, MODEL_STEPS, series_order
from prepcast.operators.seasonal import target_week_rows
from prepcast.functions.shipping import ship_with_tasks
from prepcast.settings import UNIT
from prepcast.sqltext import with_steps

ship_with_tasks(__name__)


def target_week_actuals(demand: DataFrame, days: int = 9, series: list[str] = SERIES) -> DataFrame:
    """Actual slot demand from ``T`` to ``T + days - 1``, zero rows included."""
    return target_week_rows(demand, days).select(*series, *ORDER, "qty")


def align_forecast_actuals(model: DataFrame, actuals: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Pairs every model row with the actual demand of the same key (0 if none)."""
    key = [*series, "business_date", "hour", "slot"]
    sold = actuals.groupBy(*key).agg(F.sum("qty").alias("_qty"))
    carried = [c for c in model.columns if c not in key]
    return model.join(sold, key, "left").select(*key, F.coalesce("_qty", F.lit(0)).cast("long").alias("qty"), *carried)


def _with_lookups(aligned: DataFrame, lead: int, series: list[str]) -> DataFrame:
    """Adds the shifted columns the planning formulas read."""
    w = series_order(series)
    # The whole series as frame: Spark evaluates it once per partition, where a
    # frame from the current row to the end is re-aggregated for every row.
    to_end = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = aligned
    last_a = F.last("forecast_tenths").over(to_end)
    last_f = F.last("factor_bp").over(to_end)
    last_d = F.last("denominator").over(to_end)

    def ahead(col, k, last):
        return F.col(col) if k == 0 else F.coalesce(F.lead(col, k).over(w), last)

    for k in range(0, 5 + lead):
        out = out.withColumn(f"_a{k}", ahead("forecast_tenths", k, last_a))
    out = out.withColumn("_f_m", ahead("factor_bp", lead, last_f))
    out = out.withColumn("_d_m", ahead("denominator", lead, last_d))
    for k in range(1, 5):
        out = out.withColumn(f"_q{k}", F.lag("qty", k, 0).over(w))
        out = out.withColumn(f"_b{k}", F.lag("forecast_tenths", k, 0).over(w))
    return out


def _drop_lookups(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_a") or c.startswith("_q") or c.startswith("_b")
                     or c in ("_f_m", "_d_m")])


def cook_target(aligned: DataFrame, lead: int = 1, days: int = 7, series: list[str] = SERIES) -> DataFrame:
    """Wanted stock ``target_u`` and its mid-slot revision ``retarget_u`` per slot.

    ``cap_u = 10000 * (a[m+1] + a[m+2] + a[m+3])``;
    ``target_u = min((a[m] + 10*(q[t-1] + q[t-2])) * f[m], cap_u)``;
    ``retarget_u = min((a[m+1] + 10*(q[t] + q[t-1])) * f[m], cap_u)``.
    Windows run over all aligned rows; the output keeps ``T`` to ``T + days - 1``.
    """
    x = _with_lookups(aligned, lead, series)

    def a(k: int) -> Column:
        return F.col(f"_a{lead + k}")

    cap = F.lit(10000) * (a(1) + a(2) + a(3))
    target = F.least((a(0) + F.lit(10) * (F.col("_q1") + F.col("_q2"))) * F.col("_f_m"), cap)
    retarget = F.least((a(1) + F.lit(10) * (F.col("qty") + F.col("_q1"))) * F.col("_f_m"), cap)
    out = x.withColumn("target_u", target.cast("long")).withColumn("retarget_u", retarget.cast("long"))
    return _drop_lookups(target_week_rows(out, days))


def demand_ratio(aligned: DataFrame, lead: int = 1, days: int = 7, series: list[str] = SERIES) -> DataFrame:
    """Damped, capped ratio of recent demand to forecast, in basis points.

    ``ratio_bp = (14*f*min(300*Q + 9*d, 22*d) + 100*d) div (200*d)``, 0 if ``d = 0``,
    with ``Q = q[t-1] + q[t-2]``, ``d = denominator[m]``, ``f = factor_bp[m]``.
    """
    x = _with_lookups(aligned, lead, series)
    q = F.col("_q1") + F.col("_q2")
    d, f = F.col("_d_m"), F.col("_f_m")
    num = F.lit(14) * f * F.least(F.lit(300) * q + F.lit(9) * d, F.lit(22) * d) + F.lit(100) * d
    x = x.withColumn("_num", num).withColumn("_den", F.lit(200) * d)
    x = x.withColumn("ratio_bp", F.when(d == 0, F.lit(0).cast("long")).otherwise(F.expr("_num div nullif(_den, 0)")))
    return _drop_lookups(target_week_rows(x, days)).drop("_num", "_den")


def trend_blend(aligned: DataFrame, days: int = 7, series: list[str] = SERIES) -> DataFrame:
    """Five-slot forward and trailing forecast means, trailing actual mean, blend.

    ``blend = behind / (behind + actual) + 0.5``, null when both are 0.
    """
    x = _with_lookups(aligned, 0, series)
    ahead_sum = sum((F.col(f"_a{k}") for k in range(5)), F.lit(0))
    behind_sum = F.col("forecast_tenths") + sum((F.col(f"_b{k}") for k in range(1, 5)), F.lit(0))
    actual_sum = F.col("qty") + sum((F.col(f"_q{k}") for k in range(1, 5)), F.lit(0))
    x = (
        x.withColumn("ahead", ahead_sum.cast("double") / 50.0)
        .withColumn("behind", behind_sum.cast("double") / 50.0)
        .withColumn("actual", actual_sum.cast("double") / 5.0)
        .withColumn("blend", F.try_divide(F.col("behind"), F.col("behind") + F.col("actual")) + 0.5)
    )
    return _drop_lookups(target_week_rows(x, days))


def batch_round(targets: DataFrame, batch: int = 4) -> DataFrame:
    """Cook order from an empty start and top-up size for each target row."""
    return targets.withColumn("cook_if_empty", batch_round_col(F.col("target_u"), batch)).withColumn(
        "top_up_size", next_batch(F.col("retarget_u"), batch)
    )


def ledger_inputs(model: DataFrame, lead: int = 1, days: int = 7, series: list[str] = SERIES) -> DataFrame:
    """The model values the targets of each slot ``T`` to ``T + days - 1`` read,
    for planning against demand that is not known yet (a live feed).

    ``a_m = a[m]``, ``a_next = a[m+1]``, ``f_m = f[m]`` and
    ``cap_u = 10000 * (a[m+1] + a[m+2] + a[m+3])``; with the demand of the slot
    and the two before it they give :func:`cook_target`'s targets.
    """
    x = _with_lookups(model.withColumn("qty", F.lit(0).cast("long")), lead, series)

    def a(k: int) -> Column:
        return F.col(f"_a{lead + k}")

    return target_week_rows(x, days).select(
        *series, "business_date", "hour", "slot",
        a(0).cast("long").alias("a_m"), a(1).cast("long").alias("a_next"),
        F.col("_f_m").cast("long").alias("f_m"),
        (F.lit(10000) * (a(1) + a(2) + a(3))).cast("long").alias("cap_u"),
        "forecast_tenths", "is_open",
    )


# The ledger --------------------------------------------------------------------

LEDGER_FIELDS = ["cook", "on_hand", "top_up", "carry", "short"]
# Slots settled together in a task, over all its series; a series is never cut.
ROWS = 200_000


def _next_batch(x: int, batch: int, unit: int) -> int:
    return batch * (x // (batch * unit) + 1)


def _batch_round(x: int, batch: int, unit: int) -> int:
    if x > unit:
        return _next_batch(x, batch, unit)
    return 1 if 2 * x > unit else 0


def settle(place: np.ndarray, target: np.ndarray, retarget: np.ndarray, qty: np.ndarray, batch: int = 4,
           hold_slots: int | None = None, unit: int = UNIT) -> dict[str, np.ndarray]:
    """Runs the ledger over whole series, all of them advancing together.

    ``place`` numbers the slots of each series from 1 in time order, one series after another.
    Per slot: ``cook = batch_round(max(target_u - U*carry_prev, 0))``;
    ``on_hand = carry_prev + cook``; a top-up of ``next_batch(retarget_u)``
    when stock covers under half of demand; unmet demand is ``short`` and lost.
    With ``hold_slots`` stock lasts that many slots, counting the one it was
    made in, and what is left of it at the end of its last slot is ``waste``:
    only production of the last ``hold_slots - 1`` slots, this one included,
    may be carried.
    """
    one = np.cumsum(place == 1) - 1
    out = {name: np.zeros(len(place), np.int64) for name in [*LEDGER_FIELDS, "waste"]}
    stock = np.zeros(one.max(initial=-1) + 1, np.int64)
    made = deque(maxlen=None if hold_slots is None else hold_slots - 1)
    by_place = np.argsort(place, kind="stable")
    for rows in np.split(by_place, np.flatnonzero(np.diff(place[by_place])) + 1):
        series, sold = one[rows], qty[rows]
        carry = stock[series]
        missing = np.maximum(target[rows] - unit * carry, 0)
        cook = np.where(missing > unit, _next_batch(missing, batch, unit), 2 * missing > unit)
        on_hand = carry + cook
        top_up = np.where(2 * on_hand < sold, _next_batch(retarget[rows], batch, unit), 0)
        left = on_hand + top_up - sold
        waste = np.zeros_like(left)
        if hold_slots is not None:
            produced = np.zeros_like(stock)
            produced[series] = cook + top_up
            made.append(produced)
            waste = np.maximum(left - sum(made, np.zeros_like(stock))[series], 0)
        stock[series] = carry = np.maximum(left, 0) - waste
        for name, value in zip(out, (cook, on_hand, top_up, carry, np.maximum(-left, 0), waste)):
            out[name][rows] = value
    return out


def settle_series(rows: pd.DataFrame, batch: int = 4, hold_slots: int | None = None,
                  unit: int = UNIT) -> pd.DataFrame:
    """:func:`settle` for the rows of one series, in any order."""
    rows = rows.sort_values(ORDER, kind="stable").reset_index(drop=True)
    target, retarget, qty = (rows[c].to_numpy("int64") for c in ("target_u", "retarget_u", "qty"))
    out = settle(np.arange(1, len(rows) + 1), target, retarget, qty, batch, hold_slots, unit)
    if hold_slots is None:
        del out["waste"]
    return rows.assign(**out)


def _whole_series(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.Table]:
    """Joins the batches of a task into tables of about ``rows`` rows that never cut a series."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) >= rows:
            table = pa.Table.from_batches(held)
            last = np.flatnonzero(table["_place"].to_numpy() == 1)[-1]
            if last:
                yield table.slice(0, last)
            held = table.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _ledger(targets: DataFrame, batch: int, hold_slots: int | None, series: list[str]) -> DataFrame:
    names = LEDGER_FIELDS if hold_slots is None else [*LEDGER_FIELDS, "waste"]
    schema = T.StructType([*targets.schema.fields, *(T.StructField(name, T.LongType()) for name in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_series(batches):
            place, target, retarget, qty = (
                table[c].to_pandas().astype("int64").to_numpy() for c in ("_place", "target_u", "retarget_u", "qty"))
            settled = settle(place, target, retarget, qty, batch, hold_slots)
            table = table.drop_columns(["_place"])
            for name in names:
                table = table.append_column(name, pa.array(settled[name]))
            yield from table.to_batches()

    # The numbering also brings each series into one task, in time order.
    numbered = targets.withColumn("_place", F.row_number().over(series_order(series)))
    return numbered.mapInArrow(run, schema)


def inventory_ledger(targets: DataFrame, batch: int = 4, series: list[str] = SERIES) -> DataFrame:
    """Per series, in time order: net off carried stock, cook in batches, serve
    demand, top up and carry the rest. Carry starts at 0 and never resets."""
    return _ledger(targets, batch, None, series)


def expiry_ledger(targets: DataFrame, batch: int = 4, hold_slots: int = 3, series: list[str] = SERIES) -> DataFrame:
    """The inventory ledger with stock discarded after ``hold_slots``, adding ``waste``."""
    return _ledger(targets, batch, hold_slots, series)


def top_up_orders(plan: DataFrame) -> DataFrame:
    """Slots where stock covered under half of demand, with the extra batch."""
    return plan.where(F.col("top_up") > 0)


def plan_totals(plan: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Per series: total target, units cooked, number and units of top-ups, shortage."""
    return plan.groupBy(*series).agg(
        F.sum("target_u").cast("long").alias("target_u_total"),
        F.sum("cook").cast("long").alias("cook_total"),
        F.count_if(F.col("top_up") > 0).cast("long").alias("top_up_count"),
        F.sum("top_up").cast("long").alias("top_up_units"),
        F.sum("short").cast("long").alias("short_total"),
    )


def waste_short_balance(plan: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Per series, day and open flag: waste, shortage and their difference."""
    return plan.groupBy(*series, "business_date", "is_open").agg(
        F.sum("waste").cast("long").alias("waste"),
        F.sum("short").cast("long").alias("short"),
    ).withColumn("balance", F.col("waste") - F.col("short"))


# Reference SQL ---------------------------------------------------------------

ACTUALS_STEP = ("actuals", """
SELECT store_id, product_group, business_date, hour, slot, qty FROM demand
WHERE business_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-09'
""")

ALIGNED_STEP = ("aligned", """
SELECT m.store_id, m.product_group, m.business_date, m.hour, m.slot, m.forecast_tenths, m.denominator,
       m.factor_bp, m.is_open, COALESCE(a.qty, 0) AS qty,
       row_number() OVER (PARTITION BY m.store_id, m.product_group
                          ORDER BY m.business_date, m.hour, m.slot) AS i,
       COUNT(*) OVER (PARTITION BY m.store_id, m.product_group) AS n
FROM model m LEFT JOIN actuals a
  ON a.store_id = m.store_id AND a.product_group = m.product_group
 AND a.business_date = m.business_date AND a.hour = m.hour AND a.slot = m.slot
""")

# Row j of the series, the last row when j runs past the end.
LOOKUP_STEP = ("lookup", """
SELECT t.store_id, t.product_group, t.i, k.k,
       x.forecast_tenths AS a, x.factor_bp AS f, x.denominator AS d, x.qty AS q
FROM aligned t CROSS JOIN range(-4, 6) k(k)
JOIN aligned x ON x.store_id = t.store_id AND x.product_group = t.product_group
 AND x.i = LEAST(t.i + k.k, t.n)
WHERE t.i + k.k >= 1
""")

TARGETS_STEP = ("targets", """
SELECT t.*,
  CAST(LEAST((a1 + 10 * (q_1 + q_2)) * f1, 10000 * (a2 + a3 + a4)) AS BIGINT) AS target_u,
  CAST(LEAST((a2 + 10 * (t.qty + q_1)) * f1, 10000 * (a2 + a3 + a4)) AS BIGINT) AS retarget_u,
  CASE WHEN d1 = 0 THEN 0 ELSE
    (14 * f1 * LEAST(300 * (q_1 + q_2) + 9 * d1, 22 * d1) + 100 * d1) // (200 * d1) END AS ratio_bp,
  (a0 + a1 + a2 + a3 + a4) / 50 AS ahead,
  (a0 + b1 + b2 + b3 + b4) / 50 AS behind,
  (t.qty + q_1 + q_2 + q_3 + q_4) / 5 AS actual
FROM aligned t JOIN (
  SELECT store_id, product_group, i,
    MAX(CASE WHEN k = 0 THEN a END) AS a0, MAX(CASE WHEN k = 1 THEN a END) AS a1,
    MAX(CASE WHEN k = 2 THEN a END) AS a2, MAX(CASE WHEN k = 3 THEN a END) AS a3,
    MAX(CASE WHEN k = 4 THEN a END) AS a4, MAX(CASE WHEN k = 1 THEN f END) AS f1,
    MAX(CASE WHEN k = 1 THEN d END) AS d1,
    COALESCE(MAX(CASE WHEN k = -1 THEN q END), 0) AS q_1, COALESCE(MAX(CASE WHEN k = -2 THEN q END), 0) AS q_2,
    COALESCE(MAX(CASE WHEN k = -3 THEN q END), 0) AS q_3, COALESCE(MAX(CASE WHEN k = -4 THEN q END), 0) AS q_4,
    COALESCE(MAX(CASE WHEN k = -1 THEN a END), 0) AS b1, COALESCE(MAX(CASE WHEN k = -2 THEN a END), 0) AS b2,
    COALESCE(MAX(CASE WHEN k = -3 THEN a END), 0) AS b3, COALESCE(MAX(CASE WHEN k = -4 THEN a END), 0) AS b4
  FROM lookup GROUP BY ALL
) l USING (store_id, product_group, i)
WHERE t.business_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-07'
""")

PLAN_INPUT_STEP = ("plan_input", """
SELECT *, row_number() OVER (PARTITION BY store_id, product_group ORDER BY business_date, hour, slot) AS j
FROM targets
""")

# The ledger as a recursive query, one level per slot.
LEDGER_STEP = ("ledger", """
SELECT * FROM (
  WITH RECURSIVE l(store_id, product_group, j, cook, on_hand, top_up, carry, short) AS (
    SELECT store_id, product_group, j, cook, on_hand, top_up,
           GREATEST(on_hand + top_up - qty, 0), GREATEST(qty - on_hand - top_up, 0)
    FROM (
      SELECT p.*, c.cook, c.cook AS on_hand,
             CASE WHEN 2 * c.cook < p.qty THEN 4 * (p.retarget_u // 400000 + 1) ELSE 0 END AS top_up
      FROM plan_input p,
           LATERAL (SELECT CASE WHEN GREATEST(p.target_u, 0) > 100000 THEN 4 * (GREATEST(p.target_u, 0) // 400000 + 1)
                                WHEN 2 * GREATEST(p.target_u, 0) > 100000 THEN 1 ELSE 0 END AS cook) c
      WHERE p.j = 1
    )
    UNION ALL
    SELECT store_id, product_group, j, cook, on_hand, top_up,
           GREATEST(on_hand + top_up - qty, 0), GREATEST(qty - on_hand - top_up, 0)
    FROM (
      SELECT p.store_id, p.product_group, p.j, p.qty, c.cook, l.carry + c.cook AS on_hand,
             CASE WHEN 2 * (l.carry + c.cook) < p.qty THEN 4 * (p.retarget_u // 400000 + 1) ELSE 0 END AS top_up
      FROM l JOIN plan_input p ON p.store_id = l.store_id AND p.product_group = l.product_group AND p.j = l.j + 1,
           LATERAL (SELECT CASE WHEN GREATEST(p.target_u - 100000 * l.carry, 0) > 100000
                                THEN 4 * (GREATEST(p.target_u - 100000 * l.carry, 0) // 400000 + 1)
                                WHEN 2 * GREATEST(p.target_u - 100000 * l.carry, 0) > 100000 THEN 1
                                ELSE 0 END AS cook) c
    )
  )
  SELECT p.store_id, p.product_group, p.business_date, p.hour, p.slot, p.qty, p.target_u,
         CAST(l.cook AS BIGINT) AS cook, CAST(l.on_hand AS BIGINT) AS on_hand, CAST(l.top_up AS BIGINT) AS top_up,
         CAST(l.carry AS BIGINT) AS carry, CAST(l.short AS BIGINT) AS short, p.is_open
  FROM l JOIN plan_input p USING (store_id, product_group, j)
)
""")

PLAN_STEPS = [*MODEL_STEPS, ACTUALS_STEP, ALIGNED_STEP, LOOKUP_STEP, TARGETS_STEP, PLAN_INPUT_STEP, LEDGER_STEP]

TARGET_WEEK_ACTUALS_SQL = with_steps([*MODEL_STEPS, ACTUALS_STEP], "SELECT * FROM actuals")
ALIGN_FORECAST_ACTUALS_SQL = with_steps([*MODEL_STEPS, ACTUALS_STEP, ALIGNED_STEP], """
SELECT store_id, product_group, business_date, hour, slot, forecast_tenths, denominator, factor_bp, qty
FROM aligned
""")
_TARGET_STEPS = [*MODEL_STEPS, ACTUALS_STEP, ALIGNED_STEP, LOOKUP_STEP, TARGETS_STEP]
COOK_TARGET_SQL = with_steps(_TARGET_STEPS, """
SELECT store_id, product_group, business_date, hour, slot, qty, target_u, retarget_u FROM targets
""")
DEMAND_RATIO_SQL = with_steps(_TARGET_STEPS, """
SELECT store_id, product_group, business_date, hour, slot, CAST(ratio_bp AS BIGINT) AS ratio_bp FROM targets
""")
TREND_BLEND_SQL = with_steps(_TARGET_STEPS, """
SELECT store_id, product_group, business_date, hour, slot, ahead, behind, actual,
       CASE WHEN behind + actual = 0 THEN NULL ELSE behind / (behind + actual) + 0.5 END AS blend
FROM targets
""")
BATCH_ROUND_SQL = with_steps(_TARGET_STEPS, """
SELECT store_id, product_group, business_date, hour, slot, target_u, retarget_u,
       CAST(CASE WHEN target_u > 100000 THEN 4 * (target_u // 400000 + 1)
                 WHEN 2 * target_u > 100000 THEN 1 ELSE 0 END AS BIGINT) AS cook_if_empty,
       CAST(4 * (retarget_u // 400000 + 1) AS BIGINT) AS top_up_size
FROM targets
""")
INVENTORY_LEDGER_SQL = with_steps(PLAN_STEPS, """
SELECT store_id, product_group, business_date, hour, slot, qty, target_u, cook, on_hand, top_up, carry, short
FROM ledger
""")
TOP_UP_ORDERS_SQL = with_steps(PLAN_STEPS, """
SELECT store_id, product_group, business_date, hour, slot, qty, on_hand, top_up FROM ledger WHERE top_up > 0
""")
PLAN_TOTALS_SQL = with_steps(PLAN_STEPS, """
SELECT store_id, product_group, CAST(SUM(target_u) AS BIGINT) AS target_u_total,
       CAST(SUM(cook) AS BIGINT) AS cook_total, CAST(COUNT(*) FILTER (WHERE top_up > 0) AS BIGINT) AS top_up_count,
       CAST(SUM(top_up) AS BIGINT) AS top_up_units, CAST(SUM(short) AS BIGINT) AS short_total
FROM ledger GROUP BY ALL
""")

# The expiry ledger as a recursive query; the state keeps the production of
# the last slot, so fresh stock is this slot's and its (hold of 3).
EXPIRY_STEP = ("expiry", """
SELECT * FROM (
  WITH RECURSIVE l(store_id, product_group, j, cook, on_hand, top_up, carry, short, waste, p0) AS (
    SELECT store_id, product_group, j, cook, on_hand, top_up,
           GREATEST(net, 0) - GREATEST(net - (cook + top_up), 0), GREATEST(-net, 0),
           GREATEST(net - (cook + top_up), 0), cook + top_up
    FROM (
      SELECT s.*, s.on_hand + s.top_up - s.qty AS net FROM (
        SELECT p.store_id, p.product_group, p.j, p.qty, c.cook, c.cook AS on_hand,
               CASE WHEN 2 * c.cook < p.qty THEN 4 * (p.retarget_u // 400000 + 1) ELSE 0 END AS top_up
        FROM plan_input p,
             LATERAL (SELECT CASE WHEN GREATEST(p.target_u, 0) > 100000 THEN 4 * (GREATEST(p.target_u, 0) // 400000 + 1)
                                  WHEN 2 * GREATEST(p.target_u, 0) > 100000 THEN 1 ELSE 0 END AS cook) c
        WHERE p.j = 1
      ) s
    )
    UNION ALL
    SELECT store_id, product_group, j, cook, on_hand, top_up,
           GREATEST(net, 0) - GREATEST(net - (cook + top_up + p0), 0), GREATEST(-net, 0),
           GREATEST(net - (cook + top_up + p0), 0), cook + top_up
    FROM (
      SELECT s.*, s.on_hand + s.top_up - s.qty AS net FROM (
        SELECT p.store_id, p.product_group, p.j, p.qty, c.cook, l.carry + c.cook AS on_hand,
               CASE WHEN 2 * (l.carry + c.cook) < p.qty THEN 4 * (p.retarget_u // 400000 + 1) ELSE 0 END AS top_up,
               l.p0
        FROM l JOIN plan_input p ON p.store_id = l.store_id AND p.product_group = l.product_group AND p.j = l.j + 1,
             LATERAL (SELECT CASE WHEN GREATEST(p.target_u - 100000 * l.carry, 0) > 100000
                                  THEN 4 * (GREATEST(p.target_u - 100000 * l.carry, 0) // 400000 + 1)
                                  WHEN 2 * GREATEST(p.target_u - 100000 * l.carry, 0) > 100000 THEN 1
                                  ELSE 0 END AS cook) c
      ) s
    )
  )
  SELECT p.store_id, p.product_group, p.business_date, p.hour, p.slot, p.qty, p.target_u,
         CAST(l.cook AS BIGINT) AS cook, CAST(l.on_hand AS BIGINT) AS on_hand, CAST(l.top_up AS BIGINT) AS top_up,
         CAST(l.carry AS BIGINT) AS carry, CAST(l.short AS BIGINT) AS short, CAST(l.waste AS BIGINT) AS waste,
         p.is_open
  FROM l JOIN plan_input p USING (store_id, product_group, j)
)
""")

EXPIRY_LEDGER_SQL = with_steps([*PLAN_STEPS, EXPIRY_STEP], """
SELECT store_id, product_group, business_date, hour, slot, qty, target_u, cook, on_hand, top_up, carry, short,
       waste
FROM expiry
""")
WASTE_SHORT_BALANCE_SQL = with_steps([*PLAN_STEPS, EXPIRY_STEP], """
SELECT store_id, product_group, business_date, is_open, CAST(SUM(waste) AS BIGINT) AS waste,
       CAST(SUM(short) AS BIGINT) AS short, CAST(SUM(waste) - SUM(short) AS BIGINT) AS balance
FROM expiry GROUP BY ALL
""")
WRITE_PLAN_WIDE_SQL = with_steps(PLAN_STEPS, """
SELECT store_id, business_date, hour, slot,
  MAX(CASE WHEN product_group = 'E' THEN qty END) AS qty_e, MAX(CASE WHEN product_group = 'E' THEN cook END) AS cook_e,
  MAX(CASE WHEN product_group = 'E' THEN on_hand END) AS on_hand_e,
  MAX(CASE WHEN product_group = 'E' THEN top_up END) AS top_up_e,
  MAX(CASE WHEN product_group = 'E' THEN carry END) AS carry_e,
  MAX(CASE WHEN product_group = 'E' THEN short END) AS short_e,
  MAX(CASE WHEN product_group = 'T' THEN qty END) AS qty_t, MAX(CASE WHEN product_group = 'T' THEN cook END) AS cook_t,
  MAX(CASE WHEN product_group = 'T' THEN on_hand END) AS on_hand_t,
  MAX(CASE WHEN product_group = 'T' THEN top_up END) AS top_up_t,
  MAX(CASE WHEN product_group = 'T' THEN carry END) AS carry_t,
  MAX(CASE WHEN product_group = 'T' THEN short END) AS short_t
FROM ledger GROUP BY ALL
""")
