"""Feed-monitoring, data-completeness and forecast-quality reports.

All reports aggregate with map-side partial aggregation. Counting a line once
needs its ``line_id`` grouped first; that shuffle is keyed by line id (even
whatever the store skew), and the per-store totals are a second, small one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepcast.functions.columns import as_date
from prepcast.operators.demand import (
    BASE_STEPS, HOURS_STEP, SERIES, STI_STEP, VALID_LINES_STEP, WINDOW_LINES_STEP, with_arrays,
)
from prepcast.operators.recipes import RECIPE_ITEMS_STEP, campaign_items
from prepcast.operators.seasonal import SEASONAL_STEPS
from prepcast.sqltext import with_steps
from prepcast.sources.pos import drop_resends, is_valid_line

# Delay beyond which a till line counts as late for the lateness report.
LATE_AFTER_SECONDS = 30 * 60


def late_line_report(pos: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per store and trading day: valid lines, late lines and the largest delay."""
    lines = drop_resends(
        pos.where(is_valid_line()).select("line_id", "store_id", "business_date", "event_time", "received_at")
    )
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    return lines.groupBy("store_id", "business_date").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(delay_us > F.lit(late_after_seconds * 1_000_000)).cast("long").alias("late_lines"),
        F.max(delay_us).alias("_max_us"),
    ).select(
        "store_id", "business_date", "lines", "late_lines",
        F.expr("_max_us div 1000000").cast("long").alias("max_delay_seconds"),
    )


def resent_line_report(pos: DataFrame) -> DataFrame:
    """Per store and trading day: rows, distinct lines and resent copies."""
    per_line = pos.groupBy("store_id", "business_date", "line_id").agg(F.count(F.lit(1)).alias("_copies"))
    return per_line.groupBy("store_id", "business_date").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    ).withColumn("resent", F.col("rows") - F.col("lines"))


def stores_without_sales(stores: DataFrame, window_lines: DataFrame) -> DataFrame:
    """Stores with hours but no valid line in the window (any item)."""
    selling = window_lines.select("store_id").distinct()
    return stores.select("store_id").join(selling, "store_id", "left_anti")


def calendar_gap_dates(dates: Column, first: date, last: date, spark) -> DataFrame:
    """Dates from ``first`` to ``last`` with no valid line in any store.

    ``dates`` is the array value of dates that have lines.
    """
    days = F.sequence(as_date(first), as_date(last))
    base = with_arrays(spark.range(1), _dates=dates)
    return base.select(F.explode(days).alias("business_date"), "_dates").where(
        ~F.array_contains("_dates", F.col("business_date"))
    ).select("business_date")


def unmatched_item_sales(window_lines: DataFrame, menu: DataFrame, campaign: DataFrame) -> DataFrame:
    """Lines per store and item whose item has no recipe."""
    items = menu.select("item_id").where(F.col("item_id").isNotNull()).unionByName(campaign_items(campaign))
    return (
        window_lines.join(F.broadcast(items.distinct()), "item_id", "left_anti")
        .groupBy("store_id", "item_id")
        .agg(F.count(F.lit(1)).cast("long").alias("line_count"))
    )


def ingredient_usage(ingredient_lines: DataFrame) -> DataFrame:
    """Units per store and ingredient over both product groups."""
    return ingredient_lines.groupBy("store_id", "ingredient_id").agg(F.sum("qty").cast("long").alias("qty"))


def ingredient_share(usage: DataFrame) -> DataFrame:
    """Whole-percent share of each ingredient in its store's total (null if 0).

    The store total is a window over a store's few ingredient rows.
    """
    from pyspark.sql import Window

    total = F.sum("qty").over(Window.partitionBy("store_id"))
    return usage.withColumn("_total", total).withColumn(
        "share_pct",
        F.when(F.col("_total") != 0, F.expr("(100 * qty) div nullif(_total, 0)")).cast("long"),
    ).drop("_total")


def major_ingredients(shares: DataFrame, min_pct: int = 3) -> DataFrame:
    """Ingredients of at least ``min_pct`` percent of their store's usage."""
    return shares.where(F.col("share_pct") >= min_pct)


# Expected row counts per stage, store and product group: demand covers 14
# weeks and 8 days of 126 slots at most; profile and actuals 9 to 17 days.
AUDIT_BOUNDS = (
    ("demand", True, 6917, 13482),
    ("profile", True, 1134, 2142),
    ("actuals", True, 1134, 2142),
    ("ingredients", False, 9, 1_000_000),
)


def completeness_audit(
    stores: DataFrame,
    counts: DataFrame,
    groups=("E", "T"),
    bounds=AUDIT_BOUNDS,
) -> DataFrame:
    """Row counts per stage, store and group against bounds, with pass or fail.

    ``counts`` has ``stage, store_id, product_group, row_count``. Expected
    rows come from the store dimension, so an absent store counts 0 and fails.
    """
    specs = []
    for stage, per_group, lower, upper in bounds:
        for g in (groups if per_group else (None,)):
            specs.append(F.struct(
                F.lit(stage).alias("stage"), F.lit(g).cast("string").alias("product_group"),
                F.lit(lower).cast("long").alias("lower"), F.lit(upper).cast("long").alias("upper"),
            ))
    expected = stores.select("store_id", F.inline(F.array(*specs)))
    c = counts.select(
        "stage", "store_id", F.coalesce("product_group", F.lit("")).alias("_g"), "row_count"
    )
    joined = expected.withColumn("_g", F.coalesce("product_group", F.lit(""))).join(
        c, ["stage", "store_id", "_g"], "left"
    )
    return joined.select(
        "stage", "store_id", "product_group",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        "lower", "upper",
    ).withColumn("passed", F.col("row_count").between(F.col("lower"), F.col("upper")))


def stage_counts(stage: str, df: DataFrame, per_group: bool = True) -> DataFrame:
    """``stage, store_id, product_group, row_count`` of one stage's table."""
    keys = ["store_id", "product_group"] if per_group else ["store_id"]
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    if not per_group:
        out = out.withColumn("product_group", F.lit(None).cast("string"))
    return out.select(F.lit(stage).alias("stage"), "store_id", "product_group", "row_count")


def forecast_error_report(forecast: DataFrame, actuals: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Per series: paired slots, forecast and actual totals in tenths, absolute error.

    Forecast and actual rows of the target week are paired by key, a missing
    side counting 0.
    """
    key = [*series, "business_date", "hour", "slot"]
    f = forecast.groupBy(*key).agg(F.sum("forecast_tenths").alias("_f"))
    a = actuals.groupBy(*key).agg(F.sum("qty").alias("_q"))
    paired = f.join(a, key, "full").fillna(0, ["_f", "_q"])
    return paired.groupBy(*series).agg(
        F.count(F.lit(1)).cast("long").alias("slots"),
        F.sum("_f").cast("long").alias("forecast_tenths"),
        (F.sum("_q") * 10).cast("long").alias("actual_tenths"),
        F.sum(F.abs(F.col("_f") - F.col("_q") * 10)).cast("long").alias("abs_error_tenths"),
    )


def regression_error_report(forecast: DataFrame, learned: DataFrame, actuals: DataFrame,
                            series: list[str] = SERIES) -> DataFrame:
    """:func:`forecast_error_report` with squared errors, and the same sums for
    the regression's forecast ``learned`` of the same keys."""
    key = [*series, "business_date", "hour", "slot"]
    both = forecast.select(*key, "forecast_tenths").join(learned, key, "left")
    paired = both.join(actuals.select(*key, "qty"), key, "full").fillna(0, ["forecast_tenths", "regression_tenths", "qty"])
    sold = F.col("qty") * 10
    error, learned_error = F.col("forecast_tenths") - sold, F.col("regression_tenths") - sold
    return paired.groupBy(*series).agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum("forecast_tenths").alias("forecast_tenths"),
        F.sum(sold).alias("actual_tenths"),
        F.sum(F.abs(error)).alias("abs_error_tenths"),
        F.sum(error * error).alias("sq_error"),
        F.sum("regression_tenths").alias("regression_forecast_tenths"),
        F.sum(F.abs(learned_error)).alias("regression_abs_error_tenths"),
        F.sum(learned_error * learned_error).alias("regression_sq_error"),
    )


def sweep_summary(plan: DataFrame) -> DataFrame:
    """Per coefficient and product group: demand, units cooked, topped up and short."""
    return plan.groupBy("coefficient", "product_group").agg(
        F.sum("qty").cast("long").alias("demand"),
        F.sum("cook").cast("long").alias("cooked"),
        F.sum("top_up").cast("long").alias("topped_up"),
        F.sum("short").cast("long").alias("short"),
    )


# Reference SQL ---------------------------------------------------------------

STORES_WITHOUT_SALES_SQL = with_steps([VALID_LINES_STEP, WINDOW_LINES_STEP, HOURS_STEP], """
SELECT store_id FROM store_hours WHERE store_id NOT IN (SELECT store_id FROM window_lines)
""")
CALENDAR_GAP_DATES_SQL = with_steps([VALID_LINES_STEP, WINDOW_LINES_STEP], """
SELECT CAST(d AS DATE) AS business_date
FROM range(DATE '2016-01-24', DATE '2016-05-10', INTERVAL 1 DAY) r(d)
WHERE CAST(d AS DATE) NOT IN (SELECT business_date FROM window_lines)
""")
LATE_LINE_REPORT_SQL = with_steps([VALID_LINES_STEP], """
SELECT store_id, business_date, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 1800000000) AS late_lines,
       CAST(MAX(epoch_us(received_at) - epoch_us(event_time)) // 1000000 AS BIGINT) AS max_delay_seconds
FROM valid_lines GROUP BY ALL
""")
RESENT_LINE_REPORT_SQL = """
SELECT store_id, business_date, COUNT(*) AS rows, COUNT(DISTINCT line_id) AS lines,
       COUNT(*) - COUNT(DISTINCT line_id) AS resent
FROM pos_lines GROUP BY ALL
"""
UNMATCHED_ITEM_SALES_SQL = with_steps([VALID_LINES_STEP, WINDOW_LINES_STEP, RECIPE_ITEMS_STEP], """
SELECT store_id, item_id, COUNT(*) AS line_count FROM window_lines
WHERE item_id NOT IN (SELECT item_id FROM recipe_items) GROUP BY ALL
""")
USAGE_STEP = ("usage", """
SELECT store_id, ingredient_id, CAST(SUM(qty) AS BIGINT) AS qty FROM sales_ingredients GROUP BY ALL
""")
SHARE_STEP = ("shares", """
SELECT *, CASE WHEN SUM(qty) OVER (PARTITION BY store_id) = 0 THEN NULL
               ELSE CAST(100 * qty // SUM(qty) OVER (PARTITION BY store_id) AS BIGINT) END AS share_pct
FROM usage
""")
INGREDIENT_USAGE_SQL = with_steps([*BASE_STEPS, STI_STEP, USAGE_STEP], "SELECT * FROM usage")
INGREDIENT_SHARE_SQL = with_steps([*BASE_STEPS, STI_STEP, USAGE_STEP, SHARE_STEP], "SELECT * FROM shares")
MAJOR_INGREDIENTS_SQL = with_steps([*BASE_STEPS, STI_STEP, USAGE_STEP, SHARE_STEP],
                                   "SELECT * FROM shares WHERE share_pct >= 3")
FORECAST_ERROR_REPORT_SQL = with_steps(SEASONAL_STEPS, """
SELECT store_id, product_group, COUNT(*) AS slots, CAST(SUM(f) AS BIGINT) AS forecast_tenths,
       CAST(10 * SUM(q) AS BIGINT) AS actual_tenths, CAST(SUM(ABS(f - 10 * q)) AS BIGINT) AS abs_error_tenths
FROM (
  SELECT COALESCE(f.store_id, d.store_id) AS store_id, COALESCE(f.product_group, d.product_group) AS product_group,
         COALESCE(f.forecast_tenths, 0) AS f, COALESCE(d.qty, 0) AS q
  FROM (SELECT * FROM forecast WHERE business_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-07') f
  FULL OUTER JOIN (SELECT * FROM demand WHERE business_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-07') d
    ON d.store_id = f.store_id AND d.product_group = f.product_group AND d.business_date = f.business_date
   AND d.hour = f.hour AND d.slot = f.slot
) GROUP BY ALL
""")
COMPLETENESS_AUDIT_SQL = with_steps([*SEASONAL_STEPS, STI_STEP, USAGE_STEP, ("counts", """
SELECT 'demand' AS stage, store_id, product_group, COUNT(*) AS n FROM demand GROUP BY ALL
UNION ALL SELECT 'profile', store_id, product_group, COUNT(*) FROM profile GROUP BY ALL
UNION ALL SELECT 'actuals', store_id, product_group, COUNT(*) FROM demand
          WHERE business_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-09' GROUP BY ALL
UNION ALL SELECT 'ingredients', store_id, NULL, COUNT(*) FROM usage GROUP BY ALL
"""), ("expected", """
SELECT h.store_id, e.stage, e.product_group, e.lower, e.upper
FROM store_hours h CROSS JOIN (VALUES
  ('demand', 'E', 6917, 13482), ('demand', 'T', 6917, 13482),
  ('profile', 'E', 1134, 2142), ('profile', 'T', 1134, 2142),
  ('actuals', 'E', 1134, 2142), ('actuals', 'T', 1134, 2142),
  ('ingredients', NULL, 9, 1000000)) e(stage, product_group, lower, upper)
""")], """
SELECT e.stage, e.store_id, e.product_group, CAST(COALESCE(c.n, 0) AS BIGINT) AS row_count,
       CAST(e.lower AS BIGINT) AS lower, CAST(e.upper AS BIGINT) AS upper,
       COALESCE(c.n, 0) BETWEEN e.lower AND e.upper AS passed
FROM expected e LEFT JOIN counts c
  ON c.stage = e.stage AND c.store_id = e.store_id AND c.product_group IS NOT DISTINCT FROM e.product_group
""")
