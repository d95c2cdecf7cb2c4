"""Ingredient demand per store, product group and ten-minute slot.

The path is: valid window lines -> recipe expansion (broadcast join) ->
aggregation per slot -> dense grid of every series on every calendar slot.

Aggregation happens before any per-series work, so the volume of sales never
reaches a per-store partition: the dense grid is bounded by the calendar
(at most window days x slots) per series, however skewed the stores are.
Pipeline tables carry a ``target_week`` column, so several target weeks
(a backtest) run as one plan keyed by week rather than as a driver loop.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepcast.functions.columns import as_date, slot_of, weekday
from prepcast.functions.joins import broadcast_bounded
from prepcast.settings import PRODUCT_GROUPS
from prepcast.sources.pos import SALE_COLUMNS, SALE_HOUR, drop_resends_by_hour, is_valid_line
from prepcast.sqltext import with_steps
from prepcast.operators.recipes import RECIPE_MAP_STEP, RECIPE_ITEMS_STEP

KEY = ["store_id", "product_group", "business_date", "hour", "slot"]
SERIES = ["target_week", "store_id", "product_group"]
WEEK_KEY = ["target_week", *KEY]
DEMAND_COLUMNS = [*KEY, "day_of_week", "qty"]
# Largest recipe map broadcast to the sales scan; a menu is far below it.
MAX_BROADCAST_RECIPES = 2_000_000
# Days of series whose dense demand one task fills: about a million slots.
DAYS_PER_PART = 7_000
# More than there are slots in an hour.
CLOCK = 1_000


def window_bounds(target_weeks, weeks: int = 14, days_after: int = 8) -> tuple[date, date]:
    """First and last business date of the model windows of ``target_weeks``."""
    ts = [date.fromisoformat(t) if isinstance(t, str) else t for t in target_weeks]
    return min(ts) - timedelta(days=7 * weeks), max(ts) + timedelta(days=days_after)


def window_sales(
    pos: DataFrame,
    target_weeks=(date(2016, 5, 1),),
    weeks: int = 14,
    days_after: int = 8,
    stores: list[int] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Valid, deduplicated sales lines of the model windows, read from the raw feed.

    The date range and validity filters reach the Parquet scan; only the
    selected columns of window lines are shuffled to drop resends.
    """
    lo, hi = window_bounds(target_weeks, weeks, days_after)
    cond = is_valid_line() & F.col("business_date").between(F.lit(lo), F.lit(hi))
    if stores is not None:
        cond = cond & F.col("store_id").isin([int(s) for s in stores])
    return drop_resends_by_hour(pos.where(cond).select(*(columns or SALE_COLUMNS)))


def distinct_slots(slots: DataFrame) -> DataFrame:
    """The distinct ``(hour, slot)`` rows of a slot table."""
    return slots.select("hour", "slot").where(F.col("hour").isNotNull() & F.col("slot").isNotNull()).distinct()


def slot_calendar(lines: DataFrame, slots: DataFrame) -> DataFrame:
    """Every date with any line crossed with every distinct slot.

    Dates and slots are bounded array values, expanded in one generator, so
    no join is planned.
    """
    base = with_arrays(lines.sparkSession.range(1), _dates=date_set(lines), _slots=slot_set(slots))
    return base.select(F.inline(calendar_cells(F.col("_dates"), F.col("_slots"))))


def sales_to_ingredients(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Expand each sale into its recipe rows; items without a recipe drop out."""
    r = broadcast_bounded(recipes.select(*recipes.columns), MAX_BROADCAST_RECIPES)
    return lines.join(r, "item_id").select(
        "line_id", "store_id", "business_date", "hour", "minute",
        "ingredient_id", "product_group", "qty",
    )


def slot_demand(ingredient_lines: DataFrame, slot_minutes: int = 10, slot_col: str = "slot") -> DataFrame:
    """Units per store, group, date, hour and slot, with the weekday.

    Map-side partial aggregation shrinks each task's rows to its distinct
    keys before the shuffle, so a store holding a third of all sales does not
    concentrate in one reducer.
    """
    return (
        ingredient_lines.groupBy(
            "store_id", "product_group", "business_date", "hour",
            slot_of("minute", slot_minutes).alias(slot_col),
        )
        .agg(F.sum("qty").cast("long").alias("qty"))
        .withColumn("day_of_week", weekday("business_date"))
        .select("store_id", "product_group", "business_date", "hour", slot_col, "day_of_week", "qty")
    )


def ingredient_slot_demand(ingredient_lines: DataFrame) -> DataFrame:
    """Raw-ingredient units per store, ingredient, date and slot, both groups together."""
    return ingredient_lines.groupBy(
        "store_id", "ingredient_id", "business_date", "hour", slot_of("minute").alias("slot"),
    ).agg(F.sum("qty").cast("long").alias("qty"))


def assign_target_weeks(
    df: DataFrame, target_weeks, weeks: int = 14, days_after: int = 8
) -> DataFrame:
    """Tag each row with every target week whose model window holds its date.

    With one target week this adds a constant column; with several, a row
    inside several windows is repeated once per week.
    """
    arr = F.array(*[as_date(t) for t in target_weeks])
    d = F.col("business_date")
    inside = F.filter(arr, lambda t: d.between(F.date_sub(t, 7 * weeks), F.date_add(t, days_after)))
    return df.withColumn("target_week", F.explode(inside))


def window_sums(lines: DataFrame, recipes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Units per store, ingredient, group, date and slot: all that planning reads of the sales.

    The trading dates, the stores that sell, slot demand and ingredient usage
    follow from these rows, so the lines themselves are read once. Lines without a
    recipe still prove a trading date: they leave rows without ingredient, group and ``qty``.
    With :func:`group_recipes` there is no ingredient and a row holds all units of its group.
    ``by`` names more columns of the lines to keep apart.
    """
    used = [c for c in ("ingredient_id", "product_group") if c in recipes.columns]
    r = broadcast_bounded(recipes.select("item_id", *used, "qty"), MAX_BROADCAST_RECIPES)
    return (
        lines.join(r, "item_id", "left")
        .select(*by, *SALE_HOUR, slot_of("minute").alias("slot"), *used, "qty")
        .groupBy(*by, *SALE_HOUR, "slot", *used)
        .agg(F.sum("qty").cast("long").alias("qty"))
    )


def group_recipes(recipes: DataFrame) -> DataFrame:
    """Units of each product group per item, all ingredients together."""
    return recipes.groupBy("item_id", "product_group").agg(F.sum("qty").alias("qty"))


def demand_of_sums(sums: DataFrame) -> DataFrame:
    """:func:`slot_demand` of the lines behind ``sums`` (see :func:`window_sums`)."""
    used = sums.where(F.col("product_group").isNotNull())
    if "ingredient_id" in sums.columns:  # otherwise a slot has one row already
        used = used.groupBy(*KEY).agg(F.sum("qty").cast("long").alias("qty"))
    return used.withColumn("day_of_week", weekday("business_date")).select(*DEMAND_COLUMNS)


def store_series(stores: DataFrame, selling: DataFrame, target_weeks, groups=PRODUCT_GROUPS) -> DataFrame:
    """Series ``(target_week, store_id, product_group)``: stores with hours and
    stores with demand (``selling``), each in every product group."""
    weeks = F.array(*[as_date(t) for t in target_weeks])
    with_hours = stores.select(F.explode(weeks).alias("target_week"), "store_id")
    return (
        with_hours.unionByName(selling.select("target_week", "store_id"))
        .distinct()
        .select("target_week", "store_id", F.explode(F.array(*[F.lit(g) for g in groups])).alias("product_group"))
    )


def date_set(lines: DataFrame) -> Column:
    """The sorted distinct business dates of ``lines`` as one array value.

    Map-side partial aggregation dedupes dates within each task, so only a
    few hundred dates per task travel to the single final task. The result is
    bounded by the days the windows span.
    """
    return lines.select(F.array_sort(F.collect_set("business_date"))).scalar()


def slot_set(slots: DataFrame) -> Column:
    """The sorted distinct ``(hour, slot)`` pairs of a slot table as one array
    value (at most 24 x 6 entries)."""
    clean = slots.where(F.col("hour").isNotNull() & F.col("slot").isNotNull())
    return clean.select(F.array_sort(F.collect_set(F.struct("hour", "slot")))).scalar()


def dates_between(dates: Column, first: Column, last: Column) -> Column:
    """The dates of an array value within ``[first, last]``."""
    return F.filter(dates, lambda d: d.between(first, last))


def window_dates(dates: Column, weeks: int = 14, days_after: int = 8) -> Column:
    """Calendar dates inside the model window of each row's ``target_week``."""
    t = F.col("target_week")
    return dates_between(dates, F.date_sub(t, 7 * weeks), F.date_add(t, days_after))


def calendar_cells(dates: Column, slots: Column) -> Column:
    """Array of ``(business_date, hour, slot)`` for every date and slot."""
    return F.flatten(F.transform(dates, lambda d: F.transform(slots, lambda s: F.named_struct(
        F.lit("business_date"), d, F.lit("hour"), s["hour"], F.lit("slot"), s["slot"]))))


def cluster_by_series(df: DataFrame, series: list[str] = SERIES, days: int = 0) -> DataFrame:
    """Hash-partitions rows by series into ``spark.sql.shuffle.partitions`` parts, or more.

    The number of parts is fixed on purpose: rows are already aggregated and small, but
    every later step on them (windows, the Python ledger) is CPU-bound, so
    they must stay spread over all cores rather than be coalesced into one
    task by adaptive execution. With ``days``, the days of all series together, a part holds about
    DAYS_PER_PART of them, so that a task needs no more memory the more stores there are.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, -(-days // DAYS_PER_PART)), *series)


def with_arrays(df: DataFrame, **arrays: Column) -> DataFrame:
    """Attaches array values (such as scalar subqueries) as columns, so that
    higher-order functions can read them."""
    for name, value in arrays.items():
        df = df.withColumn(name, value)
    return df


def dense_fill(days: DataFrame, slots: Column, values: DataFrame, slot_col: str = "slot", split: int = 1,
               series_key: list[str] = SERIES) -> DataFrame:
    """Every series on every slot of its ``days``, with the ``qty`` of ``values`` or zero.

    ``days`` has a row for each series and ``business_date``; ``slots`` is the array value
    of :func:`slot_set`. With ``split = 2`` each ten-minute slot becomes five-minute slots
    ``2s`` and ``2s + 1``. Rows of ``values`` off the slots are kept.

    Both tables are clustered by series first. What a series sold on a day is then gathered
    in two short arrays, and the slots that sold nothing are added to them: no zero row is
    shuffled, joined or aggregated, and the later per-series windows reuse that layout.
    """
    keys = [*series_key, "business_date"]
    # An hour and slot as one number, which arrays compare faster than structs.
    clocks = with_arrays(days.sparkSession.range(1), _slots=slots).select(F.flatten(F.transform("_slots", lambda s: F.array(*[
        s["hour"] * F.lit(CLOCK) + s["slot"] * F.lit(split) + F.lit(k) for k in range(split)])))).scalar()
    sold = values.select(*keys, "qty", (F.col("hour") * F.lit(CLOCK) + F.col(slot_col)).alias("_clock"))
    gathered = (
        cluster_by_series(days.select(*keys).unionByName(sold, allowMissingColumns=True), series_key, days=days.count())
        .groupBy(*keys, "_clock").agg(F.sum("qty").cast("long").alias("qty"))
        .groupBy(*keys).agg(
            F.collect_list(F.when(F.col("_clock").isNotNull(), F.struct("_clock", "qty"))).alias("_sold"),
            F.bool_or(F.col("_clock").isNull()).alias("_listed"))
        .select(*keys, "_listed", F.col("_sold._clock").alias("_clocks"), F.col("_sold.qty").alias("_qty"))
    )
    own = F.when(F.col("_listed"), clocks).otherwise(F.array().cast("array<int>"))
    # The slots sold come first, in the order of their quantities.
    return gathered.select(*keys, "_qty", F.posexplode(F.array_union("_clocks", own)).alias("_place", "_clock")).select(
        *keys, F.floor(F.col("_clock") / CLOCK).cast("int").alias("hour"), F.pmod("_clock", F.lit(CLOCK)).alias(slot_col),
        weekday("business_date").alias("day_of_week"),
        F.coalesce(F.get("_qty", F.col("_place")), F.lit(0)).cast("long").alias("qty"))


def fill_slot_gaps(series: DataFrame, dates: Column, slots: Column, demand: DataFrame,
                   weeks: int = 14, days_after: int = 8, series_key: list[str] = SERIES) -> DataFrame:
    """Demand completed to every series on every calendar slot of its model
    window, zero where nothing sold, plus off-grid demand rows unchanged.

    ``dates`` and ``slots`` are the array values of :func:`date_set` and
    :func:`slot_set`; ``demand`` carries ``target_week``.
    """
    days = with_arrays(series, _dates=dates).select(
        *series_key, F.explode(window_dates(F.col("_dates"), weeks, days_after)).alias("business_date"))
    return dense_fill(days, slots, demand, series_key=series_key)


def off_grid_demand(demand: DataFrame, slots: DataFrame) -> DataFrame:
    """Demand rows whose ``(hour, slot)`` is not in the slot table."""
    return demand.join(F.broadcast(distinct_slots(slots)), ["hour", "slot"], "left_anti").select(*demand.columns)


def weekday_skeleton_rows(
    series: DataFrame, dates: Column, weekday_slots: DataFrame, days_before: int = 8, days_after: int = 8
) -> DataFrame:
    """Zero demand rows for each series and calendar date from ``T - days_before``
    to ``T + days_after``, on the slots the weekday table lists for that date."""
    t = F.col("target_week")
    near = dates_between(F.col("_dates"), F.date_sub(t, days_before), F.date_add(t, days_after))
    clean = weekday_slots.where(
        F.col("day_of_week").isNotNull() & F.col("hour").isNotNull() & F.col("slot").isNotNull()
    )
    wk = clean.select(F.array_sort(F.collect_set(F.struct("day_of_week", "hour", "slot")))).scalar()
    cells = F.flatten(F.transform(near, lambda d: F.transform(
        F.filter(F.col("_wk"), lambda w: w["day_of_week"] == F.dayofweek(d)),
        lambda w: F.named_struct(F.lit("business_date"), d, F.lit("hour"), w["hour"],
                                 F.lit("slot"), w["slot"], F.lit("day_of_week"), w["day_of_week"]),
    )))
    return with_arrays(series, _dates=dates, _wk=wk).select(*SERIES, F.inline(cells)).select(
        *WEEK_KEY, "day_of_week", F.lit(0).cast("long").alias("qty")
    )


def actuals_five_minute(ingredient_lines: DataFrame, target_week=date(2016, 5, 1), days: int = 7) -> DataFrame:
    """Units per store, group and five-minute slot from ``T`` to ``T + days``."""
    t = as_date(target_week)
    lines = ingredient_lines.where(F.col("business_date").between(t, F.date_add(t, days)))
    return slot_demand(lines, slot_minutes=5, slot_col="slot5")


def fill_five_minute_gaps(
    series: DataFrame, dates: Column, slots: Column, actuals: DataFrame, days: int = 7
) -> DataFrame:
    """Five-minute actuals completed to every series on every calendar slot
    from ``T`` to ``T + days``, each ten-minute slot split in two."""
    t = F.col("target_week")
    own_days = with_arrays(series, _dates=dates).select(
        *SERIES, F.explode(dates_between(F.col("_dates"), t, F.date_add(t, days))).alias("business_date"))
    return dense_fill(own_days, slots, actuals, "slot5", split=2)


# Reference SQL ---------------------------------------------------------------

VALID_LINES_STEP = ("valid_lines", """
SELECT DISTINCT * FROM pos_lines
WHERE item_id IS NOT NULL AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
""")

WINDOW_LINES_STEP = ("window_lines", """
SELECT line_id, store_id, item_id, business_date, hour, minute FROM valid_lines
WHERE business_date BETWEEN DATE '2016-01-24' AND DATE '2016-05-09'
""")

SLOTS_STEP = ("slots", "SELECT DISTINCT hour, slot FROM slot_grid WHERE hour IS NOT NULL AND slot IS NOT NULL")

CALENDAR_STEP = ("calendar", """
SELECT d.business_date, s.hour, s.slot
FROM (SELECT DISTINCT business_date FROM window_lines) d, slots s
""")

STI_STEP = ("sales_ingredients", """
SELECT w.line_id, w.store_id, w.business_date, w.hour, w.minute,
       r.ingredient_id, r.product_group, r.qty
FROM window_lines w JOIN recipes r ON r.item_id = w.item_id
""")

SLOT_DEMAND_STEP = ("slot_demand", """
SELECT store_id, product_group, business_date, hour, CAST(minute // 10 AS INTEGER) AS slot,
       CAST(dayofweek(business_date) + 1 AS INTEGER) AS day_of_week,
       CAST(SUM(qty) AS BIGINT) AS qty
FROM sales_ingredients GROUP BY ALL
""")

HOURS_STEP = ("store_hours", """
SELECT store_id, open_hour, open_slot, close_hour, close_slot, close_hour < 9 AS overnight
FROM (
  SELECT TRY_CAST(f1 AS BIGINT) AS store_id, TRY_CAST(f2 AS INTEGER) AS open_hour,
         TRY_CAST(f3 AS INTEGER) AS open_slot, TRY_CAST(f4 AS INTEGER) AS close_hour,
         TRY_CAST(f5 AS INTEGER) AS close_slot,
         row_number() OVER (PARTITION BY TRY_CAST(f1 AS BIGINT) ORDER BY line_no) AS rn
  FROM (
    SELECT line_no,
           regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS f1,
           regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') AS f2,
           regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS f3,
           regexp_replace(f[4], '^\\s+|\\s+$', '', 'g') AS f4,
           regexp_replace(f[5], '^\\s+|\\s+$', '', 'g') AS f5
    FROM (SELECT line_no, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f FROM store_hours_raw)
    WHERE len(f) >= 5
  )
  WHERE regexp_full_match(f1, '[0-9]+') AND regexp_full_match(f2, '[0-9]+')
    AND regexp_full_match(f3, '[0-9]+') AND regexp_full_match(f4, '[0-9]+')
    AND regexp_full_match(f5, '[0-9]+')
)
WHERE rn = 1
""")

SERIES_STEP = ("series", """
SELECT s.store_id, g.product_group
FROM (SELECT store_id FROM store_hours UNION SELECT store_id FROM slot_demand) s,
     (VALUES ('E'), ('T')) g(product_group)
""")

DEMAND_STEP = ("demand", """
SELECT s.store_id, s.product_group, c.business_date, c.hour, c.slot,
       CAST(dayofweek(c.business_date) + 1 AS INTEGER) AS day_of_week,
       COALESCE(d.qty, 0) AS qty
FROM series s CROSS JOIN calendar c
LEFT JOIN slot_demand d
  ON d.store_id = s.store_id AND d.product_group = s.product_group
 AND d.business_date = c.business_date AND d.hour = c.hour AND d.slot = c.slot
UNION ALL
SELECT d.store_id, d.product_group, d.business_date, d.hour, d.slot, d.day_of_week, d.qty
FROM slot_demand d
WHERE NOT EXISTS (SELECT 1 FROM calendar c
                  WHERE c.business_date = d.business_date AND c.hour = d.hour AND c.slot = d.slot)
""")

BASE_STEPS = [VALID_LINES_STEP, WINDOW_LINES_STEP, RECIPE_MAP_STEP]
DEMAND_STEPS = [*BASE_STEPS, SLOTS_STEP, CALENDAR_STEP, STI_STEP, SLOT_DEMAND_STEP, HOURS_STEP,
                SERIES_STEP, DEMAND_STEP]

SALES_IN_WINDOW_SQL = with_steps([VALID_LINES_STEP, WINDOW_LINES_STEP], "SELECT * FROM window_lines")
SLOT_CALENDAR_SQL = with_steps([VALID_LINES_STEP, WINDOW_LINES_STEP, SLOTS_STEP, CALENDAR_STEP],
                               "SELECT * FROM calendar")
SALES_ON_CALENDAR_SQL = with_steps([VALID_LINES_STEP, WINDOW_LINES_STEP], """
SELECT line_id, store_id, item_id, business_date, hour, minute FROM valid_lines
WHERE business_date IN (SELECT business_date FROM window_lines)
  AND EXISTS (SELECT 1 FROM slot_grid WHERE hour IS NOT NULL AND slot IS NOT NULL)
""")
SALES_TO_INGREDIENTS_SQL = with_steps([*BASE_STEPS, STI_STEP], "SELECT * FROM sales_ingredients")
SLOT_DEMAND_SQL = with_steps([*BASE_STEPS, STI_STEP, SLOT_DEMAND_STEP], "SELECT * FROM slot_demand")
INGREDIENT_SLOT_DEMAND_SQL = with_steps([*BASE_STEPS, STI_STEP], """
SELECT store_id, ingredient_id, business_date, hour, CAST(minute // 10 AS INTEGER) AS slot,
       CAST(SUM(qty) AS BIGINT) AS qty
FROM sales_ingredients GROUP BY ALL
""")
FILL_SLOT_GAPS_SQL = with_steps(DEMAND_STEPS, "SELECT * FROM demand")
OFF_GRID_SALES_SQL = with_steps([*BASE_STEPS, STI_STEP, SLOT_DEMAND_STEP, SLOTS_STEP], """
SELECT d.* FROM slot_demand d
WHERE NOT EXISTS (SELECT 1 FROM slots s WHERE s.hour = d.hour AND s.slot = d.slot)
""")
WEEKDAY_SKELETON_ROWS_SQL = with_steps(DEMAND_STEPS, """
SELECT s.store_id, s.product_group, d.business_date, w.hour, w.slot, w.day_of_week, CAST(0 AS BIGINT) AS qty
FROM series s
CROSS JOIN (SELECT DISTINCT business_date FROM calendar
            WHERE business_date BETWEEN DATE '2016-04-23' AND DATE '2016-05-09') d
JOIN (SELECT DISTINCT day_of_week, hour, slot FROM weekday_slot_grid) w
  ON w.day_of_week = dayofweek(d.business_date) + 1
""")
FIVE_MINUTE_STEP = ("actuals5", """
SELECT store_id, product_group, business_date, hour, CAST(minute // 5 AS INTEGER) AS slot5,
       CAST(dayofweek(business_date) + 1 AS INTEGER) AS day_of_week,
       CAST(SUM(qty) AS BIGINT) AS qty
FROM sales_ingredients
WHERE business_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-08'
GROUP BY ALL
""")
ACTUALS_FIVE_MINUTE_SQL = with_steps([*BASE_STEPS, STI_STEP, FIVE_MINUTE_STEP], "SELECT * FROM actuals5")
CELLS5_STEP = ("cells5", """
SELECT business_date, hour, 2 * slot AS slot5 FROM calendar
WHERE business_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-08'
UNION ALL
SELECT business_date, hour, 2 * slot + 1 FROM calendar
WHERE business_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-08'
""")
FILL_FIVE_MINUTE_GAPS_SQL = with_steps([*DEMAND_STEPS, FIVE_MINUTE_STEP, CELLS5_STEP], """
SELECT s.store_id, s.product_group, c.business_date, c.hour, CAST(c.slot5 AS INTEGER) AS slot5,
       CAST(dayofweek(c.business_date) + 1 AS INTEGER) AS day_of_week, COALESCE(a.qty, 0) AS qty
FROM series s CROSS JOIN cells5 c
LEFT JOIN actuals5 a ON a.store_id = s.store_id AND a.product_group = s.product_group
 AND a.business_date = c.business_date AND a.hour = c.hour AND a.slot5 = c.slot5
UNION ALL
SELECT a.* FROM actuals5 a
WHERE NOT EXISTS (SELECT 1 FROM cells5 c WHERE c.business_date = a.business_date
                  AND c.hour = a.hour AND c.slot5 = a.slot5)
""")
EXPORT_STORE_TEXT_SQL = with_steps(DEMAND_STEPS, """
SELECT store_id,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY business_date, hour, slot, product_group) AS BIGINT)
         AS line_no,
       strftime(business_date, '%Y-%m-%d') || ',' || hour || ',' || slot || ',' || product_group || ',' || qty
         AS text
FROM demand
""")
