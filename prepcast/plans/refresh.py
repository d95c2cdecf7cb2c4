"""The coming week's forecast kept current as each day's till lines arrive.

A load reads only the lines that reached the feed on its day. Below one folder it keeps

- ``arrivals``: what each load brought, summed per trading day and slot;
- ``forecast``: the forecasts that each load added or changed, with their old values.

The last value of a slot is its forecast, so a load writes just the rows it
changes, whatever day their sales are from. What a load changes follows from the
arrivals up to it: repeated, it writes the same rows again.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepcast.functions.columns import weekday
from prepcast.operators.demand import KEY, cluster_by_series, group_recipes, slot_set, window_bounds, window_sums
from prepcast.plans.nightly import arrived_between, load_date
from prepcast.settings import DEFAULT, Settings, shared_dir
from prepcast.sources.pos import SALE_COLUMNS, drop_resends_by_hour, is_valid_line
from prepcast.sources.sinks import checkpointed, read_partitioned, replace_partitions

_SLOT = [
    T.StructField("store_id", T.LongType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("slot", T.IntegerType()),
]
_DAY = ["store_id", "product_group", "business_date"]
# Most series and weekdays that are sent to every task to select by.
MAX_BROADCAST_DAYS = 500_000
_LOAD = T.StructField("load_date", T.DateType())
ARRIVALS_SCHEMA = T.StructType([*_SLOT, T.StructField("qty", T.LongType()), _LOAD])
FORECAST_SCHEMA = T.StructType([
    *_SLOT, T.StructField("forecast_tenths", T.LongType()), T.StructField("old_tenths", T.LongType()), _LOAD])
LOG_SCHEMA = "load_date date, store_id long, product_group string, changed_slots long, moved_tenths long, forecast_tenths long"


def forecast_changes(arrivals: DataFrame, stores: DataFrame, slots: DataFrame, first: date, last: date,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Forecasts of the target week that the loads from ``first`` to ``last`` add or change.

    ``arrivals`` holds all loads up to ``last``. A slot's forecast is its mean
    demand over the trading dates of the same weekday before the target week, so each load
    adds units, dates or both to it. Loads before ``first`` count as one, the
    state that ``first`` starts from: a single night makes two rows of a slot at most.
    ``old_tenths`` is null for an added row.
    """
    target = F.lit(settings.target_week)
    before = F.lit(first - timedelta(days=1))
    known = arrivals.withColumn("load_date", F.greatest("load_date", before))
    past = F.col("business_date") < target
    # The date of the target week with the same weekday, and whether no later sales can count for it.
    same_weekday = F.date_add(target, F.pmod(F.datediff("business_date", target), F.lit(7)))
    latest = (F.datediff(target, "business_date") <= 7).cast("int")

    # At most one date for each day of the window.
    dates = known.where(past).groupBy("business_date").agg(F.min("load_date").alias("known_on"))
    dates = dates.select(F.collect_list(F.struct(
        same_weekday.alias("business_date"), F.col("known_on"), latest.alias("latest")))).scalar()

    # Stores with hours have a forecast from the start, others from their first sale.
    selling = known.where(F.col("product_group").isNotNull()).select("store_id", F.col("load_date").alias("since"))
    series = (
        stores.select("store_id", before.alias("since")).unionByName(selling)
        .groupBy("store_id").agg(F.min("since").alias("since"))
        .withColumn("product_group", F.explode(F.array(*[F.lit(group) for group in settings.groups])))
    )
    # Each of these rows stands for all slots of the slot table.
    days = checkpointed(
        series.withColumn("_dates", dates)
        .select("store_id", "product_group", "since", F.inline("_dates"))
        .groupBy(*_DAY, F.greatest("known_on", "since").alias("load_date"))
        .agg(F.count(F.lit(1)).alias("dates"), F.max("latest").alias("latest"))
    )
    sold = known.where(past & F.col("product_group").isNotNull()).withColumn("_slots", slot_set(slots))
    # Off the slot table only dates with sales count; on it the days have counted them.
    off_grid = (
        sold.where(~F.array_contains("_slots", F.struct("hour", "slot"))).groupBy(*KEY).agg(F.min("load_date").alias("load_date"))
        .select("store_id", "product_group", same_weekday.alias("business_date"), "load_date", "hour", "slot",
                F.lit(1).cast("long").alias("dates"), latest.alias("latest"))
    )
    units = sold.select("store_id", "product_group", same_weekday.alias("business_date"), "load_date", "hour", "slot", "qty")
    rows = _of_changed_days(
        days.unionByName(off_grid, allowMissingColumns=True).unionByName(units, allowMissingColumns=True),
        days.where(F.col("load_date") >= F.lit(first)),
        arrivals.where(past & F.col("product_group").isNotNull() & (F.col("load_date") >= F.lit(first))).select(
            "store_id", "product_group", same_weekday.alias("business_date")))
    # The slots of a day are added behind the shuffle, in the task that sums them.
    own = F.when(F.col("hour").isNull(), F.col("_slots")).otherwise(F.array(F.struct("hour", "slot")))
    filled = (
        cluster_by_series(rows, _DAY, days=days.count()).withColumn("_slots", slot_set(slots))
        .select(*_DAY, "load_date", "qty", "dates", "latest", F.inline(own))
    )
    so_far = Window.partitionBy(*KEY).orderBy("load_date")
    totals = (
        filled.groupBy(*KEY, "load_date")
        .agg(*[F.coalesce(total, F.lit(0)).alias(name) for name, total in (
            ("qty", F.sum("qty")), ("dates", F.sum("dates")), ("latest", F.max("latest")))])
        .select(*KEY, "load_date", F.sum("qty").over(so_far).alias("_qty"), F.sum("dates").over(so_far).alias("_dates"),
                F.max("latest").over(so_far).alias("_latest"))
        .where(F.col("_latest") == 1)
        .withColumn("forecast_tenths", F.expr("(10 * _qty) div nullif(_dates, 0)"))
        .withColumn("old_tenths", F.lag("forecast_tenths").over(so_far))
    )
    changed = ~F.col("forecast_tenths").eqNullSafe(F.col("old_tenths"))
    return totals.where(changed & (F.col("load_date") >= F.lit(first))).select(*FORECAST_SCHEMA.fieldNames())


def _of_changed_days(rows: DataFrame, *changed: DataFrame) -> DataFrame:
    """The rows of those series and weekdays that ``changed`` names. A night's few late lines
    change few forecasts, and the history of all others need not be read into a shuffle."""
    named = changed[0].select(*_DAY)
    for more in changed[1:]:
        named = named.union(more.select(*_DAY))
    named = checkpointed(named.distinct())
    if named.count() > MAX_BROADCAST_DAYS:
        return rows
    return rows.join(F.broadcast(named), _DAY, "left_semi")


def refresh_forecast(pos: DataFrame, recipes: DataFrame, stores: DataFrame, slots: DataFrame, path: str,
                     first: date, last: date, settings: Settings = DEFAULT) -> None:
    """Load the lines that arrived from ``first`` to ``last`` and bring the forecast below ``path`` up to date.

    One night is a load of one day. Several days at once give the same tables as night by
    night; use them to load history. Loads run in the order of their days.
    """
    shared_dir(pos.sparkSession)
    low, high = window_bounds([settings.target_week], settings.weeks, settings.days_after)
    window = F.col("business_date").between(F.lit(low), F.lit(high))
    lines = drop_resends_by_hour(pos.where(is_valid_line() & window & arrived_between(first, last)).select(
        *SALE_COLUMNS, load_date().alias("load_date")))
    arrived = window_sums(lines, group_recipes(recipes), ("load_date",))
    replace_partitions(arrived.select(*ARRIVALS_SCHEMA.fieldNames()), f"{path}/arrivals", ["load_date"])
    until = F.col("load_date") <= F.lit(last)
    known = read_partitioned(pos.sparkSession, f"{path}/arrivals", ARRIVALS_SCHEMA, until)
    changes = forecast_changes(known, stores, slots, first, last, settings)
    replace_partitions(changes, f"{path}/forecast", ["load_date"])


def read_forecast(spark: SparkSession, path: str) -> DataFrame:
    """The stored forecast of the target week: each slot's last value."""
    changes = read_partitioned(spark, f"{path}/forecast", FORECAST_SCHEMA)
    current = changes.groupBy(*KEY).agg(F.max_by("forecast_tenths", "load_date").alias("forecast_tenths"))
    return current.select(*KEY, weekday("business_date").alias("day_of_week"), "forecast_tenths")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """How far each load moved each series' forecast, and its total after the load."""
    moved = F.col("forecast_tenths") - F.coalesce("old_tenths", F.lit(0))
    so_far = Window.partitionBy("store_id", "product_group").orderBy("load_date")
    return (
        read_partitioned(spark, f"{path}/forecast", FORECAST_SCHEMA)
        .groupBy("load_date", "store_id", "product_group")
        .agg(F.count(F.lit(1)).alias("changed_slots"), F.sum(F.abs(moved)).alias("moved_tenths"), F.sum(moved).alias("_moved"))
        .withColumn("forecast_tenths", F.sum("_moved").over(so_far))
        .drop("_moved")
    )
