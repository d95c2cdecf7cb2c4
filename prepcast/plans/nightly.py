"""Slot demand kept up to date night by night, as each day's till lines arrive.

A load reads only the lines that reached the feed on its day, whatever day they
were sold on. Below one folder it keeps

- ``arrivals``: units per slot that each load brought, by trading day and load;
- ``demand``: the sum of all arrivals, by trading day; a load rewrites the days it touches;
- ``log``: what each load changed.

A load replaces its own arrivals and derives the rest from them, so it can be
repeated, or run again after a failure, without counting a line twice.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepcast.functions.columns import slot_of, weekday
from prepcast.functions.joins import broadcast_bounded
from prepcast.operators.demand import DEMAND_COLUMNS, KEY, MAX_BROADCAST_RECIPES, VALID_LINES_STEP
from prepcast.operators.recipes import RECIPE_MAP_STEP
from prepcast.settings import shared_dir
from prepcast.sources.pos import drop_resends, is_valid_line
from prepcast.sources.sinks import read_partitioned, replace_partitions
from prepcast.sqltext import with_steps

_SLOT = [
    T.StructField("store_id", T.LongType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("slot", T.IntegerType()),
]
_DAY, _LOAD = T.StructField("business_date", T.DateType()), T.StructField("load_date", T.DateType())
ARRIVALS_SCHEMA = T.StructType([*_SLOT, T.StructField("qty", T.LongType()), T.StructField("lines", T.LongType()), _DAY, _LOAD])
DEMAND_SCHEMA = T.StructType([
    *_SLOT, T.StructField("day_of_week", T.IntegerType()), T.StructField("qty", T.LongType()), _DAY])
LOG_SCHEMA = T.StructType([
    _LOAD, T.StructField("store_id", T.LongType()), _DAY, T.StructField("lines", T.LongType()),
    T.StructField("qty_added", T.LongType()), T.StructField("qty_total", T.LongType())])


def load_date() -> Column:
    """The UTC date on which a line reached the feed, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))


def _start_of(day: date) -> Column:
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * 86400))


def arrived_between(first: date, last: date) -> Column:
    """Whether a line's :func:`load_date` is within ``[first, last]``, as a filter that scans can use."""
    return (F.col("received_at") >= _start_of(first)) & (F.col("received_at") < _start_of(last + timedelta(days=1)))


def arrivals(pos: DataFrame, recipes: DataFrame, first: date, last: date) -> DataFrame:
    """Units and lines per load and slot of the valid lines that arrived from ``first`` to ``last``.

    A line is counted with one of its recipe rows, so the lines add up over groups and slots.
    """
    lines = drop_resends(pos.where(is_valid_line() & arrived_between(first, last)).select(
        "line_id", "store_id", "item_id", "business_date", "hour", "minute", load_date().alias("load_date")))
    row = F.row_number().over(Window.partitionBy("item_id").orderBy("product_group", "ingredient_id"))
    marked = recipes.select("item_id", "product_group", "qty", (row == 1).cast("long").alias("lines"))
    return (
        lines.join(broadcast_bounded(marked, MAX_BROADCAST_RECIPES), "item_id")
        .groupBy("load_date", "store_id", "product_group", "business_date", "hour", slot_of("minute").alias("slot"))
        .agg(F.sum("qty").cast("long").alias("qty"), F.sum("lines").alias("lines"))
    )


def load_demand(pos: DataFrame, recipes: DataFrame, path: str, first: date, last: date) -> None:
    """Load the lines that arrived from ``first`` to ``last`` into the tables below ``path``.

    One night is a load of one day. Several days at once give the same tables as
    night by night; use them to load history. Loads run in the order of their days.
    """
    spark = pos.sparkSession
    shared_dir(spark)
    new = arrivals(pos, recipes, first, last).select(*ARRIVALS_SCHEMA.fieldNames()).checkpoint()
    # Trading days, not sales: as many as the lines are late, or the history is long.
    days = [row[0] for row in new.select("business_date").distinct().collect()]
    if not days:
        return
    replace_partitions(new, f"{path}/arrivals", ["business_date", "load_date"])
    known = read_partitioned(spark, f"{path}/arrivals", ARRIVALS_SCHEMA, F.col("business_date").isin(days))
    demand = known.groupBy(*KEY).agg(F.sum("qty").alias("qty")).withColumn("day_of_week", weekday("business_date"))
    replace_partitions(demand.select(*DEMAND_SCHEMA.fieldNames()), f"{path}/demand", ["business_date"])

    so_far = Window.partitionBy("store_id", "business_date").orderBy("load_date")
    log = (
        known.groupBy("load_date", "store_id", "business_date")
        .agg(F.sum("lines").alias("lines"), F.sum("qty").alias("qty_added"))
        .withColumn("qty_total", F.sum("qty_added").over(so_far))
        .where(F.col("load_date").between(F.lit(first), F.lit(last)))
    )
    replace_partitions(log.select(*LOG_SCHEMA.fieldNames()), f"{path}/log", ["load_date"])


def read_demand(spark: SparkSession, path: str) -> DataFrame:
    """The stored slot demand of all trading days."""
    return read_partitioned(spark, f"{path}/demand", DEMAND_SCHEMA).select(*DEMAND_COLUMNS)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """What each load changed, per store and trading day."""
    return read_partitioned(spark, f"{path}/log", LOG_SCHEMA)


# Reference SQL ---------------------------------------------------------------

ARRIVED_STEP = ("arrived", """
SELECT CAST(to_timestamp(epoch(v.received_at)) AT TIME ZONE 'UTC' AS DATE) AS load_date, v.line_id, v.store_id,
       v.business_date, v.hour, v.minute, r.product_group, r.qty
FROM valid_lines v JOIN recipes r ON r.item_id = v.item_id
""")
NIGHTLY_DEMAND_LOAD_SQL = with_steps([VALID_LINES_STEP, RECIPE_MAP_STEP, ARRIVED_STEP], """
SELECT load_date, store_id, business_date, lines, qty_added,
       CAST(SUM(qty_added) OVER (PARTITION BY store_id, business_date ORDER BY load_date) AS BIGINT) AS qty_total
FROM (SELECT load_date, store_id, business_date, COUNT(DISTINCT line_id) AS lines, CAST(SUM(qty) AS BIGINT) AS qty_added
      FROM arrived GROUP BY ALL)
""")
ALL_DEMAND_SQL = with_steps([VALID_LINES_STEP, RECIPE_MAP_STEP, ARRIVED_STEP], """
SELECT store_id, product_group, business_date, hour, CAST(minute // 10 AS INTEGER) AS slot,
       CAST(dayofweek(business_date) + 1 AS INTEGER) AS day_of_week, CAST(SUM(qty) AS BIGINT) AS qty
FROM arrived GROUP BY ALL
""")
