"""Dense demand on made-up series: its tasks stay small, and its running totals equal sums over each frame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from prepcast.operators.demand import DAYS_PER_PART, demand_of_sums, fill_slot_gaps, group_recipes, window_sales, window_sums
from prepcast.operators.seasonal import seasonal_stats

WEEK = dt.date(2016, 5, 1)
DEMAND = "target_week date, store_id long, product_group string, business_date date, hour int, slot int, day_of_week int, qty long"


def test_tasks_fill_no_more_the_more_stores_there_are(spark):
    days = [WEEK - dt.timedelta(days=d) for d in range(98)]
    stores = 9 * DAYS_PER_PART // len(days)
    series = spark.range(stores).select(F.lit(WEEK).alias("target_week"), F.col("id").alias("store_id"), F.lit("E").alias("product_group"))
    # Store 1 sold twice in a slot of the table, and once in one that is not in it.
    sold = [(WEEK, 1, "E", days[3], 10, slot, 5, qty) for slot, qty in ((0, 2), (0, 3), (4, 7))]
    one = spark.range(1)
    filled = fill_slot_gaps(
        series, one.select(F.array(*map(F.lit, days))).scalar(),
        one.select(F.array(F.struct(F.lit(10).alias("hour"), F.lit(0).alias("slot")))).scalar(), spark.createDataFrame(sold, DEMAND))
    parts = filled.groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(row["count"] for row in parts) == stores * len(days) + 1
    found = filled.where("qty > 0").select("store_id", "business_date", "hour", "slot", "qty").collect()
    assert sorted(map(tuple, found)) == [(1, days[3], 10, 0, 5), (1, days[3], 10, 4, 7)]


def test_statistics_equal_those_of_each_frame(spark):
    quantities = [3, None, 0, 7, 7, None, 1, 12, 5]
    rows = [(WEEK, 1, "E", WEEK + dt.timedelta(weeks=k), 10, 0, 1, qty) for k, qty in enumerate(quantities)]
    frame = Window.orderBy("business_date").rowsBetween(-2, 0)
    stats = seasonal_stats(spark.createDataFrame(rows, DEMAND), 3)
    assert "specifiedwindowframe(RowFrame, -2" not in stats._jdf.queryExecution().optimizedPlan().toString()
    for row in stats.select("*", F.avg("qty").over(frame).alias("mean"), F.var_pop("qty").over(frame).alias("var")).collect():
        assert abs(row["qty_mean"] - row["mean"]) < 1e-9 and abs(row["qty_var"] - row["var"]) < 1e-9
        assert row["avg_tenths"] == int(10 * row["mean"] + 1e-9)


def test_lines_are_shuffled_once_for_slot_sums(spark):
    """Made-up lines, one of them sent twice: the shuffle that drops the copy also serves the sums per slot."""
    day = dt.date(2016, 4, 20)
    lines = [(1, 1, 11, day, 10, 1), (1, 1, 11, day, 10, 1), (2, 1, 11, day, 10, 9), (3, 1, 99, day, 11, 0)]
    pos = spark.createDataFrame(lines, "line_id long, store_id long, item_id long, business_date date, hour int, minute int")
    recipes = spark.createDataFrame([(11, 1, "E", 2), (11, 4, "E", 1), (11, 1, "T", 5)],
                                    "item_id long, ingredient_id long, product_group string, qty long")
    assert window_sums(window_sales(pos), recipes)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    sums = window_sums(window_sales(pos), group_recipes(recipes))
    assert sorted(demand_of_sums(sums).select("product_group", "hour", "slot", "qty").collect()) == [("E", 10, 0, 6), ("T", 10, 0, 10)]
    assert sums.where("product_group is null").select("business_date", "hour").collect() == [(day, 11)]
