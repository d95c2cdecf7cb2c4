"""Laws the planning jobs keep on the test tables: gap filling keeps totals,
five-minute demand adds up to ten-minute demand, the ledgers conserve units,
and the partition count does not change a result."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from prepcast import jobs
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_gap_filling_keeps_totals(spark, scale):
    root = data_dir(scale)
    key = ["store_id", "product_group", "business_date"]
    filled = jobs.fill_slot_gaps(spark, root).groupBy(*key).agg(F.sum("qty").alias("filled"))
    sold = jobs.slot_demand(spark, root).groupBy(*key).agg(F.sum("qty").alias("sold"))
    # A day on which a series sold nothing holds only zero rows after filling.
    joined = filled.join(sold, key, "full")
    assert joined.where(F.coalesce("filled", F.lit(0)) != F.coalesce("sold", F.lit(0))).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_five_minute_demand_adds_up(spark, scale):
    root = data_dir(scale)
    five = (jobs.actuals_five_minute(spark, root)
            .groupBy("store_id", "product_group", "business_date", "hour", F.floor(F.col("slot5") / 2).alias("slot"))
            .agg(F.sum("qty").alias("five")))
    ten = jobs.slot_demand(spark, root).where(F.col("business_date").between("2016-05-01", "2016-05-08"))
    key = ["store_id", "product_group", "business_date", "hour", "slot"]
    joined = five.join(ten.select(*key, "qty"), key, "full")
    assert joined.where(~F.coalesce(F.col("five").cast("long") == F.col("qty"), F.lit(False))).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_ledgers_conserve_units(spark, scale):
    root = data_dir(scale)
    series = ["store_id", "product_group"]
    order = Window.partitionBy(*series).orderBy(F.col("business_date").desc(), F.col("hour").desc(),
                                                F.col("slot").desc())
    for plan, waste in ((jobs.inventory_ledger(spark, root), F.lit(0)), (jobs.expiry_ledger(spark, root), F.col("waste"))):
        last = plan.withColumn("_r", F.row_number().over(order)).where("_r = 1").select(*series, "carry")
        sums = plan.groupBy(*series).agg(
            F.sum(F.col("cook") + F.col("top_up")).alias("made"),
            F.sum(F.col("qty") - F.col("short") + waste).alias("used"))
        bad = sums.join(last, series).where(F.col("made") != F.col("used") + F.col("carry"))
        assert bad.count() == 0


def test_partition_count_does_not_matter(spark):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.inventory_ledger(spark, root).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = jobs.inventory_ledger(spark, root).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    key = ["store_id", "product_group", "business_date", "hour", "slot"]
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def test_sweep_at_the_planning_coefficient_matches_the_plan(spark):
    root = data_dir("sf0.001")
    sweep = jobs.coefficient_sweep(spark, root).where(F.col("coefficient") == 0.78)
    plan = jobs.weekly_plan(spark, root).groupBy("product_group").agg(
        F.sum("qty").alias("demand"), F.sum("cook").alias("cooked"), F.sum("top_up").alias("topped_up"),
        F.sum("short").alias("short"))
    got = {r.product_group: tuple(r)[2:] for r in sweep.collect()}
    want = {r.product_group: tuple(r)[1:] for r in plan.collect()}
    assert got == want
    assert jobs.coefficient_sweep(spark, root).select("coefficient").distinct().count() == 5


def test_backtest_week_of_the_plan_equals_the_error_report(spark):
    root = data_dir("sf0.001")
    backtest = jobs.rolling_backtest(spark, root)
    latest = backtest.where(F.col("target_week") == "2016-05-01").drop("target_week")
    report = jobs.forecast_error_report(spark, root)
    assert latest.exceptAll(report).count() == 0 and report.exceptAll(latest).count() == 0
    assert backtest.select("target_week").distinct().count() == 5


@pytest.mark.parametrize("scale", SCALES)
def test_week_ahead_forecast_ignores_sales_of_the_week(spark, scale):
    """Lines dated from the target week on are moved to an item without a
    recipe, which keeps the calendar and the lines but empties their demand:
    the target week's forecast must not change."""
    from prepcast.operators.seasonal import target_week_rows
    from prepcast.plans.weekly import Inputs, demand_tables, forecast_rows
    from prepcast.settings import DEFAULT

    inputs = Inputs.read(spark, data_dir(scale))
    ids = (inputs.pos_lines.select("item_id").unionByName(inputs.menu_lines.select("item_id"))
           .unionByName(inputs.campaign_lines.select("item_id")))
    no_recipe = ids.agg(F.max("item_id") + 1).first()[0]
    changed = Inputs(
        inputs.pos_lines.withColumn(
            "item_id",
            F.when((F.col("business_date") >= F.lit(DEFAULT.target_week)) & F.col("item_id").isNotNull(),
                   F.lit(no_recipe)).otherwise(F.col("item_id"))),
        inputs.menu_lines, inputs.campaign_lines, inputs.slot_grid, inputs.store_hours_raw,
        inputs.weekday_slot_grid)
    # Stores must not depend on week-T sales either: both runs take them from the hours file.
    stores = inputs.stores
    cols = ["store_id", "product_group", "business_date", "hour", "slot", "forecast_tenths"]

    def forecast(i):
        t = demand_tables(i, DEFAULT, stores=stores)
        return target_week_rows(forecast_rows(t.demand, DEFAULT)).select(*cols)

    a, b = forecast(inputs), forecast(changed)
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
