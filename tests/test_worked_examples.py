"""Small hand-made cases with values worked out by hand from the planning
rules: recipes and slots, the seasonal average, the hours factor, targets,
the ledger, ingredient shares and anomalies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from prepcast.operators.demand import sales_to_ingredients, slot_demand
from prepcast.operators.model import hours_factor
from prepcast.operators.planning import cook_target, demand_ratio, expiry_ledger, inventory_ledger
from prepcast.operators.recipes import recipe_map
from prepcast.operators.seasonal import demand_anomalies, seasonal_stats
from prepcast.plans.reports import ingredient_share, major_ingredients

T = dt.date(2016, 5, 1)
RECIPE = "recipe_line_id long, item_id long, ingredient_id long, qty_e long, qty_t long, item_name string"
CAMPAIGN = ("campaign_line_id long, item_id long, ingredient_id long, qty_e long, qty_t long, item_name string, "
            "campaign_name string")


def test_recipes_and_slot_demand(spark):
    """A campaign replaces an item's whole menu recipe; repeated lines add up;
    a sale of an unknown item adds nothing."""
    menu = spark.createDataFrame([(1, 1, 10, 1, 0, "a"), (2, 1, 10, 1, 0, "a"), (3, 1, 20, 0, 1, "a"),
                                  (4, 2, 10, 1, 0, "b")], RECIPE)
    campaign = spark.createDataFrame([(1, 2, 20, 0, 3, "b", "spring"), (2, None, 20, 0, 5, "x", "spring")],
                                     CAMPAIGN)
    recipes = recipe_map(menu, campaign)
    got = {(r.item_id, r.ingredient_id, r.product_group): r.qty for r in recipes.collect()}
    assert got == {(1, 10, "E"): 2, (1, 10, "T"): 0, (1, 20, "E"): 0, (1, 20, "T"): 1,
                   (2, 20, "E"): 0, (2, 20, "T"): 3}
    day = dt.date(2016, 4, 5)
    sales = spark.createDataFrame(
        [(1, 5, 1, day, 12, 0), (2, 5, 2, day, 12, 9), (3, 5, 1, day, 12, 10), (4, 5, 9, day, 12, 20)],
        "line_id long, store_id long, item_id long, business_date date, hour int, minute int")
    demand = slot_demand(sales_to_ingredients(sales, recipes))
    got = {(r.slot, r.product_group): r.qty for r in demand.collect()}
    assert got == {(0, "E"): 2, (0, "T"): 4, (1, "E"): 2, (1, "T"): 1}
    assert {r.day_of_week for r in demand.collect()} == {3}


def _series_rows(values, start=T, step_days=7):
    return [(T, 1, "E", start + dt.timedelta(days=step_days * i), 12, 0, (start.isoweekday() % 7) + 1, q)
            for i, q in enumerate(values)]


DEMAND = ("target_week date, store_id long, product_group string, business_date date, hour int, slot int, "
          "day_of_week int, qty long")


def test_seasonal_average_truncates_and_slides(spark):
    rows = _series_rows([2] + [0] * 13 + [7], start=dt.date(2016, 1, 3))
    stats = seasonal_stats(spark.createDataFrame(rows, DEMAND), 14).orderBy("business_date").collect()
    avg = [r.avg_tenths for r in stats]
    assert (avg[0], avg[1], avg[2], avg[13], avg[14]) == (20, 10, 6, 1, 5)


STORES = [(1, 11, 3, 22, 0), (2, 11, 3, 23, 5), (3, 11, 3, 2, 5)]
FACTORS = [  # store, hour, slot, as written, corrected, open
    (1, 11, 2, 97, 97, False), (1, 11, 3, 7800, 7800, True), (1, 22, 0, 7800, 7800, True),
    (1, 22, 1, 7800, 390, False), (1, 22, 4, 390, 390, False), (2, 23, 4, 390, 7800, True),
    (3, 23, 5, 7800, 7800, True), (3, 1, 0, 97, 7800, True), (3, 2, 4, 3, 7800, True),
    (3, 6, 0, 3, 3, False), (3, 9, 0, 97, 97, False),
]


@pytest.mark.parametrize("rule,column", [("as_written", 3), ("corrected", 4)])
def test_hours_factor(spark, rule, column):
    stores = spark.createDataFrame(STORES, "store_id long, open_hour int, open_slot int, close_hour int, "
                                           "close_slot int").withColumn("overnight", F.col("close_hour") < 9)
    forecast = spark.createDataFrame([(s, h, k, 10) for s, h, k, *_ in FACTORS],
                                     "store_id long, hour int, slot int, forecast_tenths long")
    got = {(r.store_id, r.hour, r.slot): (r.factor_bp, r.is_open)
           for r in hours_factor(forecast, stores, 0.78, rule).collect()}
    assert got == {(f[0], f[1], f[2]): (f[column], f[5]) for f in FACTORS}


def _aligned(spark, a, q, f=7800):
    den = [2 * sum(a[max(0, i - 2):i + 1]) for i in range(len(a))]
    rows = [(T, 1, "E", T, 12, i, a[i], den[i], f, q[i]) for i in range(len(a))]
    return spark.createDataFrame(rows, "target_week date, store_id long, product_group string, "
                                       "business_date date, hour int, slot int, forecast_tenths long, "
                                       "denominator long, factor_bp long, qty long")


def test_targets_and_ratio(spark):
    """Only the revision is capped at slot 2; both are capped at slot 3,
    where the ratio is a tie rounded up."""
    aligned = _aligned(spark, [10, 20, 30, 40, 50, 10, 10, 10], [1, 2, 3, 9, 0, 0, 0, 0])
    targets = {r.slot: (r.target_u, r.retarget_u) for r in cook_target(aligned, 1).collect()}
    ratios = {r.slot: r.ratio_bp for r in demand_ratio(aligned, 1).collect()}
    assert targets[2] == (546000, 700000) and ratios[2] == 7644
    assert targets[3] == (300000, 300000) and ratios[3] == 8327


LEDGER = [  # target_u, retarget_u, qty -> cook, on_hand, top_up, carry, short
    (50000, 0, 0, 0, 0, 0, 0, 0), (78000, 0, 0, 1, 1, 0, 1, 0), (500000, 300000, 2, 8, 9, 0, 7, 0),
    (300000, 600000, 14, 0, 7, 0, 0, 7), (250000, 400000, 9, 4, 4, 8, 3, 0), (400000, 0, 12, 1, 4, 4, 0, 4),
    (600000, 0, 1, 8, 8, 0, 7, 0), (0, 0, 1, 0, 7, 0, 6, 0), (0, 0, 1, 0, 6, 0, 5, 0),
]


def _targets(spark):
    rows = [(T, 1, "E", T, 12, i, t, r, q) for i, (t, r, q, *_) in enumerate(LEDGER)]
    return spark.createDataFrame(rows, "target_week date, store_id long, product_group string, "
                                       "business_date date, hour int, slot int, target_u long, "
                                       "retarget_u long, qty long")


def test_ledger(spark):
    plan = inventory_ledger(_targets(spark), 4).orderBy("slot").collect()
    assert [(r.cook, r.on_hand, r.top_up, r.carry, r.short) for r in plan] == [row[3:] for row in LEDGER]
    cooked, topped = sum(r.cook for r in plan), sum(r.top_up for r in plan)
    demanded, short = sum(r.qty for r in plan), sum(r.short for r in plan)
    assert (cooked, topped, demanded, short, plan[-1].carry) == (22, 12, 40, 11, 5)
    assert cooked + topped == demanded - short + plan[-1].carry


def test_expiry_ledger_discards_old_stock(spark):
    """Stock lasts three slots: of 8 units made in the first, one sold in each,
    the 5 left at the end of the third are waste."""
    rows = [(T, 1, "E", T, 12, slot, target, 0, 1) for slot, target in enumerate([400_000, 0, 0])]
    plan = expiry_ledger(spark.createDataFrame(rows, _targets(spark).schema), 4, 3).orderBy("slot").collect()
    assert [(r.cook + r.top_up, r.carry, r.waste) for r in plan] == [(8, 7, 0), (0, 6, 0), (0, 0, 5)]


def test_ingredient_share_and_major_ingredients(spark):
    usage = [(10001, 16033), (10004, 5510), (10005, 27542), (10006, 19572), (10007, 411), (10012, 1083),
             (10018, 3744), (10023, 14036), (10030, 7669)]
    df = spark.createDataFrame([(1, i, q) for i, q in usage], "store_id long, ingredient_id long, qty long")
    shares = {r.ingredient_id: r.share_pct for r in ingredient_share(df).collect()}
    assert shares == {10001: 16, 10004: 5, 10005: 28, 10006: 20, 10007: 0, 10012: 1, 10018: 3, 10023: 14,
                      10030: 8}
    kept = {r.ingredient_id for r in major_ingredients(ingredient_share(df)).collect()}
    assert kept == {10001, 10004, 10005, 10006, 10018, 10023, 10030}
    empty = spark.createDataFrame([(2, 10001, 0)], "store_id long, ingredient_id long, qty long")
    assert ingredient_share(empty).first().share_pct is None


def test_anomaly_needs_three_deviations(spark):
    """History 1, 3, 1, 3 has mean 2 and deviation 1: 5 is within three
    deviations, 6 is not."""
    calm = _series_rows([1, 3, 1, 3, 5])
    odd = [(T, 2, "E", d, h, s, w, q) for (_, _, _, d, h, s, w, q) in _series_rows([1, 3, 1, 3, 6])]
    flagged = demand_anomalies(spark.createDataFrame(calm + odd, DEMAND), k=3, min_obs=4).collect()
    assert [(r.store_id, r.qty) for r in flagged] == [(2, 6)]


def test_sums_keep_the_dates_of_lines_without_a_recipe(spark):
    """Made-up lines: store 1 sells a recipe item twice in one slot, stores 2 and 3
    only an item without a recipe. Only store 1 has demand, but all dates count."""
    from prepcast.operators.demand import date_set, demand_of_sums, window_sums

    recipes = spark.createDataFrame([(11, 1, "E", 2), (11, 4, "E", 1), (11, 1, "T", 0)],
                                    "item_id long, ingredient_id long, product_group string, qty long")
    day = dt.date(2016, 4, 20)
    lines = spark.createDataFrame(
        [(1, 1, 11, day, 10, 1), (2, 1, 11, day, 10, 9), (3, 2, 99, day, 10, 1), (4, 3, 99, dt.date(2016, 4, 21), 9, 0)],
        "line_id long, store_id long, item_id long, business_date date, hour int, minute int")
    sums = window_sums(lines, recipes)
    assert sums.count() == 5
    got = sorted((r.store_id, r.product_group, r.hour, r.slot, r.qty) for r in demand_of_sums(sums).collect())
    assert got == [(1, "E", 10, 0, 6), (1, "T", 10, 0, 0)]
    assert spark.range(1).select(date_set(sums).alias("d")).first().d == [day, dt.date(2016, 4, 21)]
