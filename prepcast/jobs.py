"""Runnable jobs: one function per named query, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the input tables, one Parquet file each.
Jobs that write tables put them in a new folder below the cluster's shared
``spark.checkpoint.dir`` and return what they wrote, read back. All other
jobs return a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepcast.operators import demand as dm
from prepcast.operators import model as mo
from prepcast.operators import planning as pl
from prepcast.operators import recipes as rc
from prepcast.operators import regression as rg
from prepcast.operators import seasonal as se
from prepcast.plans import kitchen as kt
from prepcast.plans import nightly as nl
from prepcast.plans import orders as od
from prepcast.plans import refresh as rf
from prepcast.plans import reports as rp
from prepcast.plans import stored as st
from prepcast.plans import tuning as tu
from prepcast.plans.weekly import (
    MODEL_COLUMNS, PLAN_COLUMNS, Inputs, build_model, candidate_sums, demand_tables, forecast_rows,
)
from prepcast.plans.weekly import plan_production as plan_from_model
from prepcast.settings import DEFAULT, run_dir
from prepcast.sources import pos as ps
from prepcast.sources.sinks import (
    checkpointed, export_table, read_model as read_stored_model, read_partitioned, replace_partitions, write_model as store_model,
)
from prepcast.sources.store_hours import parse_store_hours
from prepcast.sources.tables import read_table

S = DEFAULT
KEY = dm.KEY
DEMAND_OUT = dm.DEMAND_COLUMNS
FORECAST_OUT = [*KEY, "day_of_week", "forecast_tenths"]


def _inputs(spark: SparkSession, root: str) -> Inputs:
    return Inputs.read(spark, root)


def _tables(spark: SparkSession, root: str, by_ingredient: bool = False):
    """Inputs, stores and demand tables. Jobs that read the dense demand in several branches, such as
    a model and its actuals, fill it for each from the stored sums: that costs less than storing it."""
    inputs = _inputs(spark, root)
    stores = inputs.stores
    return inputs, stores, demand_tables(inputs, S, stores=stores, by_ingredient=by_ingredient)


def _forecast(spark: SparkSession, root: str) -> DataFrame:
    _, _, t = _tables(spark, root)
    return forecast_rows(t.demand, S)


def _model(spark: SparkSession, root: str) -> DataFrame:
    _, stores, t = _tables(spark, root)
    return build_model(t.demand, stores, S)


def _aligned(spark: SparkSession, root: str) -> DataFrame:
    _, stores, t = _tables(spark, root)
    model = build_model(t.demand, stores, S)
    return pl.align_forecast_actuals(model, pl.target_week_actuals(t.demand))


def _targets(spark: SparkSession, root: str) -> DataFrame:
    return pl.cook_target(_aligned(spark, root).drop(*se.DISPERSION), S.lead)


# Feed and dimensions ------------------------------------------------------------

def ingest_pos_lines(spark: SparkSession, root: str) -> DataFrame:
    """Validate the till feed, drop resends, quarantine rejects and store clean
    lines partitioned by business date; returns the stored clean lines."""
    out = run_dir(spark, "ingest")
    ps.ingest_pos_lines(read_table(spark, root, "pos_lines"), f"{out}/clean", f"{out}/quarantine")
    return ps.read_clean_lines(spark, f"{out}/clean")


def quarantined_pos_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejected till lines with the reason, each line once."""
    return ps.quarantined_lines(read_table(spark, root, "pos_lines")).select(*ps.QUARANTINE_COLUMNS)


def load_store_hours(spark: SparkSession, root: str) -> DataFrame:
    """The store dimension parsed from the raw store-hours lines."""
    return parse_store_hours(read_table(spark, root, "store_hours_raw"))


def stores_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stores with hours and no valid line in the model window."""
    inputs = _inputs(spark, root)
    lo, hi = dm.window_bounds([S.target_week], S.weeks, S.days_after)
    window = inputs.pos_lines.where(ps.is_valid_line() & F.col("business_date").between(F.lit(lo), F.lit(hi)))
    return rp.stores_without_sales(inputs.stores, window)


def calendar_gap_dates(spark: SparkSession, root: str) -> DataFrame:
    """Window dates on which no store has a valid line."""
    pos = read_table(spark, root, "pos_lines")
    lo, hi = dm.window_bounds([S.target_week], S.weeks, S.days_after)
    dated = pos.where(ps.is_valid_line() & F.col("business_date").between(F.lit(lo), F.lit(hi)))
    return rp.calendar_gap_dates(dm.date_set(dated), lo, hi, spark)


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid and late lines per store and day, with the largest delay."""
    return rp.late_line_report(read_table(spark, root, "pos_lines"))


def resent_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct lines and resent copies per store and day."""
    return rp.resent_line_report(read_table(spark, root, "pos_lines")).select(
        "store_id", "business_date", "rows", "lines", "resent")


def unmatched_item_sales(spark: SparkSession, root: str) -> DataFrame:
    """Window lines per store and item whose item has no recipe."""
    inputs = _inputs(spark, root)
    lines = dm.window_sales(inputs.pos_lines, [S.target_week], S.weeks, S.days_after)
    return rp.unmatched_item_sales(lines, inputs.menu_lines, inputs.campaign_lines)


# Recipes ---------------------------------------------------------------------------

def recipe_totals(spark: SparkSession, root: str) -> DataFrame:
    """Regular recipe lines summed per item and ingredient."""
    return rc.recipe_totals(read_table(spark, root, "menu_lines"))


def menu_without_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Regular recipe lines of items no campaign replaces."""
    return rc.menu_without_campaign(read_table(spark, root, "menu_lines"), read_table(spark, root, "campaign_lines"))


def recipe_map(spark: SparkSession, root: str) -> DataFrame:
    """Effective recipes per item, ingredient and product group."""
    return _inputs(spark, root).recipes


# Demand ----------------------------------------------------------------------------

def sales_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines of the model window, once each."""
    return dm.window_sales(read_table(spark, root, "pos_lines"), [S.target_week], S.weeks, S.days_after)


def slot_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Trading dates of the window crossed with every slot."""
    inputs = _inputs(spark, root)
    lo, hi = dm.window_bounds([S.target_week], S.weeks, S.days_after)
    dated = inputs.pos_lines.where(ps.is_valid_line() & F.col("business_date").between(F.lit(lo), F.lit(hi)))
    return dm.slot_calendar(dated, inputs.slot_grid)


def sales_on_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines of any date whose business date is a calendar date."""
    inputs = _inputs(spark, root)
    lo, hi = dm.window_bounds([S.target_week], S.weeks, S.days_after)
    valid = inputs.pos_lines.where(ps.is_valid_line())
    dated = valid.where(F.col("business_date").between(F.lit(lo), F.lit(hi)))
    has_slots = inputs.slot_grid.where(F.col("hour").isNotNull() & F.col("slot").isNotNull()).select(
        F.count(F.lit(1)) > 0).scalar()
    dates = dm.date_set(dated)
    lines = valid.where(F.array_contains(dates, F.col("business_date")) & has_slots)
    return ps.drop_resends(lines.select(*ps.SALE_COLUMNS))


def sales_to_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """Each window line expanded into its recipe rows."""
    _, _, t = _tables(spark, root)
    return t.ingredient_lines


def slot_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units per store, group, date and ten-minute slot, with the weekday."""
    _, _, t = _tables(spark, root)
    return dm.slot_demand(t.ingredient_lines)


# Nights that a nightly job loads one by one, after the history before them.
NIGHTS = 3


def _loads(pos: DataFrame) -> list[tuple[date, date]]:
    """First and last day of each load that brings in all of ``pos``: the history, then the last nights."""
    first, last = pos.select(F.min(nl.load_date()), F.max(nl.load_date())).first()
    if first is None:
        return []
    nights = [last - timedelta(days=k) for k in range(NIGHTS - 1, -1, -1)]
    return [(min(first, nights[0]), nights[0] - timedelta(days=1)), *[(night, night) for night in nights]]


def nightly_demand_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads all till lines into the stored slot demand below ``out`` (by default a new
    folder) in order of arrival, the last nights one by one; returns the log of the loads."""
    inputs = _inputs(spark, root)
    out = out or run_dir(spark, "nightly")
    loads = _loads(inputs.pos_lines)
    for first, last in loads:
        nl.load_demand(inputs.pos_lines, inputs.recipes, out, first, last)
    return nl.read_log(spark, out) if loads else spark.createDataFrame([], nl.LOG_SCHEMA)


def nightly_forecast_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Brings the stored forecast of the target week below ``out`` (by default a new folder)
    up to date with all till lines in order of arrival, the last nights one by one;
    returns how far each load moved each series."""
    inputs = _inputs(spark, root)
    out = out or run_dir(spark, "refresh")
    loads = _loads(inputs.pos_lines)
    for first, last in loads:
        rf.refresh_forecast(inputs.pos_lines, inputs.recipes, inputs.stores, inputs.slot_grid, out, first, last, S)
    return rf.read_log(spark, out) if loads else spark.createDataFrame([], rf.LOG_SCHEMA)


def ingredient_slot_demand(spark: SparkSession, root: str) -> DataFrame:
    """Raw-ingredient units per store, ingredient, date and slot."""
    _, _, t = _tables(spark, root)
    return dm.ingredient_slot_demand(t.ingredient_lines)


def fill_slot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Dense demand: every series on every calendar slot, plus off-grid rows."""
    _, _, t = _tables(spark, root)
    return t.demand.select(*DEMAND_OUT)


def off_grid_sales(spark: SparkSession, root: str) -> DataFrame:
    """Slot demand outside the slot table."""
    inputs, _, t = _tables(spark, root)
    return dm.off_grid_demand(dm.slot_demand(t.ingredient_lines), inputs.slot_grid)


def weekday_skeleton_rows(spark: SparkSession, root: str) -> DataFrame:
    """Zero rows around the target week from the weekday slot table."""
    inputs, _, t = _tables(spark, root)
    return dm.weekday_skeleton_rows(t.series, t.dates, inputs.weekday_slot_grid).select(*DEMAND_OUT)


def actuals_five_minute(spark: SparkSession, root: str) -> DataFrame:
    """Target-week units per five-minute slot."""
    _, _, t = _tables(spark, root)
    return dm.actuals_five_minute(t.ingredient_lines, S.target_week)


def _five_minute(spark: SparkSession, root: str) -> DataFrame:
    _, _, t = _tables(spark, root)
    actuals = dm.assign_target_weeks(dm.actuals_five_minute(t.ingredient_lines, S.target_week), [S.target_week])
    return dm.fill_five_minute_gaps(t.series, t.dates, t.slots, actuals)


FIVE_OUT = ["store_id", "product_group", "business_date", "hour", "slot5", "day_of_week", "qty"]


def fill_five_minute_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Target-week five-minute actuals on a dense grid."""
    return _five_minute(spark, root).select(*FIVE_OUT)


def refresh_five_minute_actuals(spark: SparkSession, root: str, out: str | None = None,
                                store_ids: list[int] | None = None) -> DataFrame:
    """Stores the dense five-minute actuals per store below ``out`` (by default a new
    folder), replacing all stores or those in ``store_ids``; returns the whole stored table."""
    from pyspark.sql import types as T

    out = out or run_dir(spark, "actuals5")
    chosen = F.lit(True) if store_ids is None else F.col("store_id").isin(store_ids)
    actuals = _five_minute(spark, root).select(*FIVE_OUT).where(chosen)
    replace_partitions(actuals, f"{out}/actuals5", ["store_id"], chosen)
    schema = T.StructType([
        T.StructField("store_id", T.LongType()), T.StructField("product_group", T.StringType()),
        T.StructField("business_date", T.DateType()), T.StructField("hour", T.IntegerType()),
        T.StructField("slot5", T.IntegerType()), T.StructField("day_of_week", T.IntegerType()),
        T.StructField("qty", T.LongType()),
    ])
    return read_partitioned(spark, f"{out}/actuals5", schema)


def ingredient_usage(spark: SparkSession, root: str) -> DataFrame:
    """Units per store and ingredient over the window."""
    _, _, t = _tables(spark, root)
    return rp.ingredient_usage(t.ingredient_lines)


def ingredient_share(spark: SparkSession, root: str) -> DataFrame:
    """Whole-percent share of each ingredient in its store's usage."""
    return rp.ingredient_share(ingredient_usage(spark, root))


def major_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """Ingredients of at least three percent of a store's usage."""
    return rp.major_ingredients(ingredient_share(spark, root))


# Seasonal statistics and forecast -------------------------------------------------

def seasonal_average(spark: SparkSession, root: str) -> DataFrame:
    """Truncated 14-week same-weekday mean per demand row, in tenths."""
    _, _, t = _tables(spark, root)
    return se.seasonal_stats(t.demand, S.weeks).select(*DEMAND_OUT, "avg_tenths")


def seasonal_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Mean, deviation and variance of demand over each row's frame."""
    _, _, t = _tables(spark, root)
    return se.seasonal_stats(t.demand, S.weeks).select(*KEY, "qty_mean", "qty_std", "qty_var")


def demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Demand rows around the target week with their averages."""
    _, _, t = _tables(spark, root)
    return se.demand_profile(se.seasonal_stats(t.demand, S.weeks)).select(*DEMAND_OUT, "avg_tenths")


def persist_profile(spark: SparkSession, root: str, out: str | None = None,
                    store_ids: list[int] | None = None) -> DataFrame:
    """Stores the profile per store below ``out`` (by default a new folder),
    replacing all stores or those in ``store_ids``; returns the rows written."""
    out = out or run_dir(spark, "profile")
    _, _, tables = _tables(spark, root)
    demand = st.write_demand(tables, f"{out}/demand", S, store_ids)
    return st.write_profile(demand, f"{out}/profile", S, store_ids).select(*DEMAND_OUT, "avg_tenths")


def week_ahead_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Profile averages moved seven days forward."""
    return _forecast(spark, root).select(*FORECAST_OUT)


def next_week_slot_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Slot forecast of every series for the target week."""
    return se.target_week_rows(_forecast(spark, root)).select(*FORECAST_OUT)


def ingredient_order_list(spark: SparkSession, root: str) -> DataFrame:
    """Units of each raw ingredient every store must order for the target week."""
    _, _, t = _tables(spark, root, by_ingredient=True)
    week = se.target_week_rows(forecast_rows(t.demand, S))
    return od.ingredient_order_list(week, t.ingredient_sums, read_table(spark, root, "ingredients"), S.target_week)


def demand_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Demand rows far from their same-weekday history."""
    _, _, t = _tables(spark, root)
    return se.demand_anomalies(t.demand).select(*KEY, "qty", "n", "s", "ss")


def forecast_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Target-week forecast against actual demand, per series."""
    _, _, t = _tables(spark, root)
    forecast = se.target_week_rows(forecast_rows(t.demand, S))
    actuals = se.target_week_rows(t.demand)
    return rp.forecast_error_report(forecast, actuals).select(
        "store_id", "product_group", "slots", "forecast_tenths", "actual_tenths", "abs_error_tenths")


# Weeks rebuilt by the backtest: the four weeks before the target week and it.
BACKTEST_WEEKS = ["2016-04-03", "2016-04-10", "2016-04-17", "2016-04-24", "2016-05-01"]


def rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error of several past target weeks, each rebuilt from its own
    window, calendar and series, all in one plan keyed by target week."""
    weeks = [date.fromisoformat(w) for w in BACKTEST_WEEKS]
    inputs = _inputs(spark, root)
    t = demand_tables(inputs, S, target_weeks=weeks, stores=inputs.stores)
    forecast = se.target_week_rows(forecast_rows(t.demand, S))
    actuals = se.target_week_rows(t.demand)
    return rp.forecast_error_report(forecast, actuals).select(
        "target_week", "store_id", "product_group", "slots", "forecast_tenths", "actual_tenths",
        "abs_error_tenths")


def regression_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error of the regression's forecast over the backtest weeks, next to the seasonal one's."""
    weeks = [date.fromisoformat(w) for w in BACKTEST_WEEKS]
    inputs = _inputs(spark, root)
    t = demand_tables(inputs, S, target_weeks=weeks, stores=inputs.stores)
    forecast = checkpointed(se.target_week_rows(forecast_rows(t.demand, S)))
    learned = rg.regression_forecasts(t.demand, forecast, weeks, S.weeks)
    return rp.regression_error_report(forecast, learned, se.target_week_rows(t.demand))


def learned_demand_regression(spark: SparkSession, root: str) -> DataFrame:
    """Target-week slot forecast of a regression on calendar and history,
    next to the seasonal forecast and the actual demand."""
    _, _, t = _tables(spark, root)
    return rg.learned_demand_regression(t.demand, forecast_rows(t.demand, S), S.weeks)


# Model --------------------------------------------------------------------------------

def trailing_denominator(spark: SparkSession, root: str) -> DataFrame:
    """Twice the sum of each forecast and the two before it."""
    return mo.trailing_denominator(_forecast(spark, root)).select(*KEY, "forecast_tenths", "denominator")


def pad_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Forecast series numbered and extended with copies of their last row."""
    return mo.pad_horizon(_forecast(spark, root), S.pad_slots).select(
        "store_id", "product_group", "seq", "business_date", "hour", "slot", "forecast_tenths", "is_padding")


def _hours(spark: SparkSession, root: str, rule: str) -> DataFrame:
    _, stores, t = _tables(spark, root)
    hf = mo.hours_factor(forecast_rows(t.demand, S), stores, S.coefficient, rule)
    return hf.select(*KEY, "forecast_tenths", "factor_bp", "is_open")


def hours_factor(spark: SparkSession, root: str) -> DataFrame:
    """Damped coefficient per forecast slot, rule as written."""
    return _hours(spark, root, "as_written")


def hours_factor_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Damped coefficient per forecast slot, rule corrected."""
    return _hours(spark, root, "corrected")


def store_slot_factors(spark: SparkSession, root: str) -> DataFrame:
    """Factor and open flag of every store on every slot, both rules."""
    inputs = _inputs(spark, root)
    return mo.store_slot_factors(inputs.stores, inputs.slot_grid, S.coefficient)


def slot_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Target-week forecast slots numbered per series, the planned slice kept."""
    week = se.target_week_rows(_forecast(spark, root))
    return mo.slot_sequence(week, 39, 878).select(
        "store_id", "product_group", "seq", "business_date", "hour", "slot", "forecast_tenths")


def build_weekly_model(spark: SparkSession, root: str, out: str | None = None,
                       store_ids: list[int] | None = None) -> DataFrame:
    """Builds and stores next week's model (with profile and audit) below ``out``,
    by default a new folder; returns the stored model rows. ``store_ids`` limits
    what is rebuilt: the stored rows of other stores stay."""
    out = out or run_dir(spark, "model")
    st.build_stored_model(_inputs(spark, root), out, S, store_ids)
    return read_stored_model(spark, f"{out}/model", st.MODEL_SCHEMA, S.target_week, store_ids).select(*MODEL_COLUMNS)


def write_model(spark: SparkSession, root: str) -> DataFrame:
    """The model stored per target week and store, with coefficient and tags."""
    out = run_dir(spark, "model")
    store_model(_model(spark, root), f"{out}/model", S.coefficient, st.model_tags(S))
    return read_partitioned(spark, f"{out}/model", st.MODEL_SCHEMA)


def read_model(spark: SparkSession, root: str) -> DataFrame:
    """The stored model of the target week for all stores."""
    out = run_dir(spark, "model")
    store_model(_model(spark, root), f"{out}/model", S.coefficient, st.model_tags(S))
    return read_stored_model(spark, f"{out}/model", st.MODEL_SCHEMA, S.target_week)


# Planning ------------------------------------------------------------------------------

def target_week_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Actual demand from the target week's start to two days after it."""
    _, _, t = _tables(spark, root)
    return pl.target_week_actuals(t.demand).select(*KEY, "qty")


def align_forecast_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Model rows paired with the actual demand of the same key."""
    return _aligned(spark, root).select(*KEY, "forecast_tenths", "denominator", "factor_bp", "qty")


def cook_target(spark: SparkSession, root: str) -> DataFrame:
    """Wanted stock and its revision per target-week slot."""
    return _targets(spark, root).select(*KEY, "qty", "target_u", "retarget_u")


def demand_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Damped, capped ratio of recent demand to forecast."""
    return pl.demand_ratio(_aligned(spark, root), S.lead).select(*KEY, "ratio_bp")


def trend_blend(spark: SparkSession, root: str) -> DataFrame:
    """Forward and trailing means and their blend weight."""
    return pl.trend_blend(_aligned(spark, root)).select(*KEY, "ahead", "behind", "actual", "blend")


def batch_round(spark: SparkSession, root: str) -> DataFrame:
    """Cook order from empty stock and top-up size per slot."""
    return pl.batch_round(_targets(spark, root), S.batch).select(
        *KEY, "target_u", "retarget_u", "cook_if_empty", "top_up_size")


def inventory_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The cooking plan: cook, on hand, top-up, carry and shortage per slot."""
    return pl.inventory_ledger(_targets(spark, root), S.batch).select(*PLAN_COLUMNS)


def expiry_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The cooking plan with stock discarded after three slots."""
    return pl.expiry_ledger(_targets(spark, root), S.batch, S.hold_slots).select(*PLAN_COLUMNS, "waste")


def top_up_orders(spark: SparkSession, root: str) -> DataFrame:
    """Slots with a mid-slot top-up."""
    plan = pl.inventory_ledger(_targets(spark, root), S.batch)
    return pl.top_up_orders(plan).select(*KEY, "qty", "on_hand", "top_up")


def plan_totals(spark: SparkSession, root: str) -> DataFrame:
    """Plan totals per series."""
    plan = pl.inventory_ledger(_targets(spark, root), S.batch)
    return pl.plan_totals(plan).select(
        "store_id", "product_group", "target_u_total", "cook_total", "top_up_count", "top_up_units", "short_total")


def waste_short_balance(spark: SparkSession, root: str) -> DataFrame:
    """Waste, shortage and balance per series, day and open flag."""
    plan = pl.expiry_ledger(_targets(spark, root), S.batch, S.hold_slots)
    return pl.waste_short_balance(plan).select(
        "store_id", "product_group", "business_date", "is_open", "waste", "short", "balance")


def plan_production(spark: SparkSession, root: str, out: str | None = None,
                    store_ids: list[int] | None = None) -> DataFrame:
    """Stores and returns the plan made from the model and demand stored below
    ``out``, for all stores or those in ``store_ids``. Without ``out`` the model
    is built first, in a new folder."""
    if out is None:
        return weekly_plan(spark, root, store_ids=store_ids)
    return st.plan_from_stored_model(spark, out, S, store_ids).select(*PLAN_COLUMNS)


def weekly_plan(spark: SparkSession, root: str, out: str | None = None,
                store_ids: list[int] | None = None) -> DataFrame:
    """Raw tables to the stored model and cooking plan in one run, below ``out``
    (by default a new folder), for all stores or those in ``store_ids``."""
    out = out or run_dir(spark, "plan")
    st.build_stored_model(_inputs(spark, root), out, S, store_ids)
    return plan_production(spark, root, out, store_ids)


def ingredient_cook_plan(spark: SparkSession, root: str, out: str | None = None,
                         store_ids: list[int] | None = None) -> DataFrame:
    """The target week's cooking plan per raw ingredient, stored below ``out`` (by
    default a new folder) for all stores or those in ``store_ids``; returns the rows written."""
    out = out or run_dir(spark, "kitchen")
    _, stores, t = _tables(spark, root, by_ingredient=True)
    replaced = F.col("target_week") == F.lit(S.target_week)
    if store_ids is not None:
        chosen = F.col("store_id").isin(store_ids)
        stores, replaced = stores.where(chosen), replaced & chosen
    plan = kt.write_ingredient_plan(t, stores, f"{out}/ingredient_plan", replaced)
    return plan.select("store_id", "ingredient_id", "business_date", "hour", "slot", *kt.COUNTS)


def tune_coefficient(spark: SparkSession, root: str) -> DataFrame:
    """Waste and shortage of past weeks per store and coefficient, the best one marked."""
    balances = tu.coefficient_balances(_inputs(spark, root), tu.PAST_WEEKS, tu.CANDIDATES, S)
    return tu.choose_coefficient(balances, S.coefficient).select(
        "store_id", "coefficient", "waste", "short", "balance", "chosen")


def replan_chosen_stores(spark: SparkSession, root: str, out: str | None = None,
                         store_ids: list[int] | None = None) -> DataFrame:
    """Plans stores again with their own tuned coefficient; returns the whole stored plan.

    By default these are the stores whose best coefficient is not the usual one;
    ``store_ids`` names others, and unknown ones are ignored. The week stored below
    ``out`` is changed, or one made first in a new folder."""
    if out is None:
        out = run_dir(spark, "replan")
        weekly_plan(spark, root, out)
    best = tune_coefficient(spark, root).where("chosen").select("store_id", "coefficient")
    chosen = F.col("coefficient") != S.coefficient if store_ids is None else F.col("store_id").isin(store_ids)
    st.replan_stores(spark, _inputs(spark, root).stores, out, checkpointed(best.where(chosen)), tu.CANDIDATES, S)
    return st.read_plan(spark, f"{out}/plan", S.target_week).select(*PLAN_COLUMNS, "coefficient")


def write_plan_wide(spark: SparkSession, root: str) -> DataFrame:
    """The plan with both product groups side by side, stored per store."""
    from prepcast.sources.sinks import write_plan

    plan = pl.inventory_ledger(_targets(spark, root), S.batch)
    measures = ["qty", "cook", "on_hand", "top_up", "carry", "short"]
    wide = (
        plan.groupBy("store_id", "business_date", "hour", "slot")
        .pivot("product_group", list(S.groups))
        .agg(*[F.first(m).alias(m) for m in measures])
    )
    cols = [F.col(f"{g}_{m}").alias(f"{m}_{g.lower()}") for g in S.groups for m in measures]
    out = run_dir(spark, "plan_wide")
    wide = wide.select("store_id", "business_date", "hour", "slot", *cols)
    write_plan(wide, f"{out}/plan_wide", ["store_id"])
    return read_partitioned(spark, f"{out}/plan_wide", wide.schema)


def export_store_text(spark: SparkSession, root: str) -> DataFrame:
    """The dense demand as ordered text lines, one file per store."""
    from pyspark.sql import Window

    _, _, t = _tables(spark, root)
    order = ["business_date", "hour", "slot", "product_group"]
    w = Window.partitionBy("store_id").orderBy(*order)
    lines = t.demand.select(
        "store_id",
        F.row_number().over(w).cast("long").alias("line_no"),
        F.concat_ws(",", F.date_format("business_date", "yyyy-MM-dd"), F.col("hour").cast("string"),
                    F.col("slot").cast("string"), "product_group", F.col("qty").cast("string")).alias("text"),
    )
    lines = checkpointed(lines)  # read by the export and by the caller
    out = run_dir(spark, "export")
    export_table(lines, f"{out}/text", "store_id", ["line_no"], "text")
    return lines


def completeness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per stage and store against the expected bounds."""
    _, stores, t = _tables(spark, root, by_ingredient=True)
    profile = se.demand_profile(se.seasonal_stats(t.demand, S.weeks))
    counts = (
        rp.stage_counts("demand", t.demand)
        .unionByName(rp.stage_counts("profile", profile))
        .unionByName(rp.stage_counts("actuals", pl.target_week_actuals(t.demand)))
        .unionByName(rp.stage_counts("ingredients", rp.ingredient_usage(t.ingredient_sums), per_group=False))
    )
    return rp.completeness_audit(stores, counts, S.groups)


# Weekly plans for the planning coefficients compared by the sweep.
SWEEP_COEFFICIENTS = [0.6, 0.7, 0.78, 0.9, 1.0]


def coefficient_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The target week replanned under several coefficients: forecasts and
    look-aheads are shared, the ledgers of all coefficients advance together."""
    _, stores, t = _tables(spark, root)
    return rp.sweep_summary(candidate_sums(t.demand, stores, SWEEP_COEFFICIENTS, S)).select("coefficient", "product_group", "demand", "cooked", "topped_up", "short")


__all__ = [name for name in dir() if not name.startswith("_")]
