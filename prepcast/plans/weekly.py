"""The weekly model build and the production plan, end to end.

``demand_tables`` turns raw inputs into the dense demand table,
``build_model`` turns demand into next week's planning model and
``plan_production`` turns a model and actual demand into the cooking plan.
Several target weeks can be processed together: every table carries ``target_week`` in its series key.

Shuffles on the way: one by store and hour to drop resends and sum demand per slot
(narrow rows of the window only), one to cluster the bounded demand by series. Every
later window, the pairing with actuals and the ledger reuse that clustering.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import Column

from prepcast.operators.candidates import plan_sums
from prepcast.operators.demand import (
    SERIES, assign_target_weeks, cluster_by_series, date_set, demand_of_sums, fill_slot_gaps, group_recipes,
    sales_to_ingredients, slot_set, store_series, window_sales, window_sums,
)
from prepcast.operators.model import hours_factor, trailing_denominator
from prepcast.operators.planning import (
    align_forecast_actuals, cook_target, expiry_ledger, inventory_ledger, target_week_actuals,
)
from prepcast.operators.recipes import recipe_map
from prepcast.operators.seasonal import DISPERSION, demand_profile, seasonal_stats, week_ahead_forecast
from prepcast.settings import DEFAULT, Settings
from prepcast.sources.sinks import checkpointed
from prepcast.sources.store_hours import parse_store_hours
from prepcast.sources.tables import read_table

MODEL_COLUMNS = [
    "store_id", "product_group", "business_date", "hour", "slot", "day_of_week", "target_week",
    "forecast_tenths", "denominator", "factor_bp", "is_open", "qty_mean", "qty_std", "qty_var",
]
PLAN_COLUMNS = [
    "store_id", "product_group", "business_date", "hour", "slot", "qty", "target_u",
    "cook", "on_hand", "top_up", "carry", "short",
]


@dataclass
class Inputs:
    """The raw input tables of the planning jobs."""

    pos_lines: DataFrame
    menu_lines: DataFrame
    campaign_lines: DataFrame
    slot_grid: DataFrame
    store_hours_raw: DataFrame
    weekday_slot_grid: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Inputs":
        """Scan the input tables below folder ``root`` (one Parquet file each)."""
        names = ["pos_lines", "menu_lines", "campaign_lines", "slot_grid", "store_hours_raw",
                 "weekday_slot_grid"]
        return cls(*[read_table(spark, root, n) for n in names])

    @property
    def recipes(self) -> DataFrame:
        return recipe_map(self.menu_lines, self.campaign_lines)

    @property
    def stores(self) -> DataFrame:
        return parse_store_hours(self.store_hours_raw)


def target_weeks_of(settings: Settings, target_weeks=None) -> list[date]:
    return list(target_weeks) if target_weeks else [settings.target_week]


@dataclass
class DemandTables:
    """The tables of the demand path, each made when it is first read.

    ``sums`` is computed once and checkpointed: the calendar, the series and slot
    demand all come from it, so the raw sales are scanned once. Set ``by_ingredient``
    if ``ingredient_sums`` are read too: they then share that scan. ``lines`` and ``ingredient_lines`` are for reports on single sales.
    """

    inputs: Inputs
    settings: Settings
    weeks: list[date]
    stores: DataFrame | None = None
    materialize: bool = False
    by_ingredient: bool = False

    @cached_property
    def lines(self) -> DataFrame:
        """Valid lines of the model windows, once each."""
        return window_sales(self.inputs.pos_lines, self.weeks, self.settings.weeks, self.settings.days_after)

    @cached_property
    def ingredient_lines(self) -> DataFrame:
        """The lines expanded into their recipe rows."""
        return sales_to_ingredients(self.lines, self.inputs.recipes)

    @cached_property
    def sums(self) -> DataFrame:
        """Units per store, group and slot, of each ingredient apart with ``by_ingredient``."""
        recipes = self.inputs.recipes
        return checkpointed(window_sums(self.lines, recipes if self.by_ingredient else group_recipes(recipes)))

    @cached_property
    def ingredient_sums(self) -> DataFrame:
        """Units per store, ingredient and slot."""
        sums = self.sums if self.by_ingredient else checkpointed(window_sums(self.lines, self.inputs.recipes))
        return sums.where(F.col("product_group").isNotNull())

    @cached_property
    def slot_demand(self) -> DataFrame:
        """Demand per slot that sold, for each target week whose window holds it."""
        return assign_target_weeks(demand_of_sums(self.sums), self.weeks, self.settings.weeks, self.settings.days_after)

    @cached_property
    def dates(self) -> Column:
        """The trading dates of all stores."""
        return date_set(self.sums)

    @cached_property
    def slots(self) -> Column:
        return slot_set(self.inputs.slot_grid)

    @cached_property
    def series(self) -> DataFrame:
        """Stores with hours or demand, in every product group."""
        days = self.sums.where(F.col("product_group").isNotNull()).select("store_id", "business_date").distinct()
        selling = assign_target_weeks(days, self.weeks, self.settings.weeks, self.settings.days_after)
        stores = self.stores if self.stores is not None else self.inputs.stores
        return store_series(stores, selling, self.weeks, self.settings.groups)

    @cached_property
    def demand(self) -> DataFrame:
        """The dense demand table, checkpointed if ``materialize``.

        Stored rows are clustered by series again, into as many parts as before: few large
        tasks would need more memory the more stores there are.
        """
        filled = fill_slot_gaps(self.series, self.dates, self.slots, self.slot_demand, self.settings.weeks,
                                self.settings.days_after)
        return cluster_by_series(checkpointed(filled)) if self.materialize else filled


def demand_tables(inputs: Inputs, settings: Settings = DEFAULT, target_weeks=None,
                  stores: DataFrame | None = None, materialize: bool = False, by_ingredient: bool = False) -> DemandTables:
    """The demand path for one or several target weeks.

    With ``materialize`` the dense demand is checkpointed (see
    :func:`checkpointed`): do so when several outputs read it, such as a
    model and its actuals. ``by_ingredient`` is for callers that read ``ingredient_sums`` too.
    """
    return DemandTables(inputs, settings, target_weeks_of(settings, target_weeks), stores, materialize, by_ingredient)


def forecast_rows(demand: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Week-ahead forecast rows (``T-1`` to ``T+15``) with their frame statistics."""
    stats = seasonal_stats(demand, settings.weeks)
    return week_ahead_forecast(demand_profile(stats))


def build_model(demand: DataFrame, stores: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Next week's planning model for every store with hours."""
    forecast = trailing_denominator(forecast_rows(demand, settings))
    return hours_factor(forecast, stores, settings.coefficient, settings.rule).select(*MODEL_COLUMNS)


def candidate_sums(demand: DataFrame, stores: DataFrame, coefficients: list[float],
                   settings: Settings = DEFAULT, hold_slots: int | None = None) -> DataFrame:
    """Each series' target week planned under all ``coefficients`` at once, summed over open and closed slots."""
    forecast = trailing_denominator(forecast_rows(demand, settings))
    return plan_sums(forecast, demand, stores, coefficients, settings.lead, settings.batch, hold_slots, settings.rule)


def plan_production(model: DataFrame, demand: DataFrame, settings: Settings = DEFAULT,
                    hold_slots: int | None = None, series: list[str] = SERIES,
                    cluster: bool = False) -> DataFrame:
    """Cooking plan of the target week from a model and the dense demand table.

    Actual demand from ``T`` to ``T+8`` is paired with the model by key;
    earlier demand counts as 0. With ``hold_slots`` the ledger discards stock
    older than the holding time and reports ``waste``. Inputs read from
    storage are clustered by series first (``cluster=True``); inputs from
    the in-memory pipeline already are.
    """
    actuals = target_week_actuals(demand, series=series)
    if cluster:
        model = cluster_by_series(model, series)
        actuals = cluster_by_series(actuals, series)
    aligned = align_forecast_actuals(model.drop(*DISPERSION), actuals, series)
    targets = cook_target(aligned, settings.lead, series=series)
    if hold_slots is None:
        return inventory_ledger(targets, settings.batch, series)
    return expiry_ledger(targets, settings.batch, hold_slots, series)
