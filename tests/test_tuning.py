"""Tuned coefficients against weeks planned one by one, and replanning with them."""

from __future__ import annotations

import dataclasses

import pandas as pd

from prepcast import jobs
from prepcast.plans.weekly import PLAN_COLUMNS, plan_production
from tests.conftest import assert_same_rows, data_dir


def test_replanning_changes_only_tuned_stores(spark):
    root = data_dir("sf0.001")
    own = jobs.tune_coefficient(spark, root).where("chosen").toPandas().set_index("store_id")["coefficient"]
    before = jobs.weekly_plan(spark, root).toPandas()
    after = jobs.replan_chosen_stores(spark, root).toPandas()
    assert after["coefficient"].tolist() == after["store_id"].map(own).tolist()
    key = PLAN_COLUMNS[:6]
    assert_same_rows(after[key], before[key])
    changed = set(own.index[own != 0.78])
    assert changed
    assert_same_rows(after[~after.store_id.isin(changed)][PLAN_COLUMNS], before[~before.store_id.isin(changed)])
    assert after[after.store_id.isin(changed)]["cook"].sum() != before[before.store_id.isin(changed)]["cook"].sum()
