"""The learned demand regression on made-up demand with a known pattern."""

from __future__ import annotations

import datetime as dt

import numpy as np
from prepcast import jobs
from tests.conftest import assert_same_rows, data_dir


def test_backtest_equals_the_seasonal_one_and_keeps_its_bounds(spark):
    root = data_dir("sf0.001")
    found = jobs.regression_backtest(spark, root).toPandas()
    seasonal = jobs.rolling_backtest(spark, root).toPandas()
    assert_same_rows(found[list(seasonal.columns)], seasonal)
    bias = (found.regression_forecast_tenths - found.actual_tenths).abs()
    assert (found.regression_abs_error_tenths >= bias).all()
    assert found.regression_sq_error.sum() <= 1.05 * found.sq_error.sum()
