"""Nightly loads of slot demand: late lines, repeated loads, and history loaded at once."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from prepcast import jobs
from prepcast.plans.nightly import ALL_DEMAND_SQL, NIGHTLY_DEMAND_LOAD_SQL, load_demand, read_demand, read_log
from tests.conftest import assert_same_rows, data_dir, duck

UTC = dt.timezone.utc
LINES = ("line_id long, store_id long, item_id long, business_date date, hour int, minute int, "
         "event_time timestamp, received_at timestamp")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_loads_match_sql(spark, scale):
    out = tempfile.mkdtemp(prefix="prepcast-nightly-")
    log = jobs.nightly_demand_load(spark, data_dir(scale), out).toPandas()
    assert_same_rows(log, duck(scale).sql(NIGHTLY_DEMAND_LOAD_SQL).df())
    assert_same_rows(read_demand(spark, out).toPandas(), duck(scale).sql(ALL_DEMAND_SQL).df())


def test_late_lines_and_repeated_loads(spark):
    """Made-up lines: line 2 arrives twelve days after its sale, line 1 is resent,
    and line 4 is an item with two ingredients."""
    recipes = spark.createDataFrame([(11, 1, "E", 2), (12, 2, "T", 1), (12, 3, "E", 0)],
                                    "item_id long, ingredient_id long, product_group string, qty long")
    sold, later = dt.date(2016, 4, 1), dt.date(2016, 4, 13)

    def line(line_id, item, day, received):
        at = dt.datetime(received.year, received.month, received.day, 23, 59, 59, tzinfo=UTC)
        return line_id, 7, item, day, 10, 5, at, at

    rows = [line(1, 11, sold, sold), line(1, 11, sold, sold), line(2, 11, sold, later), line(3, 11, later, later),
            line(4, 12, later, later), line(5, None, later, later), line(6, 99, later, later)]
    pos = spark.createDataFrame(rows, LINES)
    nights = [sold, sold + dt.timedelta(days=1), later]
    expected = [(sold, 7, sold, 1, 2, 2), (later, 7, sold, 1, 2, 4), (later, 7, later, 2, 3, 3)]
    out = tempfile.mkdtemp(prefix="prepcast-nights-")
    for load in [*nights, later, sold]:  # the last two are repeated
        load_demand(pos, recipes, out, load, load)
    assert sorted(map(tuple, read_log(spark, out).collect())) == expected
    demand = sorted((r.business_date, r.product_group, r.qty) for r in read_demand(spark, out).collect())
    assert demand == [(sold, "E", 4), (later, "E", 2), (later, "T", 1)]

    at_once = tempfile.mkdtemp(prefix="prepcast-history-")
    load_demand(pos, recipes, at_once, sold, later)
    assert sorted(map(tuple, read_log(spark, at_once).collect())) == expected
