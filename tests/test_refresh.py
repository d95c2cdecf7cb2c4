"""The refreshed forecast after every load is the one computed from the lines that had arrived by then."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest

from prepcast import jobs
from prepcast.operators.seasonal import NEXT_WEEK_SLOT_FORECAST_SQL
from prepcast.plans.refresh import ARRIVALS_SCHEMA, forecast_changes, read_forecast, read_log, refresh_forecast
from tests.conftest import assert_same_rows, data_dir, duck

SERIES = ["store_id", "product_group"]
SLOT = [*SERIES, "business_date", "hour", "slot"]


def expected_log(scale: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The log and the last forecast, each load's forecast computed anew from all lines up to it."""
    con = duck(scale)
    con.execute(f"CREATE TABLE feed AS SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS load_date "
                f"FROM '{data_dir(scale)}/pos_lines.parquet'")
    loads = [row[0] for row in con.sql("SELECT DISTINCT load_date FROM feed ORDER BY 1").fetchall()]
    old, log = None, []
    for load in loads:
        con.execute(f"CREATE OR REPLACE VIEW pos_lines AS SELECT * EXCLUDE load_date FROM feed WHERE load_date <= '{load}'")
        new = con.sql(NEXT_WEEK_SLOT_FORECAST_SQL).df()
        before = new[SLOT].assign(old=-1) if old is None else old.rename(columns={"forecast_tenths": "old"})[[*SLOT, "old"]]
        both = new.merge(before, "left", SLOT)
        both["old"] = both["old"].fillna(-1)
        both["moved"] = (both["forecast_tenths"] - both["old"].clip(lower=0)).abs()
        moved = both[both["forecast_tenths"] != both["old"]].groupby(SERIES).agg(
            changed_slots=("moved", "size"), moved_tenths=("moved", "sum")).reset_index()
        totals = new.groupby(SERIES, as_index=False)["forecast_tenths"].sum()
        log.append(moved.merge(totals, on=SERIES).assign(load_date=load))
        old = new
    return pd.concat(log)[["load_date", *SERIES, "changed_slots", "moved_tenths", "forecast_tenths"]], old


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_load_gives_the_forecast_of_the_lines_so_far(spark, scale):
    out = tempfile.mkdtemp(prefix="prepcast-refresh-")
    log, forecast = expected_log(scale)
    assert_same_rows(jobs.nightly_forecast_refresh(spark, data_dir(scale), out).toPandas(), log)
    assert_same_rows(read_forecast(spark, out).toPandas(), forecast)


def test_repeated_loads_and_late_lines(spark):
    """Made-up lines: store 8 has no opening hours, minute 70 is no valid line, and 05:00 is not in the slot table."""
    recipes = spark.createDataFrame([(11, 1, "E", 2), (11, 1, "T", 0)],
                                    "item_id long, ingredient_id long, product_group string, qty long")
    stores = spark.createDataFrame([(7,)], "store_id long")
    slots = spark.createDataFrame([(10, 0)], "hour int, slot int")
    sunday, earlier = dt.date(2016, 4, 24), dt.date(2016, 4, 17)
    nights = [dt.date(2016, 4, 24), dt.date(2016, 4, 25), dt.date(2016, 4, 29)]

    def line(line_id, store, item, day, hour, minute, received):
        at = dt.datetime(received.year, received.month, received.day, 23, 59, tzinfo=dt.timezone.utc)
        return line_id, store, item, day, hour, minute, at, at

    pos = spark.createDataFrame([
        line(1, 7, 11, sunday, 10, 5, nights[0]), line(1, 7, 11, sunday, 10, 5, nights[0]),
        line(2, 7, 99, earlier, 10, 5, nights[1]), line(3, 7, 11, earlier, 10, 70, nights[1]),
        line(4, 8, 11, earlier, 5, 0, nights[2]), line(5, 8, 11, sunday, 5, 0, nights[2]),
    ], "line_id long, store_id long, item_id long, business_date date, hour int, minute int, "
       "event_time timestamp, received_at timestamp")
    # Two units on the one Sunday known; then a second Sunday halves them; then store 8 appears,
    # with a zero for the slot of the table and two units on both Sundays at 05:00.
    expected = [
        (nights[0], 7, "E", 1, 20, 20), (nights[0], 7, "T", 1, 0, 0), (nights[1], 7, "E", 1, 10, 10),
        (nights[2], 8, "E", 2, 20, 20), (nights[2], 8, "T", 2, 0, 0),
    ]
    out = tempfile.mkdtemp(prefix="prepcast-refresh-")
    for night in [*nights, nights[2], nights[0]]:  # the last two are repeated
        refresh_forecast(pos, recipes, stores, slots, out, night, night)
    assert sorted(map(tuple, read_log(spark, out).collect())) == expected
    at_once = tempfile.mkdtemp(prefix="prepcast-refresh-")
    refresh_forecast(pos, recipes, stores, slots, at_once, nights[0], nights[2])
    assert sorted(map(tuple, read_log(spark, at_once).collect())) == expected
    assert_same_rows(read_forecast(spark, at_once).toPandas(), read_forecast(spark, out).toPandas())


def test_slots_are_added_behind_the_shuffle(spark):
    """Made-up arrivals: days are shuffled as one row each, and of a night with one late line only its own series."""
    day, night = dt.date(2016, 4, 24), dt.date(2016, 5, 20)
    rows = [(store, "E", day, 10, 0, 5, day) for store in range(1, 6)] + [(3, "E", day, 10, 0, 5, night)]
    changes = forecast_changes(
        spark.createDataFrame(rows, ARRIVALS_SCHEMA), spark.createDataFrame([(1,)], "store_id long"),
        spark.createDataFrame([(10, slot) for slot in range(6)], "hour int, slot int"), night, night)
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("RepartitionByExpression") < plan.index("LeftSemi")
    assert [tuple(row) for row in changes.collect()] == [(3, "E", dt.date(2016, 5, 1), 10, 0, 100, 50, night)]
