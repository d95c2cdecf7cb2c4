"""Shared fixtures: a local Spark session, DuckDB views over the test tables,
and a frame comparison that ignores row order."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

INPUTS = ["pos_lines", "menu_lines", "campaign_lines", "slot_grid", "store_hours_raw", "weekday_slot_grid",
          "ingredients"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="prepcast-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("prepcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir(scale)}/{name}.parquet'")
    return con


def _canon(v):
    """A comparable text form of one value; null stays None."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return str(int(v)) if v.is_integer() else repr(v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_localize("UTC") if v.tzinfo is None else v.tz_convert("UTC")).isoformat()
    if isinstance(v, datetime.datetime):
        v = v if v.tzinfo else v.replace(tzinfo=datetime.timezone.utc)
        return v.astimezone(datetime.timezone.utc).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    return str(v)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6,
                     float_columns: tuple[str, ...] = ()) -> None:
    """Equal as multisets of rows; ``float_columns`` compared to ``tol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    exact = [c for c in actual.columns if c not in float_columns]

    date_cols = {c for c in exact if any(type(v) is datetime.date for v in actual[c].astype(object))}

    def canon(c, v):
        if c in date_cols and isinstance(v, datetime.datetime):
            v = v.date()
        return _canon(v)

    def prep(df):
        out = pd.DataFrame({c: [canon(c, v) for v in df[c].astype(object)] for c in exact})
        for c in float_columns:
            out[c] = pd.to_numeric(df[c], errors="coerce").to_numpy()
        return out.sort_values(exact, na_position="first", key=lambda s: s.fillna("")).reset_index(drop=True)

    a, e = prep(actual), prep(expected)
    for c in exact:
        bad = a[c].fillna("<null>") != e[c].fillna("<null>")
        assert not bad.any(), f"column {c}: {int(bad.sum())} rows differ\n{a[bad].head()}\n{e[bad].head()}"
    for c in float_columns:
        x, y = a[c], e[c]
        bad = ~(((x - y).abs() <= tol) | (x.isna() & y.isna()))
        assert not bad.any(), f"column {c}: {int(bad.sum())} rows differ\n{a[bad].head()}\n{e[bad].head()}"
