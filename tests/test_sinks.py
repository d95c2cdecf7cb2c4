"""Stored tables: what a write replaces, and what it leaves alone."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from prepcast.sources.sinks import export_table, read_model, replace_partitions, write_model

WEEKS = [dt.date(2016, 4, 24), dt.date(2016, 5, 1)]


def _model(spark, week, stores, forecast):
    return spark.createDataFrame(
        [(week, store, forecast + slot) for store in stores for slot in range(2)],
        "target_week date, store_id long, forecast_tenths long",
    )


def test_rewriting_one_store_and_week_leaves_the_others(spark):
    path = tempfile.mkdtemp(prefix="prepcast-model-")
    for week in WEEKS:
        write_model(_model(spark, week, [1, 2], 10), path, 0.78, {"rule": "x"})
    write_model(_model(spark, WEEKS[1], [2], 50), path, 0.9)
    schema = spark.read.parquet(path).schema
    found = {
        week: sorted((r.store_id, r.forecast_tenths, r.coefficient) for r in read_model(spark, path, schema, week).collect())
        for week in WEEKS
    }
    old = [(1, 10, 0.78), (1, 11, 0.78)]
    assert found == {WEEKS[0]: old + [(2, 10, 0.78), (2, 11, 0.78)], WEEKS[1]: old + [(2, 50, 0.9), (2, 51, 0.9)]}
    assert {r.store_id for r in read_model(spark, path, schema, WEEKS[0], stores=[2]).collect()} == {2}
    assert read_model(spark, path, schema, dt.date(2020, 1, 5)).count() == 0


def test_exported_stores_keep_their_ordered_files(spark):
    path = tempfile.mkdtemp(prefix="prepcast-text-")
    lines = spark.createDataFrame([(s, n, f"{s}:{n}") for n in (3, 1, 2) for s in (1, 2)], "store_id long, n int, text string")
    export_table(lines, path, "store_id", ["n"], "text")
    export_table(lines.where("store_id = 1 and n < 3"), path, "store_id", ["n"], "text")
    for store, expected in ((1, ["1:1", "1:2"]), (2, ["2:1", "2:2", "2:3"])):
        folder = os.path.join(path, f"store_id={store}")
        files = [name for name in os.listdir(folder) if name.startswith("part-")]
        assert len(files) == 1
        with open(os.path.join(folder, files[0])) as file:
            assert file.read().split() == expected


def test_other_sessions_settings_stay(spark):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    replace_partitions(_model(spark, WEEKS[0], [1], 1), tempfile.mkdtemp(prefix="prepcast-one-"), ["store_id"])
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


def test_a_small_table_is_written_by_several_tasks(spark, tmp_path):
    """One row for each of 40 stores: one task must not open all the files."""
    from prepcast.sources.sinks import replace_partitions

    replace_partitions(spark.range(40).selectExpr("id AS store_id", "1 AS qty"), f"{tmp_path}/small", ["store_id"])
    written = list(tmp_path.glob("small/store_id=*/part-*.parquet"))
    assert len(written) == 40 and len({path.name.split("-")[1] for path in written}) > 1
