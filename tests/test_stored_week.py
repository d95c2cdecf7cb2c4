"""The stored weekly run: what it writes, and what planning chosen stores replaces."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from prepcast import jobs
from prepcast.plans import weekly
from tests.conftest import data_dir

TABLES = ["demand", "profile", "model", "plan", "plan_totals", "audit"]


def _rows(spark, out, table, where="true"):
    found = spark.read.parquet(f"{out}/{table}").where(where)
    return sorted(found.select(F.to_json(F.struct("*")).alias("row")).toPandas()["row"])


def test_replanning_one_store_leaves_the_others(spark):
    out, root = tempfile.mkdtemp(prefix="prepcast-week-"), data_dir("sf0.001")
    plan = jobs.weekly_plan(spark, root, out)
    store = plan.agg(F.min("store_id")).first()[0]
    before = {table: _rows(spark, out, table) for table in TABLES}
    assert all(before.values())
    stages = {r.stage for r in spark.read.parquet(f"{out}/audit").select("stage").distinct().collect()}
    assert stages == {"demand", "profile", "actuals", "ingredients"}

    files = lambda where: {
        r[0] for t in TABLES for r in spark.read.parquet(f"{out}/{t}").where(where).select(F.input_file_name()).distinct().collect()
    }
    others, own = files(f"store_id <> {store}"), files(f"store_id = {store}")
    again = jobs.weekly_plan(spark, root, out, [store])
    assert {r.store_id for r in again.select("store_id").distinct().collect()} == {store}
    assert {table: _rows(spark, out, table) for table in TABLES} == before
    assert files(f"store_id <> {store}") == others
    assert not files(f"store_id = {store}") & own


def test_planning_without_a_stored_model_is_an_error(spark):
    missing = tempfile.mkdtemp(prefix="prepcast-none-") + "/mistyped"
    with pytest.raises(AnalysisException):
        jobs.plan_production(spark, data_dir("sf0.001"), missing)


def test_a_store_without_rows_is_emptied_and_others_stay(spark):
    from prepcast.sources.sinks import read_partitioned, replace_partitions

    out = tempfile.mkdtemp(prefix="prepcast-empty-") + "/table"
    table = spark.createDataFrame([(s, dt.date(2016, 5, d), d) for s in (1, 2, 3) for d in (1, 2)],
                                  "store_id long, business_date date, qty long")
    chosen = F.col("store_id").isin(1, 2)
    replace_partitions(table, out, ["store_id"], F.lit(True))
    for _ in range(2):
        replace_partitions(table.where("store_id = 2 and qty = 1"), out, ["store_id"], chosen)
        stored = read_partitioned(spark, out, table.schema)
        assert sorted((r.store_id, r.qty) for r in stored.collect()) == [(2, 1), (3, 1), (3, 2)]
    replace_partitions(table, out, ["store_id"], chosen)
    assert read_partitioned(spark, out, table.schema).count() == 6


def test_a_failed_rebuild_leaves_the_old_rows(spark):
    from prepcast.sources.sinks import read_partitioned, replace_partitions

    out = tempfile.mkdtemp(prefix="prepcast-failed-") + "/table"
    table = spark.createDataFrame([(1, dt.date(2016, 5, 1), 5)], "store_id long, business_date date, qty long")
    replace_partitions(table, out, ["store_id"])
    with pytest.raises(Exception, match="made to fail"):
        replace_partitions(table.withColumn("qty", F.raise_error(F.lit("made to fail")).cast("long")), out, ["store_id"])
    assert read_partitioned(spark, out, table.schema).first().qty == 5


@pytest.mark.parametrize("job", ["fill_slot_gaps", "next_week_slot_forecast", "pad_horizon", "weekly_demand"])
def test_planning_reads_each_sale_once(spark, job, monkeypatch):
    read, seen = weekly.read_table, spark.sparkContext.accumulator(0)

    def count_line(line_id):
        seen.add(1)
        return True

    counted = F.udf(count_line, "boolean").asNondeterministic()

    def counting(session, root, name=None, *rest):
        table = read(session, root, name, *rest)
        return table.where(counted("line_id")) if name == "pos_lines" else table

    monkeypatch.setattr(weekly, "read_table", counting)
    root = data_dir("sf0.001")
    if job == "weekly_demand":
        jobs.persist_profile(spark, root).count()
    else:
        getattr(jobs, job)(spark, root).write.format("noop").mode("overwrite").save()
    assert seen.value == spark.read.parquet(f"{root}/pos_lines.parquet").count()
