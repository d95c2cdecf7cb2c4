"""Tasks keep their size when a table grows: more rows make more tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from prepcast.operators.demand import window_sales
from prepcast.sources import pos as feed


def test_tasks_compare_no_more_lines_the_more_there_are(spark, monkeypatch):
    """Made-up lines of many hours, each of them sent twice."""
    monkeypatch.setattr(feed, "BYTES_PER_PART", 50_000)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = 15_000 * parts
    line = F.floor(F.col("id") / 2)
    pos = spark.range(lines).select(
        line.alias("line_id"), (line % 997).alias("store_id"), (line % 7).alias("item_id"),
        F.date_add(F.lit(dt.date(2016, 4, 20)), (line % 5).cast("int")).alias("business_date"),
        (line % 24).cast("int").alias("hour"), (line % 60).cast("int").alias("minute"))
    rows = window_sales(pos).groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) > parts
    assert sum(row["count"] for row in rows) == lines // 2
