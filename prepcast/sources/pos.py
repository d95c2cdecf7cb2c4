"""Validation and deduplication of the till feed (``pos_lines``).

A line is valid when it names an item and its keyed clock time is a real time
(hour 0-23, minute 0-59). The feed resends some lines as exact copies with the
same ``line_id``; every job counts a line once. Invalid lines go to a
quarantine table with the reason.

Callers of the deduplication select and filter first so that only the needed columns
of the needed dates are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POS_COLUMNS = [
    "line_id",
    "ticket_id",
    "store_id",
    "terminal",
    "item_id",
    "business_date",
    "hour",
    "minute",
    "event_time",
    "received_at",
    "note",
]
SALE_COLUMNS = ["line_id", "store_id", "item_id", "business_date", "hour", "minute"]
# Copies of a line agree in these, which spread the lines of the busiest store over many tasks.
SALE_HOUR = ["store_id", "business_date", "hour"]
# Stored size of the lines that one task compares to drop resends: about half a million lines.
BYTES_PER_PART = 4_000_000
# More tasks would take longer to start than to run. Tables of unknown size seem larger than any.
MAX_PARTS, UNKNOWN_BYTES = 4_000, 2**60
QUARANTINE_COLUMNS = ["line_id", "store_id", "business_date", "hour", "minute", "item_id", "reason"]


def is_valid_line() -> Column:
    """True for a line with an item and a real clock time."""
    return (
        F.col("item_id").isNotNull()
        & F.col("hour").between(0, 23)
        & F.col("minute").between(0, 59)
    )


def rejection_reason() -> Column:
    """Why a line is rejected: ``void_item`` first, then ``bad_clock``; null if valid."""
    return (
        F.when(F.col("item_id").isNull(), F.lit("void_item"))
        .when(~(F.col("hour").between(0, 23) & F.col("minute").between(0, 59)), F.lit("bad_clock"))
        .when(F.col("hour").isNull() | F.col("minute").isNull(), F.lit("bad_clock"))
    )


def drop_resends(lines: DataFrame) -> DataFrame:
    """Keep one copy of each ``line_id``; resends are identical copies, so whole
    rows are compared, which needs no sort."""
    return lines.distinct()


def drop_resends_by_hour(lines: DataFrame) -> DataFrame:
    """:func:`drop_resends` that leaves all lines of a store's hour in one task, so
    that sums per slot need no further shuffle. The number of parts follows the size Spark
    knows of the stored table, without reading it, so that a task needs no more memory the more lines there are."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = int(lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size < UNKNOWN_BYTES:
        parts = max(parts, min(-(-size // BYTES_PER_PART), MAX_PARTS))
    return drop_resends(lines.repartition(parts, *SALE_HOUR))


def valid_lines(pos: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Clean sales lines: valid, each ``line_id`` once, ``columns`` (default all)."""
    cols = columns or POS_COLUMNS
    return drop_resends(pos.where(is_valid_line()).select(*cols))


def quarantined_lines(pos: DataFrame) -> DataFrame:
    """Rejected lines, each ``line_id`` once, with the reason."""
    return drop_resends(
        pos.where(~F.coalesce(is_valid_line(), F.lit(False)))
        .select(
            "line_id", "store_id", "business_date", "hour", "minute", "item_id",
            rejection_reason().alias("reason"),
        )
    )


def ingest_pos_lines(
    pos: DataFrame,
    clean_path: str,
    quarantine_path: str,
) -> None:
    """Write clean lines partitioned by ``business_date`` and rejected lines
    to a quarantine table.

    Dynamic partition overwrite replaces exactly the dates a run writes, so a
    rerun over the same input never duplicates lines. Rows are rebalanced by
    date before the write: adaptive execution clusters each date into few
    files and splits a date too large for one task, so a busy trading day is
    written by several tasks rather than one.
    """
    (
        valid_lines(pos)
        .hint("rebalance", "business_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("business_date")
        .parquet(clean_path)
    )
    (
        quarantined_lines(pos)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("business_date")
        .parquet(quarantine_path)
    )


def read_clean_lines(spark, clean_path: str) -> DataFrame:
    """Read the clean lines written by :func:`ingest_pos_lines`, typed as written."""
    from pyspark.sql.types import (
        DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
    )

    schema = StructType([
        StructField("line_id", LongType()),
        StructField("ticket_id", LongType()),
        StructField("store_id", LongType()),
        StructField("terminal", StringType()),
        StructField("item_id", LongType()),
        StructField("hour", IntegerType()),
        StructField("minute", IntegerType()),
        StructField("event_time", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("note", StringType()),
        StructField("business_date", DateType()),
    ])
    return spark.read.schema(schema).parquet(clean_path).select(*POS_COLUMNS)


# Reference SQL ---------------------------------------------------------------

INGEST_POS_LINES_SQL = """
SELECT DISTINCT * FROM pos_lines
WHERE item_id IS NOT NULL AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
"""

QUARANTINED_POS_LINES_SQL = """
SELECT DISTINCT line_id, store_id, business_date, hour, minute, item_id,
       CASE WHEN item_id IS NULL THEN 'void_item' ELSE 'bad_clock' END AS reason
FROM pos_lines
WHERE item_id IS NULL OR hour NOT BETWEEN 0 AND 23 OR minute NOT BETWEEN 0 AND 59
"""
