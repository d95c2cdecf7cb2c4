"""The store dimension, parsed from the raw tab-separated store-hours lines.

A store line is ``store_id TAB open_hour TAB open_slot TAB close_hour TAB
close_slot TAB #comment`` ending in a carriage return. Slots are tens of
minutes, so ``11 TAB 3`` is 11:30. The file also holds an end-of-list marker,
notes and free text; any line whose first five fields are not all whole
numbers is ignored, wherever it stands. A close hour below 9 means the store
closes after midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_COLUMNS = ["store_id", "open_hour", "open_slot", "close_hour", "close_slot", "overnight"]
# Close hours below this one are read as after midnight.
OVERNIGHT_BEFORE_HOUR = 9
_FIELDS = ["store_id", "open_hour", "open_slot", "close_hour", "close_slot"]
_TYPES = ["bigint", "int", "int", "int", "int"]


def parse_store_hours(raw: DataFrame, line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """Store rows from raw lines ``(line_no, line)``.

    One row per store: identical repeated lines collapse, and of differing
    lines the one with the smallest ``line_no`` wins.
    """
    fields = F.split(F.regexp_replace(F.col(line_col), r"\r$", ""), "\t")
    parsed = raw.select(
        F.col(order_col).alias("_order"),
        F.size(fields).alias("_n"),
        *[F.regexp_replace(F.get(fields, i), r"^\s+|\s+$", "").alias(f"_t{i}") for i in range(5)],
    )
    is_store = F.col("_n") >= 5
    for i in range(5):
        is_store = is_store & F.coalesce(F.col(f"_t{i}").rlike(r"^[0-9]+$"), F.lit(False))
    typed = parsed.where(is_store).select(
        "_order",
        *[F.col(f"_t{i}").try_cast(t).alias(n) for i, (n, t) in enumerate(zip(_FIELDS, _TYPES))],
    )
    # Numbers too large for their type are not store lines either.
    for n in _FIELDS:
        typed = typed.where(F.col(n).isNotNull())
    first = typed.groupBy("store_id").agg(
        F.min_by(F.struct(*_FIELDS[1:]), F.col("_order")).alias("h")
    )
    return first.select(
        "store_id",
        *[F.col(f"h.{n}").alias(n) for n in _FIELDS[1:]],
        (F.col("h.close_hour") < F.lit(OVERNIGHT_BEFORE_HOUR)).alias("overnight"),
    )


def read_store_hours(spark: SparkSession, path: str) -> DataFrame:
    """Load a tab-separated store-hours text file into the store dimension.

    Lines keep their position in the file, so the first line of a store wins.
    """
    raw = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
    return parse_store_hours(raw)


# Reference SQL ---------------------------------------------------------------

def _load_store_hours_sql() -> str:
    from prepcast.operators.demand import HOURS_STEP
    from prepcast.sqltext import with_steps

    return with_steps([HOURS_STEP], "SELECT * FROM store_hours")


LOAD_STORE_HOURS_SQL = _load_store_hours_sql()
