"""Scans of the input tables.

Tables are read lazily; Catalyst pushes filters and column selections into the
Parquet scan, so a job reads only the row groups and columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables of the planning jobs, one Parquet file or folder each.
INPUT_TABLES = (
    "pos_lines",
    "store_hours_raw",
    "menu_lines",
    "campaign_lines",
    "ingredients",
    "slot_grid",
    "weekday_slot_grid",
)


def read_table(
    spark: SparkSession,
    source: str,
    name: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan one table.

    ``source`` is a folder holding ``<name>.parquet`` when ``name`` is given,
    otherwise the path or, for ``format='jdbc'``, the JDBC URL. JDBC reads take
    ``options`` such as ``dbtable``, ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` so that large tables load in parallel.
    """
    reader = spark.read.format(format)
    if options:
        reader = reader.options(**options)
    if format == "jdbc":
        return reader.option("url", source).load()
    path = f"{source.rstrip('/')}/{name}.{format}" if name else source
    return reader.load(path)


class Tables:
    """Lazy access to the input tables below one folder: ``Tables(spark, d).pos_lines``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
