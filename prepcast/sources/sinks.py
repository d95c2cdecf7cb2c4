"""Partitioned table sinks: profile, model, plan and text exports.

Every writer uses dynamic partition overwrite, so a run replaces exactly the
partitions (stores, target weeks) it writes and leaves the others untouched,
and a rerun with the same input leaves one copy. Partitions are switched over
when the job commits; a failed run leaves the old rows. Readers declare the
schema, so partition columns come back with their written types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prepcast.settings import run_dir, shared_dir


def checkpointed(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written to a new folder below the cluster's shared one and read back.

    The lineage is cut, so a lost executor re-reads the rows instead of
    recomputing them from raw sales, and every later consumer shares one
    computation. In Parquet, dense demand takes a few bytes a row and each consumer reads
    only its columns, and with ``partition_by`` only its partitions.
    """
    path = f"{run_dir(df.sparkSession, 'step')}/rows"
    df.write.partitionBy(*partition_by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], replaced: Column | None = None) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing the stored rows of these partitions.

    ``replaced`` is a condition on partition columns: of the stored partitions for
    which it holds, those without new rows are emptied too. An emptied partition
    keeps one row with nulls in all other columns, which :func:`read_partitioned` skips.

    Rows are clustered by the partition columns first, so each partition is
    written by one task into one file. The number of tasks is fixed: opening a file for
    each store takes most of the time of a small table, which one task must not do alone.
    """
    if replaced is not None and _exists(df.sparkSession, path):
        df = df.unionByName(_emptied(df, path, partition_by, replaced), allowMissingColumns=True)
    (
        df.repartition(_parts(df), *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _emptied(df: DataFrame, path: str, partition_by: list[str], replaced: Column) -> DataFrame:
    """Partition values stored at ``path`` for which ``replaced`` holds and ``df`` has no rows."""
    shared_dir(df.sparkSession)
    stored = df.sparkSession.read.schema(df.schema).parquet(path).where(replaced).select(*partition_by).distinct()
    # The list of partitions is read before they are replaced; it has no sales in it.
    return stored.join(df.select(*partition_by).distinct(), partition_by, "left_anti").checkpoint()


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, where=None
) -> DataFrame:
    """Read a partitioned table with its declared schema, columns in schema order.

    A missing table is an error; a week or store it does not hold gives no rows,
    nor does one that was emptied.
    ``where`` is a filter on partition columns, which prunes the folders scanned.
    """
    df = spark.read.schema(schema).parquet(path)
    if where is not None:
        df = df.where(where)
    if "business_date" in schema.fieldNames():
        df = df.where(F.col("business_date").isNotNull())
    return df.select(*schema.fieldNames())


def write_model(
    model: DataFrame,
    path: str,
    coefficient: float | None,
    tags: dict[str, str] | None = None,
    replaced: Column | None = None,
) -> None:
    """Save a model per target week and store with its coefficient and tags.

    With ``coefficient=None`` the rows keep the ``coefficient`` they carry.
    Rewriting a week and store replaces exactly those rows, and those for which
    ``replaced`` holds (see :func:`replace_partitions`).
    """
    tag_items = []
    for k, v in sorted((tags or {}).items()):
        tag_items += [F.lit(str(k)), F.lit(str(v))]
    tag_map = F.create_map(*tag_items) if tag_items else F.create_map().cast("map<string,string>")
    if coefficient is not None:
        model = model.withColumn("coefficient", F.lit(float(coefficient)))
    replace_partitions(model.withColumn("tags", tag_map), path, ["target_week", "store_id"], replaced)


def read_model(
    spark: SparkSession,
    path: str,
    schema: StructType,
    target_week,
    stores: list[int] | None = None,
) -> DataFrame:
    """Load the stored model of one target week, optionally for some stores.

    Both filters are on partition columns, so only matching folders are read.
    """
    from prepcast.functions.columns import as_date

    cond = F.col("target_week") == as_date(target_week)
    if stores is not None:
        cond = cond & F.col("store_id").isin([int(s) for s in stores])
    return read_partitioned(spark, path, schema, cond)


def write_plan(plan: DataFrame, path: str, partition_by: list[str] | None = None,
               replaced: Column | None = None) -> None:
    """Save a plan, replacing the partitions (default target week and store) it holds."""
    replace_partitions(plan, path, partition_by or ["target_week", "store_id"], replaced)


def export_table(df: DataFrame, path: str, store_col: str, order_by: list[str], text_col: str) -> None:
    """Write ``text_col`` as plain-text lines, one ordered file per store.

    All rows of a store go to one task and are sorted there, so the store's
    folder holds a single file with its lines in order. Stores that ``df`` does
    not hold keep their files.
    """
    (
        df.repartition(_parts(df), store_col)
        .sortWithinPartitions(store_col, *order_by)
        .select(store_col, text_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(store_col)
        .text(path)
    )
