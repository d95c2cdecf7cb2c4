"""Intermediate tables and rows shared by the operators."""

from __future__ import annotations

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from prepcast.settings import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back.

    What follows reads the files, so costly work runs once and survives the loss
    of an executor. The folder is new for each call; it belongs to the run and
    goes with the shared folder's own clean-up.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` as bytes for ``pickle.loads``, its class included if that was registered to be shipped.

    A plain broadcast only names the class, and executors may not have this package.
    """
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))
