"""Run parameters of the planning jobs and the session helpers they share."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import SparkSession

# Units of one planned item in the integer target columns (``*_u``).
UNIT = 100_000
# The two product groups of the recipe columns: beef (E) and chicken (T).
PRODUCT_GROUPS = ("E", "T")


@dataclass(frozen=True)
class Settings:
    """Parameters of one planning run.

    ``target_week`` is the first date (a Sunday) of the planned week. The model
    window runs from ``weeks`` weeks before it to ``days_after`` days after it.
    """

    target_week: date = date(2016, 5, 1)
    coefficient: float = 0.78
    weeks: int = 14
    days_after: int = 8
    batch: int = 4
    lead: int = 1
    hold_slots: int = 3
    pad_slots: int = 46
    rule: str = "as_written"
    groups: tuple[str, ...] = field(default=PRODUCT_GROUPS)

    @property
    def window_start(self) -> date:
        from datetime import timedelta

        return self.target_week - timedelta(days=7 * self.weeks)

    @property
    def window_end(self) -> date:
        from datetime import timedelta

        return self.target_week + timedelta(days=self.days_after)


DEFAULT = Settings()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it, so they
    survive the loss of an executor. Only a local session without the setting
    gets a fresh folder of its own, which is also registered as checkpoint dir.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="prepcast-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for the tables of one run of job ``name``."""
    base = shared_dir(spark)
    path = f"{base}/prepcast-runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
