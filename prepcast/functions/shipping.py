"""Shipping of Python code that runs inside Spark tasks."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value.

    Python workers then run them without the package being installed on the
    executors; only pandas, NumPy and PyArrow must be present there.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
