"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def ship_with_tasks(module_name: str) -> None:
    """Pickle a module's functions by value when Spark sends them to Python workers.

    Pandas functions handed to `mapInPandas` then run on executors where this
    package is not installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
