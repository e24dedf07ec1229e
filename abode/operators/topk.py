"""Top-n reports without sending the whole input to one task.

``orderBy(...).limit(n)`` plans as Spark's TakeOrderedAndProject: every task
keeps its own best ``n`` rows and only those are merged, so the single task
that numbers the ranks sees at most ``n`` rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order`` (which should break every tie), numbered from 1."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
