"""Small driver-side rows (reports, manifests) as DataFrames.

Reports built from one-row statistics hold one row per column, rule or flag, so
they are created from local rows. (Planning them as inline arrays of literal
structs keeps them in the JVM but makes analysis of a 60-row report take
seconds, far more than the local rows cost.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def rows_frame(spark: SparkSession, rows, schema) -> DataFrame:
    """A DataFrame of ``rows`` (tuples in schema order) with exactly ``schema``."""
    return spark.createDataFrame(list(rows), schema)
