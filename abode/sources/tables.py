"""Parquet table access by name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; projections and filters push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_first_existing(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, str]:
    """Read the first of ``paths`` that holds a Parquet table; fail when none does."""
    from pyspark.errors import AnalysisException
    for path in paths:
        try:
            return spark.read.parquet(path), path
        except AnalysisException:
            continue
    raise FileNotFoundError("none of the input tables exists: " + ", ".join(paths))
