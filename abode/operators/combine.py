"""Combine the chosen monthly files of an extract into one Residential table.

In the landed extract every row carries its ``source_file``, so the union of the
chosen monthly files is a pushed-down filter on one scan (no per-file reads and
no positional header mix-ups), and the per-file counts are one partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.config import REPEATED_LISTING_COLUMNS, RESIDENTIAL, DatasetSpec
from abode.functions.text import is_equal_stripped, strip_ws
from abode.sources.landed import keep_chosen_rows


class MissingColumnsError(RuntimeError):
    """Raised when a table lacks columns an operator needs."""


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def is_residential(col: str = "PropertyType"):
    """PropertyType stripped of Unicode white space equals 'Residential' (case-sensitive)."""
    return is_equal_stripped(col, RESIDENTIAL)


def chosen_rows(extract: DataFrame, chosen: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Rows of the chosen files, before any filter; checks the _filled variant's columns."""
    if spec.required_filled_columns:
        has_filled = chosen.where(F.col("chosen_file").endswith("_filled.csv")).limit(1).count() > 0
        if has_filled:
            require_columns(extract, spec.required_filled_columns, "a chosen _filled file")
    return keep_chosen_rows(extract, chosen)


def combine_extract(extract: DataFrame, chosen: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Residential rows of the chosen files, values unchanged, variant columns dropped."""
    return residential_rows(chosen_rows(extract, chosen, spec), spec)


def residential_rows(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    return rows.where(is_residential()).drop(*spec.combine_drop)


def ingest_counts(extract: DataFrame, chosen: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Rows per chosen file and the rows each loses to the Residential filter."""
    counts = (chosen_rows(extract, chosen, spec)
              .groupBy("source_file")
              .agg(F.count("*").alias("row_count"), F.count_if(is_residential()).alias("residential_rows")))
    files = chosen.select("dataset", "year_month", F.col("chosen_file").alias("source_file"))
    return (files.join(counts, "source_file", "left")
            .select("dataset", "year_month", "source_file",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce("residential_rows", F.lit(0)).cast("bigint").alias("residential_rows"))
            .withColumn("removed_rows", F.col("row_count") - F.col("residential_rows")))


def repeated_column_mismatches(rows: DataFrame, pairs=REPEATED_LISTING_COLUMNS) -> DataFrame:
    """Rows where a repeated header field's second copy differs from the first (null-safe)."""
    stats = rows.agg(*[F.count_if(~F.col(a).eqNullSafe(F.col(b))).alias(a) for a, b in pairs])
    entries = [F.struct(F.lit(a).alias("column"), F.lit(b).alias("copy_column"),
                        F.col(a).cast("bigint").alias("mismatch_rows")) for a, b in pairs]
    return stats.select(F.inline(F.array(*entries)))


def property_type_share(rows: DataFrame, dataset: str) -> DataFrame:
    """Row count and share per stripped PropertyType ('Missing' for null), case kept."""
    counts = (rows.groupBy(F.coalesce(strip_ws("PropertyType"), F.lit("Missing")).alias("PropertyType"))
              .agg(F.count("*").alias("row_count")))
    total = F.sum("row_count").over(_whole())
    return counts.select(F.lit(dataset).alias("dataset"), "PropertyType", "row_count",
                         (F.col("row_count") / total * 100.0).alias("share_pct"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def validated_rows(combined: DataFrame) -> DataFrame:
    """The combined table with PropertyType replaced by its stripped value."""
    return combined.withColumn("PropertyType", strip_ws("PropertyType"))
