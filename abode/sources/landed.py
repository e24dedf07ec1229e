"""The landed-file manifest: which monthly file is used for each dataset and month.

The manifest has one row per landed file, so it stays small however large the
extracts grow; only it (never fact rows) is brought to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.config import FIRST_MONTH, LAST_MONTH, DatasetSpec

# File names of the two extracts: prefix, six-digit month, optional _filled, .csv.
_NAME_PATTERN = r"^(MLSListing|MLSSold)([0-9]{6})(_filled)?\.csv\z"


class MissingMonthsError(RuntimeError):
    """Raised when months of the analysis range have no usable landed file."""


def candidate_files(landed_files: DataFrame) -> DataFrame:
    """Usable landed files: non-empty, exactly named, with a real calendar month.

    Columns: file_name, dataset, year_month ('YYYYMM'), variant ('normal' or 'filled'), landed_at.
    """
    prefix = F.regexp_extract("file_name", _NAME_PATTERN, 1)
    month = F.regexp_extract("file_name", _NAME_PATTERN, 2)
    filled = F.regexp_extract("file_name", _NAME_PATTERN, 3) != ""
    dataset = (F.when((prefix == "MLSListing") & ~filled, F.lit("listings"))
               .when(prefix == "MLSSold", F.lit("sold")))
    real_month = F.try_to_date(F.concat(month, F.lit("01")), "yyyyMMdd").isNotNull() & (month >= "000101")
    return (landed_files
            .where((F.col("byte_size") > 0) & F.col("file_name").rlike(_NAME_PATTERN))
            .select("file_name", dataset.alias("dataset"), month.alias("year_month"),
                    F.when(filled, "filled").otherwise("normal").alias("variant"), "landed_at")
            .where(F.col("dataset").isNotNull() & real_month))


def select_monthly_files(landed_files: DataFrame) -> DataFrame:
    """One row per dataset and month with a candidate: the normal file, else the _filled one."""
    rank = F.when(F.col("variant") == "normal", 0).otherwise(1)
    return (candidate_files(landed_files)
            .groupBy("dataset", "year_month")
            .agg(F.min_by("file_name", rank).alias("chosen_file"),
                 F.when(F.count("*") > 1, F.max_by("file_name", rank)).alias("ignored_file")))


def month_spine(first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> str:
    """SQL expression exploding every 'YYYYMM' of an inclusive range."""
    return (f"explode(transform(sequence(to_date('{first_month}01', 'yyyyMMdd'), "
            f"to_date('{last_month}01', 'yyyyMMdd'), interval 1 month), d -> date_format(d, 'yyyyMM')))")


def month_coverage(landed_files: DataFrame, first_month: str = FIRST_MONTH,
                   last_month: str = LAST_MONTH) -> DataFrame:
    """One row per dataset and month of the range: has_file when a usable file landed."""
    spark = landed_files.sparkSession
    spine = (spark.range(1)
             .select(F.explode(F.array(F.lit("listings"), F.lit("sold"))).alias("dataset"))
             .select("dataset", F.expr(month_spine(first_month, last_month)).alias("year_month")))
    have = candidate_files(landed_files).select("dataset", "year_month").distinct()
    return (spine.join(have.withColumn("has_file", F.lit(True)), ["dataset", "year_month"], "left")
            .select("dataset", "year_month", F.coalesce("has_file", F.lit(False)).alias("has_file")))


def assert_month_coverage(coverage: DataFrame) -> None:
    """Fail, naming the months, when any month of the range lacks a usable file."""
    missing = [f"{r.dataset}:{r.year_month}"
               for r in coverage.where(~F.col("has_file")).orderBy("dataset", "year_month").collect()]
    if missing:
        raise MissingMonthsError("months without a usable landed file: " + ", ".join(missing))


def assert_months_present(dataset: str, months, first_month: str = FIRST_MONTH,
                          last_month: str = LAST_MONTH) -> None:
    """Fail, naming them, when months of the range are missing from a collected chosen-file list."""
    have = set(months)
    y, m = int(first_month[:4]), int(first_month[4:])
    missing = []
    while f"{y:04d}{m:02d}" <= last_month:
        if f"{y:04d}{m:02d}" not in have:
            missing.append(f"{dataset}:{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    if missing:
        raise MissingMonthsError("months without a usable landed file: " + ", ".join(missing))


def chosen_files(landed_files: DataFrame, spec: DatasetSpec, first_month: str | None = FIRST_MONTH,
                 last_month: str | None = LAST_MONTH) -> DataFrame:
    """The chosen file per month of ``spec``'s dataset, optionally inside a month range."""
    sel = select_monthly_files(landed_files).where(F.col("dataset") == spec.name)
    if first_month is not None:
        sel = sel.where(F.col("year_month") >= first_month)
    if last_month is not None:
        sel = sel.where(F.col("year_month") <= last_month)
    return sel


def chosen_file_names(chosen: DataFrame) -> list[str]:
    """Collect the chosen file names (one per month) for a pushed-down IN filter on the scan."""
    return sorted(r.chosen_file for r in chosen.select("chosen_file").collect())


def keep_chosen_rows(extract: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``extract`` whose source_file is a chosen file.

    The chosen list has one name per month, so it is inlined as an IN filter that reaches the Parquet scan.
    """
    return extract.where(F.col("source_file").isin(chosen_file_names(chosen)))
