"""Which texts count as dates and which files as monthly files, and the checks that stop a job. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from abode.functions.parse import parse_feed_date, parse_iso_date, parse_number
from abode.operators.profile import field_group_counts, field_groups
from abode.sources import boundaries, landed


def test_dates_need_a_real_time_and_nothing_after_it(spark):
    good = ["2024-01-23", "2024-01-23T09:30:00Z"]
    bad = ["2024-01-23T99:99:99Z", "2024-01-23T24:00:00Z", "2024-01-23\n", "2024-02-30"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r["t"]: r["d"] for r in rows.select("t", parse_feed_date("t").alias("d")).collect()}
    assert all(got[t] is not None for t in good) and all(got[t] is None for t in bad)
    iso = rows.filter(F.col("t").contains("99")).select(parse_iso_date("t").alias("d"), parse_number("t").alias("n")).first()
    assert iso["d"] is None and iso["n"] is None


@pytest.fixture
def files(spark):
    names = ["MLSSold202401.csv", "MLSSold202401.csv\n", "MLSSold000001.csv", "MLSSold202413.csv", "MLSListing202401.csv"]
    return spark.createDataFrame([(n, 10) for n in names], "file_name string, byte_size long").withColumn(
        "landed_at", F.lit("2024-02-01").cast("timestamp_ntz"))


def test_file_names_match_exactly(files):
    chosen = {r["chosen_file"] for r in landed.select_monthly_files(files).collect()}
    assert chosen == {"MLSSold202401.csv", "MLSListing202401.csv"}


def test_missing_months_stop_the_job(files):
    with pytest.raises(landed.MissingMonthsError, match="202402"):
        landed.assert_month_coverage(landed.month_coverage(files, "202401", "202402"))


def test_a_boundary_layer_without_districts_stops_the_job(spark):
    with pytest.raises(Exception):
        boundaries.assert_not_empty(spark.range(0))


def test_columns_are_counted_per_field_group(spark):
    columns = spark.createDataFrame([(1, 2, 3)], "ListPrice int, City int, Flooring int")
    counts = {r["field_group"]: r["column_count"] for r in field_group_counts(field_groups(columns, "sold")).collect()}
    assert counts == {"market_analysis": 2, "metadata_or_support": 1}
