"""Incremental tables: equal to the batch answer, and unchanged by stops and reruns."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from abode.config import LISTINGS, SOLD
from abode.plans import reference_sql as ref
from abode.sources.tables import read_table
from abode.streaming.incremental import CurrentStateTable, MonthlyAppendTable, merge_current_state

from helpers import assert_same_rows, duck



def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_monthly_append_equals_combine_after_a_stop(spark, sf0001):
    extract = read_table(spark, sf0001, "sold_extract")
    landed = read_table(spark, sf0001, "landed_files")
    path = _scratch() + "/sold"
    first = MonthlyAppendTable(spark, path, SOLD)
    assert first.run(extract, landed, stop_after=7) == 7
    resumed = MonthlyAppendTable(spark, path, SOLD)
    resumed.run(extract, landed)
    assert resumed.run(extract, landed) == 0
    table = resumed.table(extract.drop(*SOLD.combine_drop))
    assert_same_rows(table, duck(sf0001), ref.COMBINED_SOLD_SQL)


def test_normal_file_landing_after_filled_replaces_the_month(spark):
    # Made-up landings for the test: the _filled file of 202401 lands before the normal one.
    landed = spark.createDataFrame([
        ("MLSSold202401_filled.csv", "sold", "202401", "filled", 10, "2024-02-01 00:00:00"),
        ("MLSSold202401.csv", "sold", "202401", "normal", 10, "2024-03-01 00:00:00"),
        ("MLSSold202402_filled.csv", "sold", "202402", "filled", 10, "2024-03-02 00:00:00"),
    ], "file_name string, dataset string, file_month string, variant string, byte_size bigint, landed_at string"
    ).selectExpr("*", "cast(landed_at as timestamp_ntz) as ts").drop("landed_at").withColumnRenamed("ts", "landed_at")
    extract = spark.createDataFrame([
        ("MLSSold202401_filled.csv", "k1", "Residential", 1.0, 2.0),
        ("MLSSold202401.csv", "k2", "Residential ", None, None),
        ("MLSSold202401.csv", "k2", "Residential ", None, None),
        ("MLSSold202402_filled.csv", "k3", "Land", 1.0, 1.0),
        ("MLSSold202402_filled.csv", "k4", "Residential", 1.0, 1.0),
    ], "source_file string, ListingKey string, PropertyType string, latfilled double, lonfilled double"
    ).selectExpr("*", "cast(null as timestamp_ntz) as landed_at")
    path = _scratch() + "/sold"
    table = MonthlyAppendTable(spark, path, SOLD)
    table.run(extract, landed, stop_after=1)
    table.run(extract, landed)
    rows = sorted((r.source_file, r.ListingKey) for r in table.table(extract.drop(*SOLD.combine_drop)).collect())
    assert rows == [("MLSSold202401.csv", "k2"), ("MLSSold202401.csv", "k2"), ("MLSSold202402_filled.csv", "k4")]




@pytest.mark.parametrize("compact_every", [3, 100])
def test_current_state_keeps_latest_version(spark, sf0001, compact_every):
    extract = read_table(spark, sf0001, "listing_extract")
    landed = read_table(spark, sf0001, "landed_files")
    path = _scratch() + "/listings"
    t = CurrentStateTable(spark, path, LISTINGS, compact_every=compact_every)
    t.run(extract, landed, stop_after=5)
    t2 = CurrentStateTable(spark, path, LISTINGS, compact_every=compact_every)
    t2.run(extract, landed)
    assert t2.run(extract, landed) == 0
    sql = "WITH " + ref._CANDIDATES + r""",
rows AS (
  SELECT * FROM listing_extract
  WHERE source_file IN (SELECT chosen_file FROM in_range WHERE dataset = 'listings')
    AND coalesce(regexp_replace(PropertyType, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') = 'Residential', false)
    AND ListingKey IS NOT NULL
),
ranked AS (
  SELECT *, max(landed_at) OVER (PARTITION BY ListingKey) AS top_landed FROM rows
),
latest AS (SELECT * FROM ranked WHERE landed_at = top_landed),
best AS (
  SELECT ListingKey, landed_at, max(coalesce(ContractStatusChangeDate, DATE '0001-01-01')) AS csc
  FROM latest GROUP BY ListingKey, landed_at
)
SELECT ListingKey, landed_at, CASE WHEN csc = DATE '0001-01-01' THEN NULL ELSE csc END AS ContractStatusChangeDate
FROM best"""
    assert_same_rows(t2.table(), duck(sf0001), sql, columns=["ListingKey", "landed_at", "ContractStatusChangeDate"])


def test_tied_versions_resolve_the_same_in_any_grouping(spark):
    # Made-up versions of one listing tied on landed_at and status date, differing only in City,
    # plus an older version and a second listing.
    t, d = dt.datetime(2024, 3, 1), dt.date(2024, 2, 20)
    schema = "ListingKey string, landed_at timestamp_ntz, ContractStatusChangeDate date, City string"
    a = [("k1", t, d, "Alpha")]
    b = [("k1", t, d, "Beta"), ("k1", dt.datetime(2024, 1, 1), d, "Old"), ("k2", t, None, "Gamma")]
    frame = lambda rows: spark.createDataFrame(rows, schema)
    results = [merge_current_state(frame(a), frame(b)), merge_current_state(frame(b), frame(a)),
               merge_current_state(None, frame(b + a)),
               merge_current_state(merge_current_state(None, frame(b[:1])), frame(a + b[1:]))]
    picked = [sorted((r["ListingKey"], r["City"]) for r in df.collect()) for df in results]
    assert all(p == picked[0] for p in picked)
    assert [k for k, _ in picked[0]] == ["k1", "k2"] and picked[0][0][1] in ("Alpha", "Beta")
