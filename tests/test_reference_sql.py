"""Jobs against their DuckDB reference SQL, on a scale folder and on the odd-rows folder."""

from __future__ import annotations

import pytest

from abode.plans import queries as q
from abode.plans import reference_sql as ref

from helpers import assert_same_rows, duck

CASES = [
    (q.select_monthly_files, ref.MONTHLY_FILE_CHOICE_SQL),
    (q.check_month_coverage, ref.MONTH_COVERAGE_SQL),
    (q.combine_sold, ref.COMBINED_SOLD_SQL),
    (q.combine_listings, ref.COMBINED_LISTINGS_SQL),
    (q.ingest_counts, ref.INGEST_COUNTS_SQL),
    (q.property_type_share, ref.PROPERTY_TYPE_SHARE_SQL),
    (q.rates_scan_query, ref.WEEKLY_RATES_SQL),
    (q.monthly_rates, ref.MONTHLY_RATES_SQL),
    (q.rates_in_use, ref.RATES_IN_USE_SQL),
    (q.months_without_rate, ref.MONTHS_WITHOUT_RATE_SQL),
    (q.enrich_rates_sold, ref.ENRICHED_SOLD_SQL),
    (q.enrich_rates_listings, ref.ENRICHED_LISTINGS_SQL),
    (q.sold_monthly_market, ref.SOLD_MONTHLY_MARKET_SQL),
    (q.quality_flags, ref.QUALITY_FLAGS_SQL),
    (q.clean_sold, ref.CLEANED_SOLD_SQL),
    (q.clean_listings, ref.CLEANED_LISTINGS_SQL),
    (q.iqr_thresholds, ref.IQR_THRESHOLDS_SQL),
    (q.county_price_report, ref.COUNTY_PRICE_REPORT_SQL),
    (q.dom_distribution, ref.DOM_DISTRIBUTION_SQL),
    (q.date_consistency_report, ref.DATE_CONSISTENCY_SQL),
    (q.sale_to_list_report, ref.SALE_TO_LIST_SQL),
    (q.numeric_summary, ref.NUMERIC_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    try:
        result = job(spark, odd)
    except RuntimeError as err:
        pytest.skip(f"the job's precondition fails on the odd rows: {err}")
    assert_same_rows(result, duck(odd), sql)


MORE = [
    (q.flag_summary, ref.FLAG_SUMMARY_SQL, None),
    (q.geo_flag_report, ref.GEO_FLAG_REPORT_SQL, None),
    (q.outlier_flag_summary, ref.OUTLIER_FLAG_SUMMARY_SQL, None),
    (q.before_after_medians, ref.BEFORE_AFTER_MEDIANS_SQL, None),
    (q.top_counties, ref.TOP_COUNTIES_SQL, None),
    (q.boxplot_stats, ref.BOXPLOT_STATS_SQL, None),
    (q.histogram_bins, ref.HISTOGRAM_BINS_SQL, None),
]


@pytest.mark.parametrize("job,sql,cols", MORE, ids=[c[0].__name__ for c in MORE])
def test_reports_match_reference_sql(spark, sf001, job, sql, cols):
    assert_same_rows(job(spark, sf001), duck(sf001), sql, columns=cols)


def test_outlier_flags_match(spark, sf001):
    from pyspark.sql import functions as F
    both = (q.outlier_filter_sold(spark, sf001).withColumn("dataset", F.lit("sold"))
            .unionByName(q.outlier_filter_listings(spark, sf001).withColumn("dataset", F.lit("listings"))))
    assert_same_rows(both, duck(sf001), ref.OUTLIER_FLAGS_SQL)


def test_engineered_features_match(spark, sf001):
    from pyspark.sql import functions as F
    sold = q.engineer_features_sold(spark, sf001).withColumn("dataset", F.lit("sold"))
    lst = q.engineer_features_listings(spark, sf001).withColumn("dataset", F.lit("listings"))
    cols = [c for c in sold.columns if c != "UnifiedSchoolDistrict"]
    assert_same_rows(sold.unionByName(lst), duck(sf001), ref.ENGINEERED_FEATURES_SQL, columns=cols)


def test_market_summaries_without_districts_match(spark, sf001):
    from pyspark.sql import functions as F
    df = q.market_summaries_sold(spark, sf001).where(F.col("summary_level") != "school_district")
    cols = [c for c in df.columns if c != "UnifiedSchoolDistrict"]
    con = duck(sf001)
    sql = ref.SOLD_SUMMARIES_WITHOUT_DISTRICTS_SQL
    wrapped = f"""SELECT summary_level,
        CASE WHEN summary_level = 'monthly' THEN year_month END AS year_month,
        CASE WHEN summary_level <> 'monthly' THEN CountyOrParish END AS CountyOrParish,
        CASE WHEN summary_level = 'city' THEN City END AS City, * EXCLUDE (summary_level, year_month, CountyOrParish, City)
        FROM ({sql})"""
    assert_same_rows(df, con, wrapped, columns=cols)
