"""Reference SQL (DuckDB dialect) stating what several jobs return, over the raw tables as views.

Tests run these next to the Spark jobs and compare the results. Each constant is
named for what it computes; shared steps (file choice, the Residential filter,
the monthly rate table) are common table expressions composed below.
"""

# Stripping of leading and trailing white space, including Unicode separators.
_STRIP = r"regexp_replace({c}, '^[\s\p{{Z}}\x{{85}}]+|[\s\p{{Z}}\x{{85}}]+$', '', 'g')"


def _strip(c: str) -> str:
    return _STRIP.format(c=c)


_CANDIDATES = rf"""
candidates AS (
  SELECT file_name,
         CASE WHEN regexp_full_match(file_name, 'MLSListing[0-9]{{6}}\.csv') THEN 'listings'
              WHEN regexp_full_match(file_name, 'MLSSold[0-9]{{6}}(_filled)?\.csv') THEN 'sold' END AS dataset,
         regexp_extract(file_name, '[0-9]{{6}}') AS year_month,
         CASE WHEN file_name LIKE '%\_filled.csv' ESCAPE '\' THEN 1 ELSE 0 END AS variant_rank
  FROM landed_files
  WHERE byte_size > 0
),
usable AS (
  SELECT * FROM candidates
  WHERE dataset IS NOT NULL AND try_strptime(year_month || '01', '%Y%m%d') IS NOT NULL
),
selected AS (
  SELECT dataset, year_month, arg_min(file_name, variant_rank) AS chosen_file,
         CASE WHEN count(*) > 1 THEN arg_max(file_name, variant_rank) END AS ignored_file
  FROM usable GROUP BY dataset, year_month
),
in_range AS (
  SELECT * FROM selected WHERE year_month BETWEEN '202401' AND '202606'
)"""

_COMBINED = _CANDIDATES + f""",
combined_sold AS (
  SELECT * EXCLUDE (latfilled, lonfilled, landed_at) FROM sold_extract
  WHERE source_file IN (SELECT chosen_file FROM in_range WHERE dataset = 'sold')
    AND coalesce({_strip('PropertyType')} = 'Residential', false)
),
combined_listings AS (
  SELECT * EXCLUDE (ListPrice_1, Latitude_1, Longitude_1, DaysOnMarket_1, landed_at) FROM listing_extract
  WHERE source_file IN (SELECT chosen_file FROM in_range WHERE dataset = 'listings')
    AND coalesce({_strip('PropertyType')} = 'Residential', false)
)"""

_RATES = _COMBINED + r""",
weekly AS (
  SELECT CASE WHEN regexp_full_match(observation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(observation_date, '%Y-%m-%d')::DATE END AS date,
         CASE WHEN regexp_full_match(regexp_replace(MORTGAGE30US, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_replace(MORTGAGE30US, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END
              AS rate_30yr_fixed
  FROM weekly_rates
),
weekly_ok AS (SELECT * FROM weekly WHERE date IS NOT NULL AND rate_30yr_fixed IS NOT NULL),
monthly AS (
  SELECT strftime(date, '%Y-%m') AS year_month, avg(rate_30yr_fixed) AS rate_30yr_fixed,
         count(*) AS weekly_observation_count,
         min(date)::TIMESTAMP AS first_weekly_observation, max(date)::TIMESTAMP AS last_weekly_observation
  FROM weekly_ok GROUP BY 1
),
enriched_sold AS (
  SELECT s.*, m.rate_30yr_fixed, m.weekly_observation_count, m.first_weekly_observation,
         m.last_weekly_observation
  FROM (SELECT *, strftime(CloseDate, '%Y-%m') AS year_month FROM combined_sold) s
  LEFT JOIN monthly m USING (year_month)
),
enriched_listings AS (
  SELECT s.*, m.rate_30yr_fixed, m.weekly_observation_count, m.first_weekly_observation,
         m.last_weekly_observation
  FROM (SELECT *, strftime(ListingContractDate, '%Y-%m') AS year_month FROM combined_listings) s
  LEFT JOIN monthly m USING (year_month)
)"""

MONTHLY_FILE_CHOICE_SQL = "WITH " + _CANDIDATES + """
SELECT dataset, year_month, chosen_file, ignored_file FROM selected"""

MONTH_COVERAGE_SQL = "WITH " + _CANDIDATES + """,
spine AS (
  SELECT d.dataset, strftime(m, '%Y%m') AS year_month
  FROM (VALUES ('listings'), ('sold')) d(dataset),
       generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) g(m)
)
SELECT s.dataset, s.year_month,
       EXISTS (SELECT 1 FROM usable u WHERE u.dataset = s.dataset AND u.year_month = s.year_month) AS has_file
FROM spine s"""

COMBINED_SOLD_SQL = "WITH " + _COMBINED + "\nSELECT * FROM combined_sold"

COMBINED_LISTINGS_SQL = "WITH " + _COMBINED + "\nSELECT * FROM combined_listings"

INGEST_COUNTS_SQL = "WITH " + _CANDIDATES + f""",
rows_all AS (
  SELECT source_file, PropertyType FROM sold_extract
  UNION ALL SELECT source_file, PropertyType FROM listing_extract
),
counts AS (
  SELECT source_file, count(*) AS row_count,
         count(*) FILTER (WHERE coalesce({_strip('PropertyType')} = 'Residential', false)) AS residential_rows
  FROM rows_all GROUP BY source_file
)
SELECT r.dataset, r.year_month, r.chosen_file AS source_file, coalesce(c.row_count, 0) AS row_count,
       coalesce(c.residential_rows, 0) AS residential_rows,
       coalesce(c.row_count, 0) - coalesce(c.residential_rows, 0) AS removed_rows
FROM in_range r LEFT JOIN counts c ON c.source_file = r.chosen_file"""

PROPERTY_TYPE_SHARE_SQL = "WITH " + _CANDIDATES + f""",
raw AS (
  SELECT 'sold' AS dataset, PropertyType FROM sold_extract
  WHERE source_file IN (SELECT chosen_file FROM selected WHERE dataset = 'sold')
  UNION ALL
  SELECT 'listings', PropertyType FROM listing_extract
  WHERE source_file IN (SELECT chosen_file FROM selected WHERE dataset = 'listings')
),
g AS (
  SELECT dataset, coalesce({_strip('PropertyType')}, 'Missing') AS PropertyType, count(*) AS row_count
  FROM raw GROUP BY 1, 2
)
SELECT dataset, PropertyType, row_count,
       row_count * 100.0 / sum(row_count) OVER (PARTITION BY dataset) AS share_pct
FROM g"""

WEEKLY_RATES_SQL = "WITH " + _RATES + "\nSELECT date, rate_30yr_fixed FROM weekly_ok"

MONTHLY_RATES_SQL = "WITH " + _RATES + "\nSELECT * FROM monthly"

ENRICHED_SOLD_SQL = "WITH " + _RATES + "\nSELECT * FROM enriched_sold"

ENRICHED_LISTINGS_SQL = "WITH " + _RATES + "\nSELECT * FROM enriched_listings"

RATES_IN_USE_SQL = "WITH " + _RATES + """
SELECT * FROM monthly WHERE year_month IN (
  SELECT strftime(CloseDate, '%Y-%m') FROM combined_sold
  UNION SELECT strftime(ListingContractDate, '%Y-%m') FROM combined_listings)"""

MONTHS_WITHOUT_RATE_SQL = "WITH " + _RATES + """,
fm AS (
  SELECT 'sold' AS dataset, strftime(CloseDate, '%Y-%m') AS year_month FROM combined_sold
  UNION ALL SELECT 'listings', strftime(ListingContractDate, '%Y-%m') FROM combined_listings
)
SELECT dataset, year_month, count(*) AS row_count,
       year_month IN (SELECT year_month FROM monthly) AS has_rate
FROM fm WHERE year_month IS NOT NULL GROUP BY dataset, year_month"""

SOLD_MONTHLY_MARKET_SQL = "WITH " + _RATES + """
SELECT year_month, count(ListingKey) AS sales_count,
       quantile_cont(ClosePrice, 0.5) AS median_close_price,
       quantile_cont(CASE WHEN LivingArea > 0 THEN ClosePrice / LivingArea END, 0.5) AS median_price_per_sqft,
       count(*) FILTER (WHERE ClosePrice > ListPrice) / count(*) AS pct_sold_above_list,
       avg(rate_30yr_fixed) AS average_mortgage_rate
FROM enriched_sold GROUP BY year_month"""

_FLAGS = """
  coalesce(ClosePrice <= 0, false) AS invalid_close_price_flag,
  coalesce(LivingArea <= 0, false) AS invalid_living_area_flag,
  coalesce(DaysOnMarket < 0, false) AS invalid_days_on_market_flag,
  coalesce(BedroomsTotal < 0, false) AS invalid_bedrooms_flag,
  coalesce(BathroomsTotalInteger < 0, false) AS invalid_bathrooms_flag,
  coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag,
  coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag,
  coalesce(PurchaseContractDate < ListingContractDate, false) AS negative_timeline_flag,
  (Latitude IS NULL OR Longitude IS NULL) AS missing_coordinates_flag,
  (coalesce(Latitude = 0, false) OR coalesce(Longitude = 0, false)) AS zero_coordinates_flag,
  coalesce(Longitude > 0, false) AS positive_longitude_flag,
  (Latitude IS NOT NULL AND Longitude IS NOT NULL
   AND (Latitude < 32 OR Latitude > 42.5 OR Longitude < -125 OR Longitude > -114))
   AS implausible_ca_coordinates_flag"""

QUALITY_FLAGS_SQL = "WITH " + _RATES + f"""
SELECT 'sold' AS dataset, ListingKey, source_file, {_FLAGS} FROM enriched_sold
UNION ALL
SELECT 'listings', ListingKey, source_file, {_FLAGS} FROM enriched_listings"""

_CLEAN_COLUMNS = """source_file, ListingKey, ListingId, PropertyType, PropertySubType, MlsStatus, CloseDate,
  PurchaseContractDate, ListingContractDate, ContractStatusChangeDate, year_month, ClosePrice, ListPrice,
  OriginalListPrice, LivingArea, LotSizeAcres, BedroomsTotal, BathroomsTotalInteger, DaysOnMarket, YearBuilt,
  Latitude, Longitude, UnparsedAddress, City, CountyOrParish, StateOrProvince, PostalCode, rate_30yr_fixed"""

_CLEANED = _RATES + f""",
flagged_sold AS (SELECT *, {_FLAGS} FROM enriched_sold),
flagged_listings AS (SELECT *, {_FLAGS} FROM enriched_listings),
cleaned_sold AS (
  SELECT * FROM flagged_sold
  WHERE NOT (invalid_living_area_flag OR invalid_days_on_market_flag OR invalid_bedrooms_flag
             OR invalid_bathrooms_flag OR invalid_close_price_flag OR CloseDate IS NULL
             OR ListingContractDate IS NULL)
),
cleaned_listings AS (
  SELECT * FROM flagged_listings
  WHERE NOT (invalid_living_area_flag OR invalid_days_on_market_flag OR invalid_bedrooms_flag
             OR invalid_bathrooms_flag OR ListingContractDate IS NULL)
)"""

_FLAG_NAMES = """invalid_close_price_flag, invalid_living_area_flag, invalid_days_on_market_flag,
  invalid_bedrooms_flag, invalid_bathrooms_flag, listing_after_close_flag, purchase_after_close_flag,
  negative_timeline_flag, missing_coordinates_flag, zero_coordinates_flag, positive_longitude_flag,
  implausible_ca_coordinates_flag"""

CLEANED_SOLD_SQL = "WITH " + _CLEANED + f"\nSELECT {_CLEAN_COLUMNS}, {_FLAG_NAMES} FROM cleaned_sold"

CLEANED_LISTINGS_SQL = "WITH " + _CLEANED + f"\nSELECT {_CLEAN_COLUMNS}, {_FLAG_NAMES} FROM cleaned_listings"

_FENCES = """
  SELECT '{ds}' AS dataset, '{f}' AS field, true AS field_exists,
         quantile_cont({f}, 0.25) AS q1, quantile_cont({f}, 0.75) AS q3,
         count({f}) AS non_missing_count, count(*) - count({f}) AS missing_count, count(*) AS n
  FROM cleaned_{ds}"""

IQR_THRESHOLDS_SQL = "WITH " + _CLEANED + """,
fences AS (""" + " UNION ALL ".join(
    _FENCES.format(ds=ds, f=f) for ds in ("sold", "listings")
    for f in ("ClosePrice", "LivingArea", "DaysOnMarket")) + """),
bounds AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
           FROM fences),
values_long AS (
  SELECT 'sold' AS dataset, f.field, f.v FROM cleaned_sold,
    LATERAL (VALUES ('ClosePrice', ClosePrice), ('LivingArea', LivingArea), ('DaysOnMarket', DaysOnMarket)) f(field, v)
  UNION ALL
  SELECT 'listings', f.field, f.v FROM cleaned_listings,
    LATERAL (VALUES ('ClosePrice', ClosePrice), ('LivingArea', LivingArea), ('DaysOnMarket', DaysOnMarket)) f(field, v)
),
outl AS (
  SELECT b.dataset, b.field, count(v.v) FILTER (WHERE v.v < b.lower_bound OR v.v > b.upper_bound) AS outlier_count
  FROM bounds b LEFT JOIN values_long v ON v.dataset = b.dataset AND v.field = b.field
  GROUP BY b.dataset, b.field
)
SELECT b.dataset, b.field, b.field_exists, b.q1, b.q3, b.iqr, b.lower_bound, b.upper_bound,
       b.non_missing_count, b.missing_count, o.outlier_count,
       round(o.outlier_count * 100.0 / b.n, 2) AS outlier_percent_of_rows
FROM bounds b JOIN outl o USING (dataset, field)"""

COUNTY_PRICE_REPORT_SQL = "WITH " + _COMBINED + """
SELECT CountyOrParish, count(*) AS sold_count, quantile_cont(ClosePrice, 0.5) AS median_close_price,
       avg(ClosePrice) AS average_close_price
FROM combined_sold WHERE CountyOrParish IS NOT NULL AND ClosePrice IS NOT NULL
GROUP BY CountyOrParish"""

DOM_DISTRIBUTION_SQL = "WITH " + _COMBINED + """
SELECT count(DaysOnMarket) AS valid_days_on_market_rows, min(DaysOnMarket) AS min,
       quantile_cont(DaysOnMarket, 0.25) AS p25, quantile_cont(DaysOnMarket, 0.5) AS median,
       avg(DaysOnMarket) AS mean, quantile_cont(DaysOnMarket, 0.75) AS p75,
       quantile_cont(DaysOnMarket, 0.95) AS p95, quantile_cont(DaysOnMarket, 0.99) AS p99,
       max(DaysOnMarket) AS max
FROM combined_sold"""

DATE_CONSISTENCY_SQL = "WITH " + _COMBINED + """
SELECT count(*) FILTER (WHERE ListingContractDate > CloseDate) AS listing_after_close_count,
       count(*) FILTER (WHERE PurchaseContractDate > CloseDate) AS purchase_after_close_count,
       count(*) FILTER (WHERE PurchaseContractDate < ListingContractDate) AS purchase_before_listing_count,
       count(*) FILTER (WHERE coalesce(ListingContractDate > CloseDate, false)
                           OR coalesce(PurchaseContractDate > CloseDate, false)
                           OR coalesce(PurchaseContractDate < ListingContractDate, false)) AS rows_with_any_date_issue
FROM combined_sold"""

SALE_TO_LIST_SQL = "WITH " + _COMBINED + """,
v AS (SELECT * FROM combined_sold WHERE ClosePrice IS NOT NULL AND ListPrice IS NOT NULL AND ListPrice > 0)
SELECT count(*) AS valid_price_comparison_rows,
       count(*) FILTER (WHERE ClosePrice > ListPrice) AS sold_above_list_count,
       count(*) FILTER (WHERE ClosePrice > ListPrice) * 100.0 / nullif(count(*), 0) AS sold_above_list_pct,
       count(*) FILTER (WHERE ClosePrice < ListPrice) AS sold_below_list_count,
       count(*) FILTER (WHERE ClosePrice < ListPrice) * 100.0 / nullif(count(*), 0) AS sold_below_list_pct,
       count(*) FILTER (WHERE ClosePrice = ListPrice) AS sold_at_list_count,
       count(*) FILTER (WHERE ClosePrice = ListPrice) * 100.0 / nullif(count(*), 0) AS sold_at_list_pct
FROM v"""

_NUMERIC_FIELDS = ("ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres",
                   "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt")

_SUMMARY_ONE = """
  SELECT '{ds}' AS dataset, '{f}' AS field, count({f}) AS non_null_count, count(*) - count({f}) AS missing_count,
         min({f}) AS min, max({f}) AS max, avg({f}) AS mean, quantile_cont({f}, 0.5) AS median,
         quantile_cont({f}, 0.01) AS p01, quantile_cont({f}, 0.05) AS p05, quantile_cont({f}, 0.25) AS p25,
         quantile_cont({f}, 0.5) AS p50, quantile_cont({f}, 0.75) AS p75, quantile_cont({f}, 0.95) AS p95,
         quantile_cont({f}, 0.99) AS p99
  FROM combined_{ds}"""

NUMERIC_SUMMARY_SQL = "WITH " + _COMBINED + ", s AS (" + " UNION ALL ".join(
    _SUMMARY_ONE.format(ds=ds, f=f) for ds in ("sold", "listings") for f in _NUMERIC_FIELDS) + """)
SELECT * FROM s WHERE non_null_count > 0"""

_GEO = ("missing_coordinates_flag", "zero_coordinates_flag", "positive_longitude_flag",
        "implausible_ca_coordinates_flag")
_ALL_FLAGS = ("invalid_close_price_flag", "invalid_living_area_flag", "invalid_days_on_market_flag",
              "invalid_bedrooms_flag", "invalid_bathrooms_flag", "listing_after_close_flag",
              "purchase_after_close_flag", "negative_timeline_flag") + _GEO


def _flag_counts(table: str, ds: str, stage: str, flags) -> str:
    return " UNION ALL ".join(
        f"SELECT '{ds}' AS dataset, '{stage}' AS stage, '{f}' AS flag, count(*) FILTER (WHERE {f}) AS flagged_rows, "
        f"count(*) FILTER (WHERE {f}) * 100.0 / nullif(count(*), 0) AS flagged_pct FROM {table}" for f in flags)


FLAG_SUMMARY_SQL = "WITH " + _CLEANED + "\n" + " UNION ALL ".join([
    _flag_counts("flagged_sold", "sold", "starter", _ALL_FLAGS),
    _flag_counts("cleaned_sold", "sold", "final", _ALL_FLAGS),
    _flag_counts("flagged_listings", "listings", "starter", _ALL_FLAGS),
    _flag_counts("cleaned_listings", "listings", "final", _ALL_FLAGS)])

GEO_FLAG_REPORT_SQL = "WITH " + _CLEANED + ", g AS (" + " UNION ALL ".join([
    _flag_counts("cleaned_sold", "sold", "final", _GEO),
    _flag_counts("cleaned_listings", "listings", "final", _GEO)]) + ")\nSELECT dataset, flag, flagged_rows, flagged_pct FROM g"

# Rows kept by the 1.5 IQR filter: fences over each cleaned table, values strictly outside are outliers.
_FILTERED = _CLEANED + """,
fences AS (
  SELECT 'sold' AS dataset,
         quantile_cont(ClosePrice, 0.25) AS cp1, quantile_cont(ClosePrice, 0.75) AS cp3,
         quantile_cont(LivingArea, 0.25) AS la1, quantile_cont(LivingArea, 0.75) AS la3,
         quantile_cont(DaysOnMarket, 0.25) AS dm1, quantile_cont(DaysOnMarket, 0.75) AS dm3
  FROM cleaned_sold
  UNION ALL
  SELECT 'listings', quantile_cont(ClosePrice, 0.25), quantile_cont(ClosePrice, 0.75),
         quantile_cont(LivingArea, 0.25), quantile_cont(LivingArea, 0.75),
         quantile_cont(DaysOnMarket, 0.25), quantile_cont(DaysOnMarket, 0.75)
  FROM cleaned_listings
),
flagged_out AS (
  SELECT 'sold' AS dataset, c.* FROM cleaned_sold c
  UNION ALL BY NAME
  SELECT 'listings' AS dataset, c.* FROM cleaned_listings c
),
outlier_flags AS (
  SELECT o.*,
    coalesce(o.ClosePrice < f.cp1 - 1.5 * (f.cp3 - f.cp1) OR o.ClosePrice > f.cp3 + 1.5 * (f.cp3 - f.cp1), false)
      AS ClosePrice_iqr_outlier_flag,
    coalesce(o.LivingArea < f.la1 - 1.5 * (f.la3 - f.la1) OR o.LivingArea > f.la3 + 1.5 * (f.la3 - f.la1), false)
      AS LivingArea_iqr_outlier_flag,
    coalesce(o.DaysOnMarket < f.dm1 - 1.5 * (f.dm3 - f.dm1) OR o.DaysOnMarket > f.dm3 + 1.5 * (f.dm3 - f.dm1), false)
      AS DaysOnMarket_iqr_outlier_flag
  FROM flagged_out o JOIN fences f USING (dataset)
),
with_any AS (
  SELECT *, ClosePrice_iqr_outlier_flag OR LivingArea_iqr_outlier_flag OR DaysOnMarket_iqr_outlier_flag
    AS any_iqr_outlier_flag
  FROM outlier_flags
),
filtered AS (SELECT * FROM with_any WHERE NOT any_iqr_outlier_flag),
features AS (
  SELECT *,
    CASE WHEN dataset = 'sold' THEN CloseDate ELSE ListingContractDate END AS analysis_date,
    CASE WHEN LivingArea > 0 THEN ClosePrice / LivingArea END AS close_price_per_sqft,
    CASE WHEN LivingArea > 0 THEN ListPrice / LivingArea END AS list_price_per_sqft,
    CASE WHEN ListPrice > 0 THEN ClosePrice / ListPrice END AS close_to_list_ratio,
    ClosePrice - ListPrice AS close_minus_list_price,
    coalesce(ClosePrice > ListPrice, false) AS sold_above_list_flag,
    coalesce(ClosePrice < ListPrice, false) AS sold_below_list_flag,
    coalesce(ClosePrice = ListPrice, false) AS sold_at_list_flag,
    CASE WHEN OriginalListPrice > 0 THEN ListPrice / OriginalListPrice END AS list_to_original_list_ratio,
    ListPrice - OriginalListPrice AS list_minus_original_list_price,
    datediff('day', ListingContractDate, PurchaseContractDate) AS listing_to_contract_days,
    datediff('day', PurchaseContractDate, CloseDate) AS contract_to_close_days,
    datediff('day', ListingContractDate, CloseDate) AS listing_to_close_days,
    CASE WHEN ClosePrice IS NULL OR ClosePrice < 0 OR isinf(ClosePrice) THEN NULL
         WHEN ClosePrice >= 2000000 THEN '$2M+' WHEN ClosePrice >= 1500000 THEN '$1.5M-$2M'
         WHEN ClosePrice >= 1000000 THEN '$1M-$1.5M' WHEN ClosePrice >= 750000 THEN '$750K-$1M'
         WHEN ClosePrice >= 500000 THEN '$500K-$750K' ELSE 'Under $500K' END AS close_price_band,
    CASE WHEN DaysOnMarket IS NULL OR DaysOnMarket < 0 OR isinf(DaysOnMarket) THEN NULL
         WHEN DaysOnMarket >= 91 THEN '91+' WHEN DaysOnMarket >= 61 THEN '61-90'
         WHEN DaysOnMarket >= 31 THEN '31-60' WHEN DaysOnMarket >= 15 THEN '15-30'
         WHEN DaysOnMarket >= 8 THEN '8-14' ELSE '0-7' END AS days_on_market_band
  FROM filtered
)"""

OUTLIER_FLAGS_SQL = "WITH " + _FILTERED + """
SELECT dataset, ListingKey, source_file, ClosePrice, LivingArea, DaysOnMarket, ClosePrice_iqr_outlier_flag,
       LivingArea_iqr_outlier_flag, DaysOnMarket_iqr_outlier_flag, any_iqr_outlier_flag
FROM with_any"""

OUTLIER_FLAG_SUMMARY_SQL = "WITH " + _FILTERED + "\n" + " UNION ALL ".join(
    f"SELECT dataset, '{f}' AS flag, count(*) FILTER (WHERE {f}) AS flagged_rows, "
    f"round(count(*) FILTER (WHERE {f}) * 100.0 / count(*), 2) AS flagged_percent_of_rows FROM with_any GROUP BY dataset"
    for f in ("ClosePrice_iqr_outlier_flag", "LivingArea_iqr_outlier_flag", "DaysOnMarket_iqr_outlier_flag",
              "any_iqr_outlier_flag"))

BEFORE_AFTER_MEDIANS_SQL = "WITH " + _FILTERED + "\n" + " UNION ALL ".join(
    f"""SELECT dataset, '{f}' AS field, count(*) AS rows_before, count(*) FILTER (WHERE NOT any_iqr_outlier_flag) AS rows_after,
       count(*) FILTER (WHERE any_iqr_outlier_flag) AS rows_removed,
       round(count(*) FILTER (WHERE any_iqr_outlier_flag) * 100.0 / count(*), 2) AS percent_removed,
       quantile_cont({f}, 0.5) AS median_before,
       quantile_cont({f}, 0.5) FILTER (WHERE NOT any_iqr_outlier_flag) AS median_after,
       quantile_cont({f}, 0.5) FILTER (WHERE NOT any_iqr_outlier_flag) - quantile_cont({f}, 0.5) AS median_change
FROM with_any GROUP BY dataset""" for f in ("ClosePrice", "LivingArea", "DaysOnMarket"))

ENGINEERED_FEATURES_SQL = "WITH " + _FILTERED + """
SELECT dataset, ListingKey, source_file, analysis_date, year(analysis_date) AS analysis_year,
       month(analysis_date) AS analysis_month, quarter(analysis_date) AS analysis_quarter,
       strftime(analysis_date, '%Y-%m') AS year_month, close_price_per_sqft, list_price_per_sqft,
       close_to_list_ratio, close_minus_list_price, sold_above_list_flag, sold_below_list_flag, sold_at_list_flag,
       list_to_original_list_ratio, list_minus_original_list_price, listing_to_contract_days,
       contract_to_close_days, listing_to_close_days, close_price_band, days_on_market_band
FROM features"""

SOLD_SUMMARIES_WITHOUT_DISTRICTS_SQL = "WITH " + _FILTERED + """,
f AS (SELECT *, coalesce(strftime(analysis_date, '%Y-%m'), 'Missing') AS k_ym,
             coalesce(CountyOrParish, 'Missing') AS k_county, coalesce(City, 'Missing') AS k_city
      FROM features WHERE dataset = 'sold')
SELECT CASE WHEN grouping(k_ym) = 0 THEN 'monthly' WHEN grouping(k_city) = 0 THEN 'city' ELSE 'county' END
         AS summary_level,
       k_ym AS year_month, k_county AS CountyOrParish, k_city AS City,
       count(ListingKey) AS sales_count, quantile_cont(ClosePrice, 0.5) AS median_close_price,
       avg(ClosePrice) AS average_close_price, quantile_cont(close_price_per_sqft, 0.5) AS median_price_per_sqft,
       quantile_cont(DaysOnMarket, 0.5) AS median_days_on_market, avg(DaysOnMarket) AS average_days_on_market,
       quantile_cont(close_to_list_ratio, 0.5) AS median_close_to_list_ratio,
       avg(rate_30yr_fixed) AS average_mortgage_rate,
       count(*) FILTER (WHERE sold_above_list_flag) / count(*) AS pct_sold_above_list,
       count(*) FILTER (WHERE sold_below_list_flag) / count(*) AS pct_sold_below_list
FROM f GROUP BY GROUPING SETS ((k_ym), (k_county), (k_county, k_city))"""

TOP_COUNTIES_SQL = "WITH " + _COMBINED + """,
c AS (
  SELECT CountyOrParish, count(*) AS sold_count, quantile_cont(ClosePrice, 0.5) AS median_close_price,
         avg(ClosePrice) AS average_close_price
  FROM combined_sold WHERE CountyOrParish IS NOT NULL AND ClosePrice IS NOT NULL GROUP BY 1
  HAVING count(*) >= 100
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY median_close_price DESC, CountyOrParish) AS rank, * FROM c
) WHERE rank <= 10"""

_BOX_ONE = """
  SELECT '{ds}' AS dataset, '{f}' AS field, q1, median, q3, q3 - q1 AS iqr,
         (SELECT min({f}) FROM combined_{ds} WHERE {f} >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         (SELECT max({f}) FROM combined_{ds} WHERE {f} <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
         (SELECT count(*) FROM combined_{ds} WHERE {f} < q1 - 1.5 * (q3 - q1)) AS flier_low_count,
         (SELECT count(*) FROM combined_{ds} WHERE {f} > q3 + 1.5 * (q3 - q1)) AS flier_high_count
  FROM (SELECT quantile_cont({f}, 0.25) AS q1, quantile_cont({f}, 0.5) AS median,
               quantile_cont({f}, 0.75) AS q3, count({f}) AS n FROM combined_{ds}) s WHERE n > 0"""

BOXPLOT_STATS_SQL = "WITH " + _COMBINED + "\n" + " UNION ALL ".join(
    _BOX_ONE.format(ds=ds, f=f) for ds in ("sold", "listings") for f in _NUMERIC_FIELDS)

_HIST_ONE = """
  SELECT '{ds}' AS dataset, '{f}' AS field, b AS bin,
         lo + (b - 1) * w AS bin_start, lo + b * w AS bin_end,
         (SELECT count(*) FROM combined_{ds}
          WHERE {f} IS NOT NULL AND least(floor(({f} - lo) / w) + 1, 50) = b) AS count
  FROM (SELECT CASE WHEN min({f}) = max({f}) THEN min({f}) - 0.5 ELSE min({f}) END AS lo,
               (CASE WHEN min({f}) = max({f}) THEN 1.0 ELSE max({f}) - min({f}) END) / 50 AS w,
               count({f}) AS n
        FROM combined_{ds}) s, range(1, 51) r(b)
  WHERE n > 0"""

HISTOGRAM_BINS_SQL = "WITH " + _COMBINED + "\n" + " UNION ALL ".join(
    _HIST_ONE.format(ds=ds, f=f) for ds in ("sold", "listings") for f in _NUMERIC_FIELDS)

OUTLIER_FILTER_SOLD_SQL = f"SELECT * EXCLUDE (dataset) FROM ({OUTLIER_FLAGS_SQL}) WHERE dataset = 'sold'"

OUTLIER_FILTER_LISTINGS_SQL = f"SELECT * EXCLUDE (dataset) FROM ({OUTLIER_FLAGS_SQL}) WHERE dataset = 'listings'"
