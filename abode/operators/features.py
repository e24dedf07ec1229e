"""Derived columns for analysis and dashboards: date parts, price ratios, timelines, bands.

All are row-wise projections, so they add no shuffle and stay in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abode.config import CLOSE_PRICE_BANDS, DAYS_ON_MARKET_BANDS, UNASSIGNED_LABEL, DatasetSpec
from abode.functions.stats import safe_ratio
from abode.functions.text import year_month

FEATURE_COLUMNS = (
    "analysis_date", "analysis_year", "analysis_month", "analysis_quarter", "year_month",
    "close_price_per_sqft", "list_price_per_sqft", "close_to_list_ratio", "close_minus_list_price",
    "sold_above_list_flag", "sold_below_list_flag", "sold_at_list_flag", "list_to_original_list_ratio",
    "list_minus_original_list_price", "listing_to_contract_days", "contract_to_close_days",
    "listing_to_close_days", "close_price_band", "days_on_market_band", "UnifiedSchoolDistrict",
)


def band(c: Column, edges) -> Column:
    """Left-closed bins from lower edges; negative, infinite or null values give null."""
    finite = c.isNotNull() & ~F.isnan(c) & (c < F.lit(float("inf")))
    expr = None
    for lower, label in reversed(edges):
        cond = c >= F.lit(lower)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(finite, expr)


def _nz(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def feature_expressions(columns, spec: DatasetSpec) -> dict[str, Column]:
    have = set(columns)
    c = F.col
    date_col = spec.date_column if spec.date_column in have else (
        "CloseDate" if "CloseDate" in have else "ListingContractDate")
    d = F.to_date(c(date_col)) if date_col in have else F.lit(None).cast("date")
    feats = {
        "analysis_date": d,
        "analysis_year": F.year(d),
        "analysis_month": F.month(d),
        "analysis_quarter": F.quarter(d),
        "year_month": year_month(d),
        "close_price_per_sqft": safe_ratio(c("ClosePrice"), c("LivingArea")),
        "list_price_per_sqft": safe_ratio(c("ListPrice"), c("LivingArea")),
        "close_to_list_ratio": safe_ratio(c("ClosePrice"), c("ListPrice")),
        "close_minus_list_price": c("ClosePrice") - c("ListPrice"),
        "sold_above_list_flag": _nz(c("ClosePrice") > c("ListPrice")),
        "sold_below_list_flag": _nz(c("ClosePrice") < c("ListPrice")),
        "sold_at_list_flag": _nz(c("ClosePrice") == c("ListPrice")),
        "list_to_original_list_ratio": safe_ratio(c("ListPrice"), c("OriginalListPrice")),
        "list_minus_original_list_price": c("ListPrice") - c("OriginalListPrice"),
        "listing_to_contract_days": F.datediff(c("PurchaseContractDate"), c("ListingContractDate")),
        "contract_to_close_days": F.datediff(c("CloseDate"), c("PurchaseContractDate")),
        "listing_to_close_days": F.datediff(c("CloseDate"), c("ListingContractDate")),
        "close_price_band": band(c("ClosePrice"), CLOSE_PRICE_BANDS),
        "days_on_market_band": band(c("DaysOnMarket"), DAYS_ON_MARKET_BANDS),
        "UnifiedSchoolDistrict": F.coalesce(c("UnifiedSchoolDistrict"), F.lit(UNASSIGNED_LABEL))
        if "UnifiedSchoolDistrict" in have else F.lit(UNASSIGNED_LABEL),
    }
    return feats


def engineer_features(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """All input columns (replaced where a feature has the same name) followed by the features."""
    feats = feature_expressions(df.columns, spec)
    base = [F.col(f"`{c}`") for c in df.columns if c not in feats]
    return df.select(*base, *[e.alias(k) for k, e in feats.items()])


def feature_completeness(engineered: DataFrame, dataset: str, features) -> DataFrame:
    """Non-missing count, missing count and non-missing share (2 places) per feature."""
    present = [f for f in features if f in engineered.columns]
    stats = engineered.agg(F.count("*").alias("__rows"), *[F.count(f).alias(f) for f in present])
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("bigint").alias("non_missing_count"),
                        (F.col("__rows") - F.col(f)).cast("bigint").alias("missing_count"),
                        F.bround(F.try_divide(F.col(f).cast("double"), F.col("__rows")) * 100.0, 2)
                        .alias("non_missing_percent"))
               for f in present]
    return stats.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*entries)))
