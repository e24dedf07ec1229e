"""Market jobs that join the extracts with each other: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.config import DATASETS, LISTINGS
from abode.operators import combine, comparables, reconcile, trends
from abode.operators.price_index import price_index
from abode.plans.pipeline import MarketPipeline, stage_row_flow as row_flow
from abode.sources import feed, landed
from abode.streaming.incremental import merge_current_state


def _pipeline(spark: SparkSession, data_dir: str) -> MarketPipeline:
    return MarketPipeline(spark, data_dir, write=False)


def current_listings(p: MarketPipeline, *columns: str) -> DataFrame:
    """The latest record of every Residential listing, with ``columns``."""
    rows = combine.chosen_rows(p.extract("listings"), p.chosen("listings"), LISTINGS).where(combine.is_residential())
    return merge_current_state(None, rows.select(*{*columns, "ListingKey", "landed_at", "ContractStatusChangeDate"}))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active listing, valued by its five nearest comparable sales of the half year before it was listed."""
    p = _pipeline(spark, data_dir)
    active = current_listings(p, "MlsStatus", "PropertySubType", "ListingContractDate", "Latitude", "Longitude", "LivingArea")
    active = p.workspace.write(active.where(F.col("MlsStatus") == "Active"), "comparables/listings")
    return comparables.value_by_comparables(active, p.cleaned("sold"), p.workspace)


def stage_row_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in and out of every stage from combining to outlier filtering, per dataset."""
    return row_flow(MarketPipeline(spark, data_dir, write={"combine", "rates", "clean", "districts", "outliers"}))


def market_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes on the market at each month's end, new listings, sales and months of supply, per county."""
    p = _pipeline(spark, data_dir)
    listings = current_listings(p, "CountyOrParish", "MlsStatus", "ListingContractDate", "PurchaseContractDate")
    listings = p.workspace.write(listings, "inventory/listings")
    return trends.market_inventory(listings, p.combined("sold").select("CountyOrParish", "CloseDate", "ListingKey"))


def district_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling yearly prices, sales and days on market of every school district, with the change over a year."""
    p = _pipeline(spark, data_dir)
    p.districted("sold")
    columns = ["UnifiedSchoolDistrict", "CloseDate", "ClosePrice", "close_price_per_sqft", "DaysOnMarket"]
    return trends.district_price_trend(p.workspace.write(p.engineered("sold").select(*columns), "trend/sales"))


def quality_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sale price index that holds the size, type and county of the homes sold constant."""
    p = _pipeline(spark, data_dir)
    columns = ["CloseDate", "ClosePrice", "LivingArea", "BedroomsTotal", "BathroomsTotalInteger", "PropertySubType", "CountyOrParish"]
    return price_index(p.workspace.write(p.filtered("sold").select(*columns), "price-index/sales"))


def sold_listing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on which the sold and the listing extract disagree, and how."""
    p = _pipeline(spark, data_dir)
    rows = {ds: landed.keep_chosen_rows(p.extract(ds), p.chosen(ds)) for ds in DATASETS}
    return reconcile.sold_listing_issues(rows["sold"], rows["listings"])


def feed_extract_vs_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records in the feed pages against rows of the landed extract file, per dataset and month."""
    p = _pipeline(spark, data_dir)
    rows = None
    for ds in DATASETS:
        counts = p.extract(ds).groupBy("source_file").agg(F.count("*").alias("landed_rows")).withColumn("dataset", F.lit(ds))
        rows = counts if rows is None else rows.unionByName(counts)
    return reconcile.feed_against_landed(feed.page_record_counts(p.table("feed_pages")),
                                         landed.select_monthly_files(p.landed_files), rows)


def office_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brokerage offices of every county and year, ranked by their share of the sales they took part in."""
    return trends.office_market_share(_pipeline(spark, data_dir).combined("sold"))


def time_to_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast homes go under contract in each county, as observed at the end of the analysis range."""
    listings = current_listings(_pipeline(spark, data_dir), "CountyOrParish", "MlsStatus", "ListingContractDate", "PurchaseContractDate")
    return trends.time_to_contract(listings, "2026-06-30")


def payment_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mortgage payment on the typical home sold, and how much of its change came from prices and from rates."""
    p = _pipeline(spark, data_dir)
    columns = ["CountyOrParish", "CloseDate", "ClosePrice", "rate_30yr_fixed"]
    return trends.payment_change_drivers(p.workspace.write(p.cleaned("sold").select(*columns), "payments/sales"))
