"""Settings shared by every stage: month range, column lists, thresholds and bands.

Each dataset's differences (key date column, removal rules, columns dropped at
combine time) live in one frozen :class:`DatasetSpec`, so operators never branch
on a dataset's name.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Analysis range of the monthly extracts, inclusive, as YYYYMM.
FIRST_MONTH = "202401"
LAST_MONTH = "202606"

RESIDENTIAL = "Residential"

# Columns every cleaned table keeps, whatever their null share.
CORE_COLUMNS = (
    "ListingKey", "ListingId", "PropertyType", "PropertySubType", "MlsStatus",
    "CloseDate", "PurchaseContractDate", "ListingContractDate", "ContractStatusChangeDate",
    "year_month", "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea",
    "LotSizeAcres", "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt",
    "Latitude", "Longitude", "UnparsedAddress", "City", "CountyOrParish",
    "StateOrProvince", "PostalCode", "rate_30yr_fixed",
)

# Date columns parsed during cleaning.
DATE_COLUMNS = ("CloseDate", "PurchaseContractDate", "ListingContractDate", "ContractStatusChangeDate")

# Numeric columns parsed during cleaning.
NUMERIC_COLUMNS = (
    "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres",
    "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt",
    "Latitude", "Longitude", "rate_30yr_fixed",
)

# The nine numeric fields the profile stage summarizes.
PROFILE_FIELDS = (
    "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres",
    "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt",
)

# Column names treated as market-analysis fields in the field grouping report.
MARKET_ANALYSIS_FIELDS = (
    "ListingKey", "ListingId", "CloseDate", "PurchaseContractDate", "ListingContractDate",
    "ContractStatusChangeDate", "ClosePrice", "ListPrice", "OriginalListPrice", "PropertyType",
    "PropertySubType", "LivingArea", "LotSizeAcres", "LotSizeArea", "LotSizeSquareFeet",
    "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt", "Latitude",
    "Longitude", "UnparsedAddress", "City", "CountyOrParish", "StateOrProvince", "PostalCode",
    "MLSAreaMajor", "MlsStatus", "AssociationFee", "AssociationFeeFrequency", "GarageSpaces",
    "ParkingTotal", "PoolPrivateYN", "ViewYN", "WaterfrontYN", "FireplaceYN", "Stories",
    "Levels", "NewConstructionYN", "HighSchoolDistrict", "ElementarySchool",
    "MiddleOrJuniorSchool", "HighSchool",
)

# Null share (percent) above which a non-core column is dropped after row removal.
SPARSE_COLUMN_PCT = 90.0

# Plausible coordinate box of the service area: latitude and longitude ranges.
CA_LATITUDE = (32.0, 42.5)
CA_LONGITUDE = (-125.0, -114.0)

# Fields fenced by the IQR outlier rule, and the fence multipliers.
OUTLIER_FIELDS = ("ClosePrice", "LivingArea", "DaysOnMarket")
IQR_MULTIPLIER = 1.5
EXTREME_IQR_MULTIPLIER = 3.0

# Dashboard bands: left-closed lower edges and their labels.
CLOSE_PRICE_BANDS = (
    (0, "Under $500K"), (500000, "$500K-$750K"), (750000, "$750K-$1M"),
    (1000000, "$1M-$1.5M"), (1500000, "$1.5M-$2M"), (2000000, "$2M+"),
)
DAYS_ON_MARKET_BANDS = (
    (0, "0-7"), (8, "8-14"), (15, "15-30"), (31, "31-60"), (61, "61-90"), (91, "91+"),
)

# Engineered features whose completeness is reported.
COMPLETENESS_FEATURES = (
    "close_price_per_sqft", "list_price_per_sqft", "close_to_list_ratio",
    "close_minus_list_price", "listing_to_contract_days", "contract_to_close_days",
    "listing_to_close_days", "analysis_year", "analysis_month", "year_month",
    "close_price_band", "days_on_market_band",
)

MISSING_LABEL = "Missing"
UNASSIGNED_LABEL = "Unassigned"

# Listing feed fields, in request order.
FEED_FIELDS = (
    "ListingKey", "ListingId", "MlsStatus", "PropertyType", "ListingContractDate",
    "PurchaseContractDate", "CloseDate", "ListPrice", "OriginalListPrice", "ClosePrice",
    "LivingArea", "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt",
    "Latitude", "Longitude", "City", "CountyOrParish", "PostalCode", "UnparsedAddress",
    "ListOfficeName",
)
FEED_TEXT_FIELDS = (
    "ListingKey", "ListingId", "MlsStatus", "PropertyType", "City", "CountyOrParish",
    "PostalCode", "UnparsedAddress", "ListOfficeName",
)
FEED_NUMBER_FIELDS = (
    "ListPrice", "OriginalListPrice", "ClosePrice", "LivingArea", "BedroomsTotal",
    "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt", "Latitude", "Longitude",
)
FEED_DATE_FIELDS = ("ListingContractDate", "PurchaseContractDate", "CloseDate")

# Upper bound on rows of a lookup side that may be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


@dataclass(frozen=True)
class DatasetSpec:
    """What differs between the listings and the sold extracts."""

    name: str
    table: str
    file_prefix: str
    date_column: str
    has_filled_variant: bool
    combine_drop: tuple[str, ...]
    required_filled_columns: tuple[str, ...] = ()
    removal_rules: tuple[tuple[str, str], ...] = field(default_factory=tuple)


# Removal rules: (rule name, flag column or "null:<date column>").
_COMMON_RULES = (
    ("invalid_living_area", "invalid_living_area_flag"),
    ("invalid_days_on_market", "invalid_days_on_market_flag"),
    ("invalid_bedrooms", "invalid_bedrooms_flag"),
    ("invalid_bathrooms", "invalid_bathrooms_flag"),
)

LISTINGS = DatasetSpec(
    name="listings",
    table="listing_extract",
    file_prefix="MLSListing",
    date_column="ListingContractDate",
    has_filled_variant=False,
    combine_drop=("ListPrice_1", "Latitude_1", "Longitude_1", "DaysOnMarket_1", "landed_at"),
    removal_rules=_COMMON_RULES + (("missing_listing_contract_date", "null:ListingContractDate"),),
)

SOLD = DatasetSpec(
    name="sold",
    table="sold_extract",
    file_prefix="MLSSold",
    date_column="CloseDate",
    has_filled_variant=True,
    combine_drop=("latfilled", "lonfilled", "landed_at"),
    required_filled_columns=("latfilled", "lonfilled"),
    removal_rules=_COMMON_RULES + (
        ("invalid_close_price", "invalid_close_price_flag"),
        ("missing_close_date", "null:CloseDate"),
        ("missing_listing_contract_date", "null:ListingContractDate"),
    ),
)

DATASETS = {"sold": SOLD, "listings": LISTINGS}

# Listing fields the feed repeats in its header: (first copy, second copy).
REPEATED_LISTING_COLUMNS = (
    ("ListPrice", "ListPrice_1"), ("Latitude", "Latitude_1"),
    ("Longitude", "Longitude_1"), ("DaysOnMarket", "DaysOnMarket_1"),
)
