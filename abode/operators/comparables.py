"""The nearest comparable sales of every listing: an exact nearest-neighbour join on the sphere.

A listing looks for sales in the grid cells around its own, first in small cells and then in cells four times as wide. It is
settled once its nearest sales lie closer than anything outside the cells searched. Listings in dense areas are settled
among few candidates, and the few in empty ones go on, so the candidates of a listing stay a small multiple of the
sales it wants, however dense the data are.

Many sales at one point (a large building) can't be told apart by distance, and the order of ties decides. Of those closed
on one day only the lowest keys can be wanted, so the others are left out before the join.

A listing meets many more sales than it keeps, so the join is divided by the number of rows, not by their size in bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.config import CA_LATITUDE, CA_LONGITUDE
from abode.plans.workspace import Workspace

EARTH_RADIUS_KM = 6371.0
SALE_FIELDS = ("ListingKey", "PropertySubType", "CloseDate", "Latitude", "Longitude", "ClosePrice", "LivingArea")
#: Widths of the grid cells in degrees; a last search covers the whole area.
CELL_SIZES = (0.0025, 0.01, 0.04, 0.16, 0.64, 2.56)
#: Listings and sales that one task of the join takes, on average.
TASK_LISTINGS, TASK_SALES = 10_000, 100_000


def in_service_area() -> Column:
    """Whether a row's coordinates are plausible ones of the service area (false for null)."""
    return F.coalesce(F.col("Latitude").between(*CA_LATITUDE) & F.col("Longitude").between(*CA_LONGITUDE), F.lit(False))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(
        half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2), F.lit(1.0))))


def comparable_candidates(sales: DataFrame, wanted: int) -> DataFrame:
    """Distinct sales that can be among the ``wanted`` nearest of some listing."""
    known = [F.col(c).isNotNull() for c in ("ListingKey", "PropertySubType", "CloseDate", "ClosePrice", "LivingArea")]
    for condition in known:
        sales = sales.where(condition)
    spot = ["PropertySubType", "Latitude", "Longitude", "CloseDate"]
    keys = Window.partitionBy(*spot).orderBy("ListingKey")
    rows = Window.partitionBy(*spot, "ListingKey").orderBy("ClosePrice", "LivingArea")
    # A listing leaves out its own key, so one more is kept.
    return (sales.where(in_service_area()).select(*SALE_FIELDS).distinct()
            .withColumn("_key", F.dense_rank().over(keys)).where(F.col("_key") <= wanted + 1)
            .withColumn("_row", F.row_number().over(rows)).where(F.col("_row") <= wanted).drop("_key", "_row"))


def _search(listings: DataFrame, sales: DataFrame, size: float | None, days: int, wanted: int, tasks: int) -> DataFrame:
    """The nearest sales of each listing within the cells around it, and whether none outside can be nearer."""
    place = ["PropertySubType", "_period", "_x", "_y"]
    period = lambda date: F.floor(F.datediff(date, F.lit("1970-01-01").cast("date")) / days)
    cell = lambda c: F.floor(F.col(c) / size) if size else F.lit(0).cast("long")
    around = lambda c: F.explode(F.sequence(cell(c) - 1, cell(c) + 1)) if size else cell(c)
    start = F.col("ListingContractDate")
    asked = (listings.withColumn("_period", F.explode(F.sequence(period(F.date_sub(start, days)), period(F.date_sub(start, 1)))))
             .withColumn("_x", around("Longitude")).withColumn("_y", around("Latitude")))
    offered = sales.select(*[F.col(c).alias(f"sale_{c}") for c in SALE_FIELDS], F.col("PropertySubType"),
                           period(F.col("CloseDate")).alias("_period"), cell("Longitude").alias("_x"), cell("Latitude").alias("_y"))
    sold = F.col("sale_CloseDate")
    pairs = asked.repartition(tasks, *place).join(offered.repartition(tasks, *place), place).where(
        (F.col("ListingKey") != F.col("sale_ListingKey")) & (sold < start) & (sold >= F.date_sub(start, days)))
    pairs = pairs.withColumn("km", great_circle_km(F.col("Latitude"), F.col("Longitude"), F.col("sale_Latitude"), F.col("sale_Longitude")))
    order = Window.partitionBy("ListingKey").orderBy("km", F.desc("sale_CloseDate"), "sale_ListingKey", "sale_ClosePrice",
                                                     "sale_LivingArea")
    nearest = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted)
    sale = F.struct("place", F.col("sale_ListingKey").alias("key"), "km",
                    (F.col("sale_ClosePrice") / F.col("sale_LivingArea")).alias("price_per_sqft"))
    found = nearest.groupBy("ListingKey").agg(F.sort_array(F.collect_list(sale)).alias("sales"))
    joined = listings.join(found, "ListingKey", "left")
    if not size:
        return joined.withColumn("settled", F.lit(True))
    # The nearest point outside lies on a meridian or a parallel one cell away; the meridian is never farther.
    covered = EARTH_RADIUS_KM * F.asin(F.cos(F.radians("Latitude")) * F.sin(F.radians(F.lit(size))))
    settled = (F.size("sales") == wanted) & (F.col("sales")[wanted - 1]["km"] < covered * 0.999999)
    return joined.withColumn("settled", F.coalesce(settled, F.lit(False)))


def nearest_sales(listings: DataFrame, sales: DataFrame, space: Workspace, wanted: int = 5, days: int = 180,
                  cell_sizes=CELL_SIZES) -> DataFrame:
    """``ListingKey`` and its ``sales`` (array of place, key, km, price_per_sqft; nearest first, null for none).

    A sale is comparable if it has the listing's PropertySubType, another ListingKey, and a CloseDate 1 to ``days`` days
    before the listing's ListingContractDate. Ties go to the later CloseDate, then the lower key, price and area.
    ``listings`` has one row per key; those without a subtype or plausible coordinates are absent from the result.
    """
    sales = space.write(comparable_candidates(sales, wanted), "comparables/sales")
    fields = ["ListingKey", "PropertySubType", "ListingContractDate", "Latitude", "Longitude"]
    open_ = listings.where(in_service_area() & F.col("PropertySubType").isNotNull()).select(*fields)
    found, n_sales, n_open = None, sales.count(), open_.count()
    for k, size in enumerate([*cell_sizes, None]):
        tasks = max(1, math.ceil(n_open / TASK_LISTINGS), math.ceil(n_sales / TASK_SALES))
        searched = space.write(_search(open_, sales, size, days, wanted, tasks), f"comparables/search-{k}")
        settled = searched.where("settled").select("ListingKey", "sales")
        found = settled if found is None else found.unionByName(settled)
        open_ = searched.where("not settled").select(*fields)
        n_open = open_.count()
        if not n_open:
            break
    return found


def value_by_comparables(listings: DataFrame, sales: DataFrame, space: Workspace, **search) -> DataFrame:
    """One row per listing: its comparable sales, the distance of the farthest, and its price at their median per area."""
    rates = F.sort_array(F.col("sales.price_per_sqft"))
    n = F.size("sales")
    middle = (F.element_at(rates, F.floor((n + 1) / 2).cast("int")) + F.element_at(rates, F.floor(n / 2 + 1).cast("int"))) / 2
    found = listings.select("ListingKey", "LivingArea").join(nearest_sales(listings, sales, space, **search), "ListingKey", "left")
    return found.select(
        "ListingKey", F.coalesce("sales.key", F.array().cast("array<string>")).alias("comparable_keys"),
        F.element_at("sales", -1)["km"].alias("farthest_km"),
        F.when((F.col("LivingArea") > 0) & (n > 0), F.col("LivingArea") * middle).alias("estimated_price"))
