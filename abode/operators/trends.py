"""Counts and prices that follow the months: homes on the market, and rolling medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.config import FIRST_MONTH, LAST_MONTH, MISSING_LABEL
from abode.functions.text import strip_ws
from abode.operators.quantiles import Median, group_quantiles, grouped_metrics, join_by_keys


def month_number(month: str) -> int:
    """Months since year 0 of 'YYYYMM'."""
    return int(month[:4]) * 12 + int(month[4:]) - 1


def month_of(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def month_text(number: Column) -> Column:
    """'YYYY-MM' of a month number."""
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def market_inventory(listings: DataFrame, sales: DataFrame, first_month: str = FIRST_MONTH,
                     last_month: str = LAST_MONTH) -> DataFrame:
    """Homes on the market at the end of every month, new listings, sales and months of supply, per county.

    A listing arrives in the month of its ListingContractDate and leaves in that of its PurchaseContractDate or, without one,
    its ContractStatusChangeDate; 'Active' ones stay. Arrivals less departures are summed over the months, so no listing is
    repeated for each month it is open. ``listings`` has one row per listing; a repeated sale counts once.
    """
    first, last = month_number(first_month), month_number(last_month)
    county = F.coalesce("CountyOrParish", F.lit(MISSING_LABEL)).alias("CountyOrParish")
    came = month_of(F.col("ListingContractDate"))
    left = F.when(F.coalesce(F.col("MlsStatus") == "Active", F.lit(False)), None).otherwise(
        month_of(F.coalesce("PurchaseContractDate", "ContractStatusChangeDate")))
    event = lambda month, change, new: F.struct(month.alias("month"), F.lit(change).alias("change"), new.cast("int").alias("new"))
    # A listing that leaves before it comes was never on the market.
    events = listings.where(came.isNotNull()).select(county, F.inline(F.array(
        event(F.greatest(came, F.lit(first)), 1, came >= first),
        event(F.when(left.isNotNull(), F.greatest(left, came, F.lit(first))), -1, F.lit(0)))))
    moves = events.groupBy("CountyOrParish", "month").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    sold = sales.groupBy(county, month_of(F.col("CloseDate")).alias("month")).agg(F.count_distinct("ListingKey").alias("sales"))
    counties = listings.select(county).union(sales.select(county)).distinct()
    months = counties.withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(last))))
    so_far = Window.partitionBy("CountyOrParish").orderBy("month")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    active, sales_count = count(F.sum("change").over(so_far)), count(F.col("sales"))
    return months.join(moves, ["CountyOrParish", "month"], "left").join(sold, ["CountyOrParish", "month"], "left").select(
        "CountyOrParish", month_text(F.col("month")).alias("year_month"), active.alias("active_inventory"),
        count(F.col("new")).alias("new_listings"), sales_count.alias("sales_count"),
        F.when(sales_count > 0, active / sales_count).alias("months_of_supply"))


def rolling_medians(df: DataFrame, keys: Sequence[str], date: Column, measures: dict[str, Column], months: int = 12,
                    first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """``keys``, ``month``, ``row_count`` and the exact median of each measure over the ``months`` that end with ``month``.

    Rows are first counted per month and value; only these counts are repeated for every window they lie in. There is a
    row for each whole window of the range that holds a row of the group.
    """
    keys = list(keys)
    first, last = month_number(first_month), month_number(last_month)
    each = F.struct(F.lit("").alias("measure"), F.lit(0.0).alias("value"))
    values = df.select(*keys, month_of(date).alias("_month"), F.inline(F.array(each, *(
        F.struct(F.lit(name).alias("measure"), c.cast("double").alias("value")) for name, c in measures.items()))))
    counts = values.where(F.col("value").isNotNull() & F.col("_month").between(first, last)).groupBy(
        *keys, "_month", "measure", "value").agg(F.count("*").alias("times"))
    windows = counts.withColumn("month", F.explode(F.sequence("_month", F.col("_month") + months - 1))).where(
        F.col("month").between(first + months - 1, last))
    rows = windows.where("measure = ''").groupBy(*keys, "month").agg(F.sum("times").alias("row_count"))
    found = group_quantiles(windows.where("measure <> ''"), [*keys, "month", "measure"], "value", [0.5], times="times")
    wide = found.groupBy(*keys, "month").agg(*(F.max(F.when(F.col("measure") == name, F.col("quantile"))).alias(name)
                                               for name in measures))
    return join_by_keys(rows, wide, [*keys, "month"])


def change_pct(column: str, keys: Sequence[str], months: int = 12) -> Column:
    """How many percent ``column`` changed since the group's row ``months`` earlier; null without one."""
    earlier = Window.partitionBy(*keys).orderBy("month").rangeBetween(-months, -months)
    return 100 * (F.try_divide(F.col(column), F.first(column).over(earlier)) - 1)


def district_price_trend(engineered: DataFrame) -> DataFrame:
    """Rolling yearly sales count and medians of every school district, with their change over a year."""
    district = ["UnifiedSchoolDistrict"]
    trend = rolling_medians(engineered, district, F.col("CloseDate"), {
        "median_close_price": F.col("ClosePrice"), "median_price_per_sqft": F.col("close_price_per_sqft"),
        "median_days_on_market": F.col("DaysOnMarket")})
    return trend.select(
        *district, month_text(F.col("month")).alias("year_month"), F.col("row_count").alias("sales_count"), "median_close_price",
        "median_price_per_sqft", "median_days_on_market", change_pct("median_close_price", district).alias("price_change_pct"),
        change_pct("row_count", district).alias("sales_change_pct"))


def time_to_contract(listings: DataFrame, observed_until: str) -> DataFrame:
    """How fast homes go under contract per county, counting listings that left unsold or are still for sale.

    A product-limit estimate: ``share_unsold`` multiplies 1 - contracts / at_risk over all days up to ``days``. Listings are
    counted per county and number of days first, so the running sums see at most one row for each day.
    """
    end, start = F.lit(observed_until).cast("date"), F.col("ListingContractDate")
    status, contract = F.coalesce("MlsStatus", F.lit("")), F.col("PurchaseContractDate")
    active = status == "Active"
    undated = status.isin("Closed", "Pending", "ActiveUnderContract") & contract.isNull()
    left = F.when(active, end).otherwise(F.coalesce(contract, "ContractStatusChangeDate", end))
    under_contract = ~active & contract.isNotNull() & (contract <= end)
    days = F.datediff(F.least(left, end), start)
    counts = listings.where(~undated).select(F.coalesce("CountyOrParish", F.lit(MISSING_LABEL)).alias("CountyOrParish"),
                                             days.alias("days"), under_contract.alias("sold")).where("days >= 0").groupBy(
        "CountyOrParish", "days").agg(F.count("*").alias("ended"), F.count_if("sold").alias("contracts"))
    county = Window.partitionBy("CountyOrParish")
    later, earlier = county.orderBy(F.desc("days")), county.orderBy("days")
    rows = counts.withColumn("at_risk", F.sum("ended").over(later)).where("contracts > 0")
    # A product as the exponential of summed logarithms; once nobody is left unsold it stays 0.
    left_over = 1 - F.col("contracts") / F.col("at_risk")
    none = F.max((F.col("contracts") == F.col("at_risk")).cast("int")).over(earlier) == 1
    share = F.when(none, 0.0).otherwise(F.exp(F.sum(F.ln(left_over)).over(earlier)))
    return rows.select("CountyOrParish", F.col("days").cast("int"), "at_risk", "contracts", share.alias("share_unsold"))


def payment_change_drivers(sales: DataFrame, financed: float = 0.8, payments: int = 360) -> DataFrame:
    """Monthly payment on the median home sold per county, and how prices and rates changed it over a year, in percent."""
    sales = sales.where("ClosePrice is not null").select(
        F.coalesce("CountyOrParish", F.lit(MISSING_LABEL)).alias("CountyOrParish"), month_of(F.col("CloseDate")).alias("month"),
        "ClosePrice", "rate_30yr_fixed")
    monthly = grouped_metrics(sales, ["CountyOrParish", "month"], [
        ("median_close_price", Median(F.col("ClosePrice"))), ("rate_30yr_fixed", F.max("rate_30yr_fixed"))])
    rate = F.col("rate_30yr_fixed") / 1200
    per_dollar = F.when(rate == 0, F.lit(1 / payments)).otherwise(rate / (1 - F.pow(1 + rate, F.lit(-payments))))
    paid = monthly.withColumn("per_dollar", per_dollar).withColumn(
        "monthly_payment", financed * F.col("median_close_price") * F.col("per_dollar"))
    change = lambda column: change_pct(column, ["CountyOrParish"])
    return paid.select("CountyOrParish", month_text(F.col("month")).alias("year_month"), "median_close_price", "rate_30yr_fixed",
                       "monthly_payment", change("monthly_payment").alias("payment_change_pct"),
                       change("median_close_price").alias("price_change_pct"), change("per_dollar").alias("rate_change_pct"))


def office_market_share(sales: DataFrame) -> DataFrame:
    """Every office's sides of the sales of a county and year, its share of all sides, and its rank.

    Names are compared in lower case with single spaces. A sale that is recorded twice counts once on each side.
    """
    side = lambda column, listing: F.struct(F.lower(F.regexp_replace(strip_ws(column), r"(?U)\s+", " ")).alias("office"),
                                            F.lit(listing).alias("listing"))
    sides = sales.where("ListingKey is not null").select(
        F.coalesce("CountyOrParish", F.lit(MISSING_LABEL)).alias("CountyOrParish"), F.year("CloseDate").alias("close_year"),
        "ListingKey", F.inline(F.array(side("ListOfficeName", True), side("BuyerOfficeName", False)))).where("office <> ''").distinct()
    market = ["CountyOrParish", "close_year"]
    offices = sides.groupBy(*market, "office").agg(F.count_if("listing").alias("list_sides"),
                                                   F.count_if(~F.col("listing")).alias("buyer_sides"))
    total, here = F.col("list_sides") + F.col("buyer_sides"), Window.partitionBy(*market)
    return offices.select(*market, "office", "list_sides", "buyer_sides", (100 * total / F.sum(total).over(here)).alias("share_pct"),
                          F.rank().over(here.orderBy(total.desc())).alias("office_rank"))
