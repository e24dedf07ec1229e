"""Where two sources of the same records disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abode.config import FIRST_MONTH, LAST_MONTH
from abode.operators.trends import month_number, month_of


def _in_range(date: str) -> Column:
    return F.coalesce(month_of(F.col(date)).between(month_number(FIRST_MONTH), month_number(LAST_MONTH)), F.lit(False))


def _values(column: str, where: Column | None = None) -> Column:
    """The distinct values as texts, with null as a value of its own."""
    text = F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
    return F.collect_set(text if where is None else F.when(where, text))


def sold_listing_issues(sold: DataFrame, listings: DataFrame) -> DataFrame:
    """``ListingKey`` and ``issue`` for every key on which sold and listing rows disagree.

    Of a key's listing rows only those landed last count. A sale may lack a listing, a closed listing a sale; else the listing
    may not be closed, or no closed row may share a close date, or a close price, with any sale. Both sides are reduced to
    sets of values per key before they meet, so repeated rows change nothing. Rows without a key are ignored.
    """
    closed = F.coalesce(F.col("MlsStatus") == "Closed", F.lit(False))
    sale = sold.where("ListingKey is not null").groupBy("ListingKey").agg(
        F.bool_or(_in_range("ListingContractDate")).alias("listed_in_range"), _values("CloseDate").alias("sold_dates"),
        _values("ClosePrice").alias("sold_prices"))
    landed = listings.where("ListingKey is not null").groupBy("ListingKey", "landed_at").agg(
        F.bool_or(closed).alias("closed"), F.bool_or(closed & _in_range("CloseDate")).alias("closed_in_range"),
        _values("CloseDate", closed).alias("dates"), _values("ClosePrice", closed).alias("prices"))
    columns = ["closed", "closed_in_range", "dates", "prices"]
    last = landed.groupBy("ListingKey").agg(F.max_by(F.struct(*columns), "landed_at").alias("last")).select("ListingKey", "last.*")
    no_sale, no_listing = F.col("sold_dates").isNull(), F.col("closed").isNull()
    differ = lambda a, b: F.col("closed") & ~F.arrays_overlap(a, b)
    issues = {"sale_without_listing": no_listing & F.col("listed_in_range"), "closed_without_sale": no_sale & F.col("closed_in_range"),
              "listing_not_closed": ~no_sale & ~F.col("closed"), "close_date_differs": differ("dates", "sold_dates"),
              "close_price_differs": differ("prices", "sold_prices")}
    found = F.filter(F.array(*(F.when(holds, F.lit(name)) for name, holds in issues.items())), lambda i: i.isNotNull())
    return sale.join(last, "ListingKey", "full").select("ListingKey", F.explode(found).alias("issue"))


def feed_against_landed(pages: DataFrame, files: DataFrame, file_rows: DataFrame) -> DataFrame:
    """Per dataset and month: pages, those without records, their records, and the rows of the month's landed file.

    ``pages`` has the ``records`` of every distinct page, ``files`` the chosen file of every month, and ``file_rows`` the rows
    of every landed file. A side that is missing counts 0.
    """
    fed = pages.groupBy("dataset", F.date_format("window_start", "yyyyMM").alias("year_month")).agg(
        F.count("*").alias("feed_pages"), F.count_if(F.col("records") == 0).alias("pages_without_records"),
        F.sum("records").alias("feed_records"))
    landed = files.join(file_rows.withColumnRenamed("source_file", "chosen_file"), ["dataset", "chosen_file"], "left").select(
        "dataset", "year_month", "landed_rows")
    month = F.concat_ws("-", F.substring("year_month", 1, 4), F.substring("year_month", 5, 2)).alias("year_month")
    counts = ("feed_pages", "pages_without_records", "feed_records", "landed_rows")
    return fed.join(landed, ["dataset", "year_month"], "full").select(
        "dataset", month, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts)).withColumn(
        "difference", F.col("feed_records") - F.col("landed_rows"))
