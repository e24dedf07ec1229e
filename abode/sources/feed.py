"""Landed pages of the listing feed: flatten, type and check against the request window.

Spark's JSON reader rewrites numbers (62600000.0 becomes 6.26E7), but a record
must keep each number's literal text, so pages are decoded by Python's json
module, asked for the literal text of every number. A task decodes a few pages at
a time, so its memory doesn't grow with the pages that it reads. The typing and
checks after it are Spark expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from abode.config import FEED_DATE_FIELDS, FEED_FIELDS, FEED_NUMBER_FIELDS, FEED_TEXT_FIELDS
from abode.functions.parse import parse_feed_date, parse_number

#: Pages decoded at once.
PAGES = 32


def as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def page_values(body: str | None) -> list:
    """The elements of a page's ``value`` array; none for other pages."""
    try:
        page = json.loads(body or "", parse_float=str, parse_int=str)
    except ValueError:
        return []
    return page["value"] if isinstance(page, dict) and isinstance(page.get("value"), list) else []


def record_rows(body: str | None) -> Iterator[tuple]:
    """Number and text fields of every record of a page."""
    for number, item in enumerate(page_values(body), 1):
        item = item if isinstance(item, dict) else {}
        yield number, *(as_text(item.get(f)) for f in FEED_FIELDS)


def decode_batches(batches: Iterable[pa.RecordBatch], schema: pa.Schema, rows_of: Callable) -> Iterator[pa.RecordBatch]:
    """The rows that ``rows_of`` makes of each body (the last column), beside the page's other columns."""
    for batch in batches:
        kept = batch.num_columns - 1
        for at in range(0, batch.num_rows, PAGES):
            part = batch.slice(at, PAGES)
            made = [list(rows_of(body)) for body in part.column(kept).to_pylist()]
            page = pa.array(np.repeat(np.arange(len(made)), [len(rows) for rows in made]))
            values = list(zip(*(row for rows in made for row in rows))) or [()] * (len(schema) - kept)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(k).take(page).cast(schema.field(k).type) for k in range(kept)),
                 *(pa.array(v, f.type) for v, f in zip(values, list(schema)[kept:]))], schema=schema)


def decoded_pages(feed_pages: DataFrame, columns: list[str], rows_of: Callable, fields: list[T.StructField]) -> DataFrame:
    """``columns`` of every distinct page with each of the rows (``fields``) that ``rows_of`` makes of its body."""
    pages = feed_pages.dropDuplicates(["page_id"]).select(*columns, "body")
    schema = T.StructType([*pages.schema.fields[:-1], *fields])
    arrow = to_arrow_schema(schema)
    return pages.mapInArrow(lambda batches: decode_batches(batches, arrow, rows_of), schema)


def feed_extract(feed_pages: DataFrame) -> DataFrame:
    """One text row per record of each distinct page, on the requested field list."""
    fields = [T.StructField("record_no", T.IntegerType()), *(T.StructField(f, T.StringType()) for f in FEED_FIELDS)]
    return decoded_pages(feed_pages, ["page_id", "dataset", "window_start"], record_rows, fields).select(
        "page_id", "record_no", "dataset", "window_start", *FEED_FIELDS)


def _counted(feed_pages: DataFrame, *columns: str) -> DataFrame:
    return decoded_pages(feed_pages, ["page_id", "dataset", "window_start", *columns], lambda body: [(len(page_values(body)),)],
                         [T.StructField("records", T.IntegerType())])


def pages_without_records(feed_pages: DataFrame) -> DataFrame:
    """Distinct pages that yield no record (error bodies, no value array, empty arrays)."""
    return _counted(feed_pages, "page_no", "status_code").where(F.col("records") == 0).drop("records")


def page_record_counts(feed_pages: DataFrame) -> DataFrame:
    """Every distinct page with the number of records that it yields."""
    return _counted(feed_pages)


def feed_typed_records(extract: DataFrame) -> DataFrame:
    """Numbers and dates parsed from the feed text; identifiers and names stay text."""
    return extract.select(
        "page_id", "record_no", "dataset", "window_start",
        *FEED_TEXT_FIELDS,
        *[parse_number(f).alias(f) for f in FEED_NUMBER_FIELDS],
        *[parse_feed_date(f).alias(f) for f in FEED_DATE_FIELDS],
    )


def feed_window_violations(typed: DataFrame) -> DataFrame:
    """One row per record and broken rule of its page's request window."""
    window_date = F.when(F.col("dataset") == "sold", F.col("CloseDate")).otherwise(F.col("ListingContractDate"))
    end = F.add_months("window_start", 1)
    reasons = F.array(
        F.when(window_date.isNull(), F.lit("date_unparsed")),
        F.when((window_date < F.col("window_start")) | (window_date >= end), F.lit("date_outside_window")),
        F.when((F.col("dataset") == "sold") & ~F.coalesce(F.col("MlsStatus") == "Closed", F.lit(False)),
               F.lit("status_not_closed")),
    )
    return (typed.select("page_id", "record_no", "dataset", "window_start",
                         F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")))
