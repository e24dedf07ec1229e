"""Feed pages: flattening against a plain-Python decoder, typing rules, and window checks."""

from __future__ import annotations

import json
import os

import pyarrow as pa

from abode.config import FEED_FIELDS
from abode.plans import queries as q
from abode.sources import feed


def _python_flatten(pages):
    out = []
    seen = set()
    for p in pages:
        if p.page_id in seen:
            continue
        seen.add(p.page_id)
        try:
            body = json.loads(p.body, parse_float=str, parse_int=str)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("value"), list):
            continue
        for i, rec in enumerate(body["value"], start=1):
            rec = rec if isinstance(rec, dict) else {}
            out.append((p.page_id, i) + tuple(rec.get(f) for f in FEED_FIELDS))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_extract_keeps_literal_text(spark, sf001, odd):
    for data in (sf001, odd):
        pages = spark.read.parquet(os.path.join(data, "feed_pages.parquet"))
        got = sorted((r.page_id, r.record_no) + tuple(r[f] for f in FEED_FIELDS)
                     for r in feed.feed_extract(pages).collect())
        assert got == _python_flatten(pages.collect())


def test_typed_records_rules(spark):
    # Made-up page for the test: dirty numbers and dates as the feed sends them.
    body = json.dumps({"value": [
        {"ListingKey": "1", "ListPrice": "1,000", "LivingArea": "N/A", "ClosePrice": 62600000.0,
         "DaysOnMarket": " 12 ", "YearBuilt": "1.5e3", "Latitude": "NaN",
         "ListingContractDate": "2024-01-23T00:00:00Z", "CloseDate": "0000-00-00",
         "PurchaseContractDate": "05/13/2024"},
        {"ListingKey": "2", "ListingContractDate": "2024-02-30", "CloseDate": "", "ListPrice": ""},
    ]})
    pages = spark.createDataFrame([(1, "sold", "2024-01-01", 1, "2024-02-01 00:00:00", 200, body)],
                                  "page_id bigint, dataset string, window_start string, page_no int, "
                                  "fetched_at string, status_code int, body string"
                                  ).selectExpr("page_id", "dataset", "cast(window_start as date) as window_start",
                                               "page_no", "fetched_at", "status_code", "body")
    ext = feed.feed_extract(pages)
    assert ext.where("record_no = 1").first().ClosePrice == "62600000.0"
    typed = {r.ListingKey: r for r in feed.feed_typed_records(ext).collect()}
    one, two = typed["1"], typed["2"]
    assert one.ListPrice is None and one.LivingArea is None and one.Latitude is None
    assert one.ClosePrice == 62600000.0 and one.DaysOnMarket == 12.0 and one.YearBuilt == 1500.0
    assert str(one.ListingContractDate) == "2024-01-23"
    assert one.CloseDate is None and one.PurchaseContractDate is None
    assert two.ListingContractDate is None and two.CloseDate is None and two.ListPrice is None
    reasons = sorted((r.record_no, r.reason) for r in feed.feed_window_violations(feed.feed_typed_records(ext)).collect())
    assert reasons == [(1, "date_unparsed"), (1, "status_not_closed"), (2, "date_unparsed"), (2, "status_not_closed")]


def test_window_violations_have_reasons(spark, sf001):
    v = q.feed_window_violations(spark, sf001)
    assert set(r.reason for r in v.select("reason").distinct().collect()) <= {
        "date_unparsed", "date_outside_window", "status_not_closed"}


def test_pages_are_decoded_a_few_at_a_time():
    # Made-up pages of two records each, handed over in one batch.
    body = json.dumps({"value": [{"ListingKey": "1"}, {"ListingKey": "2"}]})
    batch = pa.record_batch({"page_id": list(range(1000)), "body": [body] * 1000})
    schema = pa.schema([("page_id", pa.int64()), ("record_no", pa.int32()), *((f, pa.string()) for f in FEED_FIELDS)])
    parts = list(feed.decode_batches([batch], schema, feed.record_rows))
    assert max(p.num_rows for p in parts) <= 2 * feed.PAGES < 100
    rows = pa.Table.from_batches(parts).select(["page_id", "record_no", "ListingKey"]).to_pylist()
    assert [tuple(r.values()) for r in rows] == [(p, k, str(k)) for p in range(1000) for k in (1, 2)]
