"""Jobs that join the extracts, against plain computations over the rows of the jobs they build on."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from abode.operators import reconcile, trends
from abode.operators.price_index import price_index
from abode.plans import market, queries


def test_row_flow_equals_counting_every_stage(spark, sf0001):
    got = {(r["dataset"], r["stage"]): r for r in market.stage_row_flow(spark, sf0001).collect()}
    assert len(got) == 10
    for ds in ("sold", "listings"):
        jobs = [getattr(queries, f"{name}_{ds}") for name in ("combine", "enrich_rates", "clean", "assign_districts")]
        counts = [queries.ingest_counts(spark, sf0001).where(F.col("dataset") == ds).agg(F.sum("row_count")).first()[0],
                  *(job(spark, sf0001).count() for job in jobs),
                  getattr(queries, f"outlier_filter_{ds}")(spark, sf0001).where("not any_iqr_outlier_flag").count()]
        for no, (stage, taken, passed) in enumerate(zip(("combine", "rates", "clean", "districts", "outliers"), counts, counts[1:]), 1):
            row = got[ds, stage]
            assert (row["stage_no"], row["rows_in"], row["rows_out"], row["rows_removed"]) == (no, taken, passed, taken - passed)


def test_inventory_equals_counting_open_listings(spark, odd):
    p = queries._lazy(spark, odd)
    listings = market.current_listings(p, "CountyOrParish", "MlsStatus", "ListingContractDate", "PurchaseContractDate").collect()
    sales = p.combined("sold").select("CountyOrParish", "CloseDate", "ListingKey").collect()
    got = {(r[0], r[1]): tuple(r[2:]) for r in market.market_inventory(spark, odd).collect()}
    county = lambda r: r["CountyOrParish"] or "Missing"
    assert {c for c, _ in got} == {county(r) for r in [*listings, *sales]}
    months = [(y, m) for y in (2024, 2025, 2026) for m in range(1, 13) if (y, m) <= (2026, 6)]
    assert len(got) == len({c for c, _ in got}) * len(months)
    for (name, text), found in got.items():
        year, month = map(int, text.split("-"))
        after = dt.date(year + month // 12, month % 12 + 1, 1)
        here = [r for r in listings if county(r) == name]
        gone = lambda r: None if r["MlsStatus"] == "Active" else r["PurchaseContractDate"] or r["ContractStatusChangeDate"]
        active = sum(r["ListingContractDate"] < after and (gone(r) is None or gone(r) >= after) for r in here)
        new = sum((r["ListingContractDate"].year, r["ListingContractDate"].month) == (year, month) for r in here)
        sold = len({r["ListingKey"] for r in sales if county(r) == name and r["ListingKey"] is not None
                    and (r["CloseDate"].year, r["CloseDate"].month) == (year, month)})
        assert found == (active, new, sold, active / sold if sold else None), (name, text)


def test_rolling_medians_equal_medians_over_each_window(spark):
    # Made-up sales: a hot district, one with gaps of more than a year, null values, and months outside the range.
    rng = random.Random(6)
    rows = [(d, dt.date(2023 + rng.randrange(4), rng.randrange(1, 13), 5), rng.choice([None, *map(float, range(1, 30))]),
             rng.random() if d != "B" else None, None if rng.random() < .5 else 7.0) for d in "A" * 300 + "B" * 12 + "C" * 3]
    schema = "UnifiedSchoolDistrict string, CloseDate date, ClosePrice double, close_price_per_sqft double, DaysOnMarket double"
    got = {(r[0], r[1]): r for r in trends.district_price_trend(spark.createDataFrame(rows, schema)).collect()}
    number = lambda d: d.year * 12 + d.month - 1
    want = {}
    for month in range(2024 * 12 + 11, 2026 * 12 + 6):
        for d in "ABC":
            held = [r for r in rows if r[0] == d and max(month - 11, 2024 * 12) <= number(r[1]) <= month]
            if held:
                medians = [median(v) if (v := [r[k] for r in held if r[k] is not None]) else None for k in (2, 3, 4)]
                want[d, month] = (len(held), *medians)
    assert set(got) == {(d, f"{m // 12}-{m % 12 + 1:02}") for d, m in want}
    for (d, m), (n, *medians) in want.items():
        row, before = got[d, f"{m // 12}-{m % 12 + 1:02}"], want.get((d, m - 12))
        assert tuple(row[2:6]) == (n, *(v if v is None else pytest.approx(v) for v in medians))
        change = lambda now, then: None if now is None or then is None else pytest.approx(100 * (now / then - 1), abs=1e-9)
        assert row["price_change_pct"] == (change(medians[0], before[1]) if before else None)
        assert row["sales_change_pct"] == (change(n, before[0]) if before else None)


def test_trend_job_returns_whole_windows(spark, sf0001):
    rows = market.district_price_trend(spark, sf0001).collect()
    assert rows and {r["year_month"] for r in rows} <= {f"{m // 12}-{m % 12 + 1:02}" for m in range(2024 * 12 + 11, 2026 * 12 + 6)}


def dense_index(rows):
    """The index by a dense least-squares fit with a column for each category."""
    columns = sorted({(k, r[k]) for r in rows for k in (5, 6)} | {(0, f"{r[0]:%Y-%m}") for r in rows})
    x = np.array([[math.log(r[2]), r[3], r[4], *((r[k] if k else f"{r[0]:%Y-%m}") == v for k, v in columns)] for r in rows], float)
    effects = np.linalg.lstsq(x, np.log([r[1] for r in rows]), rcond=None)[0][3:]
    months = {v: e for (k, v), e in zip(columns, effects) if k == 0}
    return {m: 100 * math.exp(e - months[min(months)]) for m, e in months.items()}


SALES = ("CloseDate date, ClosePrice double, LivingArea double, BedroomsTotal double, BathroomsTotalInteger double, "
         "PropertySubType string, CountyOrParish string")


def made_up_sales(rng, n, months, places):
    for _ in range(n):
        area = rng.uniform(500, 4000)
        yield (dt.date(2024, rng.choice(months), 3), 300 * area ** .9 * rng.uniform(.8, 1.3), area, float(rng.randrange(1, 6)),
               float(rng.randrange(1, 4)), rng.choice(["House", "Condo", "Farm"]), rng.choice(places))


def test_price_index_equals_a_dense_fit(spark):
    rows = list(made_up_sales(random.Random(1), 300, range(1, 7), ["North", "South", "south "]))
    missing = [rows[0][:k] + (None,) + rows[0][k + 1:] for k in range(1, 7)]
    got = {r[0]: tuple(r[1:]) for r in price_index(spark.createDataFrame(rows + missing, SALES)).collect()}
    assert {m: v[1] for m, v in got.items()} == pytest.approx(dense_index(rows), rel=1e-8)
    assert sum(v[0] for v in got.values()) == 300
    doubled = [(r[0], 2 * r[1], *r[2:]) for r in rows]
    again = {r[0]: r[2] for r in price_index(spark.createDataFrame(doubled, SALES)).collect()}
    assert again == pytest.approx({m: v[1] for m, v in got.items()})


def test_months_that_share_no_county_or_type_are_left_open(spark):
    # Two made-up markets: types and counties of the later months never occur in the earlier ones.
    rng = random.Random(2)
    east = [(*r[:5], "Cabin", r[6]) for r in made_up_sales(rng, 80, (4, 5), ["East"])]
    west = list(made_up_sales(rng, 80, (1, 2), ["West"]))
    got = {r[0]: r[2] for r in price_index(spark.createDataFrame(west + east, SALES)).collect()}
    assert got["2024-01"] == 100 and got["2024-02"] is not None
    assert got["2024-04"] is None and got["2024-05"] is None
    assert price_index(spark.createDataFrame([], SALES)).collect() == []


def test_every_kind_of_disagreement_is_found(spark):
    # Made-up rows: each key stands for one case.
    day, late, old = dt.date(2024, 5, 1), dt.datetime(2024, 7, 1), dt.datetime(2024, 6, 1)
    sold = [("agree", day, day, 5.0), ("agree", day, day, 9.0), ("agree", day, day, 5.0), ("unlisted", day, day, 5.0),
            ("listed earlier", dt.date(2023, 5, 1), day, 5.0), ("open", day, day, 5.0), ("date", day, day, 5.0), ("both", day, day, 5.0),
            ("null price", day, day, None), ("price", day, day, None), (None, day, day, 5.0), ("reopened", day, day, 5.0)]
    listings = [("agree", "Closed", day, 5.0, late), ("agree", "Active", None, None, late), ("unsold", "Closed", day, 5.0, late),
                ("closed later", "Closed", dt.date(2026, 7, 1), 5.0, late), ("for sale", "Active", day, 5.0, late),
                ("open", "Pending", day, 5.0, late), ("date", "Closed", None, 5.0, late), ("both", "Closed", late.date(), 6.0, late),
                ("null price", "Closed", day, None, late), ("price", "Closed", day, 1.0, late), (None, "Closed", day, 5.0, late),
                ("reopened", "Closed", day, 5.0, old), ("reopened", "closed", day, 5.0, late)]
    issues = reconcile.sold_listing_issues(
        spark.createDataFrame(sold, "ListingKey string, ListingContractDate date, CloseDate date, ClosePrice double"),
        spark.createDataFrame(listings, "ListingKey string, MlsStatus string, CloseDate date, ClosePrice double, landed_at timestamp_ntz"))
    assert sorted(map(tuple, issues.collect())) == sorted([
        ("unlisted", "sale_without_listing"), ("unsold", "closed_without_sale"), ("open", "listing_not_closed"),
        ("date", "close_date_differs"), ("both", "close_date_differs"), ("both", "close_price_differs"),
        ("price", "close_price_differs"), ("reopened", "listing_not_closed")])


def test_feed_and_landed_counts(spark, odd):
    rows = {(r["dataset"], r["year_month"]): r for r in market.feed_extract_vs_landed(spark, odd).collect()}
    records = queries.feed_extract(spark, odd).groupBy("dataset", F.date_format("window_start", "yyyy-MM")).count().collect()
    assert {tuple(r[:2]): r[2] for r in records} == {k: r["feed_records"] for k, r in rows.items() if r["feed_records"]}
    files = {(r["dataset"], f"{r['year_month'][:4]}-{r['year_month'][4:]}"): r["chosen_file"]
             for r in queries.select_monthly_files(spark, odd).collect()}
    assert set(files) <= set(rows)
    for ds, table in (("sold", "sold_extract"), ("listings", "listing_extract")):
        count = {r[0]: r[1] for r in spark.read.parquet(f"{odd}/{table}.parquet").groupBy("source_file").count().collect()}
        assert all(r["landed_rows"] == count.get(files.get(k), 0) for k, r in rows.items() if k[0] == ds)
    assert all(r["difference"] == r["feed_records"] - r["landed_rows"] for r in rows.values())


def test_time_to_contract_equals_a_plain_product(spark, odd):
    rows = market.current_listings(queries._lazy(spark, odd), "CountyOrParish", "MlsStatus", "ListingContractDate",
                                   "PurchaseContractDate").collect()
    end, held = dt.date(2026, 6, 30), {}
    for r in rows:
        sold = r["PurchaseContractDate"] if r["MlsStatus"] != "Active" else None
        if r["MlsStatus"] in ("Closed", "Pending", "ActiveUnderContract") and sold is None:
            continue
        last = end if r["MlsStatus"] == "Active" else sold or r["ContractStatusChangeDate"] or end
        days = (min(last, end) - r["ListingContractDate"]).days
        if days >= 0:
            held.setdefault(r["CountyOrParish"] or "Missing", []).append((days, sold is not None and sold <= end))
    want = {}
    for county, ends in held.items():
        share = 1.0
        for days in sorted({d for d, sold in ends if sold}):
            risk, sold = sum(d >= days for d, _ in ends), sum(e == (days, True) for e in ends)
            share *= 1 - sold / risk
            want[county, days] = (risk, sold, pytest.approx(share, abs=1e-12))
    assert {(r[0], r[1]): tuple(r[2:]) for r in market.time_to_contract(spark, odd).collect()} == want


def test_office_shares_ignore_case_spacing_and_repeats(spark):
    # Made-up offices: one name in three spellings, one sale recorded twice, one office on both sides.
    day = dt.date(2025, 3, 1)
    rows = [("1", "A", day, "Oak  Realty", "elm"), ("1", "A", day, "oak realty ", "ELM"), ("2", "A", day, " OAK Realty", "oak realty"),
            ("3", "A", day, None, "  "), (None, "A", day, "oak realty", "elm"), ("4", None, day, "elm", "fir")]
    got = sorted(map(tuple, trends.office_market_share(spark.createDataFrame(
        rows, "ListingKey string, CountyOrParish string, CloseDate date, ListOfficeName string, BuyerOfficeName string")).collect()))
    assert got == [("A", 2025, "elm", 0, 1, 25.0, 2), ("A", 2025, "oak realty", 2, 1, 75.0, 1),
                   ("Missing", 2025, "elm", 1, 0, 50.0, 1), ("Missing", 2025, "fir", 0, 1, 50.0, 1)]


def test_payment_changes_multiply(spark):
    # Made-up sales: medians of 200 and 300 thousand a year apart, at 6 and 0 percent.
    rows = [("A", dt.date(2024, 5, 1), p, 6.0) for p in (1e5, 2e5, 9e5)] + [("A", dt.date(2025, 5, 9), p, 0.0) for p in (2e5, 4e5)]
    rows += [(None, dt.date(2025, 5, 9), 1e5, 0.0), ("A", dt.date(2025, 5, 9), None, 0.0)]
    got = {(r[0], r[1]): r for r in trends.payment_change_drivers(spark.createDataFrame(
        rows, "CountyOrParish string, CloseDate date, ClosePrice double, rate_30yr_fixed double")).collect()}
    old, new = got["A", "2024-05"], got["A", "2025-05"]
    assert old["monthly_payment"] == pytest.approx(160_000 * .005 / (1 - 1.005**-360)) and old["payment_change_pct"] is None
    assert new["monthly_payment"] == pytest.approx(240_000 / 360) and new["price_change_pct"] == pytest.approx(50)
    assert 1 + new["payment_change_pct"] / 100 == pytest.approx(1.5 * (1 + new["rate_change_pct"] / 100))
    assert got["Missing", "2025-05"]["price_change_pct"] is None and len(got) == 3
