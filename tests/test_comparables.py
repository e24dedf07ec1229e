"""Comparable sales against a comparison of every listing with every sale."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import median

import pytest

from abode.operators import comparables
from abode.operators.comparables import value_by_comparables
from abode.plans import market
from abode.plans.workspace import Workspace

LISTING = "ListingKey string, PropertySubType string, ListingContractDate date, Latitude double, Longitude double, LivingArea double"
SALE = "ListingKey string, PropertySubType string, CloseDate date, Latitude double, Longitude double, ClosePrice double, LivingArea double"


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def usable(lat, lon):
    return lat is not None and lon is not None and 32 <= lat <= 42.5 and -125 <= lon <= -114


def plain(listings, sales):
    sales = {s for s in sales if None not in s and usable(*s[3:5])}
    for key, kind, start, lat, lon, area in listings:
        near = []
        if usable(lat, lon):
            near = sorted((km(lat, lon, s[3], s[4]), -s[2].toordinal(), s[0], s[5], s[6]) for s in sales
                          if s[1] == kind and s[0] != key and 1 <= (start - s[2]).days <= 180)[:5]
        value = area * median(s[3] / s[4] for s in near) if near and area and area > 0 else None
        yield key, [s[2] for s in near], near[-1][0] if near else None, value


def compare(df, want):
    got = {r["ListingKey"]: r for r in df.collect()}
    want = list(want)
    assert len(got) == len(want) == df.count()
    for key, keys, far, value in want:
        assert got[key]["comparable_keys"] == keys, key
        assert got[key]["farthest_km"] == (far if far is None else pytest.approx(far, rel=1e-6, abs=1e-6))
        assert got[key]["estimated_price"] == (value if value is None else pytest.approx(value))


def test_equals_all_pairs_on_made_up_sales(spark):
    rng = random.Random(4)
    day = lambda: dt.date(2025, 1, 1) + dt.timedelta(rng.randrange(500))

    def place():
        # A dense town, one building with many homes, and a few places far apart; some coordinates are unusable.
        return rng.choices([(34 + rng.random() / 50, -118 + rng.random() / 50), (34.01, -118.01),
                            (32 + rng.random() * 10.5, -125 + rng.random() * 11), (None, -118.0), (0.0, 0.0), (34.0, 118.0)],
                           (6, 5, 3, 1, 1, 1))[0]

    kinds = ["House", "Condo", "Farm", None]
    listings = [(f"L{k}", rng.choices(kinds, (8, 5, 1, 1))[0], day(), *place(), rng.choice([1000.0, 1500.0, 0.0, None]))
                for k in range(150)]
    sales = [(f"L{rng.randrange(400)}" if rng.random() > .02 else None, rng.choices(kinds, (8, 5, .1, 1))[0], day(), *place(),
              float(rng.randrange(1, 9)) * 1e5, rng.choice([900.0, 1100.0, None])) for _ in range(900)]
    # Ties: the same spot and day, the same key at two prices, and repeated rows.
    sales += [(f"T{k % 9}", "House", dt.date(2025, 6, 1), 34.01, -118.01, 1e5 * k, 1000.0) for k in range(40)] + sales[:30]
    df = value_by_comparables(spark.createDataFrame(listings, LISTING), spark.createDataFrame(sales, SALE),
                              Workspace(spark, name="test"))
    compare(df, plain(listings, sales))


def test_job_equals_all_pairs(spark, sf0001):
    from abode.plans import queries
    current = queries.listing_current_state(spark, sf0001).where("MlsStatus = 'Active'").select(
        "ListingKey", "PropertySubType", "ListingContractDate", "Latitude", "Longitude", "LivingArea").collect()
    sales = queries.clean_sold(spark, sf0001).select(
        "ListingKey", "PropertySubType", "CloseDate", "Latitude", "Longitude", "ClosePrice", "LivingArea").collect()
    assert current
    compare(market.comparable_sales(spark, sf0001), plain(map(tuple, current), map(tuple, sales)))


def test_more_rows_are_joined_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(comparables, "TASK_LISTINGS", 10)
    search, tasks = comparables._search, []

    def counted(*args):
        tasks.append(args[-1])
        return search(*args)

    monkeypatch.setattr(comparables, "_search", counted)
    # Made-up homes along a street, each sold and listed again under another key.
    listings = [(f"L{k:02d}", "House", dt.date(2025, 6, 1), 34 + k / 1e4, -118.0, 1000.0) for k in range(60)]
    sales = [(f"S{k:02d}", "House", dt.date(2025, 5, 1), 34 + k / 1e4, -118.0, 1e5 + k, 1000.0) for k in range(60)]
    df = value_by_comparables(spark.createDataFrame(listings, LISTING), spark.createDataFrame(sales, SALE),
                              Workspace(spark, name="test"))
    assert {r.ListingKey: r.comparable_keys[0] for r in df.collect()} == {f"L{k:02d}": f"S{k:02d}" for k in range(60)}
    assert tasks[0] == 6
