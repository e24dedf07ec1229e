"""Point-in-polygon assignment against a brute-force ray cast, and on hand-made shapes."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from abode.operators import spatial
from abode.plans.pipeline import MarketPipeline
from abode.sources import boundaries


def _on_segment(px, py, x1, y1, x2, y2):
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def _inside(px, py, rings):
    crossings, on_edge = 0, False
    for ring in rings:
        for i in range(len(ring)):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % len(ring)]
            if _on_segment(px, py, x1, y1, x2, y2):
                on_edge = True
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                crossings += 1
    return crossings % 2 == 1 and not on_edge


def _brute_force(points, districts):
    out = []
    for lat, lon in points:
        valid = (lat is not None and lon is not None and lat != 0 and lon != 0
                 and -90 <= lat <= 90 and -180 <= lon <= 180)
        hit = None
        if valid:
            for fid, name, county, polys in districts:
                if any(_inside(lon, lat, rings) for rings in polys):
                    hit = (name, county)
                    break
        out.append(hit)
    return out




def test_hand_made_shapes(spark):
    square = [[[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0], [0.0, 0.0]]]
    with_hole = [square[0], [[4.0, 4.0], [6.0, 4.0], [6.0, 6.0], [4.0, 6.0], [4.0, 4.0]]]
    far = [[[20.0, 20.0], [21.0, 20.0], [21.0, 21.0], [20.0, 21.0], [20.0, 20.0]]]
    overlap = [[[8.0, 8.0], [12.0, 8.0], [12.0, 12.0], [8.0, 12.0], [8.0, 8.0]]]
    feats = spark.createDataFrame([
        (2, "Holed", "A", "Unified", "Polygon", json.dumps(with_hole)),
        (1, "Multi", "B", "Unified", "MultiPolygon", json.dumps([far, overlap])),
        (3, "Other type", "C", "Elementary", "Polygon", json.dumps(square)),
    ], "feature_id bigint, DistrictName string, CountyName string, DistrictType string, "
       "geometry_type string, coordinates string")
    districts = boundaries.unified_districts(feats)
    pts = spark.createDataFrame([
        (1, 2.0, 2.0),     # inside the holed square
        (2, 5.0, 5.0),     # in the hole
        (3, 0.0 + 1e-9, 5.0),  # just inside the left edge
        (4, 5.0, 10.0),    # on the top edge
        (5, 9.0, 9.0),     # in both: the lower feature_id wins
        (6, 20.5, 20.5),   # second part of the MultiPolygon
        (7, None, 3.0),    # missing coordinate
        (8, 4.0, 4.0),     # on a hole vertex
        (9, 30.0, 30.0),   # nowhere
        (9, 30.0, 30.0),   # a repeated row stays
    ], "id int, Longitude double, Latitude double")
    got = (spatial.assign_districts(pts, spatial.district_index(districts, cell_size=1.0))
           .orderBy("id").select("id", "UnifiedSchoolDistrict", "UnifiedSchoolDistrictCounty").collect())
    assert [(r.id, r.UnifiedSchoolDistrict) for r in got] == [
        (1, "Holed"), (2, None), (3, "Holed"), (4, None), (5, "Multi"), (6, "Multi"),
        (7, None), (8, None), (9, None), (9, None)]
    assert got[4].UnifiedSchoolDistrictCounty == "B"


def test_matches_brute_force_on_cleaned_rows(spark, sf0001):
    p = MarketPipeline(spark, sf0001, write=False)
    assigned = p.districted("sold").select("Latitude", "Longitude", "UnifiedSchoolDistrict",
                                           "UnifiedSchoolDistrictCounty").collect()
    districts = sorted((r.feature_id, r.DistrictName, r.CountyName, r.polygons) for r in p.districts.collect())
    expected = _brute_force([(r.Latitude, r.Longitude) for r in assigned], districts)
    got = [None if r.UnifiedSchoolDistrict is None else (r.UnifiedSchoolDistrict, r.UnifiedSchoolDistrictCounty)
           for r in assigned]
    assert got == expected
    assert sum(g is not None for g in got) > 0


def test_row_count_preserved_and_broadcast(spark, sf0001):
    p = MarketPipeline(spark, sf0001, write=False)
    cleaned = p.cleaned("listings")
    assigned = p.districted("listings")
    assert assigned.count() == cleaned.count()
    plan = assigned._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert F is not None
