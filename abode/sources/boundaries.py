"""School district boundaries: keep Unified districts and parse their GeoJSON coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.functions.text import is_equal_stripped

POLYGON_TYPE = "array<array<array<double>>>"
MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"


class NoDistrictsError(RuntimeError):
    """Raised when the boundary layer holds no Unified district."""


def parse_polygons(geometry_type: str = "geometry_type", coordinates: str = "coordinates"):
    """GeoJSON coordinates text as a list of polygons, each a list of rings of [lon, lat]."""
    return (F.when(F.col(geometry_type) == "Polygon",
                   F.array(F.from_json(F.col(coordinates), POLYGON_TYPE)))
            .when(F.col(geometry_type) == "MultiPolygon",
                  F.from_json(F.col(coordinates), MULTIPOLYGON_TYPE)))


def unified_districts(district_features: DataFrame, district_type: str = "Unified") -> DataFrame:
    """feature_id, DistrictName, CountyName and parsed polygons of the chosen district type."""
    return (district_features
            .where(is_equal_stripped("DistrictType", district_type))
            .select("feature_id", "DistrictName", "CountyName", parse_polygons().alias("polygons")))


def assert_not_empty(districts: DataFrame) -> DataFrame:
    if districts.isEmpty():
        raise NoDistrictsError("no Unified district in the boundary layer")
    return districts
