"""Point-in-polygon assignment of school districts, with a grid index built in Spark.

Each polygon (one part of a district) becomes an edge list. Its bounding box is
cut into grid cells of ``cell_size`` degrees, and each cell keeps only the edges
that reach its latitude band, which is all a horizontal ray cast from a point in
that band can cross. Cells are then collapsed to one row holding their
candidates sorted by feature_id, so the fact table joins many-to-one on the cell
key: row counts are preserved without a row id, and no second shuffle is needed
to pick a winner. The lookup side is broadcast only when its edge count is below
a limit; otherwise the join shuffles on the cell key and adaptive execution
splits skewed cells.

A point is within a polygon when a ray crosses its rings an odd number of times
(so holes are excluded) and the point lies on no ring edge or vertex.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.config import UNASSIGNED_LABEL
from abode.operators.topk import top_n

DEFAULT_CELL_SIZE = 0.05
# Edges a broadcast lookup side may hold (about 40 bytes each).
BROADCAST_EDGE_LIMIT = 2_000_000
# Widening of each latitude band, so rounding never drops an edge that touches it.
_BAND_MARGIN = 1e-9

_EDGES = """flatten(transform(rings, r -> transform(sequence(0, size(r) - 1), i -> named_struct(
    'x1', r[i][0], 'y1', r[i][1],
    'x2', r[(i + 1) % size(r)][0], 'y2', r[(i + 1) % size(r)][1]))))"""

_CROSSES = """((e.y1 > {py}) != (e.y2 > {py}))
    AND ({px} < e.x1 + try_divide(({py} - e.y1) * (e.x2 - e.x1), e.y2 - e.y1))"""

_ON_EDGE = """((e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1) = 0)
    AND {px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
    AND {py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)"""


def valid_coordinates(lat: str = "Latitude", lon: str = "Longitude"):
    """Both present and non-zero, latitude in [-90, 90], longitude in [-180, 180]."""
    la, lo = F.col(lat), F.col(lon)
    return F.coalesce(la.isNotNull() & lo.isNotNull() & (la != 0) & (lo != 0)
                      & la.between(-90, 90) & lo.between(-180, 180), F.lit(False))


def polygon_parts(districts: DataFrame) -> DataFrame:
    """One row per polygon of each district: its edges over all rings and its bounding box."""
    parts = districts.select("feature_id", "DistrictName", "CountyName",
                             F.posexplode("polygons").alias("part_no", "rings"))
    edges = parts.select("feature_id", "DistrictName", "CountyName", "part_no",
                         F.expr(_EDGES).alias("edges"))
    edges = edges.where(F.size("edges") > 0)
    return edges.select(
        "*",
        F.expr("array_min(transform(edges, e -> least(e.x1, e.x2)))").alias("min_x"),
        F.expr("array_max(transform(edges, e -> greatest(e.x1, e.x2)))").alias("max_x"),
        F.expr("array_min(transform(edges, e -> least(e.y1, e.y2)))").alias("min_y"),
        F.expr("array_max(transform(edges, e -> greatest(e.y1, e.y2)))").alias("max_y"))


@dataclass(frozen=True)
class DistrictIndex:
    """The grid of candidate polygons and the cell size it was built with."""

    grid: DataFrame
    cell_size: float


def district_index(districts: DataFrame, cell_size: float = DEFAULT_CELL_SIZE, cache: bool = False) -> DistrictIndex:
    grid = district_grid(districts, cell_size)
    return DistrictIndex(grid.cache() if cache else grid, float(cell_size))


def district_grid(districts: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """One row per grid cell (cx, cy): candidate polygons sorted by feature_id, edges cut to the band."""
    s = float(cell_size)
    parts = polygon_parts(districts)
    bands = parts.select(
        "feature_id", "DistrictName", "CountyName", "part_no", "edges", "min_x", "max_x",
        F.explode(F.sequence(F.floor(F.col("min_y") / s), F.floor(F.col("max_y") / s))).alias("cy"))
    lo = f"(cy * {s!r} - {_BAND_MARGIN!r})"
    hi = f"((cy + 1) * {s!r} + {_BAND_MARGIN!r})"
    bands = bands.withColumn(
        "edges", F.expr(f"filter(edges, e -> greatest(e.y1, e.y2) >= {lo} AND least(e.y1, e.y2) <= {hi})"))
    cells = bands.select(
        "feature_id", "DistrictName", "CountyName", "part_no", "edges", "cy",
        F.explode(F.sequence(F.floor(F.col("min_x") / s), F.floor(F.col("max_x") / s))).alias("cx"))
    cand = F.struct("feature_id", "part_no", "DistrictName", "CountyName", "edges")
    return (cells.groupBy("cx", "cy")
            .agg(F.array_sort(F.collect_list(cand)).alias("candidates")))


def _lookup(grid: DataFrame) -> DataFrame:
    edges = grid.select(F.expr("aggregate(candidates, 0L, (acc, c) -> acc + size(c.edges))").alias("n")) \
        .agg(F.sum("n")).collect()[0][0] or 0
    return F.broadcast(grid) if edges <= BROADCAST_EDGE_LIMIT else grid


def assign_districts(df: DataFrame, index: DistrictIndex, lat: str = "Latitude",
                     lon: str = "Longitude") -> DataFrame:
    """Add UnifiedSchoolDistrict and UnifiedSchoolDistrictCounty of the lowest-feature_id
    district containing each valid point; other rows get nulls. One output row per input row."""
    s = index.cell_size
    grid = _lookup(index.grid)
    valid = valid_coordinates(lat, lon)
    keyed = df.withColumns({
        "__cx": F.when(valid, F.floor(F.col(lon) / s)),
        "__cy": F.when(valid, F.floor(F.col(lat) / s)),
    })
    joined = keyed.join(grid.withColumnsRenamed({"cx": "__cx", "cy": "__cy"}), ["__cx", "__cy"], "left")
    px, py = f"`{lon}`", f"`{lat}`"
    crosses = _CROSSES.format(px=px, py=py)
    on_edge = _ON_EDGE.format(px=px, py=py)
    inside = (f"c -> size(filter(c.edges, e -> {crosses})) % 2 = 1 "
              f"AND NOT exists(c.edges, e -> {on_edge})")
    winner = F.expr(f"try_element_at(filter(candidates, {inside}), 1)")
    return (joined.withColumn("__winner", winner)
            .select(*[F.col(f"`{c}`") for c in df.columns],
                    F.col("__winner.DistrictName").alias("UnifiedSchoolDistrict"),
                    F.col("__winner.CountyName").alias("UnifiedSchoolDistrictCounty")))


def district_mapping_summary(assigned: DataFrame, dataset: str) -> DataFrame:
    """Valid, invalid, assigned and unassigned row counts and exact distinct districts."""
    valid = valid_coordinates()
    assigned_flag = F.col("UnifiedSchoolDistrict").isNotNull()
    return assigned.agg(
        F.count("*").alias("input_rows"),
        F.count_if(valid).alias("valid_coordinate_rows"),
        F.count_if(~valid).alias("invalid_coordinate_rows"),
        F.count_if(assigned_flag).alias("assigned_rows"),
        F.count_if(valid & ~assigned_flag).alias("valid_unassigned_rows"),
        F.count_distinct("UnifiedSchoolDistrict").alias("distinct_districts"),
    ).select(F.lit(dataset).alias("dataset"), *[F.col(c).cast("bigint") for c in (
        "input_rows", "valid_coordinate_rows", "invalid_coordinate_rows", "assigned_rows",
        "valid_unassigned_rows", "distinct_districts")])


def top_districts(assigned: DataFrame, dataset: str, n: int = 25) -> DataFrame:
    """The ``n`` districts with most rows; unassigned rows compete as one group."""
    counts = (assigned.groupBy(F.coalesce("UnifiedSchoolDistrict", F.lit(UNASSIGNED_LABEL))
                               .alias("UnifiedSchoolDistrict"))
              .agg(F.count("*").alias("row_count")))
    return (top_n(counts, n, [F.desc("row_count"), F.asc("UnifiedSchoolDistrict")])
            .select(F.lit(dataset).alias("dataset"), "rank", "UnifiedSchoolDistrict", "row_count"))
