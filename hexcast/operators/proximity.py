"""Spatial joins between points and towers that avoid computing all pairwise distances.

Points have `latitude` and `longitude`; towers have `tower_id`, `tower_lat` and `tower_lon`.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    broadcast,
    ceil,
    col,
    cos,
    degrees,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    radians,
    sequence,
    sin,
    sqrt,
    when,
)

from hexcast.domain import CELL_KEY, NEARBY_RADIUS_M
from hexcast.functions import hexgrid
from hexcast.functions.geodesy import (
    EARTH_RADIUS_M,
    TOLERANCE,
    haversine_m,
    unit_chord_length,
    unit_vector,
)
from hexcast.functions.numbers import clamp
from hexcast.operators.joins import is_broadcastable, join_skewed
from hexcast.operators.projection import with_columns_no_pushdown
from hexcast.operators.site_index import SiteIndex, filter_valid_towers

_AXES = "xyz"


def site_features(
    points: DataFrame, site_index: SiteIndex, radius_m: float | None = NEARBY_RADIUS_M
) -> DataFrame:
    """Add the nearest tower's `distance_m`, `tower_id` and passthrough columns, and `tower_count` within the radius.

    All points are preserved. If there are no towers, the count is 0 and the other columns are null.
    """
    nearest_df = site_index.search(points, radius_m).withColumn(
        "neighbours", get("neighbours", 0)
    )
    return nearest_df.select(*points.columns, "neighbours.*", "tower_count")


def nearest_site(points: DataFrame, site_index: SiteIndex) -> DataFrame:
    """Add the nearest tower, with no distance limit. Ties are broken by lowest id."""
    return site_features(points, site_index, radius_m=None).drop("tower_count")


def count_sites_within(
    points: DataFrame, site_index: SiteIndex, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Add `tower_count`, the number of towers within `radius_m` (inclusive)."""
    return site_index.search(points, radius_m, nearest=False).drop("neighbours")


def rank_sites(points: DataFrame, site_index: SiteIndex) -> DataFrame:
    """Return one row for each of a point's `k` nearest towers, with a 1-based `tower_rank`."""
    ranked_df = site_index.search(points).select(
        *points.columns, posexplode("neighbours").alias("_place", "_tower")
    )
    return ranked_df.select(
        *points.columns, (col("_place") + 1).alias("tower_rank"), "_tower.*"
    )


def site_distances(
    points: DataFrame, towers: DataFrame, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Return one row per (point, tower) pair within `radius_m` (inclusive), with `tower_id` and `distance_m`.

    Unit vectors are bucketed into cubes twice as wide as the radius. One side is replicated to the eight cubes its
    radius overlaps and the other is assigned to its own cube, so an equi-join matches each nearby pair exactly once.
    A broadcast join replicates the points, since every task holds all the towers. A shuffle join replicates the
    towers, since there are far more points.
    """
    chord = float(unit_chord_length(radius_m)) + TOLERANCE
    keys = [f"_cube_{axis}" for axis in _AXES]
    point_xyz, tower_xyz = (
        [col(f"_{side}_{axis}") for axis in _AXES] for side in ("point", "tower")
    )

    def to_cube_index(coord: Column) -> Column:
        return floor(coord / (2 * chord))

    def with_vector(df: DataFrame, side: str, lat: str, lon: str) -> DataFrame:
        return with_columns_no_pushdown(
            df,
            {f"_{side}_{a}": v for a, v in zip(_AXES, unit_vector(lat=lat, lon=lon))},
        )

    def assign_cube(df: DataFrame, vector: list[Column]) -> DataFrame:
        return df.withColumns(dict(zip(keys, map(to_cube_index, vector))))

    def explode_cubes(df: DataFrame, vector: list[Column]) -> DataFrame:
        for name, coord in zip(keys, vector):
            df = df.withColumn(
                name,
                _explode_range(
                    to_cube_index(coord - chord), to_cube_index(coord + chord)
                ),
            )
        return df

    point_df = with_vector(points, "point", "latitude", "longitude")
    tower_df = filter_valid_towers(towers).select("tower_id", "tower_lat", "tower_lon")
    tower_df = with_vector(tower_df, "tower", "tower_lat", "tower_lon")
    exploded_df = explode_cubes(tower_df, tower_xyz)
    # Spark's size estimate ignores the explode, so it would broadcast all the replicated rows.
    if is_broadcastable(exploded_df):
        pairs_df = explode_cubes(point_df, point_xyz).join(
            broadcast(assign_cube(tower_df, tower_xyz)), keys
        )
    else:
        pairs_df = join_skewed(
            assign_cube(point_df, point_xyz),
            exploded_df,
            keys,
            "inner",
            points.columns,
            ["tower_id"],
        )
    nearby_df = pairs_df.filter(
        sum((a - b) * (a - b) for a, b in zip(point_xyz, tower_xyz)) <= chord * chord
    )
    distance = haversine_m(
        *map(col, ("latitude", "longitude", "tower_lat", "tower_lon"))
    )
    matched_df = with_columns_no_pushdown(nearby_df, {"distance_m": distance}).filter(
        col("distance_m") <= radius_m
    )
    return matched_df.select(*points.columns, "tower_id", "distance_m")


def cells_near_towers(
    towers: DataFrame, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Return the `cell_id`, `latitude` and `longitude` of each cell centre within about `radius_m` of a tower.

    The grid rows within a tower's radius, and the longitude span of each, are computed analytically. The radius
    is padded by a few millimetres so rounding never drops a cell; filter by distance for an exact bound.
    """
    angle = min(radius_m / EARTH_RADIUS_M + TOLERANCE, math.pi)
    row_height = hexgrid.row_height_sine()
    cell_width = hexgrid.cell_width_degrees()
    phi, r = radians("tower_lat"), col("r")
    south, north = (
        sin(clamp(phi + offset, -math.pi / 2, math.pi / 2)) / row_height
        for offset in (-angle, angle)
    )
    grid_rows_df = (
        filter_valid_towers(towers).select("tower_lat", "tower_lon").distinct()
    )
    grid_rows_df = grid_rows_df.withColumn(
        "r", _explode_range(ceil(south), floor(north))
    )

    row_phi = asin(r * row_height)
    max_lon_term = math.sin(angle / 2) ** 2 - F.pow(sin((row_phi - phi) / 2), 2)
    half_width = (
        degrees(asin(sqrt(clamp(max_lon_term / (cos(phi) * cos(row_phi)), 0.0, 1.0))))
        * 2
    )
    # Spans that cross the antimeridian wrap around to the other end of the grid row.
    mid_lon = explode(array(*(col("tower_lon") + offset for offset in (-360, 0, 360))))
    spans_df = grid_rows_df.withColumn("half_width", half_width).select(
        "r", "half_width", mid_lon.alias("middle")
    )
    west = greatest(col("middle") - col("half_width"), lit(-180.0))
    east = least(col("middle") + col("half_width"), lit(180.0))
    q = _explode_range(
        ceil(west / cell_width - r / 2), floor(east / cell_width - r / 2)
    )

    cells_df = (
        spans_df.select(q.alias("q"), "r")
        .select(hexgrid.pack_cell_id(col("q"), r).alias(CELL_KEY))
        .distinct()
    )
    return cells_df.withColumns(
        dict(zip(("latitude", "longitude"), hexgrid.centre(col(CELL_KEY))))
    )


def _explode_range(start: Column, end: Column) -> Column:
    """Generate one row per integer from `start` to `end` inclusive, or no rows if `end` is less than `start`."""
    return explode(when(start <= end, sequence(start, end)))
