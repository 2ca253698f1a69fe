"""Assign rows to hexagonal cells and compute cell boundaries. All other operators treat cell ids as opaque numbers."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, lit

from hexcast.domain import CELL_KEY
from hexcast.functions import hexgrid
from hexcast.functions.hexgrid import RESOLUTION
from hexcast.operators import h3
from hexcast.operators.projection import with_columns_no_pushdown

_AXIAL_COLUMNS = ("_exact_q", "_exact_r")


class Grid(StrEnum):
    """Supported grid systems. The equal-area grid is cheaper to compute; H3 is more common in external datasets."""

    EQUAL_AREA = "equal_area"
    H3 = "h3"


def assign_cells(
    df: DataFrame,
    *,
    lat: str = "latitude",
    lon: str = "longitude",
    into: str = CELL_KEY,
    grid: Grid = Grid.EQUAL_AREA,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Add the id of the cell that contains each row's position.

    The coordinates are keyword-only because swapping them silently produces plausible but wrong ids.
    """
    if Grid(grid) is Grid.H3:
        return h3.assign_cells(df, lat=lat, lon=lon, into=into, resolution=resolution)
    axial_coords = hexgrid.lat_lon_to_axial(
        lat=lat, lon=lon, edge=hexgrid.edge_length_m(resolution)
    )
    cell_id = hexgrid.pack_cell_id(
        *hexgrid.round_axial(*map(col, _AXIAL_COLUMNS)), resolution
    )
    return with_columns_no_pushdown(
        df.withColumns(dict(zip(_AXIAL_COLUMNS, axial_coords))), {into: cell_id}
    ).drop(*_AXIAL_COLUMNS)


def assign_cells_per_resolution(df: DataFrame, resolutions: Sequence[int]) -> DataFrame:
    """Explode each row into one row per `resolution`, with its `cell_id` in the equal-area grid."""
    edge_lengths = create_map(
        *(
            lit(value)
            for res in resolutions
            for value in (res, hexgrid.edge_length_m(res))
        )
    )
    exploded_df = df.select("*", explode(edge_lengths).alias("resolution", "_edge"))
    axial_coords = hexgrid.lat_lon_to_axial(
        lat="latitude", lon="longitude", edge=col("_edge")
    )
    cell_id = hexgrid.pack_cell_id(
        *hexgrid.round_axial(*map(col, _AXIAL_COLUMNS)), col("resolution")
    )
    return (
        exploded_df.withColumns(dict(zip(_AXIAL_COLUMNS, axial_coords)))
        .withColumn(CELL_KEY, cell_id)
        .drop("_edge", *_AXIAL_COLUMNS)
    )


def outline_cells(
    df: DataFrame,
    cell_col: str = CELL_KEY,
    grid: Grid = Grid.EQUAL_AREA,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Add each cell's `boundary` as a closed, counterclockwise ring of [longitude, latitude] vertices."""
    if Grid(grid) is Grid.H3:
        return h3.outline_cells(df, cell_col, resolution)
    return df.withColumn("boundary", hexgrid.ring(col(cell_col), resolution))
