"""An equal-area hexagonal grid with 64-bit cell ids.

Positions are mapped with the cylindrical equal-area projection (standard parallels at 30 degrees), in units of
one hexagon edge. Pointy-top hexagons with axial coordinates (q, r) tile that plane. At each resolution the cell
area equals the mean H3 cell area, but the ids are not H3 ids, resolutions do not nest, and the grid does not wrap
at the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    degrees,
    floor,
    greatest,
    radians,
    shiftleft,
    shiftright,
    sin,
    when,
)

from hexcast.functions.geodesy import EARTH_RADIUS_M
from hexcast.functions.numbers import clamp

RESOLUTION = 10
MAX_RESOLUTION = 15

# Cell id bit layout: resolution, then q and r in `AXIS_BITS` bits each, both offset to be non-negative.
AXIS_BITS = 29
AXIS_OFFSET = 1 << (AXIS_BITS - 1)

# Adding these to an id gives the neighbours at (1, 0), (0, 1) and (1, -1); subtracting gives the other three.
NEIGHBOUR_STEPS = (1 << AXIS_BITS, 1, (1 << AXIS_BITS) - 1)

_SQRT3 = math.sqrt(3)
_COS_STANDARD_PARALLEL = math.cos(math.radians(30))

# Vertex offsets from the centre as (half cell widths east, half edges north), anticlockwise from 30 degrees.
_VERTEX_OFFSETS = ((1, 1), (0, 2), (-1, 1), (-1, -1), (0, -2), (1, -1))


def validate_resolution(resolution: int) -> int:
    """Return the resolution, or raise `ValueError` if it is out of range."""
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(
            f"resolution {resolution} is not between 0 and {MAX_RESOLUTION}"
        )
    return resolution


def edge_length_m(resolution: int = RESOLUTION) -> float:
    """Return the cell edge length in metres at the standard parallels."""
    cell_count = 2 + 120 * 7 ** validate_resolution(resolution)
    return math.sqrt(8 * math.pi * EARTH_RADIUS_M**2 / (3 * _SQRT3 * cell_count))


def cell_width_degrees(resolution: int = RESOLUTION) -> float:
    """Return the longitude difference between adjacent cell centres in a row."""
    return math.degrees(
        _SQRT3 * edge_length_m(resolution) / (EARTH_RADIUS_M * _COS_STANDARD_PARALLEL)
    )


def row_height_sine(resolution: int = RESOLUTION) -> float:
    """Return the difference in sin(latitude) between adjacent rows of cell centres."""
    return 1.5 * edge_length_m(resolution) * _COS_STANDARD_PARALLEL / EARTH_RADIUS_M


def pack_cell_id(q: Column, r: Column, resolution: Column | int = RESOLUTION) -> Column:
    """Pack 64-bit axial coordinates and a resolution into a cell id."""
    origin = resolution * (1 << 2 * AXIS_BITS) + (
        (AXIS_OFFSET << AXIS_BITS) + AXIS_OFFSET
    )
    return shiftleft(q, AXIS_BITS) + r + origin


def unpack_cell_id(cell: Column) -> tuple[Column, Column]:
    """Extract the axial coordinates (q, r) from a cell id."""
    mask = (1 << AXIS_BITS) - 1
    return (
        shiftright(cell, AXIS_BITS).bitwiseAND(mask) - AXIS_OFFSET,
        cell.bitwiseAND(mask) - AXIS_OFFSET,
    )


def neighbours(cell: Column) -> Column:
    """Return an array of the six adjacent cell ids."""
    return array(*(cell + step * sign for step in NEIGHBOUR_STEPS for sign in (1, -1)))


def round_axial(frac_q: Column, frac_r: Column) -> tuple[Column, Column]:
    """Cube-round axial coordinates, recomputing the one with the largest rounding error so that q + r + s = 0."""
    fractional = (frac_q, frac_r, -frac_q - frac_r)
    q, r, s = (floor(value + 0.5) for value in fractional)
    q_error, r_error, s_error = (
        F.abs(rounded - value) for rounded, value in zip((q, r, s), fractional)
    )
    recompute_q = q_error > greatest(r_error, s_error)
    recompute_r = ~recompute_q & (r_error > s_error)
    return when(recompute_q, -r - s).otherwise(q), when(recompute_r, -q - s).otherwise(
        r
    )


def lat_lon_to_axial(
    *, lat: Column | str, lon: Column | str, edge: Column | float
) -> tuple[Column, Column]:
    """Convert a position to fractional axial coordinates. `edge` is the cell edge length in metres."""
    x = radians(lon) * (EARTH_RADIUS_M * _COS_STANDARD_PARALLEL / edge)
    y_over_3 = (
        sin(radians(lat)) * (EARTH_RADIUS_M / (edge * _COS_STANDARD_PARALLEL)) / 3
    )
    return x / _SQRT3 - y_over_3, y_over_3 * 2


def _longitude(half_widths: Column, resolution: int) -> Column:
    return half_widths * (cell_width_degrees(resolution) / 2)


def _latitude(half_edges: Column, resolution: int) -> Column:
    return degrees(
        asin(clamp(half_edges * (row_height_sine(resolution) / 3), -1.0, 1.0))
    )


def _lattice_centre(cell: Column) -> tuple[Column, Column]:
    q, r = unpack_cell_id(cell)
    return q * 2 + r, r * 3


def centre(cell: Column, resolution: int = RESOLUTION) -> tuple[Column, Column]:
    """Return the latitude and longitude of a cell's centre."""
    x, y = _lattice_centre(cell)
    return _latitude(y, resolution), _longitude(x, resolution)


def ring(cell: Column, resolution: int = RESOLUTION) -> Column:
    """Return the cell boundary: six [longitude, latitude] vertices, anticlockwise, with the first repeated at the end.

    Vertices are computed on an integer lattice, so those shared by adjacent cells are bit-identical. Longitudes are
    not wrapped, so cells crossing the antimeridian are not split.
    """
    x, y = _lattice_centre(cell)
    longitudes = {dx: _longitude(x + dx, resolution) for dx in (-1, 0, 1)}
    latitudes = {dy: _latitude(y + dy, resolution) for dy in (-2, -1, 1, 2)}
    vertices = [array(longitudes[dx], latitudes[dy]) for dx, dy in _VERTEX_OFFSETS]
    return array(*vertices, vertices[0])
