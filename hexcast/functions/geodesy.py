"""Positions and distances on a spherical Earth. Angles are in degrees and lengths in metres."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, lit, nanvl, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0

# Tolerance on the unit sphere (about 6 mm on the ground). Well above floating-point error, so pruning never drops ties.
TOLERANCE = 1e-9


def is_valid_position(*, lat: Column | str, lon: Column | str) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance between two positions."""
    sin_lat = sin(radians(lat2 - lat1) / 2)
    sin_lon = sin(radians(lon2 - lon1) / 2)
    half_chord = sqrt(
        sin_lat * sin_lat
        + cos(radians(lat1)) * cos(radians(lat2)) * (sin_lon * sin_lon)
    )
    # For antipodal points, rounding error can push the `asin` argument above 1.
    return nanvl(asin(half_chord), lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def unit_vector(
    *, lat: Column | str, lon: Column | str
) -> tuple[Column, Column, Column]:
    """Convert a position to (x, y, z) on the unit sphere, avoiding special cases at the poles and antimeridian."""
    phi, lam = radians(lat), radians(lon)
    return cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi)


def unit_chord_length(distance_m: float | np.ndarray) -> float | np.ndarray:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * np.sin(np.minimum(distance_m / EARTH_RADIUS_M, math.pi) / 2)
