"""Serialise and parse GeoJSON polygons (RFC 7946)."""

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, get, lit, struct, to_json


def polygon(ring: Column) -> Column:
    """Build a GeoJSON polygon string from a closed ring of [longitude, latitude] pairs."""
    return to_json(
        struct(lit("Polygon").alias("type"), array(ring).alias("coordinates"))
    )


def outer_ring(geojson: Column | str) -> Column:
    """Extract a polygon's exterior ring, ignoring holes. Return null if the input cannot be parsed as a polygon."""
    return get(
        from_json(geojson, "coordinates array<array<array<double>>>")["coordinates"], 0
    )
