"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3959.0


def great_circle_miles(start: Column, end: Column) -> Column:
    """Return the haversine distance between two `latitude`/`longitude` structs given in degrees."""

    def haversine(coordinate: str) -> Column:
        return F.sin(F.radians(end[coordinate] - start[coordinate]) / 2) ** 2

    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    squared_half_chord = haversine("latitude") + cos_lat_product * haversine(
        "longitude"
    )
    # Clamp to 1: floating-point error can push antipodal points just outside the domain of asin.
    half_chord = F.when(squared_half_chord > 1, 1.0).otherwise(
        F.sqrt(squared_half_chord)
    )
    return 2 * EARTH_RADIUS_MILES * F.asin(half_chord)
