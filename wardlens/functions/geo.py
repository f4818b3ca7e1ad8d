"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    cos_lat_product = cos(radians(latitude)) * cos(radians(to_latitude))
    haversine = _haversine(to_latitude - latitude) + cos_lat_product * _haversine(
        to_longitude - longitude
    )
    # Floating-point error can push the haversine just outside [0, 1]. Unlike `least`, these guards preserve nulls.
    half_chord = sqrt(F.abs(haversine))
    return asin(when(half_chord > 1, 1.0).otherwise(half_chord)) * (2 * EARTH_RADIUS_KM)


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
