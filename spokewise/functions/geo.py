"""Geospatial functions on a spherical Earth: coordinate validation, distances and Cartesian conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(lon: str = "lon", lat: str = "lat") -> Column:
    """Return true if both coordinates are numbers in range, and false or null otherwise."""
    return col(lon).between(-180.0, 180.0) & col(lat).between(-90.0, 90.0)


def has_gps_fix(lon: str = "lon", lat: str = "lat") -> Column:
    """Like :func:`has_valid_coordinates`, but also reject (0, 0), which receivers send when they have no fix."""
    return has_valid_coordinates(lon, lat) & ((col(lon) != 0.0) | (col(lat) != 0.0))


def distance_m(
    lon_a: Column | str, lat_a: Column | str, lon_b: Column | str, lat_b: Column | str
) -> Column:
    """Return the great-circle (haversine) distance in metres, or null if any coordinate is null."""
    delta_lon = _to_column(lon_b) - _to_column(lon_a)
    delta_lat = _to_column(lat_b) - _to_column(lat_a)
    lat_term = F.pow(sin(radians(delta_lat) / 2), 2)
    lon_term = F.pow(sin(radians(delta_lon) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    distance = 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))
    return when((delta_lon + delta_lat).isNotNull(), distance)


def to_cartesian(
    radius: float = EARTH_RADIUS_M, lon: str = "lon", lat: str = "lat"
) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, which are continuous at the poles and the antimeridian."""
    xy_radius = radius * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": radius * sin(radians(lat)),
    }


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
