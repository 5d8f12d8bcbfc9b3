"""Coordinates and great-circle distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
AXES = ("x", "y", "z")


def get_coordinate(name: str) -> Column:
    """Return the `lat` or `lon` entry of the `location` map, or null if it is missing."""
    return F.try_element_at("location", F.lit(name))


def unpack_location(df: DataFrame) -> DataFrame:
    """Replace the `location` map with `lat` and `lon` columns, preserving column order."""
    location_idx = df.columns.index("location")
    coordinate_cols = [get_coordinate(name).alias(name) for name in ("lat", "lon")]
    return df.select(
        *df.columns[:location_idx], *coordinate_cols, *df.columns[location_idx + 1 :]
    )


def is_valid_location(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are in range. Never true if either is null or NaN."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the haversine distance: exactly 0 for equal points, null if either is invalid."""
    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    half_chord = F.sqrt(
        _haversine(lat2 - lat1) + cos_lat_product * _haversine(lon2 - lon1)
    )
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))
    return F.when(is_valid_location(lat1, lon1) & is_valid_location(lat2, lon2), km)


def unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a location to `x`, `y` and `z` on the unit sphere, all null if it is invalid."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    values = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    is_valid = is_valid_location(lat, lon)
    return {
        axis: F.when(is_valid, value) for axis, value in zip(AXES, values, strict=True)
    }


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
