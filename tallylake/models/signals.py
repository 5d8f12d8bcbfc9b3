"""Per-transaction feature expressions shared across models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.geo import AXES, EARTH_RADIUS_KM, unit_vector
from tallylake.functions.times import hour_of_day


def log_amount() -> Column:
    """Return the natural logarithm of the amount."""
    return F.log(F.col("amount").cast("double"))


def night_indicator() -> Column:
    """Return 1.0 for events before 06:00 UTC, otherwise 0.0."""
    return indicator(hour_of_day("event_ts") < 6)


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true, otherwise 0.0."""
    return F.when(condition, 1.0).otherwise(0.0)


def with_location_vector(transactions: DataFrame) -> DataFrame:
    """Add the location as a unit vector in `x`, `y` and `z`."""
    return transactions.withColumns(unit_vector(F.col("lat"), F.col("lon")))


def km_from_home() -> Column:
    """Return the great-circle distance in km to the home vector (`home_x`, `home_y`, `home_z`)."""
    norm = F.sqrt(sum(F.col(f"home_{axis}") ** 2 for axis in AXES))
    cosine = F.try_divide(
        sum(F.col(axis) * F.col(f"home_{axis}") for axis in AXES), norm
    )
    # Scale down slightly, since floating-point error can push the cosine above 1.
    return EARTH_RADIUS_KM * F.acos(cosine * (1 - 1e-12))
