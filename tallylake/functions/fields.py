"""Null handling for optional transaction fields, shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_labelled_fraud() -> Column:
    """Return the producer's fraud label, treating null as false."""
    return F.coalesce(F.col("is_fraud"), F.lit(False))


def device_id_or_null() -> Column:
    """Return the device ID, or null if it is missing or empty."""
    return F.when(F.col("device_id") != "", F.col("device_id"))
