"""Arithmetic helpers that return null instead of raising on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding down. Exact over the full 64-bit range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding up."""
    return floor_div(value + (divisor - 1), divisor)


def is_finite(value: Column) -> Column:
    """Check whether a value is finite, propagating nulls. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is zero."""
    return F.try_divide(_to_double(numerator), _to_double(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator` without rounding, or null if `denominator` is zero."""
    return safe_divide(100 * _to_double(numerator), denominator)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group's values, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def _to_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
