"""Exact quantiles per group, without collecting a group's values in a single task.

`rank_distinct_values` assigns each distinct value its rank range. `percentile` and `median` are
aggregates over its result, grouped by the same keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallylake.functions.numbers import ceil_div
from tallylake.operators.running import (
    Measures,
    sum_before,
    sum_overall,
    with_running_measures,
)


def rank_distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *partial_aggs: Column,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key and distinct value, with `copies`, `values_below` and `value_count`.

    A null value keeps its row, with `copies` set to 0. `partial_aggs` are extra aggregates per
    output row, so callers can compute other metrics in the same pass. See `with_running_measures`
    for `like`.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("copies"), *partial_aggs
    )
    return with_running_measures(
        histogram, keys, [value_col], ranks(), like=df if like is None else like
    )


def ranks() -> Measures:
    """Define `values_below` and `value_count` for a histogram of `copies` ordered by value."""
    frequency = F.col("copies")
    return {
        "values_below": sum_before(frequency),
        "value_count": sum_overall(frequency),
    }


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least `percent` % of the values at or below it."""
    return _value_at_rank(value_col, ceil_div(F.col("value_count") * percent, 100))


def median(value_col: str, window: WindowSpec | None = None) -> Column:
    """Return the middle value, or the mean of the middle two, as a double; per `window` if set."""
    count = F.col("value_count")
    lower, upper = (
        _value_at_rank(value_col, ceil_div(rank, 2)) for rank in (count, count + 1)
    )
    if window is not None:
        lower = lower.over(window)
        upper = upper.over(window)
    return (lower + upper).cast("double") / 2


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.max(F.when(F.col("values_below") < rank, F.col(value_col)))
