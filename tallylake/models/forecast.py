"""Forecast hourly volume per category as a day-of-week level times an hour-of-day share."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.times import (
    HOUR,
    utc_timestamp_literal,
    period_start,
    add_microseconds,
)
from tallylake.schemas import CATEGORIES
from tallylake.silver.history import with_calendar_columns
from tallylake.sources.scratch import stored


def forecast_week(
    transactions: DataFrame, start: str, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return forecast and actual counts per category and hour for the week beginning at `start`.

    `start` must be on a UTC hour boundary, and only earlier rows are used for training. After the
    first aggregation, the data is bounded to one row per category and hour.
    """
    hourly_counts = stored(
        transactions.filter(F.col("category").isin(*categories))
        .groupBy("category", period_start("event_ts", HOUR).alias("event_ts"))
        .count()
    )
    history = with_calendar_columns(
        hourly_counts.filter(F.col("event_ts") < utc_timestamp_literal(start))
    )
    training_counts = history.join(_select_training_days(history), "event_date")
    category_window = Window.partitionBy("category")
    daily_levels = training_counts.groupBy("category", "day_of_week").agg(
        F.sum(F.col("count") / F.col("like_days")).alias("level")
    )
    hourly_shares = training_counts.groupBy("category", "hour_of_day").agg(
        (F.sum("count") / F.sum(F.sum("count")).over(category_window)).alias("share")
    )
    forecast_grid = transactions.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        F.explode(F.lit(list(categories))).alias("category"),
        add_microseconds(utc_timestamp_literal(start), F.col("id") * HOUR).alias(
            "event_ts"
        ),
    )
    # If a category has no history for a day of the week, use the mean level of its other days.
    level = F.coalesce("level", F.avg("level").over(category_window))
    return (
        with_calendar_columns(forecast_grid)
        .join(daily_levels, ["category", "day_of_week"], "left")
        .join(hourly_shares, ["category", "hour_of_day"], "left")
        .join(hourly_counts, ["category", "event_ts"], "left")
        .select(
            "category",
            F.col("event_ts").alias("hour_start"),
            F.coalesce("count", F.lit(0)).alias("actual_count"),
            F.coalesce(level * F.col("share"), F.lit(0.0)).alias("forecast_count"),
        )
    )


def _select_training_days(history: DataFrame) -> DataFrame:
    """Return non-outlier dates, with `like_days` counting those on the same day of the week.

    Near-empty dates are dropped first so that they do not bias the median downwards.
    Outages and peak days are then dropped based on their ratio to that median.
    """
    total = F.col("total")
    weekday_window = Window.partitionBy("day_of_week")
    return (
        history.groupBy("event_date", "day_of_week")
        .agg(F.sum("count").alias("total"))
        .withColumn("to_mean", total / F.avg(total).over(weekday_window))
        .filter(F.col("to_mean") >= 0.2)
        .withColumn("to_median", total / F.median(total).over(weekday_window))
        .filter(F.col("to_median").between(0.6, 1.6))
        .select("event_date", F.count("*").over(weekday_window).alias("like_days"))
    )
