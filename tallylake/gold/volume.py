"""Transaction counts and amounts by time, category and merchant."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.money import (
    volume_rollup_aggregates,
    money_sum,
    volume_aggregates,
)
from tallylake.functions.numbers import percent, safe_divide
from tallylake.functions.times import HOUR, format_month, period_number, period_start
from tallylake.operators.ranking import top_n_per_group
from tallylake.operators.rows import union_by_name
from tallylake.silver.history import with_calendar_columns, with_event_date

DASHBOARD_DIMENSIONS = ("day_of_week", "hour_of_day", "category", "transaction_type")
_CALENDAR_DIMENSIONS = ("day_of_week", "hour_of_day")
# Maps each weekday to its bitmask column, which has one bit per hour.
_WEEKDAY_BITMASK_COLUMNS = {day: f"hours_on_{day}" for day in range(1, 8)}


def daily_volume(transactions: DataFrame) -> DataFrame:
    """Return the count and total amount for each UTC event date that has transactions."""
    return with_event_date(transactions).groupBy("event_date").agg(*volume_aggregates())


def hourly_volume(transactions: DataFrame) -> DataFrame:
    """Return the count and total amount for each UTC hour that has transactions."""
    return transactions.groupBy(period_start("event_ts", HOUR).alias("hour_start")).agg(
        *volume_aggregates()
    )


def gap_filled_hourly_volume(transactions: DataFrame) -> DataFrame:
    """Return `hourly_volume` with zeros for missing hours between the first and last event."""
    hour = period_number("event_ts", HOUR)
    start_hour, end_hour = transactions.agg(F.min(hour), F.max(hour) + 1).first()
    hour_spine_df = transactions.sparkSession.range(
        start_hour or 0, end_hour or 0
    ).select(F.timestamp_micros(F.col("id") * HOUR).alias("hour_start"))
    padded_df = hourly_volume(transactions).unionByName(
        hour_spine_df, allowMissingColumns=True
    )
    return padded_df.groupBy("hour_start").agg(*volume_rollup_aggregates())


def compute_daily_trend(transactions: DataFrame) -> DataFrame:
    """Return `daily_volume` with rolling 7-day totals and the week-over-week change in count."""
    lag_days = F.col("age")
    tx_count = F.col("tx_count")
    current_count, week_ago_count = (
        F.sum(F.when(lag_days == days, tx_count)) for days in (0, 7)
    )
    return (
        daily_volume(transactions)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy(F.date_add("event_date", lag_days).alias("event_date"))
        .agg(
            current_count.alias("tx_count"),
            money_sum("total_amount", where=lag_days == 0).alias("total_amount"),
            F.sum(F.when(lag_days < 7, tx_count)).alias("tx_count_7d"),
            money_sum("total_amount", where=lag_days < 7).alias("total_amount_7d"),
            percent(current_count - week_ago_count, week_ago_count).alias(
                "week_change_pct"
            ),
        )
        .dropna(subset="tx_count")
    )


def category_averages_by_period(transactions: DataFrame) -> DataFrame:
    """Return each category's count, sum, mean and share by day, by month and overall (`all`)."""
    periods = F.array(
        F.col("event_date").cast("string"), format_month("event_date"), F.lit("all")
    )
    period_total = F.sum("total_amount").over(Window.partitionBy("period"))
    return (
        with_event_date(transactions)
        .groupBy("event_date", "category")
        .agg(*volume_aggregates())
        .withColumn("period", F.explode(periods))
        .groupBy("period", "category")
        .agg(*volume_rollup_aggregates())
        .withColumn("avg_amount", safe_divide("total_amount", "tx_count"))
        .withColumn("amount_share_pct", percent("total_amount", period_total))
    )


def rank_merchants(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top merchants for each `measure` (`count` and `amount`) from one aggregation."""
    totals_df = transactions.groupBy("merchant").agg(
        *volume_aggregates(), F.count_distinct("account_id").alias("account_count")
    )
    measures_df = totals_df.withColumn("measure", F.explode(F.lit(["count", "amount"])))
    score = F.when(F.col("measure") == "count", F.col("tx_count")).otherwise(
        F.col("total_amount")
    )
    ranked_df = top_n_per_group(
        measures_df, ["measure"], [score.desc(), "merchant"], top_n, "merchant_rank"
    )
    return ranked_df.select("measure", "merchant_rank", *totals_df.columns)


def rank_merchants_daily(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top merchants by count, with their share of that day's transactions."""
    dated_df = with_event_date(transactions)
    totals_df = dated_df.groupBy("event_date", "merchant").agg(*volume_aggregates())
    order_by = [F.desc("tx_count"), "merchant"]
    ranked_df = top_n_per_group(
        totals_df, ["event_date"], order_by, top_n, "merchant_rank"
    )
    return ranked_df.join(dated_df.groupBy("event_date").count(), "event_date").select(
        "event_date",
        "merchant_rank",
        "merchant",
        "tx_count",
        "total_amount",
        percent("tx_count", "count").alias("day_share_pct"),
    )


def build_activity_cube(transactions: DataFrame) -> DataFrame:
    """Compute totals for every subset of `DASHBOARD_DIMENSIONS`, with null marking a subtotal.

    A plain cube with an exact distinct count would shuffle sixteen copies of the table. Instead,
    sums are rolled up from pre-aggregated cells. Each account's active hours of the week are stored
    as bitmasks, so it needs only one row per category and transaction type, plus their subtotals.
    The bitmasks are then exploded into unique weekday and hour rows, so a plain count is enough.
    """
    enriched_df = with_calendar_columns(transactions)
    cells_df = enriched_df.groupBy(*DASHBOARD_DIMENSIONS).agg(
        *volume_aggregates(), F.count_if("is_fraud").alias("labelled_count")
    )
    string_dims = [
        name for name in DASHBOARD_DIMENSIONS if name not in _CALENDAR_DIMENSIONS
    ]
    weekday = F.col("day_of_week")
    hour_bit = F.call_function("shiftleft", F.lit(1), F.col("hour_of_day"))
    activity_df = enriched_df.withColumns(
        {
            name: F.when(weekday == day, hour_bit).otherwise(0)
            for day, name in _WEEKDAY_BITMASK_COLUMNS.items()
        }
    )
    bitmask_aggs = [
        F.bit_or(name).alias(name) for name in _WEEKDAY_BITMASK_COLUMNS.values()
    ]
    bitmasks_df = activity_df.groupBy("account_id", *string_dims).agg(*bitmask_aggs)
    bitmasks_df = (
        _expand_grouping_sets(bitmasks_df, string_dims)
        .groupBy("account_id", *string_dims)
        .agg(*bitmask_aggs)
    )
    accounts_df = _explode_activity_bitmasks(bitmasks_df).select(
        "account_id", *DASHBOARD_DIMENSIONS
    )
    return (
        union_by_name(
            _expand_grouping_sets(cells_df, DASHBOARD_DIMENSIONS), accounts_df
        )
        .groupBy(*DASHBOARD_DIMENSIONS)
        .agg(
            *volume_rollup_aggregates(),
            F.count("account_id").alias("account_count"),
            F.sum("labelled_count").alias("labelled_count"),
        )
    )


def _explode_activity_bitmasks(bitmasks_df: DataFrame) -> DataFrame:
    """Return one row for each weekday and hour whose bit is set, plus their subtotal rows."""
    day_masks = {day: F.col(name) for day, name in _WEEKDAY_BITMASK_COLUMNS.items()}
    day_masks[None] = reduce(lambda acc, mask: acc.bitwiseOR(mask), day_masks.values())
    day_structs = [
        F.struct(F.lit(day).cast("int").alias("day_of_week"), mask.alias("hours"))
        for day, mask in day_masks.items()
    ]
    return (
        bitmasks_df.select("*", F.inline(F.array(*day_structs)))
        .filter(F.isnull("day_of_week") | (F.col("hours") != 0))
        .withColumn("hour_of_day", F.explode(F.lit([*range(24), None])))
        .filter(F.isnull("hour_of_day") | (F.getbit("hours", "hour_of_day") == 1))
    )


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    for name in dimensions:
        df = df.withColumn(name, F.explode(F.array(name, F.lit(None))))
    return df
