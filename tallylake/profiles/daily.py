"""Each account's mean and median amount as of the start of each of its active days."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.functions.money import money_sum, to_cents
from tallylake.functions.numbers import ceil_div, floor_div, safe_divide
from tallylake.operators.joins import dimension_join
from tallylake.operators.running import (
    count_before,
    sum_before,
    sum_overall,
    with_running_measures,
)
from tallylake.operators.skew import get_min_split_rows
from tallylake.silver.history import with_event_date
from tallylake.sources.scratch import stored

_DAY_KEYS = ["account_id", "event_date"]
_BLOCK_KEYS = ["account_id", "block"]


def start_of_day_statistics(transactions: DataFrame) -> DataFrame:
    """Return the count per account and active day, with the count, mean and median of prior days.

    An expanding-window median holds an account's amounts in memory, so it is only used for accounts
    within a row limit. Medians for larger accounts are looked up by rank.
    """
    df = with_event_date(transactions).select(*_DAY_KEYS, "amount", "transaction_id")
    row_limit = get_min_split_rows(df.sparkSession)
    large_accounts = stored(
        df.groupBy("account_id").count().filter(F.col("count") > row_limit)
    )
    if large_accounts.isEmpty():
        return _statistics_by_window(df)
    small_account_rows, large_account_rows = (
        dimension_join(df, large_accounts, ["account_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _statistics_by_window(small_account_rows).unionByName(
        _statistics_by_rank(large_account_rows, row_limit)
    )


def _statistics_by_window(df: DataFrame) -> DataFrame:
    by_date = Window.partitionBy("account_id").orderBy(F.unix_date("event_date"))
    prior_window = by_date.rangeBetween(Window.unboundedPreceding, -1)
    prior_count = F.count("*").over(prior_window)
    metrics = {
        "prior_count": prior_count,
        "prior_avg_amount": safe_divide(
            F.sum("amount").over(prior_window), prior_count
        ),
        "prior_median_amount": F.percentile(to_cents(F.col("amount")), 0.5).over(
            prior_window
        )
        / 100,
    }
    return (
        df.withColumns(metrics)
        .groupBy(*_DAY_KEYS)
        .agg(
            F.count("*").alias("day_count"),
            *(F.first(name).alias(name) for name in metrics),
        )
    )


def _statistics_by_rank(df: DataFrame, block_size: int) -> DataFrame:
    prior_window = _prior_days_window("account_id")
    prior_count = F.coalesce(F.sum("day_count").over(prior_window), F.lit(0))
    daily_totals = df.groupBy(*_DAY_KEYS).agg(
        F.count("*").alias("day_count"), money_sum().alias("spent")
    )
    means = daily_totals.select(
        *_DAY_KEYS,
        "day_count",
        prior_count.alias("prior_count"),
        safe_divide(F.sum("spent").over(prior_window), prior_count).alias(
            "prior_avg_amount"
        ),
    )
    return means.join(_medians_by_rank(df, block_size), _DAY_KEYS, "left")


def _medians_by_rank(df: DataFrame, block_size: int) -> DataFrame:
    """Sort each account's amounts into blocks, and per day search only those holding the median.

    The count of prior-day rows in each block determines which block contains a given rank.
    """
    ranked = with_running_measures(
        df, ["account_id"], ["amount", "transaction_id"], {"rank": count_before()}
    )
    rows_with_block = stored(
        ranked.select(
            *_DAY_KEYS, "amount", floor_div(F.col("rank"), block_size).alias("block")
        )
    )
    count_in_block = F.col("held")
    block_offset = F.col("below")
    total = F.col("total")
    measures = {
        "below": sum_before(count_in_block),
        "total": sum_overall(count_in_block),
    }
    median_positions = (
        with_running_measures(
            stored(_prior_counts_per_block(rows_with_block)),
            _DAY_KEYS,
            ["block"],
            measures,
        )
        .withColumn(
            "rank", F.explode(F.array(ceil_div(total, 2), ceil_div(total + 1, 2)))
        )
        .withColumn("place", (F.col("rank") - block_offset))
        .filter(F.col("place").between(1, count_in_block))
    )
    blocks = rows_with_block.groupBy(*_BLOCK_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("amount", "event_date"))).alias("amounts")
    )
    prior_amounts = F.filter(
        "amounts", lambda entry: entry["event_date"] < F.col("event_date")
    )
    middle_amount = F.element_at(prior_amounts, F.col("place").cast("int"))["amount"]
    return (
        median_positions.join(blocks, _BLOCK_KEYS)
        .groupBy(*_DAY_KEYS)
        .agg((F.sum(middle_amount).cast("double") / 2).alias("prior_median_amount"))
    )


def _prior_counts_per_block(rows_with_block: DataFrame) -> DataFrame:
    """For each active day and block, count the block's rows from prior days."""
    daily_counts = rows_with_block.groupBy(*_DAY_KEYS, "block").count()
    last_block = F.max("last_block").over(Window.partitionBy("account_id"))
    grid = (
        daily_counts.groupBy(*_DAY_KEYS)
        .agg(F.max("block").alias("last_block"))
        .withColumn("last_block", last_block)
        .repartition(*_DAY_KEYS)
        .select(
            *_DAY_KEYS, F.explode(F.sequence(F.lit(0), "last_block")).alias("block")
        )
    )
    prior_count = F.coalesce(
        F.sum("count").over(_prior_days_window(*_BLOCK_KEYS)), F.lit(0)
    )
    return grid.join(daily_counts, [*_DAY_KEYS, "block"], "left").select(
        *_DAY_KEYS, "block", prior_count.alias("held")
    )


def _prior_days_window(*keys: str) -> WindowSpec:
    """Return a window over prior days. Assumes one row per key and date, which bounds its size."""
    by_date = Window.partitionBy(*keys).orderBy("event_date")
    return by_date.rowsBetween(Window.unboundedPreceding, -1)
