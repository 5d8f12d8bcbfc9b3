"""Approximate metrics that use mergeable sketches to avoid shuffling raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.fields import device_id_or_null
from tallylake.operators.quantiles import rank_distinct_values
from tallylake.schemas import MONEY
from tallylake.silver.history import with_event_date

# 2^15 HyperLogLog registers give a 0.6% standard error with a 32 KiB sketch.
_SKETCH_BITS = 15
# Doubles have 15 significant digits, enough for cent precision below this amount.
_LARGE_AMOUNT_THRESHOLD = 10**13


def estimate_amount_quantiles(
    transactions: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Estimate the named amount quantiles per group, along with the exact count, min and max.

    Each quantile is an amount from the group, with a rank error of at most `rank_error`. The sketch
    stores doubles, so the rare amounts too large for cent precision are ranked exactly instead.
    """
    is_large_amount = F.col("amount") >= _LARGE_AMOUNT_THRESHOLD
    approx_quantiles = F.percentile_approx(
        F.col("amount").cast("double"), list(quantiles.values()), round(4 / rank_error)
    )
    stats_df = transactions.groupBy(*keys).agg(
        F.count("*").alias("tx_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.max(F.when(~is_large_amount, F.col("amount"))).alias("ordinary_max"),
        approx_quantiles.alias("found"),
    )
    estimates = {
        name: F.least("ordinary_max", F.col("found")[idx].try_cast(MONEY))
        for idx, name in enumerate(quantiles)
    }
    large_amounts_df = transactions.filter(is_large_amount)
    if not large_amounts_df.isEmpty():
        count_below = F.col("tx_count") - F.col("value_count") + F.col("values_below")
        exact_quantiles = [
            F.max(
                F.when(count_below < probability * F.col("tx_count"), F.col("amount"))
            ).alias(name)
            for name, probability in quantiles.items()
        ]
        ranked_df = stats_df.join(
            rank_distinct_values(large_amounts_df, keys, "amount"), list(keys), "left"
        )
        stats_df = ranked_df.groupBy(*stats_df.columns).agg(*exact_quantiles)
        estimates = {
            name: F.coalesce(name, estimate) for name, estimate in estimates.items()
        }
    quantiles_df = stats_df.withColumns(estimates)
    return quantiles_df.select(
        *keys, "tx_count", "min_amount", *quantiles, "max_amount"
    )


def estimate_active_accounts(
    transactions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate rolling distinct account counts and the daily distinct device count per event date.

    HyperLogLog sketches are built once per date and merged for longer windows.
    """
    device_hash = F.when(device_id_or_null().isNotNull(), F.xxhash64("device_id"))
    daily_df = (
        with_event_date(transactions)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("tx_count"),
            # Hash the ID first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("account_id"), _SKETCH_BITS).alias("accounts"),
            F.hll_sketch_estimate(F.hll_sketch_agg(device_hash, _SKETCH_BITS)).alias(
                "devices"
            ),
        )
    )
    age = F.col("age")
    merged_sketches = {
        days: F.hll_union_agg(F.when(age < days, F.col("accounts")))
        for days in window_days
    }
    return (
        daily_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("event_date", age).alias("event_date"))
        .agg(
            F.max(F.when(age == 0, F.col("tx_count"))).alias("tx_count"),
            *(
                F.hll_sketch_estimate(merged_sketches[days]).alias(f"accounts_{days}d")
                for days in window_days
            ),
            F.max(F.when(age == 0, F.col("devices"))).alias("devices_1d"),
        )
        .dropna(subset="tx_count")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find values that account for at least `min_share` of a string column's non-null values.

    Counting every value would shuffle the entire long tail, so the first pass counts hash buckets
    instead. At most `1 / min_share` buckets per column can contain a heavy hitter, and the
    second pass computes exact counts only for the values in those buckets.
    """
    bucketed_df = (
        df.unpivot([], list(columns), "field_name", "field_value")
        .dropna()
        .withColumn(
            "bucket", F.pmod(F.hash("field_value"), F.lit(round(16 / min_share)))
        )
    )
    meets_min_share = F.col("count") / F.col("total_rows") >= min_share
    heavy_buckets = (
        bucketed_df.groupBy("field_name", "bucket")
        .count()
        .withColumn("total_rows", F.sum("count").over(Window.partitionBy("field_name")))
        .filter(meets_min_share)
        .drop("count")
    )
    return (
        bucketed_df.join(F.broadcast(heavy_buckets), ["field_name", "bucket"])
        .groupBy("field_name", "field_value", "total_rows")
        .count()
        .filter(meets_min_share)
        .select(
            "field_name",
            "field_value",
            F.col("count").alias("estimated_count"),
            "total_rows",
        )
    )
