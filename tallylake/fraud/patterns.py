"""Detection of suspicious account activity: bursts, duplicate charges and new devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.fields import device_id_or_null
from tallylake.functions.money import volume_aggregates
from tallylake.operators.ranking import first_per_key
from tallylake.operators.running import (
    count_before,
    previous_row,
    sum_before,
    with_running_measures,
)
from tallylake.silver.history import (
    EVENT_ORDER,
    with_timeline_measures,
    seconds_since_previous,
)
from tallylake.sources.scratch import stored


def detect_bursts(
    transactions: DataFrame, gap_seconds: int = 1800, min_size: int = 3
) -> DataFrame:
    """Return one row per session of at least `min_size` transactions with gaps < `gap_seconds`."""
    new_session_flag = F.when(seconds_since_previous() < gap_seconds, 0).otherwise(1)
    sessionized_df = with_timeline_measures(
        transactions,
        {"previous": previous_row("event_ts")},
        {"earlier_series": sum_before(new_session_flag)},
    )
    return (
        sessionized_df.groupBy(
            "account_id", (F.col("earlier_series") + new_session_flag).alias("series")
        )
        .agg(
            F.min("event_ts").alias("burst_start"),
            F.max("event_ts").alias("burst_end"),
            *volume_aggregates(),
            F.count_distinct("merchant").alias("merchant_count"),
            F.count_if("is_fraud").alias("labelled_count"),
        )
        .filter(F.col("tx_count") >= min_size)
        .drop("series")
    )


def detect_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Return repeat charges (same account, merchant and amount) at most `within_seconds` apart."""
    charge_keys = ["account_id", "merchant", "amount"]
    lagged_df = with_running_measures(
        transactions, charge_keys, EVENT_ORDER, {"previous": previous_row(*EVENT_ORDER)}
    )
    return lagged_df.select(
        "transaction_id",
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        *charge_keys,
        seconds_since_previous().alias("seconds_apart"),
    ).filter(F.col("seconds_apart") <= within_seconds)


def detect_new_devices(transactions: DataFrame) -> DataFrame:
    """Return each account's first transaction on each device, excluding its first device.

    `known_devices` counts the account's earlier devices and `prior_accounts` the device's
    earlier accounts. Both are computed over first uses only, a small subset of the table.
    """
    columns = ["transaction_id", "account_id", "device_id", "event_ts", "amount"]
    device_uses_df = transactions.filter(device_id_or_null().isNotNull()).select(
        *columns
    )
    first_uses_df = stored(
        first_per_key(device_uses_df, ["account_id", "device_id"], EVENT_ORDER)
    )
    counts_df = first_uses_df
    for key, count_column in (
        ("device_id", "prior_accounts"),
        ("account_id", "known_devices"),
    ):
        counts_df = with_running_measures(
            counts_df,
            [key],
            EVENT_ORDER,
            {count_column: count_before()},
            like=first_uses_df,
        )
    return counts_df.filter(F.col("known_devices") > 0).select(
        *columns, "known_devices", "prior_accounts"
    )
