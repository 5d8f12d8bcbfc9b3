"""Per-account statistics over the full transaction history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.fields import device_id_or_null
from tallylake.functions.moments import Moments
from tallylake.functions.money import to_money
from tallylake.functions.times import (
    DAY,
    utc_timestamp_literal,
    period_start,
    add_microseconds,
)
from tallylake.operators.quantiles import median, rank_distinct_values, ranks
from tallylake.operators.ranking import most_frequent
from tallylake.operators.rows import repartition_by_key
from tallylake.operators.running import with_running_measures
from tallylake.operators.skew import PrefetchedRows, Segments
from tallylake.schemas import MONEY


def amount_statistics(transactions: DataFrame) -> DataFrame:
    """Compute the count, sum, mean, exact median and sample stddev of each account's amounts."""
    return _aggregate_per_account(
        rank_distinct_values(transactions, ["account_id"], "amount")
    )


def account_profiles(
    transactions: DataFrame, like: PrefetchedRows | None = None
) -> DataFrame:
    """Return `amount_statistics` plus activity range, merchant and device counts and top category.

    Non-skewed accounts need a single shuffle for all metrics. Hot accounts are split into segments.
    """
    order_by = ["amount", "event_ts", "device_id"]
    segments = Segments.plan(like or transactions, ["account_id"], order_by)
    if not segments.cuts:
        return _profiles_by_account(transactions)
    hot_profiles = _profiles_by_segment(transactions.filter(segments.is_hot), segments)
    return _profiles_by_account(transactions.filter(~segments.is_hot)).unionByName(
        hot_profiles
    )


def _profiles_by_account(transactions: DataFrame) -> DataFrame:
    """Compute profiles for accounts that fit in a single task."""
    repartitioned = repartition_by_key(
        transactions, "account_id", "device_id", "merchant"
    )
    weighted = repartitioned.withColumn("copies", F.isnotnull("amount").cast("long"))
    unsplit_plan = Segments(["account_id"], ["amount"], (), ())
    return _aggregate_per_account(
        with_running_measures(
            weighted, unsplit_plan.keys, unsplit_plan.order, ranks(), like=unsplit_plan
        ),
        first_ts=F.min("event_ts"),
        last_ts=F.max("event_ts"),
        merchant_count=F.size(F.collect_set("merchant")).cast("long"),
        device_count=F.size(F.collect_set(device_id_or_null())).cast("long"),
        top_category=F.mode("category", deterministic=True),
    )


def _profiles_by_segment(transactions: DataFrame, segments: Segments) -> DataFrame:
    """Compute profiles for accounts of any size.

    A single scan computes value counts for all four fields. Non-amount values pass through the
    ranking with zero weight (`copies`), sorted by their own minimum amount, which spreads them
    across a hot account's segments. Category rows carry their latest timestamp and other rows their
    earliest. The segments and their summaries therefore need the same columns and share the scan.
    """
    fields = ["ranked_amount", "merchant", "device_id", "category"]
    field = F.col("field")
    event_ts = F.when(field == "category", F.max("event_ts")).otherwise(
        F.min("event_ts")
    )
    value_counts = (
        transactions.withColumn("ranked_amount", F.col("amount"))
        .withColumn("field", F.explode(F.lit(fields)))
        .withColumns({name: F.when(field == name, F.col(name)) for name in fields})
        .groupBy("account_id", "field", *fields)
        .agg(
            F.count("*").alias("uses"),
            F.min("amount").alias("amount"),
            event_ts.alias("event_ts"),
        )
        .withColumn("copies", F.nvl2("ranked_amount", "uses", F.lit(0)))
    )
    return _aggregate_per_account(
        with_running_measures(
            value_counts, segments.keys, segments.order, ranks(), like=segments
        ),
        first_ts=F.min("event_ts"),
        last_ts=F.max("event_ts"),
        merchant_count=F.count("merchant"),
        device_count=F.count(device_id_or_null()),
        top_category=most_frequent(F.col("category"), F.col("uses")),
    )


def profile_snapshot(transactions: DataFrame, taken_at: str | None = None) -> DataFrame:
    """Return the profiles as of `taken_at` (UTC), ready to merge into the profile history.

    Defaults to the midnight after the latest Kafka timestamp, so every transaction is included.
    """
    if taken_at:
        snapshot_ts = utc_timestamp_literal(taken_at)
        transactions = transactions.filter(F.col("kafka_timestamp") < snapshot_ts)
    else:
        last_day = period_start(F.max("kafka_timestamp"), DAY)
        snapshot_ts = transactions.agg(add_microseconds(last_day, DAY)).scalar()
    return account_profiles(transactions).select(
        "account_id",
        snapshot_ts.alias("snapshot_ts"),
        (F.col("total_amount") / F.col("tx_count")).cast(MONEY).alias("avg_amount"),
        to_money(F.col("median_amount")).alias("median_amount"),
        "top_category",
    )


def _aggregate_per_account(ranked: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Aggregate ranked amounts into per-account statistics, followed by any extra aggregates."""
    moments = Moments.named("all")
    aggregated = ranked.groupBy("account_id").agg(
        *Moments.sums("all", F.col("amount"), F.col("copies")),
        median("amount").alias("median_amount"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )
    return aggregated.select(
        "account_id",
        moments.count.alias("tx_count"),
        moments.total.alias("total_amount"),
        moments.mean.alias("avg_amount"),
        "median_amount",
        moments.stddev.alias("stddev_amount"),
        *extra_aggregates,
    )
