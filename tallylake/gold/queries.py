"""Gold reports run on a dataset directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.fraud.rules import DEFAULT_RULES
from tallylake.functions import money
from tallylake.functions.times import format_event_time, utc_timestamp_literal
from tallylake.gold import estimates, fraud_reports, refresh, rollups, volume
from tallylake.operators.rows import union_by_name
from tallylake.profiles.accounts import account_profiles
from tallylake.silver.changes import split_by_version
from tallylake.silver.history import with_event_date
from tallylake.silver.store import Silver
from tallylake.sources.dataset import (
    load,
    load_bronze,
    load_silver,
    published,
    table_path,
)
from tallylake.sources.scratch import new_scratch_path
from tallylake.sources.tables import Table


def gold_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Rebuild, validate and publish the six Gold tables, and return their coverage report."""
    silver_path = table_path(dataset, "silver_transactions")
    return refresh.refresh_gold(spark, silver_path, new_scratch_path(spark, "gold"))


def gold_incremental_refresh(
    spark: SparkSession, dataset: str, refresh_after: Sequence[int] = (1, 20)
) -> DataFrame:
    """Refresh Gold incrementally after each batch of Silver changes and return all Gold rows."""
    root = new_scratch_path(spark, "following")
    silver = Silver(spark, f"{root}/silver").build(load_silver(spark, dataset))
    run_refresh = partial(
        refresh.refresh_changes, spark, silver.table.path, f"{root}/gold"
    )
    gold = run_refresh()
    for batch_df in split_by_version(
        load(spark, dataset, "silver_changes"), refresh_after
    ):
        silver.apply_changes(batch_df)
        gold = run_refresh()
    row_keys = {
        "daily_summary": F.col("event_date").cast("string"),
        "hourly_volume": F.substring_index(format_event_time("hour_start"), ":", 1),
        "category_average": F.col("category"),
        "account_profile": F.col("account_id"),
        "top_merchants": F.col("merchant"),
        "fraud_cases": F.col("transaction_id"),
    }
    table_dfs = (
        gold.tables[name]
        .read()
        .withColumns({"table_name": F.lit(name), "row_key": key})
        for name, key in row_keys.items()
    )
    return union_by_name(*table_dfs).select(
        "table_name",
        "row_key",
        F.coalesce("tx_count", F.lit(1)).alias("tx_count"),
        F.coalesce("total_amount", "amount").alias("total_amount"),
        "suspicious_count",
        "median_amount",
    )


def gold_daily_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish the consolidated metrics per day."""
    silver_df = load_silver(spark, dataset)
    cases_df = fraud_reports.fraud_cases(DEFAULT_RULES.flag(silver_df))
    rollup_df = rollups.roll_up_totals(rollups.daily_totals(silver_df))
    return published(rollups.daily_summary(rollup_df, cases_df), "daily-summary")


def gold_fraud_cases(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish the suspicious transactions, with reasons, for investigation."""
    cases_df = fraud_reports.fraud_cases(
        DEFAULT_RULES.flag(load_silver(spark, dataset))
    )
    return published(cases_df, "fraud-cases", ["event_date"])


def gold_account_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish each account's behavioural profile."""
    return published(account_profiles(load_silver(spark, dataset)), "account-profile")


def gold_late_dates_overwrite(
    spark: SparkSession, dataset: str, first_run_at: str = "2024-12-21T00:00:00"
) -> DataFrame:
    """Publish totals per date and category, then overwrite only the partitions with late data."""
    is_late = F.col("kafka_timestamp") >= utc_timestamp_literal(first_run_at)

    def compute_totals(df: DataFrame, run: int) -> DataFrame:
        return df.groupBy("event_date", "category").agg(
            *money.volume_aggregates(),
            F.count_distinct("account_id").alias("account_count"),
            F.count_if(is_late).alias("added_count"),
            F.lit(run).alias("written_by_run"),
        )

    silver_df = with_event_date(load_silver(spark, dataset))
    gold = Table(spark, new_scratch_path(spark, "category-totals"), ["event_date"])
    gold.replace(compute_totals(silver_df.filter(~is_late), run=1))
    refresh.refresh_dates(
        gold, silver_df, silver_df.filter(is_late), partial(compute_totals, run=2)
    )
    return gold.read()


def volume_hourly(spark: SparkSession, dataset: str) -> DataFrame:
    """Return hourly transaction volume, with missing hours filled with zeros."""
    return volume.gap_filled_hourly_volume(load_silver(spark, dataset))


def volume_daily_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Return daily transaction volume with rolling 7-day totals and week-over-week change."""
    return volume.compute_daily_trend(load_silver(spark, dataset))


def category_average_amount(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the mean amount per category by day, by month and overall."""
    return volume.category_averages_by_period(load_silver(spark, dataset))


def fraud_rate_by_day_category(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the detected and labelled fraud rates per day and category."""
    return fraud_reports.compute_fraud_rates(
        DEFAULT_RULES.flag(load_silver(spark, dataset))
    )


def top_merchants(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten merchants by transaction count and by amount."""
    return volume.rank_merchants(load_silver(spark, dataset))


def top_merchants_daily(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each day's top ten merchants by transaction count."""
    return volume.rank_merchants_daily(load_silver(spark, dataset))


def dashboard_activity_totals(spark: SparkSession, dataset: str) -> DataFrame:
    """Return totals by weekday, hour, category and transaction type, with all subtotals."""
    return volume.build_activity_cube(load_silver(spark, dataset))


def approx_account_median(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate each account's median and 95th-percentile amount, within 1% rank error."""
    quantiles = {"median_amount": 0.5, "p95_amount": 0.95}
    quantiles_df = estimates.estimate_amount_quantiles(
        load_silver(spark, dataset), ["account_id"], quantiles, 0.01
    )
    return quantiles_df.drop("min_amount", "max_amount")


def approx_amount_percentiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate amount percentiles per category and fraud label, within 0.1% rank error."""
    is_fraud = F.col("is_fraud")
    label = F.when(is_fraud, "fraud").when(~is_fraud, "normal").otherwise("unlabelled")
    labelled_df = load_silver(spark, dataset).withColumn("label", label)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return estimates.estimate_amount_quantiles(
        labelled_df, ["category", "label"], quantiles, 0.001
    )


def approx_active_accounts(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate daily, 7-day and 30-day active accounts, and daily active devices."""
    return estimates.estimate_active_accounts(load_silver(spark, dataset))


def approx_heavy_hitters(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the most frequent accounts, merchants and devices in Bronze."""
    fields = ["account_id", "merchant", "device_id"]
    return estimates.find_heavy_hitters(load_bronze(spark, dataset), fields)
