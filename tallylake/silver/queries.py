"""Silver jobs that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.geo import unpack_location
from tallylake.functions.times import parse_event_time
from tallylake.operators.rows import union_by_name
from tallylake.operators.running import previous_row
from tallylake.schemas import MONEY_TOTAL, RECORD, SILVER
from tallylake.silver import changes, enrich, history, validate
from tallylake.silver.store import Silver
from tallylake.silver.transform import rebuild_silver
from tallylake.sources.dataset import (
    load,
    load_bronze,
    load_silver,
    published,
    table_path,
)
from tallylake.sources.scratch import new_scratch_path
from tallylake.sources.tables import Table


def silver_transform_batch(spark: SparkSession, dataset: str) -> DataFrame:
    """Transform Bronze into Silver: validate, deduplicate, add features, enrich and flag."""
    silver = Silver(
        spark, new_scratch_path(spark, "silver"), table_path(dataset, "merchants")
    )
    rebuild_silver(table_path(dataset, "bronze_transactions"), silver)
    return silver.read().select(
        "transaction_id",
        "account_id",
        "transaction_type",
        "amount",
        "merchant",
        "category",
        "event_ts",
        "hour_of_day",
        "day_of_week",
        "seconds_since_last",
        "tx_count_24h",
        "merchant_category",
        "account_avg_amount",
        "account_median_amount",
        "is_amount_outlier",
        "is_distant_location",
        "is_suspicious",
    )


def silver_validate_quarantine(spark: SparkSession, dataset: str) -> DataFrame:
    """Split Bronze into valid and quarantined rows, and return both with any reject reason."""
    valid_table, quarantine_table = (
        Table(spark, new_scratch_path(spark, name)) for name in ("valid", "rejects")
    )
    validate.split_valid_and_rejected(
        load_bronze(spark, dataset), valid_table, quarantine_table
    )
    rejected_df = validate.cast_to_silver(quarantine_table.read(), "reject_reason")
    return union_by_name(rejected_df, valid_table.read()).select(
        "transaction_id",
        "account_id",
        "kafka_timestamp",
        "amount",
        "event_ts",
        "reject_reason",
    )


def silver_deduplicate(spark: SparkSession, dataset: str) -> DataFrame:
    """Deduplicate Bronze by transaction ID, keeping the first delivery and a delivery count."""
    deduped_df = validate.first_raw_deliveries(load_bronze(spark, dataset))
    return unpack_location(
        deduped_df.select(*RECORD.names, "kafka_timestamp", "delivery_count")
    )


def event_time_features(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse each delivery's event timestamp and derive epoch microseconds and calendar columns."""
    parsed_df = load_bronze(spark, dataset).select(
        "transaction_id",
        "timestamp",
        parse_event_time(F.col("timestamp")).alias("event_ts"),
    )
    return history.with_calendar_columns(
        parsed_df.withColumn("epoch_micros", F.unix_micros("event_ts"))
    )


def time_since_last(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each transaction with the account's previous transaction ID and the seconds elapsed."""
    measures = {"previous": previous_row("event_ts", "transaction_id")}
    return history.with_timeline_measures(load_silver(spark, dataset), measures).select(
        "transaction_id",
        "account_id",
        "event_ts",
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        history.seconds_since_previous().alias("seconds_since_last"),
    )


def velocity_24h(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each transaction with its account's rolling 24-hour count and total amount."""
    measures = {**history.count_24h(), **history.spending_24h()}
    return history.with_timeline_measures(load_silver(spark, dataset), measures).select(
        "transaction_id",
        "account_id",
        "event_ts",
        "tx_count_24h",
        F.col("amount_24h").cast(MONEY_TOTAL),
    )


def merchant_enrichment(spark: SparkSession, dataset: str) -> DataFrame:
    """Enrich transactions with the merchant's listed category and flag category mismatches."""
    enriched_df = enrich.with_merchant(
        load_silver(spark, dataset), load(spark, dataset, "merchants")
    )
    category_differs = F.coalesce(
        F.col("listed_category") != F.col("category"), F.lit(False)
    )
    return enriched_df.select(
        "transaction_id",
        "merchant",
        "category",
        "is_listed",
        "merchant_category",
        category_differs.alias("category_differs"),
    )


def merchant_dimension_build(spark: SparkSession, dataset: str) -> DataFrame:
    """Build and publish the merchant dimension from the merchant list and Silver transactions."""
    merchants = load(spark, dataset, "merchants")
    return published(
        enrich.merchant_dimension(load_silver(spark, dataset), merchants), "merchants"
    )


def account_history_enrichment(spark: SparkSession, dataset: str) -> DataFrame:
    """Enrich each new delivery with its account's historical mean and median amount."""
    deliveries = load_bronze(spark, dataset).select(
        "transaction_id", "account_id", "kafka_timestamp", "amount"
    )
    return enrich.with_account_history(deliveries, load_silver(spark, dataset)).select(
        "transaction_id",
        "account_id",
        "kafka_timestamp",
        "history_count",
        "account_avg_amount",
        "account_median_amount",
        "amount_to_median",
    )


def silver_delete_by_key(spark: SparkSession, dataset: str) -> DataFrame:
    """Delete the requested accounts and transactions from Silver and return the remaining rows."""
    silver = _build_silver(spark, dataset)
    silver.delete_requested(load(spark, dataset, "delete_requests"))
    return silver.read().select(*SILVER.names)


def silver_revise_features(
    spark: SparkSession, dataset: str, split_version: int = 20
) -> DataFrame:
    """Apply changes in two batches split at `split_version`; return Silver with updated features."""
    silver = _build_silver(spark, dataset, table_path(dataset, "merchants"))
    for batch in changes.split_by_version(
        load(spark, dataset, "silver_changes"), [split_version]
    ):
        silver.apply_changes(batch)
    return silver.read().select(
        "transaction_id",
        "account_id",
        "amount",
        "merchant",
        "event_ts",
        "seconds_since_last",
        "tx_count_24h",
        "merchant_category",
        "account_avg_amount",
        "account_median_amount",
        "is_amount_outlier",
        "is_distant_location",
        "is_suspicious",
    )


def silver_time_travel(
    spark: SparkSession, dataset: str, as_of: str = "2024-12-28T00:00:00"
) -> DataFrame:
    """Return the Silver snapshot as of the given UTC timestamp."""
    change_feed = load(spark, dataset, "silver_changes")
    return changes.as_of_timestamp(load_silver(spark, dataset), change_feed, as_of)


def silver_change_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the audit trail of changes to Silver."""
    return changes.audit_trail(
        load_silver(spark, dataset), load(spark, dataset, "silver_changes")
    )


def silver_version_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Return insert, update and delete counts and the resulting totals for each Silver version."""
    change_feed = load(spark, dataset, "silver_changes")
    return changes.version_history(load_silver(spark, dataset), change_feed)


def _build_silver(
    spark: SparkSession, dataset: str, merchants_path: str | None = None
) -> Silver:
    silver = Silver(spark, new_scratch_path(spark, "silver"), merchants_path)
    return silver.build(load_silver(spark, dataset))
