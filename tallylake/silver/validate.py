"""Validation and deduplication of Bronze transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.geo import unpack_location
from tallylake.functions.money import to_money
from tallylake.functions.times import parse_event_time
from tallylake.operators.ranking import first_per_key
from tallylake.schemas import RECORD, SILVER
from tallylake.sources.tables import Table

# Fields that must be non-null in a valid transaction.
REQUIRED_FIELDS = (
    "transaction_id",
    "account_id",
    "transaction_type",
    "amount",
    "merchant",
    "category",
    "timestamp",
)


def failed_checks() -> dict[str, Column]:
    """Return the failure condition of each Bronze validation check, in evaluation order."""
    null_flags = F.array(*(F.col(name).isNull() for name in REQUIRED_FIELDS))
    return {
        "missing": F.array_contains(null_flags, True),
        "bad_timestamp": parse_event_time(F.col("timestamp")).isNull(),
        "bad_amount": F.coalesce(to_money(F.col("amount")), F.lit(0)) <= 0,
    }


def reject_reason() -> Column:
    """Return the first reason a Bronze row fails validation, or null if it is valid."""
    non_null_flags = F.array(*(F.col(name).isNotNull() for name in RECORD.names))
    failures = failed_checks()
    return (
        F.when(~F.array_contains(non_null_flags, True), "unparseable")
        .when(failures["missing"], "missing_required")
        .when(failures["bad_timestamp"], "bad_timestamp")
        .when(failures["bad_amount"], "bad_amount")
    )


def cast_to_silver(bronze: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast Bronze rows to the Silver schema. Values that cannot be converted become null."""
    typed_columns = {
        "amount": to_money(F.col("amount")),
        "event_ts": parse_event_time(F.col("timestamp")),
    }
    return unpack_location(bronze.withColumns(typed_columns)).select(
        *SILVER.names, *extra_columns
    )


def valid_deliveries(bronze: DataFrame) -> DataFrame:
    """Return valid Bronze rows cast to the Silver schema, without deduplicating."""
    return cast_to_silver(bronze.filter(reject_reason().isNull()))


def split_valid_and_rejected(
    bronze: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Overwrite one table with typed valid rows, the other with raw rejects and their reasons."""
    rejected_df = bronze.withColumn("reject_reason", reject_reason()).dropna(
        subset="reject_reason"
    )
    quarantine_table.replace(rejected_df)
    valid_table.replace(valid_deliveries(bronze))


def first_deliveries(deliveries: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the typed delivery with the earliest Kafka timestamp for each transaction."""
    return _deduplicate(deliveries, F.unix_micros("kafka_timestamp"), *aggregates)


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the typed delivery with the latest Kafka timestamp for each transaction."""
    return _deduplicate(deliveries, -F.unix_micros("kafka_timestamp"))


def first_raw_deliveries(bronze: DataFrame) -> DataFrame:
    """Return the first unvalidated Bronze row per transaction id, with a `delivery_count`."""
    order_by = ["kafka_timestamp", "ingestion_timestamp", F.isnull("amount"), "amount"]
    keyed_df = bronze.dropna(subset="transaction_id")
    delivery_count = F.count("*").alias("delivery_count")
    return first_per_key(keyed_df, ["transaction_id"], order_by, delivery_count)


def _deduplicate(
    deliveries: DataFrame, sort_key: Column, *aggregates: Column
) -> DataFrame:
    """Keep the first row per id, breaking ties by lowest amount, then hash, for determinism."""
    order_by = [sort_key, "amount", F.xxhash64(*SILVER.names)]
    return first_per_key(deliveries, ["transaction_id"], order_by, *aggregates)
