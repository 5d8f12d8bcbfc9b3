"""Bronze jobs that run against a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.bronze import ingest, storage
from tallylake.bronze.messages import encode_messages, parse_messages
from tallylake.functions.geo import unpack_location
from tallylake.functions.times import utc_timestamp_literal
from tallylake.monitoring.topic import get_group_offsets
from tallylake.operators.rows import union_by_name
from tallylake.schemas import BRONZE, RECORD
from tallylake.sources.dataset import (
    load,
    load_bronze,
    load_messages,
    load_silver,
    table_path,
)
from tallylake.sources.scratch import new_scratch_path
from tallylake.sources.tables import Table, read_table
from tallylake.sources.topic import FolderTopic, StartingOffsets, offset_for_partition
from tallylake.streaming.runner import Run

_LINEAGE_COLUMNS = (
    "partition",
    "offset",
    "kafka_timestamp",
    "transaction_id",
    "account_id",
    "amount",
)


def bronze_ingest_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream the whole topic into Bronze, one row per message, including invalid messages."""
    scratch_dir = new_scratch_path(spark, "ingest")
    bronze_path = f"{scratch_dir}/bronze"
    runner = Run(f"{scratch_dir}/checkpoint", drain=True)
    ingest.start_ingestion(
        spark, _open_topic(dataset), bronze_path, runner, "earliest"
    ).awaitTermination()
    return unpack_location(read_table(spark, bronze_path, BRONZE))


def bronze_ingest_restart(
    spark: SparkSession, dataset: str, stopped_at: str = "2025-01-09T00:00:00"
) -> DataFrame:
    """Summarize Bronze after each of three runs: up to `stopped_at`, catch-up, and no new data."""
    scratch_dir = new_scratch_path(spark, "restart")
    topic = FolderTopic(f"{scratch_dir}/topic")
    messages_df = load_messages(spark, dataset)
    is_before_stop = F.col("timestamp") < utc_timestamp_literal(stopped_at)
    reports = []
    for run_number, batch_filter in enumerate(
        [is_before_stop, ~is_before_stop, None], start=1
    ):
        if batch_filter is not None:
            messages_df.filter(batch_filter).write.parquet(topic.path, mode="append")
        # The DataFrame's file listing is fixed at read time, so later runs do not affect it.
        bronze_df = _ingest_available(spark, topic, scratch_dir, "earliest")
        reports.append(
            bronze_df.groupBy(F.lit(run_number).alias("run_number"), "partition").agg(
                F.count("*").alias("row_count"),
                F.count_distinct("offset").alias("distinct_offsets"),
                F.min("offset").alias("min_offset"),
                F.max("offset").alias("max_offset"),
                F.count("transaction_id").alias("with_id_count"),
            )
        )
    return union_by_name(*reports)


def bronze_ingest_from_offsets(
    spark: SparkSession, dataset: str, consumer_group: str = "bronze-loader"
) -> DataFrame:
    """Ingest each partition from the consumer group's last committed offset."""
    offsets = get_group_offsets(
        load(spark, dataset, "consumer_offsets"), consumer_group
    )
    return _ingest_available(
        spark, _open_topic(dataset), new_scratch_path(spark, "resume"), offsets
    ).select(*_LINEAGE_COLUMNS)


def bronze_backfill_quarantine(spark: SparkSession, dataset: str) -> DataFrame:
    """Backfill Bronze, quarantine invalid messages, and return each message's parse status."""
    scratch_dir = new_scratch_path(spark, "backfill")
    bronze_path = f"{scratch_dir}/bronze"
    ingest.backfill(
        spark,
        _open_topic(dataset),
        bronze_path,
        f"{scratch_dir}/quarantine",
        f"{scratch_dir}/checkpoint",
    )
    return read_table(spark, bronze_path, ingest.BRONZE_WITH_AUDIT).select(
        "partition", "offset", "status", "value_bytes", "transaction_id", "key_matches"
    )


def bronze_schema_evolution(spark: SparkSession, dataset: str) -> DataFrame:
    """Append a batch with added and dropped columns, and read old and new rows as one table."""
    table = Table(spark, new_scratch_path(spark, "bronze"), ingest.INGESTION_DATE)
    table.append(load_bronze(spark, dataset)).append(
        load(spark, dataset, "bronze_new_layout")
    )
    bronze_df = table.read()
    added_columns = [name for name in bronze_df.columns if name not in BRONZE.names]
    return unpack_location(
        bronze_df.select(
            *RECORD.names, *added_columns, "kafka_timestamp", "ingestion_timestamp"
        )
    )


def bronze_partition_by_category(spark: SparkSession, dataset: str) -> DataFrame:
    """Rewrite Bronze partitioned by category and ingestion month, and summarize each group."""
    table = storage.rewrite_layout(
        load_bronze(spark, dataset), new_scratch_path(spark, "by-category")
    )
    bronze_df = storage.read_layout(table).withColumn("file", F.input_file_name())
    return bronze_df.groupBy(*storage.CATEGORY_MONTH_PARTITIONS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("id_count"),
        F.min("kafka_timestamp").alias("first_kafka_timestamp"),
        F.max("kafka_timestamp").alias("last_kafka_timestamp"),
        F.count_distinct("file").alias("file_count"),
    )


def bronze_large_amount_scan(
    spark: SparkSession,
    dataset: str,
    threshold: float = 500,
    start_date: date = date(2024, 12, 30),
    end_date: date = date(2025, 1, 2),
) -> DataFrame:
    """Return Bronze records with an amount above `threshold` within an ingestion date range."""
    return storage.filter_large_amounts(
        load_bronze(spark, dataset), threshold, start_date, end_date
    ).select(
        "transaction_id",
        "account_id",
        "amount",
        "merchant",
        "timestamp",
        "is_fraud",
        "kafka_timestamp",
        "ingestion_date",
    )


def topic_publish_keyed(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish Silver as messages keyed by account, then read and decode them."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    topic.publish(encode_messages(load_silver(spark, dataset)))
    decoded_df = parse_messages(topic.read(spark)).select(
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
        "partition",
        *RECORD.names,
    )
    return unpack_location(decoded_df)


def _open_topic(dataset: str) -> FolderTopic:
    return FolderTopic(table_path(dataset, "topic_messages"))


def _ingest_available(
    spark: SparkSession,
    topic: FolderTopic,
    scratch_dir: str,
    starting_offsets: StartingOffsets,
) -> DataFrame:
    """Ingest all available messages and return the resulting Bronze snapshot."""
    bronze_path = f"{scratch_dir}/bronze"
    runner = Run(f"{scratch_dir}/checkpoint", drain=True)
    schema = ingest.BRONZE_WITH_OFFSETS
    ingest.start_ingestion(
        spark, topic, bronze_path, runner, starting_offsets, schema
    ).awaitTermination()
    return read_table(spark, bronze_path, schema)
