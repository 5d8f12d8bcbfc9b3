"""Queries that build operational reports from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.monitoring import jobs, storage, topic
from tallylake.sources.dataset import load, load_bronze, load_messages, load_silver
from tallylake.streaming.topic_watch import transaction_feed


def topic_throughput_hourly(spark: SparkSession, dataset: str) -> DataFrame:
    """Report message rate, bytes and key skew per partition and hour."""
    return topic.hourly_throughput(load_messages(spark, dataset))


def topic_offset_gaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the offset ranges missing from each partition, which ingestion silently skips."""
    return topic.find_offset_gaps(load_messages(spark, dataset))


def consumer_lag(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute lag per consumer group and partition."""
    commits = load(spark, dataset, "consumer_offsets")
    return topic.compute_consumer_lag(load_messages(spark, dataset), commits)


def running_fraud_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Number all consumed transactions in arrival order and add a running fraud count."""
    return topic.compute_running_counts(load_messages(spark, dataset))


def topic_transaction_feed(spark: SparkSession, dataset: str) -> DataFrame:
    """Format each topic record as a human-readable line, flagging those labelled as fraud."""
    return transaction_feed(load_messages(spark, dataset))


def message_schema_drift(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect new, renamed and wrongly typed fields that the fixed schema would silently drop."""
    return topic.detect_schema_drift(load_messages(spark, dataset))


def layer_processing_time(spark: SparkSession, dataset: str) -> DataFrame:
    """Report run counts, processing time and throughput per layer and day."""
    return jobs.summarise_processing_times(load(spark, dataset, "job_runs"))


def job_failure_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one incident to alert on per streak of consecutive failed runs."""
    return jobs.find_incidents(load(spark, dataset, "job_runs"))


def layer_volumes(spark: SparkSession, dataset: str) -> DataFrame:
    """Report data availability, volume and freshness for each layer."""
    return storage.layer_freshness(
        {
            "topic": (load_messages(spark, dataset), "timestamp"),
            "bronze": (load_bronze(spark, dataset), "ingestion_timestamp"),
            "silver": (load_silver(spark, dataset), "kafka_timestamp"),
            "gold": (load(spark, dataset, "profile_history"), "valid_from"),
        }
    )


def storage_growth_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Report file counts and bytes per bucket and day, flagging excessive growth."""
    return storage.compute_bucket_growth(load(spark, dataset, "storage_objects"))


def storage_small_files(spark: SparkSession, dataset: str) -> DataFrame:
    """Find table directories with many small files caused by frequent streaming commits."""
    return storage.detect_fragmented_folders(load(spark, dataset, "storage_objects"))
