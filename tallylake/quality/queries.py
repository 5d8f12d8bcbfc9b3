"""Data quality checks that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.quality import consistency, deliveries
from tallylake.quality.expectations import check_bronze_quality
from tallylake.schemas import RECORD, SILVER
from tallylake.silver.changes import apply_changes
from tallylake.sources.dataset import load, load_bronze, load_silver, published
from tallylake.sources.scratch import new_scratch_path
from tallylake.sources.tables import Table


def dq_expectations_gate(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the Bronze expectation suite and publish the report."""
    report_table = Table(spark, new_scratch_path(spark, "expectations"))
    check_bronze_quality(load_bronze(spark, dataset), report_table)
    return report_table.read()


def dq_completeness(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the percentage of non-null values in each Bronze and Silver column."""
    bronze_report = deliveries.completeness(
        load_bronze(spark, dataset), "bronze", RECORD.names
    )
    silver_report = deliveries.completeness(
        load_silver(spark, dataset), "silver", SILVER.names
    )
    return bronze_report.unionByName(silver_report)


def dq_failure_rate(spark: SparkSession, dataset: str) -> DataFrame:
    """Report validation failure rates by ingestion date and reject reason."""
    return deliveries.validation_outcomes(load_bronze(spark, dataset))


def dq_duplicate_deliveries(spark: SparkSession, dataset: str) -> DataFrame:
    """Report duplicate deliveries, distinguishing retries from conflicting versions."""
    return deliveries.find_duplicate_deliveries(
        load_bronze(spark, dataset), load_silver(spark, dataset)
    )


def dq_arrival_lateness(spark: SparkSession, dataset: str) -> DataFrame:
    """Report daily event-to-broker latency and ingestion lag."""
    return deliveries.arrival_latency(load_bronze(spark, dataset))


def dq_reconcile_gold(spark: SparkSession, dataset: str) -> DataFrame:
    """Reconcile stored Gold totals against Silver after corrections, and publish the report."""
    silver = load_silver(spark, dataset)
    gold_tables = {
        name: published(consistency.silver_totals(silver, name), name)
        for name in consistency.GOLD_KEYS
    }
    corrected_silver = apply_changes(silver, load(spark, dataset, "silver_changes"))
    return published(
        consistency.reconcile(gold_tables, corrected_silver), "reconciliation"
    )


def dq_profile_history_integrity(spark: SparkSession, dataset: str) -> DataFrame:
    """Report overlaps, gaps, empty intervals and wrong `is_current` flags in the profile history."""
    return consistency.find_history_violations(load(spark, dataset, "profile_history"))
