"""End-to-end pipeline runs on a dataset folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.bronze.ingest import INGESTION_DATE
from tallylake.functions.money import volume_rollup_aggregates
from tallylake.gold.refresh import Gold
from tallylake.operators.rows import union_by_name
from tallylake.plans.end_to_end import Lakehouse
from tallylake.plans.erasure import ErasureJob
from tallylake.plans.incremental import Gate, HourlyRun
from tallylake.profiles.versions import create_history
from tallylake.silver.store import Silver
from tallylake.sources.dataset import load, load_silver, table_path
from tallylake.sources.inline import from_rows
from tallylake.sources.scratch import stored, new_scratch_path
from tallylake.sources.tables import Table
from tallylake.sources.topic import FolderTopic

_RUN_REPORT_SCHEMA = (
    "run_number int, status string, new_rows bigint, rejected_rows bigint, inserted_rows bigint, "
    "dates_touched bigint, gold_tx_count bigint, gold_total_amount decimal(28,2)"
)
# Datasets are static, so the last hour can also be treated as complete.
_MAX_TIMESTAMP = "9999-12-31T23:00:00"


def lakehouse_end_to_end(spark: SparkSession, dataset: str) -> DataFrame:
    """Process the topic through all layers and their checks, and return the Gold daily summary."""
    topic = FolderTopic(table_path(dataset, "topic_messages"))
    lakehouse = Lakehouse(spark, topic, new_scratch_path(spark, "lakehouse"))
    lakehouse.run()
    return lakehouse.gold("daily_summary").select(
        "event_date",
        "tx_count",
        "total_amount",
        "account_count",
        "labelled_count",
        "suspicious_count",
    )


def scheduled_incremental_run(
    spark: SparkSession,
    dataset: str,
    run_dates: Sequence[str] = ("2024-12-28", "2025-01-02", "2025-01-02"),
) -> DataFrame:
    """Report on an incremental run at the start of each date, plus a final run with no cutoff."""
    job = _build_hourly_job(spark, dataset)
    reports = []
    for run_number, run_date in enumerate([*run_dates, None], start=1):
        status, counts = "skipped", (0, 0, 0, 0)
        if run_name := job.run(run_date and f"{run_date}T00:00:00"):
            loads = job.reports.read({f"run={run_name}"}).groupBy()
            inserted = _read_rows_changed_by_merge(job, run_name).filter(
                F.col("merge_action") == "inserted"
            )
            row_counts = loads.sum(
                "input_rows", "quarantined_rows", "inserted_rows"
            ).first()
            status = "processed"
            counts = (*row_counts, len(job.silver.table.partitions_of(inserted)))
        totals = (
            job.gold.tables["daily_summary"]
            .read()
            .agg(*volume_rollup_aggregates())
            .first()
        )
        reports.append((run_number, status, *counts, *totals))
    return from_rows(spark, reports, _RUN_REPORT_SCHEMA)


def scheduled_fraud_detection(
    spark: SparkSession,
    dataset: str,
    run_dates: Sequence[str] = ("2024-12-28", "2025-01-02"),
) -> DataFrame:
    """Return the transactions that each scheduled run inserted or whose fraud flag it changed."""
    job = _build_hourly_job(spark, dataset, table_path(dataset, "merchants"))
    results = []
    for run_number, run_date in enumerate([*run_dates, None], start=1):
        changed_rows = _read_rows_changed_by_merge(
            job, job.run(run_date and f"{run_date}T00:00:00")
        ).select(
            F.lit(run_number).alias("run_number"),
            "transaction_id",
            F.col("merge_action").alias("action"),
            "account_id",
            "event_ts",
            "amount",
            "merchant_category",
            "seconds_since_last",
            "is_suspicious",
        )
        results.append(stored(changed_rows))
    return union_by_name(*results)


def quality_gated_load(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish hourly loads in which at most 5% of rows fail, and return a report for every load."""
    job = _build_hourly_job(spark, dataset, gate=Gate(allowed_share=0.05))
    job.run(_MAX_TIMESTAMP)
    return job.read_reports().drop("quarantined_rows", "last_ingested", "run")


def lakehouse_erasure(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply all erasure requests and return deleted and remaining counts per table and date."""
    root = new_scratch_path(spark, "erasure")
    partitioning = {
        "bronze_transactions": INGESTION_DATE,
        "silver_changes": (),
        "profile_snapshots": (),
    }
    other_tables = {
        name: Table(spark, f"{root}/{name}", partition_by).replace(
            load(spark, dataset, name)
        )
        for name, partition_by in partitioning.items()
    }
    versions = load(spark, dataset, "profile_history")
    other_tables["profile_history"] = create_history(
        versions, f"{root}/profile_history"
    )
    silver = Silver(spark, f"{root}/silver").build(load_silver(spark, dataset))
    gold = Gold(spark, f"{root}/gold", names=["daily_summary", "account_profile"])
    erasure = ErasureJob(silver, gold, other_tables, root)
    erasure.run(load(spark, dataset, "delete_requests"))
    return erasure.outcome()


def _build_hourly_job(
    spark: SparkSession,
    dataset: str,
    merchants_path: str | None = None,
    gate: Gate | None = None,
) -> HourlyRun:
    root = new_scratch_path(spark, "hourly")
    silver = Silver(spark, f"{root}/silver", merchants_path).build(
        load_silver(spark, dataset)
    )
    gold = Gold(spark, f"{root}/gold", names=["daily_summary"])
    return HourlyRun(
        table_path(dataset, "bronze_transactions"), silver, gold, root, gate
    )


def _read_rows_changed_by_merge(job: HourlyRun, merge_id: str | None) -> DataFrame:
    return job.silver.read().filter(F.col("merge_id") == F.lit(merge_id))
