"""Command-line interface: one subcommand per job, with data locations as arguments."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallylake import schemas
from tallylake.bronze import ingest as ingestion
from tallylake.bronze.messages import encode_messages
from tallylake.catalog import all_queries
from tallylake.errors import CheckFailed
from tallylake.gold.refresh import Gold, refresh_changes, refresh_gold
from tallylake.monitoring.storage import detect_fragmented_folders, list_objects
from tallylake.plans.end_to_end import Lakehouse
from tallylake.plans.erasure import ErasureJob
from tallylake.plans.incremental import Gate, HourlyRun
from tallylake.profiles import versions
from tallylake.profiles.accounts import profile_snapshot
from tallylake.quality.expectations import check_bronze_quality
from tallylake.session import (
    DELTA_OPTIONS,
    LARGE_STATE_OPTIONS,
    build_session,
    object_store_options,
)
from tallylake.silver.store import Silver
from tallylake.silver.transform import rebuild_silver
from tallylake.sources.dataset import load_silver
from tallylake.sources.inline import empty_dataframe, preview
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import Table, read_table_stream, read_table
from tallylake.sources.topic import open_topic
from tallylake.streaming import accounts, dedupe, topic_watch, windows
from tallylake.streaming.reordering import RevisedAlerts
from tallylake.streaming.runner import Run, await_all
from tallylake.streaming.silver import start_incremental_silver

logger = logging.getLogger("tallylake")

PARQUET = "parquet"


def generate(spark: SparkSession, topic: str, dataset: str) -> None:
    """Publish all of a dataset's Silver transactions to the topic, keyed by account."""
    open_topic(topic).publish(encode_messages(load_silver(spark, dataset)))


def ingest(
    spark: SparkSession,
    topic: str,
    bronze: str,
    checkpoint: str,
    *,
    from_earliest: bool = False,
    file_format: str = PARQUET,
    drain: bool = False,
) -> None:
    """Stream the topic into Bronze."""
    starting_offsets = "earliest" if from_earliest else "latest"
    runner = Run(checkpoint, drain)
    ingestion.start_ingestion(
        spark,
        open_topic(topic),
        bronze,
        runner,
        starting_offsets,
        file_format=file_format,
    ).awaitTermination()


def backfill(
    spark: SparkSession, topic: str, bronze: str, rejects: str, checkpoint: str
) -> None:
    """Ingest all retained messages, and quarantine the raw bytes of invalid ones."""
    ingestion.backfill(spark, open_topic(topic), bronze, rejects, checkpoint)


def check(
    spark: SparkSession, bronze: str, report: str, *, allowed_share: float = 0.01
) -> None:
    """Validate Bronze against its data quality expectations; exit with status 1 on failure."""
    bronze_df = read_table(spark, bronze, schemas.BRONZE)
    if not check_bronze_quality(
        bronze_df, Table(spark, report), allowed_share=allowed_share
    ):
        raise CheckFailed(f"Bronze does not meet its expectations; see {report}")


def build_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    *,
    merchants: str = "",
    file_format: str = PARQUET,
) -> None:
    """Rebuild Silver from the full Bronze table."""
    logger.info(rebuild_silver(bronze, Silver(spark, silver, merchants, file_format)))


def follow_bronze(
    spark: SparkSession,
    bronze: str,
    silver: str,
    checkpoint: str,
    *,
    merchants: str = "",
    file_format: str = PARQUET,
    max_files: int = 0,
    drain: bool = False,
) -> None:
    """Merge Bronze into Silver as a stream, keeping all features up to date."""
    silver_table = Silver(spark, silver, merchants, file_format)
    start_incremental_silver(
        bronze, silver_table, Run(checkpoint, drain), max_files
    ).awaitTermination()


def upsert(
    spark: SparkSession,
    bronze: str,
    silver: str,
    *,
    merchants: str = "",
    file_format: str = PARQUET,
) -> None:
    """Upsert the latest valid Bronze record for each transaction into Silver."""
    Silver(spark, silver, merchants, file_format).upsert(
        read_table(spark, bronze, schemas.BRONZE)
    )


def apply_changes(
    spark: SparkSession,
    feed: str,
    silver: str,
    *,
    merchants: str = "",
    file_format: str = PARQUET,
) -> None:
    """Apply a change feed of upserts and deletes to Silver, and recompute affected features."""
    changes_df = read_table(spark, feed, schemas.SILVER_CHANGE)
    Silver(spark, silver, merchants, file_format).apply_changes(changes_df)


def apply_deletes(
    spark: SparkSession, requests: str, silver: str, *, file_format: str = PARQUET
) -> None:
    """Remove the requested accounts and transactions from Silver."""
    requests_df = read_table(spark, requests, schemas.DELETE_REQUEST)
    deleted_count = Silver(spark, silver, file_format=file_format).delete_requested(
        requests_df
    )
    logger.info("%d rows deleted", deleted_count)


def erase(
    spark: SparkSession,
    requests: str,
    root: str,
    *,
    bronze: str = "",
    changes: str = "",
    snapshots: str = "",
    history: str = "",
    file_format: str = PARQUET,
) -> None:
    """Erase accounts and ids from Silver, Gold and quarantine under root, and the given tables."""
    tables = {
        "bronze_transactions": Table(
            spark, bronze, ingestion.INGESTION_DATE, file_format
        ),
        "silver_changes": Table(spark, changes, file_format=file_format),
        "profile_snapshots": Table(spark, snapshots, file_format=file_format),
        "profile_history": versions.open_history(spark, history),
    }
    if (quarantine := Table(spark, f"{root}/quarantine", ["run"], file_format)).exists:
        tables["quarantine"] = quarantine
    target_tables = {name: table for name, table in tables.items() if table.path}
    silver_table = Silver(spark, f"{root}/silver", file_format=file_format)
    erasure_job = ErasureJob(
        silver_table, Gold(spark, f"{root}/gold", file_format), target_tables, root
    )
    erasure_job.run(read_table(spark, requests, schemas.DELETE_REQUEST))


def update_profiles(
    spark: SparkSession, silver: str, history: str, *, at: str = ""
) -> None:
    """Merge account profiles as of a UTC time (default: now) into the profile history."""
    history_table = versions.open_history(spark, history)
    if not history_table.exists:
        history_table = versions.create_history(
            empty_dataframe(spark, schemas.PROFILE_VERSION), history
        )
    snapshot_df = profile_snapshot(
        read_table(spark, silver, schemas.SILVER), at or _utc_now_iso()
    )
    with Scratch(spark) as scratch:
        versions.merge_latest_snapshot(history_table, scratch.store(snapshot_df))


def build_gold(
    spark: SparkSession, silver: str, gold: str, *, file_format: str = PARQUET
) -> None:
    """Rebuild, validate and publish all Gold tables."""
    preview(refresh_gold(spark, silver, gold, file_format=file_format))


def update_gold(
    spark: SparkSession, silver: str, gold: str, *, file_format: str = PARQUET
) -> None:
    """Incrementally refresh all Gold tables for the dates and accounts that changed in Silver."""
    refresh_changes(spark, silver, gold, file_format)


def increment(
    spark: SparkSession,
    bronze: str,
    silver: str,
    gold: str,
    state: str,
    *,
    merchants: str = "",
    file_format: str = PARQUET,
    allowed_share: float = 0.05,
    no_gate: bool = False,
    until: str = "",
) -> None:
    """Load new Bronze batches that pass the quality gate into Silver and Gold; run this hourly."""
    layers = Silver(spark, silver, merchants, file_format), Gold(
        spark, gold, file_format
    )
    HourlyRun(bronze, *layers, state, None if no_gate else Gate(allowed_share)).run(
        until
    )


def run_all(
    spark: SparkSession,
    topic: str,
    root: str,
    *,
    merchants: str = "",
    file_format: str = PARQUET,
) -> None:
    """Process the topic's new messages through Bronze, Silver and Gold, validating each layer."""
    Lakehouse(spark, open_topic(topic), root, merchants, file_format=file_format).run()


def watch_rules(
    spark: SparkSession, topic: str, root: str, *, drain: bool = False
) -> None:
    """Stream rule alerts from the topic, revising them when messages arrive out of order."""
    runner = Run(f"{root}/checkpoints/revised_alerts", drain)
    messages_df = open_topic(topic).stream(spark, "earliest", runner.checkpoint)
    RevisedAlerts(spark, f"{root}/revised").start(
        messages_df, runner
    ).awaitTermination()


def watch_topic(
    spark: SparkSession, topic: str, root: str, *, drain: bool = False
) -> None:
    """Stream fraud totals and an alert per fraud-labelled message, from the earliest offsets."""
    totals_runner, alerts_runner = (
        Run(f"{root}/checkpoints/{name}", drain) for name in ("totals", "alerts")
    )
    totals_input_df, alerts_input_df = (
        open_topic(topic).stream(spark, "earliest", runner.checkpoint)
        for runner in (totals_runner, alerts_runner)
    )
    await_all(
        topic_watch.start_fraud_totals(
            totals_input_df, totals_runner, Table(spark, f"{root}/fraud_totals")
        ),
        topic_watch.start_fraud_alerts(
            alerts_input_df, alerts_runner, f"{root}/fraud_alerts"
        ),
    )


def clean_feed(
    spark: SparkSession, bronze: str, feed: str, checkpoint: str, *, drain: bool = False
) -> None:
    """Stream Bronze into an append-only feed of valid, deduplicated transactions."""
    bronze_df = read_table_stream(spark, bronze, schemas.BRONZE)
    dedupe.start_clean_feed(bronze_df, Run(checkpoint, drain), feed).awaitTermination()


def watch_accounts(
    spark: SparkSession,
    feed: str,
    root: str,
    *,
    max_files: int = 0,
    drain: bool = False,
) -> None:
    """Stream rule alerts, velocity, volumes and profiles from a transaction feed."""
    feed_df = read_table_stream(spark, feed, schemas.SILVER, max_files)
    profiles = accounts.open_live_profiles(spark, f"{root}/profiles")

    def create_runner(name: str) -> Run:
        return Run(f"{root}/checkpoints/{name}", drain)

    await_all(
        accounts.RuleAlerts(spark, root).start(feed_df, create_runner("rules")),
        accounts.start_live_profiles(feed_df, create_runner("profiles"), profiles),
        windows.VelocityMonitor(spark, root).start(feed_df, create_runner("velocity")),
        windows.start_window_volumes(
            feed_df, create_runner("volumes"), Table(spark, f"{root}/volumes")
        ),
    )


def query(spark: SparkSession, name: str, dataset: str, *, output: str = "") -> None:
    """Run a named query on a dataset directory, and print the result or write it to a table."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, dataset)
    if output:
        Table(spark, output).replace(result_df)
    else:
        preview(result_df)


def show(spark: SparkSession, table: str, *, rows: int = 20) -> None:
    """Print a table's first rows."""
    preview(read_table(spark, table), rows)


def small_files(spark: SparkSession, root: str, *, rows: int = 20) -> None:
    """Print the directories under a path that most need compaction."""
    folders_df = detect_fragmented_folders(list_objects(spark, {".": root}))
    preview(
        folders_df.filter("needs_compaction").orderBy("file_count", ascending=False),
        rows,
    )


def _utc_now_iso() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S")


COMMANDS = (
    generate,
    ingest,
    backfill,
    check,
    build_silver,
    follow_bronze,
    upsert,
    apply_changes,
    apply_deletes,
    erase,
    update_profiles,
    build_gold,
    update_gold,
    increment,
    run_all,
    watch_rules,
    watch_topic,
    clean_feed,
    watch_accounts,
    query,
    show,
    small_files,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a subcommand per function in `COMMANDS`; keyword-only parameters become options."""
    parser = argparse.ArgumentParser(prog="tallylake")
    parser.add_argument(
        "--s3-endpoint", help="URL of an S3-compatible store for s3a:// paths"
    )
    parser.add_argument(
        "--large-state", action="store_true", help="keep stream state in RocksDB"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(parameter.name)
            elif parameter.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag, type=parameter.annotation, default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logger.setLevel(logging.INFO)
    spark_options = dict(LARGE_STATE_OPTIONS) if arguments.pop("large_state") else {}
    if endpoint := arguments.pop("s3_endpoint"):
        spark_options.update(object_store_options(endpoint))
    if arguments.get("file_format") == "delta":
        spark_options.update(DELTA_OPTIONS)
    command = arguments.pop("command")
    app_name = f"tallylake {command.__name__}"
    try:
        command(
            SparkSession.getActiveSession() or build_session(app_name, spark_options),
            **arguments,
        )
    except CheckFailed as error:
        logger.error(error)
        return 1
    return 0
