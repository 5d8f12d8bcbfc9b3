"""Profile jobs that run on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.profiles import versions
from tallylake.profiles.accounts import profile_snapshot
from tallylake.profiles.as_of import with_profile_as_of
from tallylake.profiles.baseline import clipped_baselines
from tallylake.profiles.daily import start_of_day_statistics
from tallylake.sources.dataset import load, load_silver, published
from tallylake.sources.scratch import new_scratch_path


def account_running_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each account's mean and median amount as of the start of each active day."""
    return start_of_day_statistics(load_silver(spark, dataset))


def clipped_account_baseline(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each account's spending baseline after iteratively removing three-sigma outliers."""
    return clipped_baselines(load_silver(spark, dataset))


def profile_snapshot_export(
    spark: SparkSession, dataset: str, taken_at: str | None = None
) -> DataFrame:
    """Publish the next daily snapshot of account profiles, computed from Silver."""
    return published(
        profile_snapshot(load_silver(spark, dataset), taken_at), "profile-snapshot"
    )


def profile_history_rebuild(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish a profile history built from the snapshots alone."""
    snapshots = load(spark, dataset, "profile_snapshots")
    return published(versions.versions_from_snapshots(snapshots), "profile-history")


def profile_as_of(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each transaction with the profile version in effect at its event time."""
    transactions = load_silver(spark, dataset).select(
        "transaction_id", "account_id", "event_ts"
    )
    return with_profile_as_of(transactions, load(spark, dataset, "profile_history"))


def profile_snapshot_diff(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the profiles that differ between the two latest snapshots."""
    return versions.diff_latest_snapshots(load(spark, dataset, "profile_snapshots"))
