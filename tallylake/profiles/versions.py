"""SCD Type 2 profile history, with one row per version of an account's profile.

A version is in effect from `valid_from` (inclusive) to `valid_to` (exclusive), and is open while
`valid_to` is null. Snapshots are daily exports of the profiles and may contain duplicate rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import format_month, utc_date
from tallylake.operators.diff import diff_by_key
from tallylake.operators.joins import lookup_join
from tallylake.operators.rows import union_by_name
from tallylake.operators.running import (
    count_before,
    next_row,
    previous_row,
    with_running_measures,
)
from tallylake.sources.audit import new_merge_id, stamp
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import Table

TRACKED_COLUMNS = ("avg_amount", "median_amount", "top_category")
_OPEN_PARTITIONS = {"closed_in=open"}


def open_history(spark: SparkSession, path: str) -> Table:
    """Return the history table, partitioned by closing month plus a partition for open versions."""
    return Table(spark, path, ["closed_in"])


def create_history(versions: DataFrame, path: str) -> Table:
    """Publish `versions` as the history table at `path`."""
    created = versions.withColumns(stamp(new_merge_id(), "created"))
    return open_history(versions.sparkSession, path).replace(
        _with_partition_column(created)
    )


def versions_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build a history with a new version whenever a tracked column changes between snapshots."""
    keys, order_by = ["account_id"], ["snapshot_ts"]
    with_previous = with_running_measures(
        snapshots.distinct(),
        keys,
        order_by,
        {"previous": previous_row(*TRACKED_COLUMNS)},
        like=snapshots,
    )
    version_starts = with_previous.filter(
        ~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("previous"))
    )
    measures = {"earlier": count_before(), "next": next_row("snapshot_ts")}
    return with_running_measures(
        version_starts, keys, order_by, measures, like=snapshots
    ).select(
        "account_id",
        (F.col("earlier") + 1).cast("int").alias("version_number"),
        *TRACKED_COLUMNS,
        F.col("snapshot_ts").alias("valid_from"),
        F.col("next.snapshot_ts").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def merge_latest_snapshot(history: Table, snapshots: DataFrame) -> str:
    """Merge the latest snapshot, closing superseded versions and opening new ones in one write.

    Only the open partition and the partition for the snapshot's month are rewritten. New versions
    get ids greater than all existing ones. Returns the `merge_id` of the changed rows.
    """
    merge_id = new_merge_id()
    taken_at, _ = _latest_two_snapshot_times(snapshots)
    latest_snapshot = snapshots.filter(F.col("snapshot_ts") == taken_at).distinct()
    max_version_id = history.read().agg(F.max("version_id")).first()[0] or 0
    with Scratch(history.spark) as scratch:
        changed = scratch.store(_find_changed_profiles(latest_snapshot, history.read()))
        new_versions = changed.drop("snapshot_ts").withColumns(
            {
                "version_id": F.monotonically_increasing_id() + max_version_id + 1,
                "valid_from": taken_at,
                "is_current": F.lit(True),
                **stamp(merge_id, "opened"),
            }
        )
        open_versions = lookup_join(
            history.read(_OPEN_PARTITIONS),
            changed.select("account_id", "snapshot_ts"),
            ["account_id"],
        )
        is_superseded = F.col("snapshot_ts").isNotNull()
        closed_versions = open_versions.filter(is_superseded).withColumns(
            {
                "valid_to": taken_at,
                "is_current": F.lit(False),
                **stamp(merge_id, "closed"),
            }
        )
        merged = union_by_name(
            open_versions.filter(~is_superseded), closed_versions, new_versions
        ).drop("snapshot_ts")
        month_partitions = history.partitions_of(
            _with_partition_column(changed.withColumn("valid_to", taken_at))
        )
        history.replace_partitions(
            _with_partition_column(
                union_by_name(merged, history.read(month_partitions))
            ),
            _OPEN_PARTITIONS | month_partitions,
        )
    return merge_id


def diff_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the profiles inserted, updated or deleted between the two latest snapshots."""
    new, old = (
        snapshots.filter(F.col("snapshot_ts") == taken_at).distinct()
        for taken_at in _latest_two_snapshot_times(snapshots)
    )
    value_columns = [
        F.col(f"{side}.{name}").alias(f"{prefix}_{name}")
        for name in TRACKED_COLUMNS
        for side, prefix in (("before", "old"), ("after", "new"))
    ]
    differences = diff_by_key(old, new, ["account_id"], TRACKED_COLUMNS).filter(
        F.col("change") != "none"
    )
    return differences.select("account_id", "change", *value_columns)


def _latest_two_snapshot_times(snapshots: DataFrame) -> list[Column]:
    """Return the two latest snapshot timestamps as literals, newest first, padded with nulls."""
    timestamps = snapshots.select(
        F.unix_micros("snapshot_ts").alias("micros")
    ).distinct()
    latest_micros = [row.micros for row in timestamps.orderBy(F.desc("micros")).take(2)]
    return [
        F.timestamp_micros(F.lit(micros).cast("long"))
        for micros in [*latest_micros, None, None][:2]
    ]


def _find_changed_profiles(snapshot: DataFrame, versions: DataFrame) -> DataFrame:
    """Return snapshot rows newer than their account's history that differ from its open version."""
    open_version_id = F.when(F.col("valid_to").isNull(), F.col("version_id"))
    current_profiles = versions.groupBy("account_id").agg(
        F.max("valid_from").alias("last_start"),
        F.max_by(F.struct(*TRACKED_COLUMNS), open_version_id).alias("open_values"),
    )
    is_newer = F.coalesce(F.col("last_start") < F.col("snapshot_ts"), F.lit(True))
    has_changed = ~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("open_values"))
    return snapshot.join(current_profiles, "account_id", "left").filter(
        is_newer & has_changed
    )[snapshot.columns]


def _with_partition_column(versions: DataFrame) -> DataFrame:
    closed_in = F.coalesce(format_month(utc_date("valid_to")), F.lit("open"))
    return versions.withColumn("closed_in", closed_in)
