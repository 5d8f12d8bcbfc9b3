"""Change data capture (CDC) for Silver: time travel, audit trail and version history.

A change is a full-row `upsert` or a `delete`. Changes are applied in order of
`commit_version`, then `change_id`, and may be delivered more than once.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import money_sum, volume_aggregates
from tallylake.functions.times import utc_timestamp_literal
from tallylake.operators.diff import classify_change
from tallylake.operators.joins import prefilter_by_keys
from tallylake.operators.ranking import last_per_key
from tallylake.operators.rows import union_by_name
from tallylake.operators.running import previous_row, sum_before, with_running_measures
from tallylake.schemas import MONEY_TOTAL, SILVER
from tallylake.sources.scratch import stored

CHANGE_ORDER = ("commit_version", "change_id")
_VALUE_COLUMNS = sorted(set(SILVER.names) - {"transaction_id"})


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each transaction."""
    return last_per_key(changes, ["transaction_id"], CHANGE_ORDER)


def split_by_version(
    changes: DataFrame, end_versions: Sequence[int]
) -> list[DataFrame]:
    """Split changes into batches ending at each of the ascending `end_versions`, plus the remainder."""
    cutoffs = [F.col("commit_version") <= version for version in end_versions]
    bounds = pairwise([F.lit(False), *cutoffs, F.lit(True)])
    return [
        changes.filter(up_to_current & ~up_to_previous)
        for up_to_previous, up_to_current in bounds
    ]


def apply_changes(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` to Silver, recording each upserted row's commit version in `last_version`."""
    latest_changes = get_latest_changes(changes)
    upserts = latest_changes.filter(F.col("op") == "upsert").select(
        *SILVER.names, F.col("commit_version").alias("last_version")
    )
    unchanged_df = silver.join(latest_changes, "transaction_id", "left_anti")
    return union_by_name(unchanged_df, upserts)


def as_of_version(
    silver: DataFrame, changes: DataFrame, version: int | None
) -> DataFrame:
    """Return Silver as of `version`, or with no changes applied if `version` is None."""
    return apply_changes(
        silver, changes.filter(F.col("commit_version") <= F.lit(version))
    )


def as_of_timestamp(
    silver: DataFrame, changes: DataFrame, utc_timestamp: str
) -> DataFrame:
    """Return Silver as of the highest version committed at or before `utc_timestamp`."""
    committed_changes = changes.filter(
        F.col("committed_at") <= utc_timestamp_literal(utc_timestamp)
    )
    return as_of_version(
        silver, changes, committed_changes.agg(F.max("commit_version")).first()[0]
    )


def audit_trail(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each change's effect, changed columns, and old and new `amount` and `is_fraud`."""
    transitions = _with_transitions(
        silver, changes.dropDuplicates(["transaction_id", *CHANGE_ORDER]), changes
    )
    changed_columns = [
        F.when(~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}")), name)
        for name in _VALUE_COLUMNS
    ]
    return transitions.select(
        "change_id",
        "commit_version",
        "transaction_id",
        "effect",
        F.when(F.col("effect") == "updated", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        F.col("before.amount").alias("old_amount"),
        F.col("after.amount").alias("new_amount"),
        F.col("before.is_fraud").alias("old_is_fraud"),
        F.col("after.is_fraud").alias("new_is_fraud"),
    )


def version_history(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each version's net changes and the table's resulting row count and total amount."""
    net_changes = last_per_key(
        changes.dropDuplicates(["transaction_id", *CHANGE_ORDER]),
        ["transaction_id", "commit_version"],
        ["change_id"],
        F.count("*").alias("change_count"),
        F.max("committed_at").alias("last_committed_at"),
    )
    effect_counts = [
        F.count_if(F.col("effect") == effect).alias(f"rows_{effect}")
        for effect in ("inserted", "updated", "deleted")
    ]
    versions = stored(
        _with_transitions(silver, net_changes, changes)
        .groupBy("commit_version")
        .agg(
            F.max("last_committed_at").alias("committed_at"),
            F.sum("change_count").alias("change_count"),
            *effect_counts,
            (money_sum("after.amount") - money_sum("before.amount")).alias(
                "amount_gained"
            ),
        )
    )
    row_delta = F.col("rows_inserted") - F.col("rows_deleted")
    amount_delta = F.col("amount_gained")
    prior_deltas = {
        "row_count": sum_before(row_delta),
        "total_amount": sum_before(amount_delta),
    }
    initial_count, initial_amount = silver.agg(*volume_aggregates()).first()
    totals = {
        "row_count": F.col("row_count") + row_delta + initial_count,
        "total_amount": (F.col("total_amount") + amount_delta + initial_amount).cast(
            MONEY_TOTAL
        ),
    }
    cumulative_df = with_running_measures(
        versions, [], ["commit_version"], prior_deltas
    )
    return cumulative_df.withColumns(totals).drop("amount_gained")


def _with_transitions(
    silver: DataFrame, deduped_changes: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add `before` and `after` row images and `effect` to `deduped_changes` (derived from `changes`)."""
    row_image = F.struct(*_VALUE_COLUMNS)
    # Existing Silver rows have a null version, so they sort before their transaction's changes.
    initial_states = prefilter_by_keys(silver, changes, "transaction_id").select(
        "transaction_id", row_image.alias("after")
    )
    new_states = deduped_changes.withColumn(
        "after", F.when(F.col("op") == "upsert", row_image)
    ).drop(*_VALUE_COLUMNS)
    lagged_df = with_running_measures(
        union_by_name(new_states, initial_states),
        ["transaction_id"],
        CHANGE_ORDER,
        {"previous": previous_row("after")},
        like=changes,
    )
    return (
        lagged_df.dropna(subset="change_id")
        .withColumn("before", F.col("previous.after"))
        .withColumn("effect", classify_change(F.col("before"), F.col("after")))
    )
