"""Consistency checks: Gold-to-Silver reconciliation and profile history integrity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import volume_aggregates
from tallylake.operators.diff import diff_by_key
from tallylake.operators.rows import union_by_name
from tallylake.operators.running import next_row, with_running_measures
from tallylake.silver.history import with_event_date

# Key column of each reconciled Gold table.
GOLD_KEYS = {"daily_summary": "event_date", "account_profile": "account_id"}


def silver_totals(silver: DataFrame, gold_table: str) -> DataFrame:
    """Aggregate Silver row counts and total amounts by the key of `gold_table`."""
    return (
        with_event_date(silver).groupBy(GOLD_KEYS[gold_table]).agg(*volume_aggregates())
    )


def reconcile(gold_tables: Mapping[str, DataFrame], silver: DataFrame) -> DataFrame:
    """Compare each Gold table with totals recomputed from Silver, returning a `status` per key."""
    reports = [_reconcile_table(name, df, silver) for name, df in gold_tables.items()]
    return union_by_name(*reports)


def find_history_violations(history: DataFrame) -> DataFrame:
    """Return one row per profile version and violation: empty interval, wrong flag, overlap or gap."""
    order_by = ["valid_from", "version_id"]
    valid_to = F.col("valid_to")
    next_valid_from = F.col("next.valid_from")
    checks = {
        "empty_interval": valid_to <= F.col("valid_from"),
        "wrong_flag": F.col("is_current") != valid_to.isNull(),
        "overlap": next_valid_from.isNotNull()
        & (valid_to.isNull() | (valid_to > next_valid_from)),
        "gap": valid_to < next_valid_from,
    }
    violations = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in checks.items()))
    )
    return with_running_measures(
        history, ["account_id"], order_by, {"next": next_row(*order_by)}
    ).select(
        "version_id",
        F.explode(violations).alias("fault"),
        "account_id",
        F.col("next.version_id").alias("next_version_id"),
    )


def _reconcile_table(table_name: str, gold: DataFrame, silver: DataFrame) -> DataFrame:
    key = GOLD_KEYS[table_name]
    change = F.col("change")
    status = (
        F.when(change == "none", "match")
        .when(change == "inserted", "missing_in_gold")
        .when(change == "deleted", "missing_in_silver")
        .otherwise("mismatch")
    )
    diff_df = diff_by_key(
        gold, silver_totals(silver, table_name), [key], ["tx_count", "total_amount"]
    )
    return diff_df.dropna(subset=key).select(
        F.lit(table_name).alias("gold_table"),
        F.col(key).cast("string").alias("group_key"),
        F.col("before.tx_count").alias("gold_count"),
        F.col("before.total_amount").alias("gold_amount"),
        F.col("after.tx_count").alias("silver_count"),
        F.col("after.total_amount").alias("silver_amount"),
        status.alias("status"),
    )
