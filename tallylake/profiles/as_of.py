"""As-of join of transactions to profile versions, supporting overlapping validity intervals.

Joining on the account would pair each of its transactions with each of its versions. Instead,
the history is first reduced to a timeline of points at which the effective version may change.
This is unioned with the transactions, and the version is forward-filled in time order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.rows import union_by_name
from tallylake.operators.running import (
    count_before,
    last_before,
    sum_overall,
    with_running_measures,
)
from tallylake.operators.skew import Salts
from tallylake.profiles.versions import TRACKED_COLUMNS
from tallylake.sources.scratch import stored

_SPAN_KEYS = ["account_id", "level", "span"]


def with_profile_as_of(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Add the profile version in effect at each transaction, or nulls if there is none.

    Overlaps are resolved by the latest `valid_from`, then the highest `version_id`.
    """
    change_points = _build_version_timeline(history).select(
        "account_id",
        F.col("at").alias("event_ts"),
        F.col("slot").alias("_slot"),
        F.struct("version").alias("_switch"),
    )
    # A change point has a null transaction id, so it sorts before transactions at the same time.
    order_by = ["event_ts", "transaction_id", "_slot"]
    combined = union_by_name(transactions, stored(change_points))
    filled = with_running_measures(
        combined, ["account_id"], order_by, {"_last": last_before(F.col("_switch"))}
    )
    profile_columns = [
        f"_last.version.{name}"
        for name in ("version_id", "valid_from", *TRACKED_COLUMNS)
    ]
    return filled.filter(F.col("_slot").isNull()).select(
        *transactions.columns, *profile_columns
    )


def _build_version_timeline(history: DataFrame) -> DataFrame:
    """Return each version boundary as a numbered `slot`, with the `version` in effect after it.

    As in a segment tree, each version's slot range is decomposed into aligned spans whose lengths
    are powers of two. A slot falls in one span per level and takes the highest-priority version
    among those spans. Each version produces O(log n) rows, however many versions overlap.
    """
    boundaries = stored(_number_version_boundaries(history))
    ranges = boundaries.groupBy("account_id", "version").agg(
        F.min("slot").alias("first"),
        F.when(F.count("*") == 2, F.max("slot"))
        .otherwise(F.max("slots"))
        .alias("past"),
    )
    low = _span_index(F.col("first") - 1) + 1
    high = _span_index(F.col("past"))
    # A span whose parent is not fully in range is a right child at the start or a left at the end.
    edge_spans = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    span_versions = (
        ranges.withColumn("level", _explode_levels(F.col("past") - F.col("first")))
        .filter(low < high)
        .withColumn("span", F.explode(F.array_compact(edge_spans)))
        .groupBy(*_SPAN_KEYS)
        .agg(F.max("version").alias("version"))
    )
    probes = boundaries.withColumn("level", _explode_levels(F.col("slots"))).select(
        "account_id", "level", _span_index(F.col("slot")).alias("span"), "slot", "at"
    )
    joined = Salts.plan(probes, _SPAN_KEYS).join(probes, span_versions)
    return joined.groupBy("account_id", "slot", "at").agg(
        F.max("version").alias("version")
    )


def _number_version_boundaries(history: DataFrame) -> DataFrame:
    has_valid_interval = F.col("valid_to").isNull() | (
        F.col("valid_to") > F.col("valid_from")
    )
    boundaries = history.filter(has_valid_interval).select(
        "account_id",
        "version_id",
        F.struct("valid_from", "version_id", *TRACKED_COLUMNS).alias("version"),
        F.explode(F.array_compact(F.array("valid_from", "valid_to"))).alias("at"),
    )
    measures = {"slot": count_before(), "slots": sum_overall(F.lit(1))}
    return with_running_measures(
        boundaries, ["account_id"], ["at", "version_id"], measures
    )


def _explode_levels(length: Column) -> Column:
    """Explode to one row per level whose span size, `2 ** level` slots, is at most `length`."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(length)) - 1))


def _span_index(slot: Column) -> Column:
    return F.call_function("shiftright", slot, F.col("level"))
