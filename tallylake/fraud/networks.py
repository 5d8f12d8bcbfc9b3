"""Graph analysis of accounts linked by shared devices.

All three analyses use the bipartite account-device graph. A device used by a million accounts
produces a million edges, avoiding a quadratic number of account-to-account pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.fields import device_id_or_null
from tallylake.functions.numbers import safe_divide
from tallylake.operators.components import find_connected_components
from tallylake.operators.joins import lookup_join
from tallylake.operators.rows import union_by_name
from tallylake.operators.skew import Salts
from tallylake.sources.scratch import Scratch, stored

# Materialize scores every N iterations to limit plan depth and recomputation after executor loss.
_CHECKPOINT_INTERVAL = 2


def find_account_rings(transactions: DataFrame) -> DataFrame:
    """Assign each account to a ring: its connected component in the shared-device graph."""
    with Scratch(transactions.sparkSession) as scratch:
        usage_df = scratch.store(_aggregate_device_usage(transactions))
        edges_df = _build_account_device_pairs(usage_df).withColumnsRenamed(
            {"account_id": "node", "lowest_account": "lower"}
        )
        # Linking a device's accounts to the one with the lowest id connects them all. The device
        # is also attributed to that account, so it is counted only once.
        is_lowest = F.col("node") == F.col("lower")
        components_df = find_connected_components(edges_df.filter(~is_lowest), scratch)
        combined_df = union_by_name(
            usage_df.select("account_id", "fraud_count"),
            edges_df.filter(is_lowest).select(
                F.col("node").alias("account_id"), "device_id"
            ),
            components_df.withColumnRenamed("node", "account_id"),
        )
        members_df = stored(
            combined_df.groupBy("account_id").agg(
                F.coalesce(F.min("lower"), F.col("account_id")).alias("ring_id"),
                F.count("device_id").alias("device_count"),
                F.sum("fraud_count").alias("fraud_count"),
            )
        )
    ring_totals_df = members_df.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"),
        F.sum("device_count").alias("ring_devices"),
        F.sum("fraud_count").alias("ring_fraud_count"),
    )
    account_rings_df = lookup_join(
        members_df.select("account_id", "ring_id"), ring_totals_df, ["ring_id"]
    )
    return account_rings_df.select("account_id", *ring_totals_df.columns)


def compute_fraud_exposure(transactions: DataFrame) -> DataFrame:
    """Find each account's minimum shared-device `hops` to labelled fraud and its `nearest_source`.

    Uses multi-source breadth-first search. A device's edges are dropped once it is visited, so each
    hop joins fewer edges and only needs to exclude accounts in the previous frontier.
    """
    usage_df = stored(_aggregate_device_usage(transactions))
    accounts_df = usage_df.groupBy("account_id").agg(
        F.sum("fraud_count").alias("fraud_count")
    )
    sources_df = accounts_df.filter(F.col("fraud_count") > 0).select(
        "account_id",
        F.col("account_id").alias("nearest_source"),
        F.lit(0).alias("hops"),
    )
    nearest_source = F.min("nearest_source").alias("nearest_source")
    frontiers = [sources_df]
    with Scratch(transactions.sparkSession) as scratch:
        edges_df = scratch.store(
            _build_account_device_pairs(usage_df)
            .filter("is_shared")
            .select("account_id", "device_id")
        )
        account_salts, device_salts = (
            Salts.plan(edges_df, [key]) for key in ("account_id", "device_id")
        )
        while True:
            exposed_devices_df = (
                account_salts.join(edges_df, frontiers[-1], "inner")
                .groupBy("device_id")
                .agg(nearest_source)
            )
            marked_edges_df = scratch.store(
                device_salts.join(edges_df, exposed_devices_df)
            )
            edges_df = marked_edges_df.filter(F.isnull("nearest_source")).drop(
                "nearest_source"
            )
            reached_df = (
                marked_edges_df.dropna(subset="nearest_source")
                .groupBy("account_id")
                .agg(nearest_source)
            )
            unvisited_df = reached_df.join(frontiers[-1], "account_id", "left_anti")
            frontier_df = stored(unvisited_df.withColumn("hops", F.lit(len(frontiers))))
            if frontier_df.isEmpty():
                break
            frontiers.append(frontier_df)
    exposure_df = accounts_df.join(union_by_name(*frontiers), "account_id", "left")
    return exposure_df.select("account_id", "hops", "nearest_source")


def propagate_risk(
    transactions: DataFrame, num_iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate each account's labelled fraud rate to the accounts that share its devices.

    In each iteration, a device's score is the mean score of its accounts. An account's score is
    `damping` times the mean score of its devices plus `1 - damping` times its own fraud rate.
    Accounts with no shared devices keep their own rate and are excluded from the iterations.
    """
    with Scratch(transactions.sparkSession) as scratch:
        usage_df = scratch.store(_aggregate_device_usage(transactions))
        accounts_df = usage_df.groupBy("account_id").agg(
            F.count("device_id").alias("device_count"),
            safe_divide(F.sum("fraud_count"), F.sum("tx_count")).alias("own_rate"),
        )
        edges_df = _build_weighted_edges(usage_df)
        linked_accounts_df = (
            edges_df.filter("is_shared").select("account_id").distinct()
        )
        account_salts = Salts.plan(usage_df, ["account_id"])
        edges_df = scratch.store(
            account_salts.join(
                edges_df, accounts_df.join(linked_accounts_df, "account_id"), "inner"
            )
        )
        device_salts = Salts.plan(edges_df, ["device"])
        mean_device_score = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
        next_score = (1 - damping) * F.first("own_rate") + damping * mean_device_score
        scores_df = accounts_df.select("account_id", F.col("own_rate").alias("score"))
        for iteration in range(1, num_iterations + 1):
            account_contribs_df = account_salts.join(edges_df, scores_df, "inner")
            device_scores_df = account_contribs_df.groupBy("device").agg(
                F.avg("score").alias("value")
            )
            device_contribs_df = device_salts.join(edges_df, device_scores_df, "inner")
            scores_df = device_contribs_df.groupBy("account_id").agg(
                next_score.alias("score")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0:
                scores_df = scratch.store(scores_df)
        risk_score = F.least(F.coalesce("score", "own_rate"), F.lit(1.0)).alias(
            "risk_score"
        )
        return stored(
            accounts_df.join(scores_df, "account_id", "left").select(
                *accounts_df.columns, risk_score
            )
        )


def _build_weighted_edges(usage_df: DataFrame) -> DataFrame:
    """Build each account's edges: one per shared device and one for all its private devices.

    A private device's score always equals its account's, so an account's private devices can be
    collapsed into a single edge whose `weight` is their count.
    """
    device_key = F.when(
        F.col("is_shared"), F.concat(F.lit("shared:"), "device_id")
    ).otherwise(F.concat(F.lit("private:"), "account_id"))
    return (
        _build_account_device_pairs(usage_df)
        .groupBy("account_id", device_key.alias("device"), "is_shared")
        .agg(F.count("*").alias("weight"))
    )


def _aggregate_device_usage(transactions: DataFrame) -> DataFrame:
    """Count transactions and labelled frauds per account and device; null means no device."""
    return transactions.groupBy(
        "account_id", device_id_or_null().alias("device_id")
    ).agg(F.count("*").alias("tx_count"), F.count_if("is_fraud").alias("fraud_count"))


def _build_account_device_pairs(usage_df: DataFrame) -> DataFrame:
    """Return account-device pairs with each device's `is_shared` flag and `lowest_account`."""
    pairs_df = usage_df.dropna(subset="device_id").select("account_id", "device_id")
    devices_df = pairs_df.groupBy("device_id").agg(
        (F.count("*") > 1).alias("is_shared"),
        F.min("account_id").alias("lowest_account"),
    )
    return lookup_join(pairs_df, devices_df, ["device_id"], "inner")
