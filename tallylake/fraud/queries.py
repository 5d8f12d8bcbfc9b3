"""Fraud analysis queries that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.fraud import evaluation, networks, patterns
from tallylake.fraud.rules import DEFAULT_RULES
from tallylake.fraud.travel import find_travel_conflicts
from tallylake.functions.moments import Moments
from tallylake.silver import history
from tallylake.sources.dataset import load, load_silver


def amount_outliers(spark: SparkSession, dataset: str) -> DataFrame:
    """Flag outliers using the mean and standard deviation of each account's prior amounts."""
    prior = Moments.named("prior")
    return history.with_timeline_measures(
        load_silver(spark, dataset), history.prior_amount_moments()
    ).select(
        "transaction_id",
        "account_id",
        "amount",
        "prior_count",
        prior.mean.alias("prior_avg"),
        prior.stddev.alias("prior_stddev"),
        DEFAULT_RULES.is_amount_outlier().alias("is_amount_outlier"),
    )


def distant_location(spark: SparkSession, dataset: str) -> DataFrame:
    """Flag impossible travel using the distance and time since the previous transaction."""
    history_df = history.with_timeline_measures(
        load_silver(spark, dataset), history.previous_event()
    )
    return DEFAULT_RULES.assess_location(history_df).select(
        "transaction_id",
        "account_id",
        "seconds_since_last",
        "km_from_last",
        "is_distant_location",
    )


def distant_location_any_recent(spark: SparkSession, dataset: str) -> DataFrame:
    """Find transactions too far from at least one on the same account in the prior 30 minutes."""
    return find_travel_conflicts(load_silver(spark, dataset))


def rule_effectiveness(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute precision, recall and detected fraud amount for each rule and for both combined."""
    return evaluation.evaluate_rules(DEFAULT_RULES.flag(load_silver(spark, dataset)))


def outlier_threshold_backtest(spark: SparkSession, dataset: str) -> DataFrame:
    """Backtest the amount outlier rule with 15 threshold combinations."""
    results = evaluation.backtest_thresholds(load_silver(spark, dataset))
    return results.withColumn("sigmas", F.col("sigmas").cast("decimal(2,1)"))


def merchant_fraud_risk(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare each merchant's labelled fraud rate with the rate for its merchant category."""
    return evaluation.compute_merchant_risk(
        load_silver(spark, dataset), load(spark, dataset, "merchants")
    )


def velocity_bursts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row per burst of rapid transactions on an account."""
    return patterns.detect_bursts(load_silver(spark, dataset))


def repeated_charges(spark: SparkSession, dataset: str) -> DataFrame:
    """Find likely duplicate charges, which deduplication misses because their IDs differ."""
    return patterns.detect_duplicate_charges(load_silver(spark, dataset))


def new_device_use(spark: SparkSession, dataset: str) -> DataFrame:
    """Find each account's first use of a new device, with the count of accounts that used it before."""
    return patterns.detect_new_devices(load_silver(spark, dataset))


def device_rings(spark: SparkSession, dataset: str) -> DataFrame:
    """Find groups of accounts connected by shared devices and summarize their labelled fraud."""
    return networks.find_account_rings(load_silver(spark, dataset))


def fraud_exposure_hops(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the shared-device hops from each account to labelled fraud."""
    return networks.compute_fraud_exposure(load_silver(spark, dataset))


def fraud_risk_propagation(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each account for review using its own fraud rate and that of its shared-device neighbours."""
    return networks.propagate_risk(load_silver(spark, dataset))
