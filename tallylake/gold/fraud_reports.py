"""Fraud reports built from the output of `FraudRules.flag`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.fraud.rules import suspicious
from tallylake.functions.money import money_sum, volume_aggregates
from tallylake.functions.numbers import percent
from tallylake.silver.history import with_event_date


def fraud_cases(flagged_df: DataFrame) -> DataFrame:
    """Return suspicious transactions with the rules that each one triggered."""
    triggered_rules = [
        F.when(F.col(f"is_{rule}"), rule)
        for rule in ("amount_outlier", "distant_location")
    ]
    return with_event_date(suspicious(flagged_df)).select(
        "transaction_id",
        "account_id",
        "event_ts",
        "event_date",
        "amount",
        "merchant",
        "seconds_since_last",
        "km_from_last",
        F.concat_ws(",", *triggered_rules).alias("reasons"),
        "is_fraud",
    )


def compute_fraud_rates(flagged_df: DataFrame) -> DataFrame:
    """Compute the count, amount and rate of detected and labelled fraud per event date and category."""
    metrics = []
    for prefix, flag in (
        ("suspicious", F.col("is_suspicious")),
        ("labelled", F.col("is_fraud")),
    ):
        metrics += [
            F.count_if(flag).alias(f"{prefix}_count"),
            money_sum(where=flag).alias(f"{prefix}_amount"),
            percent(F.count_if(flag), F.count("*")).alias(f"{prefix}_pct"),
        ]
    return (
        with_event_date(flagged_df)
        .groupBy("event_date", "category")
        .agg(*volume_aggregates(), *metrics)
    )
