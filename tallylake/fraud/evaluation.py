"""Evaluation of fraud rules and merchant risk against the producer's fraud labels."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.fields import is_labelled_fraud
from tallylake.functions.moments import Moments
from tallylake.functions.money import money_sum
from tallylake.functions.numbers import percent, safe_divide, sum_or_zero
from tallylake.operators.rows import union_by_name
from tallylake.silver import history
from tallylake.silver.enrich import with_merchant
from tallylake.sources.inline import from_rows, rows_literal

_THRESHOLD_SCHEMA = "sigmas double, min_history int"


def evaluate_rules(flagged_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix of each rule, alone and combined, over labelled transactions."""
    is_outlier = F.col("is_amount_outlier")
    is_distant = F.col("is_distant_location")
    rules = {
        "amount_outlier": is_outlier,
        "distant_location": is_distant,
        "either": is_outlier | is_distant,
        "both": is_outlier & is_distant,
    }
    outcomes_df = flagged_df.groupBy(is_outlier, is_distant, "is_fraud").agg(
        F.count("*").alias("rows"), money_sum().alias("amount")
    )
    is_fraud = F.col("is_fraud")
    rule_metrics = []
    for name, is_alert in rules.items():
        tp, fp, fn, tn = (
            sum_or_zero(F.when(condition, F.col("rows")))
            for condition in (
                is_alert & is_fraud,
                is_alert & ~is_fraud,
                ~is_alert & is_fraud,
                ~is_alert & ~is_fraud,
            )
        )
        rule_metrics.append(
            F.struct(
                F.lit(name).alias("rule_name"),
                tp.alias("true_positives"),
                fp.alias("false_positives"),
                fn.alias("false_negatives"),
                tn.alias("true_negatives"),
                safe_divide(tp, tp + fp).alias("precision_ratio"),
                safe_divide(tp, tp + fn).alias("recall_ratio"),
                money_sum(where=is_alert & is_fraud).alias("caught_amount"),
                money_sum(where=~is_alert & is_fraud).alias("missed_amount"),
            )
        )
    return outcomes_df.agg(F.array(*rule_metrics).alias("scores")).select(
        F.inline("scores")
    )


def backtest_thresholds(
    transactions: DataFrame,
    sigmas: Sequence[float] = (2, 2.5, 3, 4, 5),
    min_histories: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Compute the amount rule's alert volume and detected fraud for each pair of thresholds.

    Historical statistics are computed once. Only rows flagged at the lowest sigma threshold are
    evaluated against the full grid.
    """
    prior_moments = Moments.named("prior")
    amount = F.col("amount")
    grid = [
        (float(sigma), min_history)
        for sigma, min_history in product(sigmas, min_histories)
    ]
    alerts_df = (
        history.with_timeline_measures(transactions, history.prior_amount_moments())
        .filter(prior_moments.exceeded_by(amount, min(sigmas)))
        .select("*", F.inline(rows_literal(grid, _THRESHOLD_SCHEMA)))
        .filter(
            (prior_moments.count >= F.col("min_history"))
            & prior_moments.exceeded_by(amount, F.col("sigmas"))
        )
        .select("sigmas", "min_history", "account_id", "amount", "is_fraud")
    )
    grid_df = from_rows(transactions.sparkSession, grid, _THRESHOLD_SCHEMA)
    return (
        union_by_name(alerts_df, grid_df)
        .groupBy("sigmas", "min_history")
        .agg(
            F.count("amount").alias("flagged_count"),
            F.count_distinct("account_id").alias("flagged_accounts"),
            F.count_if("is_fraud").alias("caught_count"),
            money_sum(where=is_labelled_fraud()).alias("caught_amount"),
        )
    )


def compute_merchant_risk(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute each merchant's labelled fraud rate and its lift over the category's rate."""
    totals_df = transactions.groupBy("merchant").agg(
        F.count("*").alias("tx_count"),
        F.count_if("is_fraud").alias("fraud_count"),
        money_sum(where=is_labelled_fraud()).alias("fraud_amount"),
        F.count_distinct(F.when(is_labelled_fraud(), F.col("account_id"))).alias(
            "victim_count"
        ),
    )
    merchant_stats_df = with_merchant(totals_df, merchants)
    category_stats_df = merchant_stats_df.groupBy("merchant_category").agg(
        percent(F.sum("fraud_count"), F.sum("tx_count")).alias("category_fraud_pct")
    )
    fraud_pct = percent("fraud_count", "tx_count")
    return merchant_stats_df.join(category_stats_df, "merchant_category").select(
        "merchant",
        "merchant_category",
        "tx_count",
        "fraud_count",
        "fraud_amount",
        "victim_count",
        fraud_pct.alias("fraud_pct"),
        "category_fraud_pct",
        safe_divide(fraud_pct, "category_fraud_pct").alias("lift"),
    )
