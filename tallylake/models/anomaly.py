"""Unsupervised anomaly scoring of transactions relative to their account.

Each transaction is compared with its account's baseline on five signals. The model is the
empirical distribution of each signal over the whole table, and the score is the sum of the
negative log upper-tail probabilities. See Li et al., "ECOD: Unsupervised Outlier Detection Using
Empirical Cumulative Distribution Functions" (2022).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.fields import device_id_or_null
from tallylake.functions.geo import AXES
from tallylake.functions.times import seconds_between
from tallylake.models.signals import (
    night_indicator,
    km_from_home,
    log_amount,
    with_location_vector,
)
from tallylake.operators.joins import lookup_join
from tallylake.operators.running import (
    count_before,
    next_row,
    previous_row,
    sum_before,
    sum_overall,
    with_running_measures,
)
from tallylake.silver.history import with_timeline_measures, seconds_since_previous
from tallylake.sources.scratch import Scratch, stored

_SIGNALS = ("amount", "haste", "night", "place", "device")
_LEVELS = 64
_LEVELS_PER_UNIT = 4
_MONTH_SECONDS = 30 * 86400


def score_anomalies(transactions: DataFrame, percent: int = 4) -> DataFrame:
    """Compute each `anomaly_score` and set `is_anomaly` for the top `percent` %, rounded up."""
    binned = stored(_discretise_signals(transactions))
    counts = np.zeros((len(_SIGNALS), _LEVELS), dtype=np.int64)
    histogram = (
        binned.select(F.posexplode(F.array(*_SIGNALS))).groupBy("pos", "col").count()
    )
    for signal_index, bin_index, count in histogram.collect():
        counts[signal_index, bin_index] = count
    total = int(counts[0].sum())
    tail_counts = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    neg_log_probs = np.log((total + 1) / (tail_counts + 1))
    score = sum(F.lit(neg_log_probs[i])[F.col(name)] for i, name in enumerate(_SIGNALS))
    scored = binned.select("transaction_id", "account_id", score.alias("anomaly_score"))
    with Scratch(transactions.sparkSession) as scratch:
        is_anomaly = _is_in_top_n(scored, -(-total * percent // 100), scratch)
    return scored.withColumn("is_anomaly", is_anomaly)


def _is_in_top_n(scored: DataFrame, n: int, scratch: Scratch) -> Column:
    """Build a top-`n` predicate from a score histogram, so only ties at the cutoff are ranked."""
    if not n:
        return F.lit(False)
    score = F.col("anomaly_score")
    rank = F.col("ahead")
    histogram = scratch.store(scored.groupBy((-score).alias("normality")).count())
    cumulative = with_running_measures(
        histogram, [], ["normality"], {"ahead": sum_before(F.col("count"))}
    )
    neg_cutoff, num_above = (
        cumulative.filter(rank < n).agg(F.max("normality"), F.max(rank)).first()
    )
    tied = scratch.store(scored.filter(score == -neg_cutoff).select("transaction_id"))
    ranked = with_running_measures(
        tied, [], ["transaction_id"], {"ahead": count_before()}
    )
    last_id = (
        ranked.filter(rank < n - num_above).agg(F.max("transaction_id")).first()[0]
    )
    return (score > -neg_cutoff) | (
        (score == -neg_cutoff) & (F.col("transaction_id") <= last_id)
    )


def _discretise_signals(transactions: DataFrame) -> DataFrame:
    """Map each signal to an integer bin on a log scale. Typical and null values go in bin 0."""
    row_count = F.col("rows")
    device_uses = F.col("device_uses")
    min_gap = F.least(
        seconds_since_previous(), seconds_between("event_ts", "next.event_ts")
    )
    signals = {
        "amount": F.abs(log_amount() - F.col("log_amounts") / row_count) - 0.75,
        "haste": F.log(_MONTH_SECONDS / row_count / (min_gap + 60)),
        "night": night_indicator()
        * F.log(row_count / F.greatest("nights", F.lit(1)))
        / 2,
        "place": F.log1p(km_from_home() / 1000),
        "device": F.log(F.col("all_device_uses") / row_count / device_uses) - 0.5,
    }
    bin_cols = [
        F.least(
            F.greatest(signals[name] * _LEVELS_PER_UNIT, F.lit(0)), F.lit(_LEVELS - 1)
        )
        .cast("int")
        .alias(name)
        for name in _SIGNALS
    ]
    return _with_account_baselines(transactions).select(
        "transaction_id", "account_id", *bin_cols
    )


def _with_account_baselines(transactions: DataFrame) -> DataFrame:
    """Add per-account baseline aggregates. The home location is weighted by device usage."""
    device_key = ["account_id", "device_id"]
    device_uses = (
        transactions.filter(device_id_or_null().isNotNull())
        .groupBy(*device_key)
        .agg(F.count("*").cast("double").alias("device_uses"))
    )
    weight = F.coalesce("device_uses", F.lit(1.0))
    measures = {
        "previous": previous_row("event_ts"),
        "next": next_row("event_ts"),
        "rows": sum_overall(F.lit(1)),
        "log_amounts": sum_overall(log_amount()),
        "nights": sum_overall(night_indicator()),
        "all_device_uses": sum_overall(weight),
        **{f"home_{axis}": sum_overall(weight * F.col(axis)) for axis in AXES},
    }
    enriched = with_location_vector(lookup_join(transactions, device_uses, device_key))
    return with_timeline_measures(enriched, measures, like=transactions)
