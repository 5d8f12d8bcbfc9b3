"""Logistic regression fraud classifier trained on labelled historical transactions."""

from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.fields import device_id_or_null
from tallylake.functions.geo import AXES
from tallylake.functions.times import seconds_between
from tallylake.models.signals import (
    night_indicator,
    indicator,
    km_from_home,
    log_amount,
    with_location_vector,
)
from tallylake.operators.joins import lookup_join
from tallylake.operators.running import count_before, previous_row, sum_before
from tallylake.silver.history import (
    with_timeline_measures,
    km_from_previous,
    seconds_since_previous,
)
from tallylake.sources.files import HadoopPath

# Piecewise-linear knots: the values of each signal at which the model's slope may change.
_KNOTS = {
    "size": (0.7, 1.1, 2.7, 3.0, 3.3, 3.7),
    "previous_size": (0.7, 1.1, 2.7, 3.3),
    "above_usual": (-3, -1.5, 1.5, 3, 4),
    "experience": (0, 1, 2, 3),
    "pause": (1, 3, 4),
    "away": (2, 3, 4),
}


def with_signals(transactions: DataFrame) -> DataFrame:
    """Return IDs, event time, label and a `signals` struct free of look-ahead and label leakage."""
    device_key = ["account_id", "device_id"]
    device_first_seen = (
        transactions.filter(device_id_or_null().isNotNull())
        .groupBy(*device_key)
        .agg(F.min("event_ts").alias("device_since"))
    )
    measures = {
        "previous": previous_row("event_ts", "lat", "lon", "amount"),
        "earlier": count_before(),
        "earlier_log_amounts": sum_before(log_amount()),
        **{f"home_{axis}": sum_before(F.col(axis)) for axis in AXES},
    }
    enriched = with_location_vector(
        lookup_join(transactions, device_first_seen, device_key)
    )
    history = with_timeline_measures(enriched, measures, like=transactions)
    return history.select(
        "transaction_id", "account_id", "event_ts", "is_fraud", _build_signals()
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a model on the labelled rows from `with_signals` and save it to a new path.

    If either class is missing, fitting is skipped and only the fraud rate is saved.
    """
    labelled = examples.dropna(subset="is_fraud").select(
        _build_features().alias("features"), indicator(F.col("is_fraud")).alias("label")
    )
    fraud_rate = labelled.agg(F.avg("label")).first()[0] or 0.0
    if 0 < fraud_rate < 1:
        LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled).save(
            f"{model_path}/regression"
        )
    _summary_location(examples, model_path).create_json({"fraud_share": fraud_rate})


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model to `with_signals` output, replacing `signals` with `fraud_score`."""
    fraud_rate = _summary_location(examples, model_path).read_json()["fraud_share"]
    base_cols = [name for name in examples.columns if name != "signals"]
    if fraud_rate in (0, 1):
        return examples.select(*base_cols, F.lit(fraud_rate).alias("fraud_score"))
    model = LogisticRegressionModel.load(f"{model_path}/regression")
    scored = model.transform(examples.withColumn("features", _build_features()))
    return scored.select(
        *base_cols, vector_to_array(F.col("probability"))[1].alias("fraud_score")
    )


def _summary_location(examples: DataFrame, model_path: str) -> HadoopPath:
    return HadoopPath(examples.sparkSession, f"{model_path}/summary.json")


def _build_signals() -> Column:
    """Build the per-transaction `signals` struct, log-transforming skewed quantities."""
    signals = {
        "size": F.log10("amount"),
        "previous_size": F.log10("previous.amount"),
        "above_usual": log_amount() - F.try_divide("earlier_log_amounts", "earlier"),
        "experience": F.log10(F.col("earlier") + 1),
        "pause": F.log10(seconds_since_previous() + 1),
        "away": F.log10(km_from_home() + 1),
        "jump": F.log10(km_from_previous() + 1),
        "new_device": indicator(seconds_between("device_since", "event_ts") < 3600),
        "night": night_indicator(),
        "transfer": indicator(F.col("transaction_type") == "transfer"),
    }
    return F.struct(*(value.alias(name) for name, value in signals.items())).alias(
        "signals"
    )


def _build_features() -> Column:
    """Build the feature vector: ramps to capture non-linearity, interaction terms and flags."""
    signals = F.col("signals")
    ramps = [
        _ramp(signals[name], *bounds)
        for name in _KNOTS
        for bounds in pairwise(_KNOTS[name])
    ]
    interactions = [
        indicator((signals["jump"] > 2.5) & (signals["pause"] < 3.5)),
        signals["new_device"] * F.least(signals["experience"], F.lit(1.5)),
        signals["new_device"] * indicator(signals["away"] > 2.5),
    ]
    flags = [signals[name] for name in ("new_device", "night", "transfer")]
    return array_to_vector(F.array(*ramps, *interactions, *flags))


def _ramp(value: Column, low: float, high: float) -> Column:
    """Scale `value` linearly from [`low`, `high`] to [-1, 1] and clip it. Null maps to 0."""
    scaled = F.coalesce((2 * value - (low + high)) / (high - low), F.lit(0.0))
    return F.greatest(F.least(scaled, F.lit(1.0)), F.lit(-1.0))
