"""Queries that train and apply models on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import utc_timestamp_literal
from tallylake.models import classifier
from tallylake.models.anomaly import score_anomalies
from tallylake.models.forecast import forecast_week
from tallylake.models.segments import segment_accounts
from tallylake.sources.dataset import load_silver
from tallylake.sources.scratch import stored, new_scratch_path


def fraud_classifier(
    spark: SparkSession, dataset: str, trained_until: str = "2024-12-09T00:00:00"
) -> DataFrame:
    """Train and save a fraud model on transactions before `trained_until`, then score the rest."""
    examples = stored(classifier.with_signals(load_silver(spark, dataset)))
    model_path = new_scratch_path(spark, "model")
    is_train = F.col("event_ts") < utc_timestamp_literal(trained_until)
    classifier.train(examples.filter(is_train), model_path)
    return classifier.score(examples.filter(~is_train), model_path).drop("event_ts")


def anomaly_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction relative to its account."""
    return score_anomalies(load_silver(spark, dataset))


def account_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster accounts into four segments by activity, spend, night-time usage and transfers."""
    return segment_accounts(load_silver(spark, dataset))


def hourly_volume_forecast(
    spark: SparkSession, dataset: str, start: str = "2024-12-16T00:00:00"
) -> DataFrame:
    """Forecast one week of hourly volume per category, alongside the actual counts."""
    return forecast_week(load_silver(spark, dataset), start)
