"""Behavioural account segmentation using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.models.signals import night_indicator, indicator, log_amount
from tallylake.session import run_concurrently
from tallylake.sources.scratch import stored

FEATURES = ("log_count", "mean_log_amount", "night_share", "transfer_share")

# A standard deviation below this is rounding error, so the feature is treated as constant.
_EPSILON = 1e-12


def segment_accounts(
    transactions: DataFrame, num_segments: int = 4, min_rows: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return the `FEATURES`, `segment` and centroid distance of accounts with at least `min_rows`.

    Distances use standardised features. The lowest-cost model of `num_runs` k-means runs is kept.
    """
    accounts = stored(_build_account_features(transactions, min_rows))
    scaled_features = _standardise_features(accounts)
    if not scaled_features:
        return accounts.withColumns(
            {"segment": F.lit(0), "centre_distance": F.lit(0.0)}
        )
    points = accounts.withColumn("point", F.array(*scaled_features))
    points = points.withColumn("features", array_to_vector("point"))
    estimators = [
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        points.sparkSession, [partial(est.fit, points) for est in estimators]
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )
    dims = range(len(scaled_features))
    point, centroid = F.col("point"), F.col("centre")
    centroids = clustered.groupBy("segment").agg(
        F.array(*(F.avg(point[dim]) for dim in dims)).alias("centre")
    )
    distance = F.sqrt(sum((point[dim] - centroid[dim]) ** 2 for dim in dims))
    # Safe to broadcast: there is only one centroid per segment.
    return clustered.join(F.broadcast(centroids), "segment").select(
        *accounts.columns, "segment", distance.alias("centre_distance")
    )


def _build_account_features(transactions: DataFrame, min_rows: int) -> DataFrame:
    return (
        transactions.groupBy("account_id")
        .agg(
            F.count("*").alias("rows"),
            F.log(F.count("*")).alias("log_count"),
            F.avg(log_amount()).alias("mean_log_amount"),
            F.avg(night_indicator()).alias("night_share"),
            F.avg(indicator(F.col("transaction_type") == "transfer")).alias(
                "transfer_share"
            ),
        )
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
    )


def _standardise_features(accounts: DataFrame) -> list[Column]:
    """Return z-score columns, skipping constant features since they do not affect distances."""
    stats = accounts.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
        if (stddev or 0) > _EPSILON
    ]
