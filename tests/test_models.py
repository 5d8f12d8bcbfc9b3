"""Tests for model quality on held-out data and for data leakage."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from tallylake.models import queries
from tallylake.models.segments import FEATURES
from tests.builders import (
    DAY,
    HOUR,
    column_by,
    collect_dicts,
    read_stored_rows,
    transaction,
    write_dataset,
)
from tests.plain import area_under_roc, log_loss

TRAINING_CUTOFF = datetime(2024, 12, 9, tzinfo=UTC)


@pytest.fixture(scope="module")
def silver(medium_dataset):
    return read_stored_rows(medium_dataset, "silver_transactions")


@pytest.fixture(scope="module")
def fraud_scores(spark, medium_dataset):
    return column_by(queries.fraud_classifier(spark, medium_dataset), "fraud_score")


def test_classifier_beats_baselines_on_holdout_set(silver, fraud_scores):
    labelled = [row for row in silver if row["is_fraud"] is not None]
    holdout = [row for row in labelled if row["event_ts"] >= TRAINING_CUTOFF]
    base_rate = np.mean(
        [row["is_fraud"] for row in labelled if row["event_ts"] < TRAINING_CUTOFF]
    )
    labels = [row["is_fraud"] for row in holdout]
    scores = [fraud_scores[row["transaction_id"]] for row in holdout]
    amount_auc = area_under_roc([row["amount"] for row in holdout], labels)
    assert area_under_roc(scores, labels) >= max(0.93, amount_auc)
    assert log_loss(scores, labels) < log_loss([base_rate] * len(labels), labels)


def test_fraud_scores_have_no_label_or_future_data_leakage(
    spark, tmp_path, silver, fraud_scores
):
    masked_rows = [
        {
            **row,
            "is_fraud": row["is_fraud"] if row["event_ts"] < TRAINING_CUTOFF else True,
        }
        for row in silver
        if row["event_ts"] < TRAINING_CUTOFF + timedelta(days=5)
    ]
    dataset = write_dataset(tmp_path, silver_transactions=masked_rows)
    scores = column_by(queries.fraud_classifier(spark, dataset), "fraud_score")
    assert scores and scores == pytest.approx(
        {tx_id: fraud_scores[tx_id] for tx_id in scores}
    )


@pytest.mark.parametrize(("label", "score"), [(True, 1.0), (False, 0.0), (None, 0.0)])
def test_classifier_predicts_base_rate_with_single_class(spark, tmp_path, label, score):
    rows = [transaction("old", -30 * DAY, is_fraud=label), transaction("new")]
    result_df = queries.fraud_classifier(
        spark, write_dataset(tmp_path, silver_transactions=rows)
    )
    assert column_by(result_df, "fraud_score") == {"new": score}


def test_edge_case_rows_get_valid_probabilities(spark, awkward_dataset, as_if_huge):
    result_df = queries.fraud_classifier(spark, awkward_dataset, "2024-12-21T06:00:00")
    scores = column_by(result_df, "fraud_score").values()
    assert scores and all(0 <= score <= 1 for score in scores)


def test_anomaly_scores_detect_fraud_without_labels(
    spark, tmp_path, medium_dataset, silver
):
    scores = column_by(queries.anomaly_scores(spark, medium_dataset), "anomaly_score")
    labels = {row["transaction_id"]: row["is_fraud"] for row in silver}
    labelled_ids = [tx_id for tx_id, label in labels.items() if label is not None]
    assert (
        area_under_roc(
            [*map(scores.get, labelled_ids)], [*map(labels.get, labelled_ids)]
        )
        >= 0.88
    )
    unlabelled = [{**row, "is_fraud": None} for row in silver]
    rescored_df = queries.anomaly_scores(
        spark, write_dataset(tmp_path, silver_transactions=unlabelled)
    )
    assert column_by(rescored_df, "anomaly_score") == scores


def test_exactly_the_top_four_percent_are_anomalies(spark, awkward_dataset, as_if_huge):
    rows = queries.anomaly_scores(spark, awkward_dataset).collect()
    assert len(rows) == len(read_stored_rows(awkward_dataset, "silver_transactions"))
    assert all(math.isfinite(row.anomaly_score) for row in rows)
    rows.sort(key=lambda row: (-row.anomaly_score, row.transaction_id))
    top_n = math.ceil(len(rows) / 25)
    assert [row.is_anomaly for row in rows] == [True] * top_n + [False] * (
        len(rows) - top_n
    )


def test_segments_converge_to_compact_clusters(spark, medium_dataset):
    accounts = queries.account_segments(spark, medium_dataset).toPandas()
    points, segments = (
        accounts[list(FEATURES)].to_numpy(),
        accounts["segment"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert accounts["centre_distance"].to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.98
    assert (assigned_distances**2).sum() <= 0.65 * (points**2).sum()


def test_segment_features_match_hand_computed_values(spark, tmp_path):
    time_offsets = (0, 6 * HOUR - 1, 6 * HOUR, 12 * HOUR, DAY - 1)
    rows = [transaction(n, seconds, 10**n) for n, seconds in enumerate(time_offsets)]
    rows[0]["transaction_type"], rows[1]["transaction_type"] = "transfer", "Transfer"
    result_df = queries.account_segments(
        spark, write_dataset(tmp_path, silver_transactions=rows)
    )
    assert result_df.select(*FEATURES).first() == pytest.approx(
        (math.log(5), math.log(100), 0.4, 0.2)
    )


def test_identical_accounts_share_a_segment(spark, tmp_path):
    rows = [transaction(n, amount="0.07", account_id=f"a{n % 3}") for n in range(14)]
    result_df = queries.account_segments(
        spark, write_dataset(tmp_path, silver_transactions=rows)
    )
    assert column_by(result_df, "centre_distance", "account_id") == {"a0": 0, "a1": 0}


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dataset, silver):
    counts = Counter(
        (row["category"], row["event_ts"].replace(minute=0, second=0, microsecond=0))
        for row in silver
    )
    rows = collect_dicts(queries.hourly_volume_forecast(spark, medium_dataset))
    actual, last_week = (
        np.array(
            [
                counts[row["category"], row["hour_start"] - timedelta(days)]
                for row in rows
            ]
        )
        for days in (0, 7)
    )
    forecast = np.array([row["forecast_count"] for row in rows])
    assert [row["actual_count"] for row in rows] == list(actual)
    assert ((forecast - actual) ** 2).mean() < ((last_week - actual) ** 2).mean()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_forecast_ignores_spikes_outages_sparse_history_and_future_data(
    spark, tmp_path
):
    daily_counts = {day: 20 for day in range(-39, -4)} | {-20: 300, -12: 5, -3: 999}
    daily_counts |= {day: 1 for day in range(-120, -39)}
    rows = [
        transaction(f"{day}/{n}", day * DAY + 9 * HOUR)
        for day, count in daily_counts.items()
        for n in range(count)
    ]
    result_df = queries.hourly_volume_forecast(
        spark, write_dataset(tmp_path, silver_transactions=rows)
    )
    nonzero_forecasts = [
        row for row in collect_dicts(result_df) if row["forecast_count"]
    ]
    assert {(row["category"], row["hour_start"].hour) for row in nonzero_forecasts} == {
        ("food", 9)
    }
    assert [row["forecast_count"] for row in nonzero_forecasts] == pytest.approx(
        [20] * 7
    )
