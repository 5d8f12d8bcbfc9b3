"""Tests that sigma-clipped baselines match brute force and profile history merges are idempotent."""

from collections import defaultdict
from statistics import mean, stdev

from tallylake.profiles import versions
from tallylake.profiles.queries import clipped_account_baseline
from tallylake.schemas import PROFILE_VERSION
from tallylake.sources.dataset import load
from tests.builders import read_stored_rows, transaction, write_dataset
from tests.comparison import assert_same_rows


def clip(amounts):
    inliers, iterations = amounts, 0
    while len(inliers) > 1 and max(inliers) > (
        threshold := mean(inliers) + 3 * stdev(inliers)
    ):
        inliers, iterations = [
            amount for amount in inliers if amount <= threshold
        ], iterations + 1
    sigma = float(stdev(inliers)) if len(inliers) > 1 else None
    return (
        len(inliers),
        len(amounts) - len(inliers),
        iterations,
        float(mean(inliers)),
        max(inliers),
        sigma,
    )


def test_sigma_clipping_matches_reference_implementation(
    spark, tmp_path, awkward_dataset, at_either_size
):
    rows = read_stored_rows(awkward_dataset, "silver_transactions")
    skewed_amounts = [10, 11] * 20 + [20 * 4**power for power in range(12)]
    rows += [
        transaction(f"s{n}", n, amount, account_id="steep")
        for n, amount in enumerate(skewed_amounts)
    ]
    amounts_by_account = defaultdict(list)
    for row in rows:
        amounts_by_account[row["account_id"]].append(row["amount"])
    result_df = clipped_account_baseline(
        spark, write_dataset(tmp_path, silver_transactions=rows)
    )
    assert_same_rows(
        result_df.collect(),
        [(account, *clip(amounts)) for account, amounts in amounts_by_account.items()],
    )


def test_history_merge_is_idempotent(spark, tmp_path, awkward_dataset):
    initial_df = load(spark, awkward_dataset, "profile_history")
    history = versions.create_history(initial_df, str(tmp_path / "history"))
    states = []
    for _ in range(2):
        versions.merge_latest_snapshot(
            history, load(spark, awkward_dataset, "profile_snapshots")
        )
        states.append(history.read().select(*PROFILE_VERSION.names).collect())
    assert_same_rows(*states)
    assert (
        len({row.version_id for row in states[0]})
        == len(states[0])
        > initial_df.count()
    )
