"""Tests for Gold publishing and the error bounds of approximate aggregations."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from functools import partial
from itertools import starmap
from random import Random

import pytest

from tallylake.errors import CheckFailed
from tallylake.gold import queries, refresh
from tallylake.gold.volume import daily_volume
from tallylake.profiles.accounts import account_profiles
from tallylake.schemas import SILVER_CHANGE
from tallylake.silver.store import Silver
from tallylake.sources.tables import Table
from tests.builders import (
    DAY,
    add_parquet_file,
    change,
    make_bronze_row,
    collect_dicts,
    make_df,
    record,
    rewritten_partitions,
    read_stored_rows,
    transaction,
    write_dataset,
)
from tests.comparison import assert_same_rows


def test_gold_is_not_published_when_reconciliation_fails(spark, tmp_path, monkeypatch):
    silver = add_parquet_file(tmp_path / "silver", [transaction("a")])
    gold = str(tmp_path / "gold")

    def get_coverage_counts():
        tables = {
            name: spark.read.parquet(f"{gold}/{name}") for name in refresh.GOLD_TABLES
        }
        return [row.tx_count for row in refresh.compute_coverage(tables).collect()]

    refresh.refresh_gold(spark, silver, gold)
    add_parquet_file(tmp_path / "silver", [transaction("b", DAY)])
    with monkeypatch.context() as patch, pytest.raises(CheckFailed):
        patch.setattr(
            refresh, "account_profiles", lambda df, _: account_profiles(df.limit(1))
        )
        refresh.refresh_gold(spark, silver, gold)
    assert get_coverage_counts() == [1, 1, 1, 1, 1, 0]
    refresh.refresh_gold(spark, silver, gold)
    assert get_coverage_counts() == [2, 2, 2, 2, 2, 0]


def test_incremental_refresh_matches_rebuild_and_skips_unchanged_dates(
    spark, tmp_path, monkeypatch
):
    def make_travel_pair(day):
        return transaction(f"here{day}", day * DAY), transaction(
            f"far{day}", day * DAY + 9, lon=90
        )

    silver = Silver(spark, str(tmp_path / "silver")).build(
        make_df(spark, [*make_travel_pair(0), *make_travel_pair(5)])
    )
    run_refresh = partial(
        refresh.refresh_changes, spark, silver.table.path, str(tmp_path / "gold")
    )
    fingerprints_before = run_refresh().tables["fraud_cases"].fingerprints()
    changes = [
        "here5",
        "far5",
        *make_travel_pair(9),
        transaction("late", -DAY, account_id="B", category="bills"),
    ]
    silver.apply_changes(
        make_df(spark, starmap(change, enumerate(changes)), SILVER_CHANGE)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh.Gold, "_remember", lambda *_: 1 / 0)
        run_refresh()
    gold = run_refresh()
    rebuilt = refresh.Gold(spark, str(tmp_path / "rebuilt"))
    rebuilt.rebuild(silver.read())
    for name, table in gold.tables.items():
        assert_same_rows(table.read().collect(), rebuilt.tables[name].read().collect())
    partitions = rewritten_partitions(gold.tables["fraud_cases"], fingerprints_before)
    assert partitions == {"event_date=2024-12-25", "event_date=2024-12-29"}
    fingerprints = {name: table.fingerprints() for name, table in gold.tables.items()}
    assert {
        name: table.fingerprints() for name, table in run_refresh().tables.items()
    } == fingerprints
    runs = (
        spark.read.parquet(str(tmp_path / "gold/job_runs")).orderBy("run_id").collect()
    )
    assert [run.status for run in runs] == [
        "succeeded",
        "failed",
        "succeeded",
        "skipped",
    ]


def test_late_rows_overwrite_only_affected_partitions(spark, tmp_path):
    initial_df = make_df(spark, [transaction("a"), transaction("b", DAY)])
    late_df = make_df(spark, [transaction("c", DAY)])
    gold = Table(spark, str(tmp_path / "gold"), ["event_date"]).replace(
        daily_volume(initial_df)
    )
    fingerprints_before = gold.fingerprints()
    refresh.refresh_dates(gold, initial_df.union(late_df), late_df, daily_volume)
    assert rewritten_partitions(gold, fingerprints_before) == {"event_date=2024-12-21"}
    assert [row.tx_count for row in gold.read().orderBy("event_date").collect()] == [
        1,
        2,
    ]


@pytest.fixture(scope="module", params=["crowded", "awkward"])
def dataset(request, tmp_path_factory, awkward_dataset):
    """Return a dataset with edge-case rows or with groups large enough to make sketches lossy."""
    if request.param == "awkward":
        return awkward_dataset
    rng, silver, bronze = Random(4), [], []
    for n in range(60_000):
        id_fields = {
            "account_id": rng.choice(["", f"a{rng.randrange(30_000)}", f"b{n % 170}"]),
            "device_id": f"d{rng.randrange(20_000)}",
        }
        amount = Decimal(rng.randrange(1, 10**7)) / 100
        silver.append(
            transaction(n, rng.choice([0, 6, 7, 29, 30]) * DAY, amount, **id_fields)
        )
        bronze.append(
            make_bronze_row(
                record(str(n), merchant=None if n % 997 else f"m{n}", **id_fields)
            )
        )
    silver.append(
        transaction("top", 0, "9999999999999999.99", account_id="top", category="top")
    )
    for n, amount in enumerate(
        [1, *(f"1234567890123456.7{digit}" for digit in range(9)), 9e15]
    ):
        silver.append(
            transaction(f"huge{n}", 0, amount, account_id="huge", category="huge")
        )
    dataset_dir = tmp_path_factory.mktemp("crowded")
    return write_dataset(
        dataset_dir, silver_transactions=silver, bronze_transactions=bronze
    )


def group_rows_by(dataset, key_fn):
    groups = defaultdict(list)
    for row in read_stored_rows(dataset, "silver_transactions"):
        groups[key_fn(row)].append(row)
    return groups


def assert_quantile_within_error(estimate, rows, quantile, rank_error):
    amounts = [row["amount"] for row in rows]
    assert estimate in amounts
    assert sum(amount < estimate for amount in amounts) <= (
        quantile + rank_error
    ) * len(amounts)
    assert sum(amount <= estimate for amount in amounts) >= (
        quantile - rank_error
    ) * len(amounts)


def test_account_quantiles_are_within_rank_error(spark, dataset):
    groups = group_rows_by(dataset, lambda row: row["account_id"])
    for actual in queries.approx_account_median(spark, dataset).collect():
        rows = groups.pop(actual.account_id)
        assert actual.tx_count == len(rows)
        assert_quantile_within_error(actual.median_amount, rows, 0.5, 0.01)
        assert_quantile_within_error(actual.p95_amount, rows, 0.95, 0.01)
    assert not groups


def test_category_quantiles_are_within_rank_error(spark, dataset):
    labels = {True: "fraud", False: "normal", None: "unlabelled"}
    groups = group_rows_by(
        dataset, lambda row: (row["category"], labels[row["is_fraud"]])
    )
    for actual in queries.approx_amount_percentiles(spark, dataset).collect():
        rows = groups.pop((actual.category, actual.label))
        for percentile in (50, 90, 99):
            assert_quantile_within_error(
                actual[f"p{percentile}"], rows, percentile / 100, 0.001
            )
    assert not groups


def test_active_account_estimates_are_within_five_percent(spark, dataset):
    rows_by_date = group_rows_by(dataset, lambda row: row["event_ts"].date())
    estimates = collect_dicts(queries.approx_active_accounts(spark, dataset))
    assert {estimate["event_date"] for estimate in estimates} == set(rows_by_date)
    for estimate in estimates:
        day = estimate["event_date"]
        exact = {
            "devices_1d": len(
                {row["device_id"] for row in rows_by_date[day]} - {None, ""}
            )
        }
        for window_days in (1, 7, 30):
            rows = (
                row
                for lag in range(window_days)
                for row in rows_by_date[day - timedelta(lag)]
            )
            exact[f"accounts_{window_days}d"] = len({row["account_id"] for row in rows})
        assert estimate["tx_count"] == len(rows_by_date[day])
        assert {name: estimate[name] for name in exact} == pytest.approx(
            exact, rel=0.05
        )


def test_heavy_hitters_are_found_and_counted_exactly(spark, dataset):
    rows = read_stored_rows(dataset, "bronze_transactions")
    expected = set()
    for field in ("account_id", "merchant", "device_id"):
        counts = Counter(row[field] for row in rows if row[field] is not None)
        total = counts.total()
        expected |= {
            (field, value, n, total) for value, n in counts.items() if 500 * n >= total
        }
    assert set(queries.approx_heavy_hitters(spark, dataset).collect()) == expected
