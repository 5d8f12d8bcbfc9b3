"""Tests for the Bronze-to-Silver batch transform and merges into the Silver table."""

import pytest

from tallylake import schemas
from tallylake.session import overriding
from tallylake.silver.changes import as_of_timestamp, as_of_version
from tallylake.silver.store import MIN_BULK_ROWS_CONF, Silver
from tallylake.silver.transform import RowCounts, rebuild_silver
from tests.builders import (
    DAY,
    add_parquet_file,
    at,
    change,
    column_by,
    make_bronze_row,
    make_df,
    record,
    rewritten_partitions,
    transaction,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def silver(spark, tmp_path):
    rows = [
        transaction("a", 0, 10, account_id="C"),
        transaction("b", DAY, 20, account_id="B"),
    ]
    return Silver(spark, str(tmp_path / "silver")).build(make_df(spark, rows))


@pytest.fixture
def deliveries():
    payloads = [
        record("b", 2 * DAY, 25),
        record("c", 2 * DAY, 30),
        record("c", 2 * DAY, 35),
    ]
    payloads.append(record("a", 0, -1))
    return [
        make_bronze_row(payload, arrival_time)
        for arrival_time, payload in enumerate(payloads)
    ]


def read_parquet_amounts(silver):
    return column_by(silver.spark.read.parquet(silver.table.path), "amount")


def test_rebuild_row_counts_reconcile_with_bronze(tmp_path, silver, deliveries):
    early_invalid_row = make_bronze_row(record("c", amount=None), arrived=-1)
    bronze_path = add_parquet_file(
        tmp_path / "bronze", [early_invalid_row, *deliveries], schemas.BRONZE
    )
    counts = rebuild_silver(bronze_path, silver)
    assert counts == RowCounts(read=5, rejected=2, repeated=1, kept=2)
    assert column_by(silver.row_counts.read(), "row_count", "outcome") == vars(counts)
    assert read_parquet_amounts(silver) == {"b": 25, "c": 30}


def test_upsert_moves_row_between_dates_and_rewrites_only_affected_partitions(
    spark, silver, deliveries
):
    bronze_df = make_df(spark, deliveries, schemas.BRONZE)
    fingerprints_before = silver.table.fingerprints()
    for _ in range(2):
        silver.upsert(bronze_df)
        assert read_parquet_amounts(silver) == {"a": 10, "b": 25, "c": 35}
    assert rewritten_partitions(silver.table, fingerprints_before) == {
        "event_date=2024-12-21",
        "event_date=2024-12-22",
    }


def test_delete_can_empty_partition_and_counts_deleted_rows_once(spark, silver):
    requests_df = make_df(
        spark, [{"request_id": 1, "account_id": "B"}], schemas.DELETE_REQUEST
    )
    fingerprints_before = silver.table.fingerprints()
    assert [silver.delete_requested(requests_df) for _ in range(2)] == [1, 0]
    assert sorted(row.row_count for row in silver.row_counts.read().collect()) == [0, 1]
    assert rewritten_partitions(silver.table, fingerprints_before) == {
        "event_date=2024-12-21"
    }
    assert read_parquet_amounts(silver) == {"a": 10}


def test_bulk_merge_matches_small_batch_merge(spark, tmp_path, at_either_size):
    def make_row(n, **overrides):
        account_id = "hot" if n % 4 == 0 else f"a{n % 150}"
        return transaction(
            n, n * 400, 1 + n * n % 97, **{"account_id": account_id, **overrides}
        )

    rows = [
        *map(make_row, range(900)),
        transaction("apart", 9 * DAY, account_id="quiet"),
    ]
    updated_rows = [
        make_row(n, account_id=f"a{n % 50}", lon=90.0) for n in range(0, 900, 9)
    ]
    change_feed = [*updated_rows, *map(make_row, range(900, 930)), "1", "2", "absent"]
    changes_df = make_df(
        spark,
        [change(*entry) for entry in enumerate(change_feed)],
        schemas.SILVER_CHANGE,
    )
    results = []
    for min_bulk_rows in ("1", "1000000"):
        with overriding(spark, {MIN_BULK_ROWS_CONF: min_bulk_rows}):
            silver = Silver(spark, str(tmp_path / min_bulk_rows)).build(
                make_df(spark, rows)
            )
            fingerprints_before = silver.table.fingerprints()
            silver.apply_changes(changes_df)
        assert "event_date=2024-12-29" not in rewritten_partitions(
            silver.table, fingerprints_before
        )
        results.append(silver.read().drop("merge_id").collect())
    assert_same_rows(*results)
    assert len(results[0]) == 929


def test_time_travel_by_version_and_timestamp(spark):
    base_df = make_df(spark, [transaction("a", amount=1)])
    changes = [
        transaction(
            "a",
            amount=n,
            change_id=n,
            commit_version=n,
            committed_at=at(n),
            op="upsert",
        )
        for n in (2, 3)
    ]
    changes_df = make_df(spark, changes, schemas.SILVER_CHANGE)
    assert as_of_version(base_df, changes_df, 2).first().amount == 2
    assert (
        as_of_timestamp(base_df, changes_df, "2024-12-20T00:00:01").first().amount == 1
    )
    assert (
        as_of_timestamp(base_df, changes_df, "2024-12-20T00:00:03").first().amount == 3
    )
