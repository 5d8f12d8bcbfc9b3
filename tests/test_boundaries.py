"""Test query boundary conditions with hand-computed cases on both sides of each threshold."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tallylake.catalog import all_queries
from tests.builders import (
    DAY,
    HOUR,
    START,
    at,
    change,
    make_bronze_row,
    message,
    record,
    transaction,
    write_dataset,
)
from tests.comparison import assert_same_rows, to_tuples

ONE_MICROSECOND = 1e-6


@pytest.fixture
def check(spark, tmp_path, at_either_size):
    def assert_query_result(query_name, columns, expected, where="true", **tables):
        result_df = all_queries()[query_name](
            spark, write_dataset(tmp_path, **tables)
        ).filter(where)
        assert_same_rows(to_tuples(result_df[columns.split()].toArrow()), expected)

    return assert_query_result


def version(version_id, start, end, **fields):
    interval = {"valid_from": at(start), "valid_to": None if end is None else at(end)}
    return (
        {"version_id": version_id, "account_id": "A", "is_current": end is None}
        | interval
        | fields
    )


def test_consumer_lag_uses_latest_commit_after_offset_rewind(check):
    commits = [
        (1, "rewound", 14),
        (2, "rewound", 11),
        (3, "expired", 7),
        (4, "done", 14),
    ]
    columns = ("commit_id", "group_id", "next_offset")
    check(
        "consumer_lag",
        "group_id end_offset unread_messages oldest_unread_ts expired_offsets",
        [
            ("rewound", 14, 2, at(11), 0),
            ("expired", 14, 3, at(10), 3),
            ("done", 14, 0, None, 0),
        ],
        topic_messages=[message(offset, None) for offset in (10, 11, 13)],
        consumer_offsets=[
            dict(zip(columns, commit), partition=0) for commit in commits
        ],
    )


def test_offset_gaps_are_detected_per_partition(check):
    check(
        "topic_offset_gaps",
        "first_missing last_missing missing_count before_ts after_ts",
        [(7, 7, 1, at(6), at(8)), (9, 11, 3, at(8), at(12))],
        topic_messages=[
            *(message(n, None) for n in (5, 6, 8, 12)),
            message(7, b"", partition=1),
        ],
    )


def test_throughput_uses_tumbling_second_and_hour_windows(check):
    arrivals = [
        (0, 1 - ONE_MICROSECOND, b"a"),
        (0, 1, b"a"),
        (0, 2 - ONE_MICROSECOND, None),
        (0, HOUR, None),
    ]
    arrivals.append((1, 9, b"b"))
    check(
        "topic_throughput_hourly",
        "partition message_count value_bytes peak_per_second key_count top_key_messages "
        "hour_share_pct",
        [(0, 3, 6, 2, 1, 2, 75.0), (1, 1, 2, 1, 1, 1, 25.0), (0, 1, 2, 1, 0, 0, 100.0)],
        topic_messages=[
            message(offset, b"{}", partition=partition, timestamp=at(seconds), key=key)
            for offset, (partition, seconds, key) in enumerate(arrivals)
        ],
    )


def test_processing_time_includes_zero_and_excludes_negative_durations(check):
    runs = [
        (1, "succeeded", 0),
        (2, "succeeded", 4),
        (2, "succeeded", 4),
        (3, "succeeded", -ONE_MICROSECOND),
    ]
    common_fields = {"layer": "gold", "started_at": at(0), "input_rows": 10}
    check(
        "layer_processing_time",
        "run_count failed_count timed_count avg_seconds p95_seconds rows_per_second",
        [(4, 1, 2, 2.0, 4.0, 5.0)],
        job_runs=[
            {
                "run_id": run_id,
                "status": status,
                "finished_at": at(end),
                **common_fields,
            }
            for run_id, status, end in [*runs, (4, "failed", 9)]
        ],
    )


def test_last_24h_count_excludes_row_exactly_one_day_old(check):
    check(
        "layer_volumes",
        "layer row_count is_empty rows_last_24h",
        [
            ("silver", 3, False, 2),
            *((name, 0, True, 0) for name in ("topic", "bronze", "gold")),
        ],
        silver_transactions=[
            transaction(seconds, seconds) for seconds in (0, ONE_MICROSECOND, DAY)
        ],
    )


def test_empty_and_space_only_strings_count_as_blank_and_filled(check):
    check(
        "dq_completeness",
        "layer row_count filled_count blank_count filled_pct",
        [("bronze", 4, 3, 2, 75.0), ("silver", 0, 0, 0, None)],
        where="column_name = 'merchant'",
        bronze_transactions=[
            make_bronze_row(record("a", merchant=m)) for m in (None, "", "  ", "\t")
        ],
    )


def test_lateness_thresholds_are_exclusive(check):
    delays = (
        -ONE_MICROSECOND,
        0,
        HOUR,
        HOUR + ONE_MICROSECOND,
        DAY,
        DAY + ONE_MICROSECOND,
    )
    check(
        "dq_arrival_lateness",
        "timed_count early_count over_1h_count over_24h_count median_delay_s max_ingest_lag_s",
        [(6, 1, 3, 1, 3600.0, 5.0)],
        bronze_transactions=[make_bronze_row(record("a", -delay)) for delay in delays],
    )


def test_distinguishes_retries_from_conflicting_duplicates(check):
    nan = float("nan")
    deliveries = [
        ("retried", nan),
        ("retried", nan),
        ("altered", 1),
        ("altered", 1.001),
        ("known", 1),
    ]
    deliveries.append(("new", 1))
    check(
        "dq_duplicate_deliveries",
        "transaction_id delivery_count version_count has_conflict in_silver",
        [
            ("retried", 2, 1, False, False),
            ("altered", 2, 2, True, False),
            ("known", 1, 1, False, True),
        ],
        bronze_transactions=[
            make_bronze_row(record(tx_id, 0, amount)) for tx_id, amount in deliveries
        ],
        silver_transactions=[transaction("known")],
    )


def test_contiguous_versions_pass_integrity_check(check):
    intervals = [
        (0, 10),
        (10, 20 + ONE_MICROSECOND),
        (20, 30 - ONE_MICROSECOND),
        (30, 30),
    ]
    check(
        "dq_profile_history_integrity",
        "version_id fault next_version_id",
        [
            (1, "overlap", 2),
            (2, "gap", 3),
            (3, "empty_interval", 4),
            (4, "wrong_flag", None),
        ],
        profile_history=[
            *(
                version(version_id, *interval)
                for version_id, interval in enumerate(intervals)
            ),
            version(4, 30, 40, is_current=True),
        ],
    )


def test_as_of_join_includes_valid_from_and_excludes_valid_to(check):
    expected_versions = {
        -ONE_MICROSECOND: None,
        0: 1,
        10: 3,
        15: 2,
        20 - ONE_MICROSECOND: 2,
        20: 1,
        30: None,
    }
    check(
        "profile_as_of",
        "event_ts version_id",
        [
            (at(seconds), version_id)
            for seconds, version_id in expected_versions.items()
        ],
        silver_transactions=[
            transaction(seconds, seconds) for seconds in expected_versions
        ],
        profile_history=[version(1, 0, 30), version(2, 10, 20), version(3, 10, 15)],
    )


def test_running_history_excludes_current_day(check):
    payments = [
        (0, 1),
        (0, 1),
        (1, 2),
        (DAY - ONE_MICROSECOND, 8),
        (DAY, 3),
        (3 * DAY, 50),
    ]
    days = [START.date() + timedelta(offset) for offset in (0, 1, 3)]
    check(
        "account_running_history",
        "event_date day_count prior_count prior_avg_amount prior_median_amount",
        [
            (days[0], 40, 0, None, None),
            (days[1], 10, 40, 3.0, 1.5),
            (days[2], 10, 50, 3.0, 2.0),
        ],
        silver_transactions=[
            transaction(n, *payment) for n, payment in enumerate(payments * 10)
        ],
    )


TABLES_WITH_CORRECTIONS = {
    "silver_transactions": [transaction("a"), transaction("b")],
    "silver_changes": [
        {**change(change_id, row), "commit_version": 1 + change_id // 4}
        for change_id, row in 2
        * [
            (0, transaction("a")),
            (1, transaction("c")),
            (2, "c"),
            (3, "c"),
            (4, transaction("a", amount=7, device_id=None)),
            (5, "b"),
        ]
    ],
}


def test_each_change_is_audited_once_against_previous_row_state(check):
    effects = ["none", "inserted", "deleted", "none", "updated", "deleted"]
    check(
        "silver_change_audit",
        "change_id effect changed_columns",
        [
            (n, effect, "amount,device_id" if n == 4 else None)
            for n, effect in enumerate(effects)
        ],
        **TABLES_WITH_CORRECTIONS,
    )


def test_insert_and_delete_in_same_version_have_no_net_effect(check):
    check(
        "silver_version_history",
        "commit_version change_count rows_inserted rows_updated rows_deleted "
        "row_count total_amount",
        [(1, 4, 0, 0, 0, 2, Decimal(20)), (2, 2, 0, 1, 1, 1, Decimal(7))],
        **TABLES_WITH_CORRECTIONS,
    )


def test_gap_of_exactly_30_minutes_ends_burst(check):
    times = [*[ONE_MICROSECOND] * 70, 1800, 3600, 3601, 5401, 5402, 5403]
    check(
        "velocity_bursts",
        "burst_start burst_end tx_count",
        [(at(ONE_MICROSECOND), at(1800), 71), (at(5401), at(5403), 3)],
        silver_transactions=[
            transaction(n, seconds) for n, seconds in enumerate(times)
        ],
    )


def test_repeated_charge_window_includes_exactly_60_seconds(check):
    charges = [transaction(f"{n:02}", 60 * n) for n in range(70)]
    check(
        "repeated_charges",
        "transaction_id previous_transaction_id seconds_apart",
        [(f"{n + 1:02}", f"{n:02}", 60.0) for n in range(69)],
        silver_transactions=[
            *charges,
            transaction("x", 30, 11),
            transaction("late", 4200 + ONE_MICROSECOND),
        ],
    )


def test_new_device_is_flagged_once_and_requires_prior_device(check):
    account_devices = ["A", "Ap", "Bk", "Ak", "Ak", "Ck", "At"]
    check(
        "new_device_use",
        "transaction_id known_devices prior_accounts",
        [("3", 1, 1), ("6", 2, 0)],
        silver_transactions=[
            transaction(n, account_id=pair[0], device_id=pair[1:])
            for n, pair in enumerate(account_devices)
        ],
    )
