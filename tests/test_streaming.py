"""Tests for crash recovery and out-of-order input in streaming jobs."""

from functools import partial
from random import Random

import pytest

from tallylake import schemas
from tallylake.monitoring.queries import topic_transaction_feed
from tallylake.session import overriding
from tallylake.sources.dataset import TABLE_SCHEMAS, load
from tallylake.sources.tables import Table, read_table_stream, read_table
from tallylake.statements import load_statement
from tallylake.streaming import accounts, dedupe, topic_watch, windows
from tallylake.streaming.reordering import RevisedAlerts
from tallylake.streaming.runner import Batch, Run
from tests.builders import (
    DAY,
    HOUR,
    add_parquet_file,
    column_by,
    make_bronze_row,
    collect_dicts,
    remove_last_commit,
    make_df,
    message,
    record,
    read_stored_rows,
    transaction,
)
from tests.comparison import assert_same_rows, to_tuples, run_sql
from tests.plain import parse_json_object


class ReplayHarness:
    """Feed micro-batches to a job, replaying the previous batch on each restart to simulate a crash."""

    def __init__(self, spark, folder, dataset):
        self.spark = spark
        self.folder = folder
        self.dataset = dataset
        self.output = Table(spark, str(folder / "output"))

    def deliver(self, batches, schema, start_query):
        runner = Run(str(self.folder / "checkpoint"), drain=True)
        for batch_index, rows in enumerate(batches):
            if batch_index:
                remove_last_commit(self.folder / "checkpoint")
            input_path = add_parquet_file(self.folder / "inbox", rows, schema)
            start_query(
                read_table_stream(self.spark, input_path, schema), runner
            ).awaitTermination()

    def shuffled(self, table_name, start_query):
        rows = read_stored_rows(self.dataset, table_name)
        Random(5).shuffle(rows)
        self.deliver(
            [rows[i::3] for i in range(3)], TABLE_SCHEMAS[table_name], start_query
        )

    def assert_gives(self, statement_name, actual_df):
        expected = run_sql(load_statement(statement_name), self.dataset)
        assert_same_rows(
            to_tuples(actual_df[expected.column_names].toArrow()), to_tuples(expected)
        )


@pytest.fixture
def drill(spark, tmp_path, awkward_dataset):
    """Yield a replay harness with no-data micro-batches disabled, so the last commit always has input."""
    with overriding(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        yield ReplayHarness(spark, tmp_path, awkward_dataset)


def test_earlier_duplicate_in_another_account_retracts_alert(spark, drill):
    distant_location = {"location": {"lat": 0, "lon": 90}}
    job = RevisedAlerts(spark, drill.output.path)
    batches = [
        [
            message(5, record("here")),
            message(6, record("far", **distant_location)),
            message(7, b"{"),
        ],
        [message(1, record("here", account_id="B"), partition=1)],
        [message(8, record("here"))],
    ]
    drill.deliver(batches, schemas.MESSAGE, job.start)
    assert job.alerts.read().isEmpty()
    assert column_by(job.withdrawn.read(), "is_distant_location") == {"far": True}
    assert column_by(job.skipped.read(), "count", "reason") == {"unparseable": 1}


def test_crash_between_alert_and_summary_writes_does_not_duplicate_alerts(
    spark, tmp_path, monkeypatch
):
    transactions_df = make_df(
        spark, [transaction("here"), transaction("there", 1, lon=90.0)]
    )
    batch = Batch(spark, transactions_df, "stream", 0)
    job = accounts.RuleAlerts(spark, str(tmp_path))
    monkeypatch.setattr(job.summaries, "upsert", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        job.apply(batch)
    restarted_job = accounts.RuleAlerts(spark, str(tmp_path))
    restarted_job.apply(batch)
    assert column_by(restarted_job.alerts.read(), "is_distant_location") == {
        "there": True
    }
    assert restarted_job.summaries.read().first().summary.prior_count == 2


def sent(transaction_id, arrival_time, amount):
    return make_bronze_row(record(transaction_id, amount=amount), arrival_time)


def run_deduplicator(harness, *batches, slots=64):
    output_table = Table(harness.spark, harness.output.path, ["batch"])
    job = dedupe.Deduplicator(output_table, str(harness.folder / "seen"), slots=slots)
    harness.deliver(batches, schemas.BRONZE, job.start)
    return (
        sorted(
            row.amount
            for row in harness.spark.read.parquet(output_table.path).collect()
        ),
        job,
    )


def test_deduplication_refreshes_state_ttl_on_each_occurrence(drill):
    amounts, _ = run_deduplicator(
        drill,
        [sent("renewed", 0, None), sent("renewed", 0, 1), sent("silent", HOUR, 2)],
        [
            sent("renewed", DAY - 1e-6, 9),
            sent("silent", DAY + HOUR, 3),
            sent(None, DAY, 9),
        ],
        [sent("renewed", 2 * DAY - 1, 9), sent("renewed", 3 * DAY - 1, 4)],
    )
    assert amounts == [1, 2, 3, 4]


def test_deduplication_keeps_late_new_id_and_breaks_cross_batch_ties_by_lowest_amount(
    drill,
):
    first_batch = [sent("a", 5 * DAY, 9), sent("b", 5 * DAY, 2)]
    second_batch = [sent("a", 5 * DAY, 1), sent("b", 5 * DAY, 9), sent("late", 0, 3)]
    assert run_deduplicator(
        drill, first_batch, second_batch, [sent("a", 5 * DAY - 1, 9)]
    )[0] == [1, 2, 3]


def test_deduplication_stores_minimal_state_per_id_and_evicts_expired_entries(drill):
    first_batch = [sent("old", 0, 1), sent("recent", 0, 2), sent("recent", 1, 9)]
    amounts, job = run_deduplicator(drill, first_batch, [sent("new", DAY, 3)], slots=1)
    assert amounts == [1, 2, 3] and job.seen.read().columns == [
        "transaction_id",
        "last_seen",
    ]
    assert set(column_by(job.seen.table.read(), "last_seen")) == {"recent", "new"}


def test_clean_feed_keeps_late_rows_with_old_broker_timestamps(spark, drill):
    batches = [
        [sent("a", 9 * DAY, 1)],
        [sent("b", 9 * DAY, 2)],
        [sent("a", 0, 9), sent("c", 0, 3)],
    ]
    drill.deliver(
        batches,
        schemas.BRONZE,
        partial(dedupe.start_clean_feed, path=drill.output.path),
    )
    assert column_by(read_table(spark, drill.output.path), "amount") == {
        "a": 1,
        "b": 2,
        "c": 3,
    }


def test_transaction_feed_includes_all_parseable_records_and_marks_only_fraud(
    spark, awkward_dataset
):
    feed_rows = collect_dicts(topic_transaction_feed(spark, awkward_dataset))
    payloads = [
        parse_json_object(row["value"])
        for row in read_stored_rows(awkward_dataset, "topic_messages")
    ]
    assert len(feed_rows) == sum(payload is not None for payload in payloads)
    assert all(
        (topic_watch.FRAUD_MARKER in row["display_text"]) == row["labelled"]
        for row in feed_rows
    )
