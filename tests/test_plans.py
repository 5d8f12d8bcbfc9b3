"""Tests for pipeline failure recovery and the CLI."""

import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tallylake import schemas
from tallylake.cli import main
from tallylake.errors import CheckFailed
from tallylake.gold.refresh import Gold
from tallylake.monitoring.jobs import find_incidents
from tallylake.plans.end_to_end import Lakehouse
from tallylake.plans.erasure import ErasureJob
from tallylake.plans.incremental import Gate, HourlyRun
from tallylake.session import object_store_options, overriding
from tallylake.silver.store import Silver
from tallylake.sources.dataset import table_path
from tallylake.sources.tables import Table, read_table
from tallylake.sources.topic import FolderTopic
from tests.builders import (
    HOUR,
    add_parquet_file,
    change,
    column_by,
    make_bronze_row,
    make_df,
    message,
    record,
    read_stored_rows,
    transaction,
)
from tests.synthetic import generate_steady_traffic


def fail(*_, **__):
    raise OSError("made-up outage\nwith a second line")


@pytest.fixture
def layers(spark, tmp_path):
    gold = Gold(spark, str(tmp_path / "gold"), names=["daily_summary"])
    return Silver(spark, str(tmp_path / "silver")), gold


def test_full_run_stops_on_failure_and_can_be_retried(spark, tmp_path, monkeypatch):
    for offset, value in enumerate([record("a"), record("a"), b"cut off {"]):
        topic_path = add_parquet_file(
            tmp_path / "topic", [message(offset, value)], schemas.MESSAGE
        )
    lakehouse = Lakehouse(spark, FolderTopic(topic_path, max_files=1), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Silver, "merge", fail)
        with overriding(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
            lakehouse.run()
    assert not (tmp_path / "gold").exists()
    lakehouse.run()
    assert read_table(spark, str(tmp_path / "bronze")).count() == 3
    assert read_table(spark, str(tmp_path / "quarantine")).count() == 1
    assert [row.tx_count for row in lakehouse.gold("daily_summary").collect()] == [1]
    runs_df = read_table(spark, str(tmp_path / "job_runs"))
    assert [run.input_rows for run in runs_df.orderBy("run_id").take(2)] == [None, 3]
    (incident,) = find_incidents(runs_df).collect()
    assert (incident.layer, incident.cause) == ("silver", "OSError: made-up outage")
    assert incident.recovered_at is not None


def test_quality_gated_load_resumes_after_failure_and_is_idempotent(
    tmp_path, layers, monkeypatch
):
    def make_batch(hour, num_valid):
        payloads = [record(f"t{n}", n, 10 + hour) for n in range(num_valid)] + [
            record("bad", amount=0)
        ]
        return [make_bronze_row(payload, hour * HOUR) for payload in payloads]

    rows = [
        *make_batch(0, 18),
        *make_batch(1, 19),
        *make_batch(2, 20),
        *make_batch(3, 30),
    ]
    bronze_path = add_parquet_file(tmp_path / "bronze", rows, schemas.BRONZE)
    job = HourlyRun(bronze_path, *layers, str(tmp_path), Gate(allowed_share=0.05))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Gold, "catch_up", fail)
        job.run()
    job.run()
    reports_df = job.read_reports().orderBy("load_hour")
    actual = reports_df.select("status", "inserted_amount", "repeated_rows").collect()
    assert actual == [("held", 0, 0), ("published", 19 * 11, 0), ("published", 12, 19)]
    reason_counts = job.quarantine.read().groupBy("reject_reason").count().collect()
    assert dict(reason_counts) == {"held_load": 18, "bad_amount": 3}
    assert sorted(r.kind for r in job.notifications.read().collect()) == [
        "failed_run",
        "held_load",
    ]
    assert job.gold.tables["daily_summary"].read().first().tx_count == 20
    paths_before = set(tmp_path.rglob("*"))
    assert job.run() is None
    assert {path.parent.name for path in set(tmp_path.rglob("*")) ^ paths_before} == {
        "job_runs"
    }
    add_parquet_file(tmp_path / "bronze", make_batch(1, 1), schemas.BRONZE)
    with pytest.raises(CheckFailed, match="already handled"):
        job.run()


def test_retried_erasure_purges_rows_from_all_data_files(
    spark, tmp_path, layers, monkeypatch
):
    silver, gold = layers
    silver.build(
        make_df(spark, [transaction("stays"), transaction("moved", 1, lon=90)])
    )
    gold.catch_up(silver.table)
    changes = [change(1, transaction("moved", account_id="gone")), change(2, "moved")]
    changes_table = Table(spark, str(tmp_path / "changes"))
    changes_table.replace(make_df(spark, changes, schemas.SILVER_CHANGE))
    job = ErasureJob(silver, gold, {"silver_changes": changes_table}, str(tmp_path))
    requests_df = make_df(spark, [{"account_id": "gone"}, {}], schemas.DELETE_REQUEST)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Silver, "merge", fail)
        job.run(requests_df)
    job.run(requests_df)
    removed_counts = column_by(job.outcome(), "rows_removed", "table_name")
    assert removed_counts == {"silver_changes": 2, "silver_transactions": 1}
    files = [
        path for path in tmp_path.rglob("*.parquet") if "erased_ids" not in path.parts
    ]
    assert not any(
        "'moved'" in str(pq.ParquetFile(path).read().to_pylist()) for path in files
    )


def test_generate_publishes_all_dataset_transactions(spark, small_dataset, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    assert main(["generate", topic.path, small_dataset]) == 0
    messages = [
        (row.key.decode(), json.loads(row.value)) for row in topic.read(spark).collect()
    ]
    assert sorted(
        (key, row["transaction_id"], row["amount"]) for key, row in messages
    ) == sorted(
        (row["account_id"], row["transaction_id"], float(row["amount"]))
        for row in read_stored_rows(small_dataset, "silver_transactions")
    )


def test_cli_processes_generated_traffic_through_all_layers(spark, tmp_path, capsys):
    def run_cli(command):
        return main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])

    def sum_column(table, column="tx_count"):
        return read_table(spark, str(tmp_path / table)).groupBy().sum(column).first()[0]

    traffic_df = generate_steady_traffic(
        spark, 200, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S")
    )
    traffic_df.write.parquet(table_path(f"{tmp_path}/dataset", "silver_transactions"))
    for command in (
        "generate @topic @dataset",
        "ingest @topic @bronze @ingest --from-earliest --drain",
        "check @bronze @report",
        "build-silver @bronze @silver",
        "build-gold @silver @gold",
        "watch-topic @topic @live --drain",
        "update-profiles @silver @history --at 2999-01-01T00:00:00",
        "small-files @topic",
        "clean-feed @bronze @feed @cleaning --drain",
        "watch-accounts @feed @live --drain",
        "watch-rules @topic @live --drain",
        "increment @bronze @silver @gold @state --no-gate",
        "update-gold @silver @gold",
        "show @gold/top_merchants",
    ):
        assert run_cli(command) == 0
    assert set(
        map(sum_column, ("gold/daily_summary", "live/fraud_totals", "live/profiles"))
    ) == {200}
    assert "Shop " in capsys.readouterr().out
    assert sum_column("history", "avg_amount") > 0
    add_parquet_file(
        tmp_path / "dirty", [make_bronze_row(record(None))], schemas.BRONZE
    )
    assert run_cli("check @dirty @report") == 1


def test_cli_upserts_and_deletes_silver_rows(spark, tmp_path):
    silver_path = str(tmp_path / "silver")
    Silver(spark, silver_path).build(make_df(spark, map(transaction, "ab")))
    bronze_path = add_parquet_file(
        tmp_path / "bronze", [make_bronze_row(record("a", amount=7))], schemas.BRONZE
    )
    requests_path = add_parquet_file(
        tmp_path / "requests", [{"transaction_id": "b"}], schemas.DELETE_REQUEST
    )
    assert (
        main(["upsert", bronze_path, silver_path])
        == main(["apply-deletes", requests_path, silver_path])
        == 0
    )
    assert column_by(read_table(spark, silver_path), "amount") == {"a": 7}


def test_object_store_options_derive_ssl_from_endpoint_scheme():
    ssl_key = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    assert object_store_options("http://store.example:9000")[ssl_key] == "false"
    assert object_store_options("https://store.example")[ssl_key] == "true"
    with pytest.raises(ValueError):
        object_store_options("store.example:9000")
