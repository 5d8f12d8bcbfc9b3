"""Tests for the shuffle and write costs of end-to-end job runs."""

from tallylake import schemas
from tallylake.bronze.ingest import INGESTION_DATE
from tallylake.gold.refresh import Gold
from tallylake.plans.erasure import ErasureJob
from tallylake.plans.incremental import Gate, HourlyRun
from tallylake.silver.store import Silver
from tallylake.sources.tables import Table
from tests.builders import (
    add_parquet_file,
    column_by,
    make_bronze_row,
    make_df,
    record,
    transaction,
)
from tests.test_costs import counting


def test_quality_gated_load_does_not_write_rows_already_in_silver(spark, tmp_path):
    silver = Silver(spark, str(tmp_path / "silver"))
    silver.build(make_df(spark, [transaction(n, account_id="B") for n in range(990)]))
    gold = Gold(spark, str(tmp_path / "gold"), names=["daily_summary"])
    rows = [make_bronze_row(record(str(n))) for n in range(1000)]
    bronze_path = add_parquet_file(tmp_path / "bronze", rows, schemas.BRONZE)
    job = HourlyRun(bronze_path, silver, gold, str(tmp_path), Gate())
    with counting(spark, tmp_path / "log") as metrics:
        job.run("2025-01-01T00:00:00")
    assert metrics["written"] < 1.2 * len(rows)
    assert job.read_reports().select("inserted_rows", "repeated_rows").collect() == [
        (10, 990)
    ]


def test_erasure_does_not_shuffle_retained_rows(spark, tmp_path, at_either_size):
    rows = [
        make_bronze_row(record(str(n), account_id=f"a{n % 500}"), n * 60)
        for n in range(5000)
    ]
    bronze = Table(spark, str(tmp_path / "bronze"), INGESTION_DATE)
    bronze.replace(make_df(spark, rows, schemas.BRONZE))
    silver = Silver(spark, str(tmp_path / "silver")).build(
        make_df(spark, [transaction("stays")])
    )
    gold = Gold(spark, str(tmp_path / "gold"), names=["daily_summary"])
    job = ErasureJob(silver, gold, {"bronze_transactions": bronze}, str(tmp_path))
    requests = [
        {"account_id": "a0"},
        {"transaction_id": "1"},
        {"transaction_id": "500"},
    ]
    with counting(spark, tmp_path / "log") as metrics:
        job.run(make_df(spark, requests, schemas.DELETE_REQUEST))
    assert metrics["shuffled"] < len(rows) / 5
    assert set(column_by(bronze.read(), "amount")) == {
        str(n) for n in range(2, 5000) if n % 500
    }
    assert sum(row.rows_removed for row in job.records.read().collect()) == 11
