"""Builders for test rows and tables. All IDs, names and amounts are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallylake import schemas
from tallylake.sources.dataset import TABLE_SCHEMAS, table_path

START = datetime(2024, 12, 20, tzinfo=UTC)
HOUR, DAY = 3600, 86400

EVOLVED_BRONZE_SCHEMA = schemas.build_schema(
    *schemas.build_schema(channel=schemas.STRING, installments=schemas.INT),
    *(field for field in schemas.BRONZE if field.name != "device_id"),
)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def transaction(
    name: object, seconds: float = 0, amount: object = 10, **fields
) -> dict:
    """Build a Silver transaction row."""
    return {
        "transaction_id": str(name),
        "account_id": "A",
        "transaction_type": "debit",
        "amount": Decimal(str(amount)),
        "merchant": "Bakery",
        "category": "food",
        "event_ts": at(seconds),
        "lat": 0.0,
        "lon": 0.0,
        "device_id": "phone",
        "is_fraud": False,
        "kafka_timestamp": at(seconds),
        **fields,
    }


def record(name: object, seconds: float = 0, amount: object = 10.0, **fields) -> dict:
    """Build the ten-field payload of a transaction message."""
    return {
        "transaction_id": name,
        "account_id": "A",
        "transaction_type": "debit",
        "amount": amount,
        "merchant": "Bakery",
        "category": "food",
        "timestamp": at(seconds).replace(tzinfo=None).isoformat(),
        "location": {"lat": 0.0, "lon": 0.0},
        "device_id": "phone",
        "is_fraud": False,
        **fields,
    }


def make_bronze_row(payload: dict, arrived: float = 0) -> dict:
    """Build a Bronze row by adding ingestion metadata to a `record` payload."""
    ingested_at = at(arrived + 5)
    return {
        **payload,
        "kafka_timestamp": at(arrived),
        "ingestion_timestamp": ingested_at,
        "source": "kafka",
        "ingestion_year": ingested_at.year,
        "ingestion_month": ingested_at.month,
        "ingestion_day": ingested_at.day,
    }


def message(offset: int, value: dict | bytes | None, **fields) -> dict:
    """Build a Kafka message row from a `record` payload or raw bytes."""
    return {
        "key": b"A",
        "value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "topic": "transactions_raw",
        "partition": 0,
        "offset": offset,
        "timestamp": at(offset % DAY),
        "timestamp_type": 0,
        **fields,
    }


def make_arrow_table(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.SILVER) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def add_parquet_file(directory: Path, rows, schema=schemas.SILVER) -> str:
    """Add a Parquet file to a directory to simulate new streaming input."""
    directory.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )
    return str(directory)


def write_dataset(directory: Path, **tables) -> str:
    """Write a dataset with the given rows, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, ()), schema or EVOLVED_BRONZE_SCHEMA)
        pq.write_table(table, table_path(str(directory), name))
    return str(directory)


def read_stored_rows(dataset: str, name: str) -> list[dict]:
    return pq.read_table(table_path(dataset, name)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column_by(df: DataFrame, value: str, key: str = "transaction_id") -> dict:
    """Collect the `value` column into a dict keyed by the `key` column, which must be unique."""
    rows = collect_dicts(df.select(key, value))
    values_by_key = {row[key]: row[value] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def rewritten_partitions(table, previous_fingerprints: dict[str, str]) -> set[str]:
    """Return the partitions whose files changed since an earlier `fingerprints` snapshot."""
    return {
        name for name, _ in table.fingerprints().items() ^ previous_fingerprints.items()
    }


def change(number: int, row: dict | str) -> dict:
    """Build a CDC event: an upsert for a Silver row, or a delete for a transaction ID."""
    payload = (
        {"op": "upsert", **row} if isinstance(row, dict) else {"transaction_id": row}
    )
    metadata = {
        "change_id": number,
        "commit_version": number,
        "committed_at": at(number),
    }
    return {"op": "delete", **metadata, **payload}


def remove_last_commit(checkpoint: Path) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = checkpoint / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()
