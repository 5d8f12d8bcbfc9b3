"""Erasure of accounts and transactions from every layer and its pending input."""

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import utc_date
from tallylake.gold.refresh import Gold
from tallylake.operators.joins import semi_join, anti_join
from tallylake.operators.rows import union_by_name
from tallylake.silver.store import Silver
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import Table

# Tables that contain personal data, mapped to the timestamp column that gives each row's date.
TIMESTAMP_COLUMN_BY_TABLE = {
    "bronze_transactions": "ingestion_timestamp",
    "quarantine": "ingestion_timestamp",
    "silver_changes": "committed_at",
    "silver_transactions": "event_ts",
    "profile_snapshots": "snapshot_ts",
    "profile_history": "valid_from",
}


class ErasureJob:
    """Erases personal data from Silver, Gold and `other_tables` (see `TIMESTAMP_COLUMN_BY_TABLE`).

    Maintains two tables under `root`. `erased_ids` is written before any rows are deleted, because
    those rows link transaction ids to accounts. `records` counts the deleted rows per table and
    date. Parquet retains no earlier versions; on Delta, vacuum the tables afterwards.
    """

    def __init__(
        self, silver: Silver, gold: Gold, other_tables: Mapping[str, Table], root: str
    ):
        self.silver, self.gold = silver, gold
        self.tables = {**other_tables, "silver_transactions": silver.table}
        self.erased_ids = Table(silver.spark, f"{root}/erased_ids")
        self.records = Table(silver.spark, f"{root}/erasure_records", ["source"])

    def run(self, requests: DataFrame) -> None:
        """Delete the requested accounts and transaction ids, and all ids linked to those accounts."""
        for table in self.tables.values():
            table.require_rewritable()
        self._save_ids(requests)
        ids_by_key = {
            "account_id": requests.select("account_id").dropna().distinct(),
            "transaction_id": self.erased_ids.read(),
        }
        for name, table in self.tables.items():
            with Scratch(table.spark) as scratch:
                self._erase(name, table, ids_by_key, scratch)
        self.gold.catch_up(self.silver.table)

    def outcome(self) -> DataFrame:
        """Count the rows deleted so far and the remaining rows and accounts, per table and date."""
        account_count = F.count_distinct("account_id").alias("accounts_left")
        remaining_counts = (
            table.read()
            .groupBy(
                F.lit(name).alias("table_name"),
                utc_date(TIMESTAMP_COLUMN_BY_TABLE[name]).alias("row_date"),
            )
            .agg(F.count("*").alias("rows_left"), account_count)
            for name, table in self.tables.items()
        )
        metrics = ("rows_removed", "rows_left", "accounts_left")
        grouped = union_by_name(self.records.read(), *remaining_counts).groupBy(
            "table_name", "row_date"
        )
        return grouped.agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metrics))

    def _save_ids(self, requests: DataFrame) -> None:
        sources = [
            requests,
            *([self.erased_ids.read()] if self.erased_ids.exists else []),
        ]
        for df in (table.read() for table in self.tables.values()):
            if "transaction_id" in df.columns:
                sources.append(semi_join(df, requests, "account_id"))
        ids = union_by_name(*(df.select("transaction_id") for df in sources))
        self.erased_ids.replace(ids.dropna().distinct())

    def _erase(
        self,
        name: str,
        table: Table,
        ids_by_key: Mapping[str, DataFrame],
        scratch: Scratch,
    ) -> None:
        """Delete matching rows from one table, rewriting the remaining rows without a shuffle."""
        df = remaining = table.read()
        matches = []
        for key in (key for key in ids_by_key if key in df.columns):
            matches.append(semi_join(remaining, ids_by_key[key], key))
            remaining = anti_join(remaining, ids_by_key[key], key, scratch)
        to_delete = union_by_name(*matches)
        by_date = to_delete.groupBy(
            utc_date(TIMESTAMP_COLUMN_BY_TABLE[name]).alias("row_date")
        )
        deleted_counts = by_date.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows_removed")
        )
        # Partition the counts by a hash of the source files, so that retries are idempotent.
        files_hash = sha256(repr(table.fingerprints()).encode()).hexdigest()
        self.records.put_partition(deleted_counts, f"{name}-{files_hash}")
        if table is self.silver.table:
            self.silver.delete_requested(union_by_name(*ids_by_key.values()))
        elif partitions := table.partitions_of(to_delete):
            remaining = remaining.filter(table.partition_name.isin(*partitions))[
                df.columns
            ]
            table.replace_partitions(
                remaining, partitions if table.partition_by else None, gather=False
            )
