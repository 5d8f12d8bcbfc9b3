"""Silver table storage. All writers use `Silver.merge`, which keeps feature columns up to date.

An account's mean and median depend on all its rows, so a merge recomputes every account with an
inserted, updated or deleted row. A small merge rewrites only the date partitions with changed
rows. A bulk merge rewrites all partitions of those accounts in one pass, with no shuffle by date.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.fraud.rules import DEFAULT_RULES, FLAG_COLUMNS, FraudRules
from tallylake.operators.joins import (
    semi_join,
    prefilter_by_keys,
    split_by_keys,
    anti_join,
)
from tallylake.operators.ranking import first_per_key
from tallylake.operators.rows import (
    repartition_by_key,
    filter_without_pushdown,
    union_by_name,
)
from tallylake.operators.running import last_before
from tallylake.operators.skew import PrefetchedRows, Segments
from tallylake.schemas import MERCHANT, SILVER, STORED_SILVER
from tallylake.silver import history
from tallylake.silver.changes import get_latest_changes
from tallylake.silver.enrich import (
    UNKNOWN_CATEGORY,
    compute_amount_baselines,
    with_merchant,
    with_amount_baselines,
)
from tallylake.silver.validate import latest_deliveries, valid_deliveries
from tallylake.sources.audit import REVISED, new_merge_id, stamp
from tallylake.sources.inline import from_rows
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import MAX_PARTITIONS_WITHOUT_SHUFFLE, Table, read_table

AMOUNT_BASELINE_COLUMNS = ("account_avg_amount", "account_median_amount")
# Columns that depend on the account's other rows.
FEATURE_COLUMNS = (*FLAG_COLUMNS, "tx_count_24h", *AMOUNT_BASELINE_COLUMNS)
_LOOKUP_COLUMNS = ("account_id", "transaction_id")
# Within a date partition, these values rarely repeat outside an account's adjacent rows, so
# dictionary encoding only increases file size.
_HIGH_CARDINALITY_COLUMNS = ("amount", "device_id", *AMOUNT_BASELINE_COLUMNS)
_COMPACT_PARQUET_OPTIONS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
}

# Session config: a build or merge that computes at least this many rows uses the bulk write path.
MIN_BULK_ROWS_CONF = "spark.tallylake.minBulkRows"
_DEFAULT_MIN_BULK_ROWS = 200_000
# Only count a batch's affected rows if it would qualify as bulk at this many rows per account.
_LONG_HISTORY_THRESHOLD = 1000


def with_features(
    transactions: DataFrame,
    rules: FraudRules = DEFAULT_RULES,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add `FEATURE_COLUMNS` to `transactions`, which must hold each account's full history.

    Non-skewed accounts need a single shuffle for all features. Rows of hot accounts are scanned
    several times, so they are materialized in `scratch` if it is provided.
    """
    segments = Segments.plan(transactions, ["account_id"], history.EVENT_ORDER)
    if not segments.cuts:
        return _features_by_account(transactions, rules)
    hot_df = transactions.filter(segments.is_hot)
    hot_features = _features_by_segment(
        scratch.store(hot_df) if scratch else hot_df, rules
    )
    return _features_by_account(
        transactions.filter(~segments.is_hot), rules
    ).unionByName(hot_features)


def _features_by_account(transactions: DataFrame, rules: FraudRules) -> DataFrame:
    empty_sample = PrefetchedRows(transactions.limit(0))
    repartitioned_df = repartition_by_key(
        transactions, "account_id", "device_id", "merchant"
    )
    flagged_df = rules.flag(
        with_amount_baselines(repartitioned_df), history.count_24h(), like=empty_sample
    )
    return flagged_df.dropna(subset="transaction_id")


def _features_by_segment(transactions: DataFrame, rules: FraudRules) -> DataFrame:
    """Compute `FEATURE_COLUMNS` for accounts of any size.

    Each account's amount baselines are prepended to its history as a row with a null timestamp
    and then forward-filled, which avoids the shuffle a join would need.
    """
    baselines = F.struct(*AMOUNT_BASELINE_COLUMNS).alias("figures")
    combined_df = union_by_name(
        transactions,
        compute_amount_baselines(transactions).select("account_id", baselines),
    )
    measures = {**history.count_24h(), "typical": last_before(F.col("figures"))}
    flagged_df = rules.flag(combined_df, measures, like=transactions).dropna(
        subset="transaction_id"
    )
    return flagged_df.select("*", "typical.*").drop("figures", "typical")


class Silver:
    """The Silver table at `path`, with the `STORED_SILVER` schema, partitioned by event date.

    On write, rows are enriched with the merchant category from the table at `merchants_path`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merchants_path: str | None = None,
        file_format: str = "parquet",
        rules: FraudRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.merchants_path = merchants_path
        self.rules = rules
        self.table = Table(
            spark,
            path,
            ["event_date"],
            file_format,
            STORED_SILVER,
            _LOOKUP_COLUMNS,
            _COMPACT_PARQUET_OPTIONS,
        )
        self.row_counts = Table(
            spark, f"{path}/_audit/row_counts", file_format=file_format
        )

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.table.read()

    def build(self, transactions: DataFrame) -> "Silver":
        """Overwrite the table with `transactions`, which are scanned several times."""
        self._fill(transactions.select(*SILVER.names))
        return self

    def insert_new(self, deliveries: DataFrame) -> str:
        """Insert the valid deliveries selected by `new_rows` and return their `merge_id`."""
        merge_id = new_merge_id()
        self.merge(self.new_rows(deliveries, merge_id), merge_id)
        return merge_id

    def new_rows(
        self,
        deliveries: DataFrame,
        merge_id: str,
        priority_columns: Sequence[str] = (),
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Return the first of the valid `deliveries` for each id not in Silver, ready to merge.

        Deduplication orders by `priority_columns` before the Kafka timestamp. Rows inserted by an
        earlier attempt with the same `merge_id` still count as new. See `with_stored` for `like`.
        """
        order_by = [
            *priority_columns,
            "kafka_timestamp",
            "amount",
            F.xxhash64(*SILVER.names),
        ]
        deduplicated_df = first_per_key(deliveries, ["transaction_id"], order_by)
        is_retry = (F.col("stored.merge_id") == merge_id) & (
            F.col("stored.merge_action") == "inserted"
        )
        like = deliveries if like is None else like
        joined_df = self.with_stored(
            deduplicated_df, ["merge_id", "merge_action"], like
        )
        return joined_df.filter(F.isnull("stored") | is_retry).withColumns(
            stamp(merge_id, "inserted")
        )

    def upsert(self, bronze: DataFrame) -> str:
        """Upsert the latest valid delivery for each id and return the `merge_id`."""
        merge_id = new_merge_id()
        joined_df = self.with_stored(
            latest_deliveries(valid_deliveries(bronze)), like=bronze
        )
        self.merge(joined_df.withColumns(stamp(merge_id, _upsert_action())), merge_id)
        return merge_id

    def apply_changes(self, changes: DataFrame) -> None:
        """Apply the latest upsert or delete for each id, recording it in `last_change_id`."""
        merge_id = new_merge_id()
        is_upsert = F.col("op") == "upsert"
        columns = {
            "account_id": F.when(is_upsert, F.col("account_id")),
            "last_change_id": F.col("change_id"),
            **stamp(merge_id, _upsert_action()),
        }
        joined_df = self.with_stored(get_latest_changes(changes), like=changes)
        self.merge(joined_df.withColumns(columns), merge_id)

    def delete_requested(self, requests: DataFrame) -> int:
        """Delete the requested accounts and transactions; record and return the deleted count."""
        existing_df = self.read()
        stored_struct = F.struct("account_id", "event_date").alias("stored")
        matched_df = union_by_name(
            *(semi_join(existing_df, requests, key) for key in _LOOKUP_COLUMNS)
        )
        deleted_count = self.merge(
            matched_df.select("transaction_id", stored_struct).distinct(),
            new_merge_id(),
        )
        self.record(deleted=deleted_count)
        return deleted_count

    def record(self, **counts: int) -> None:
        """Append the row count for each outcome to the `row_counts` audit table."""
        counts_df = from_rows(
            self.spark, counts.items(), "outcome string, row_count bigint"
        )
        self.row_counts.append(
            counts_df.withColumn("recorded_at", F.current_timestamp())
        )

    def with_stored(
        self, df: DataFrame, columns: Sequence[str] = (), like: DataFrame | None = None
    ) -> DataFrame:
        """Add a `stored` struct with the existing row's account, date and `columns`.

        The struct is null if no row has the same transaction id. `like` is a cheaper DataFrame
        containing every id in `df`, used to prefilter the table.
        """
        stored_struct = F.struct("account_id", "event_date", *columns).alias("stored")
        existing_df = self.read()
        if self.table.exists:
            existing_df = prefilter_by_keys(
                existing_df, df if like is None else like, "transaction_id"
            )
        return df.join(
            existing_df.select("transaction_id", stored_struct),
            "transaction_id",
            "left",
        )

    def merge(self, changes: DataFrame, merge_id: str) -> int:
        """Merge `changes`, replacing the rows matched by `with_stored`; return the change count.

        Expects one change per id; a null `account_id` marks a delete. Other rows whose
        `is_suspicious` flag changes as a result are marked as `revised`.
        """
        with Scratch(self.spark) as scratch:
            changes = scratch.store(
                _to_stored_schema(changes, "stored").drop(*FEATURE_COLUMNS)
            )
            change_count = changes.count()
            if not self.table.exists:
                self._fill(changes.dropna(subset="account_id"))
            elif change_count:
                self._apply(changes, change_count, merge_id, scratch)
        return change_count

    def _fill(self, transactions: DataFrame) -> None:
        is_bulk = self._is_bulk(
            self._rows_per_date(history.with_event_date(transactions))
        )
        with Scratch(self.spark) as scratch:
            enriched_df = self._described(
                with_features(transactions, self.rules, scratch)
            )
            self.table.replace(_to_stored_schema(enriched_df), gather=not is_bulk)

    def _apply(
        self, changes: DataFrame, change_count: int, merge_id: str, scratch: Scratch
    ) -> None:
        if change_count * _LONG_HISTORY_THRESHOLD >= self._min_bulk_rows:
            affected_df = prefilter_by_keys(
                self.read(), _affected_accounts(changes), "account_id"
            )
            incoming_df = history.with_event_date(_incoming_rows(changes))
            partition_counts = self._rows_per_date(
                union_by_name(affected_df, incoming_df, _replaced_keys(changes))
            )
            if self._is_bulk(partition_counts):
                self._rewrite_in_bulk(changes, set(partition_counts), merge_id, scratch)
                return
        revised_df = self._revised(scratch.store(self._timelines(changes)), merge_id)
        self._rewrite(changes, scratch.store(revised_df), scratch)

    @property
    def _min_bulk_rows(self) -> int:
        return int(self.spark.conf.get(MIN_BULK_ROWS_CONF, str(_DEFAULT_MIN_BULK_ROWS)))

    def _rows_per_date(self, df: DataFrame) -> dict[str, int]:
        counts_df = df.groupBy("event_date").count()
        return dict(counts_df.select(self.table.partition_name, "count").collect())

    def _is_bulk(self, partition_counts: Mapping[str, int]) -> bool:
        is_large = sum(partition_counts.values()) >= self._min_bulk_rows
        return is_large and len(partition_counts) <= MAX_PARTITIONS_WITHOUT_SHUFFLE

    def _described(self, transactions: DataFrame) -> DataFrame:
        """Add the calendar and merchant columns, which do not depend on other transactions."""
        dated_df = history.with_calendar_columns(transactions)
        if not self.merchants_path:
            return dated_df.withColumn("merchant_category", F.lit(UNKNOWN_CATEGORY))
        merchants = read_table(self.spark, self.merchants_path, MERCHANT)
        return with_merchant(dated_df, merchants).drop("listed_category", "is_listed")

    def _timelines(self, changes: DataFrame) -> DataFrame:
        """Return all post-merge rows of the affected accounts, with old features in `before`."""
        affected_df = semi_join(self.read(), _affected_accounts(changes), "account_id")
        retained_df = anti_join(affected_df, _replaced_keys(changes), "transaction_id")
        incoming_df = self._described(_incoming_rows(changes))
        return union_by_name(
            retained_df.withColumn("before", F.struct(*FEATURE_COLUMNS)).drop(
                *FEATURE_COLUMNS
            ),
            incoming_df,
        )

    def _revised(self, history_df: DataFrame, merge_id: str) -> DataFrame:
        features_changed = ~F.struct(*FEATURE_COLUMNS).eqNullSafe(F.col("before"))
        revised_df = filter_without_pushdown(
            with_features(history_df, self.rules), features_changed
        )
        return _to_stored_schema(
            _mark_reclassified_rows(revised_df, F.col("before.is_suspicious"), merge_id)
        )

    def _rewrite(
        self, changes: DataFrame, revised_df: DataFrame, scratch: Scratch
    ) -> None:
        """Rewrite the old and new partitions of changed rows, as an update may change the date."""
        replaced_keys = _replaced_keys(changes)
        changed_keys = replaced_keys.union(revised_df.select(*replaced_keys.columns))
        partitions = self.table.partitions_of(changed_keys)
        if not partitions:
            return
        existing_df = self.table.read(partitions)
        # Compact small partitions into one file each. For large ones, rebalance only revised rows.
        rebalance = existing_df.count() < self._min_bulk_rows
        if not rebalance:
            revised_df = revised_df.hint("rebalance", "event_date")
        unchanged_df = anti_join(existing_df, changed_keys, "transaction_id", scratch)
        self.table.replace_partitions(
            unchanged_df.unionByName(revised_df), partitions, rebalance
        )

    def _rewrite_in_bulk(
        self, changes: DataFrame, partitions: set[str], merge_id: str, scratch: Scratch
    ) -> None:
        """Rewrite `partitions`, shuffling affected accounts once and copying other rows as is."""
        retained_df = anti_join(
            self.table.read(partitions),
            _replaced_keys(changes),
            "transaction_id",
            scratch,
        )
        # The split matches a few false-positive accounts; `partitions` covers all their rows too.
        affected_df, unchanged_df = split_by_keys(
            retained_df, _affected_accounts(changes), "account_id"
        )
        existing_df = affected_df.withColumn(
            "was_suspicious", F.col("is_suspicious")
        ).drop(*FEATURE_COLUMNS)
        history_df = union_by_name(
            existing_df, self._described(_incoming_rows(changes))
        )
        # Recompute the calendar columns to keep them out of the shuffle.
        recomputed_df = history.with_calendar_columns(
            with_features(history_df, self.rules, scratch)
        )
        revised_df = _to_stored_schema(
            _mark_reclassified_rows(recomputed_df, F.col("was_suspicious"), merge_id)
        )
        self.table.replace_partitions(
            unchanged_df.unionByName(revised_df), partitions, gather=False
        )


def _affected_accounts(changes: DataFrame) -> DataFrame:
    """Return the ids of accounts with an inserted, updated or deleted row, with duplicates."""
    account_ids = F.array("account_id", "stored.account_id")
    return changes.select(F.explode(account_ids).alias("account_id")).dropna()


def _incoming_rows(changes: DataFrame) -> DataFrame:
    return changes.dropna(subset="account_id").drop("stored")


def _replaced_keys(changes: DataFrame) -> DataFrame:
    return changes.dropna(subset="stored").select("transaction_id", "stored.event_date")


def _mark_reclassified_rows(
    df: DataFrame, was_suspicious: Column, merge_id: str
) -> DataFrame:
    """Update the audit columns of rows whose `is_suspicious` flag changed."""
    is_reclassified = F.col("is_suspicious") != was_suspicious
    for name, value in stamp(merge_id, REVISED).items():
        df = df.withColumn(name, F.when(is_reclassified, value).otherwise(F.col(name)))
    return df


def _upsert_action() -> Column:
    return F.when(F.col("stored").isNull(), "inserted").otherwise("updated")


def _to_stored_schema(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the `STORED_SILVER` columns, null where missing from `df`, plus `extra_columns`."""
    input_columns = set(df.columns)
    columns = [
        (
            field.name
            if field.name in input_columns
            else F.lit(None).cast(field.dataType).alias(field.name)
        )
        for field in STORED_SILVER
    ]
    return df.select(*columns, *extra_columns)
