"""Full and incremental refreshes of the Gold tables from Silver.

In both modes, tables are staged in scratch storage and reconciled against Silver before any is
replaced. Four of the six are rolled up from one aggregate, `daily_totals`.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.errors import CheckFailed
from tallylake.fraud.rules import DEFAULT_RULES, FLAG_COLUMNS, FraudRules
from tallylake.functions.money import volume_rollup_aggregates, volume_aggregates
from tallylake.gold import rollups
from tallylake.gold.fraud_reports import fraud_cases
from tallylake.operators.joins import prefilter_by_keys, split_by_keys
from tallylake.operators.rows import union_by_name
from tallylake.operators.skew import PrefetchedRows
from tallylake.plans.run_log import RunLog
from tallylake.profiles.accounts import account_profiles
from tallylake.schemas import SILVER
from tallylake.session import run_concurrently
from tallylake.silver.history import with_event_date
from tallylake.silver.store import Silver
from tallylake.sources.inline import from_rows
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import MAX_PARTITIONS_WITHOUT_SHUFFLE, Table, read_table

# Every transaction is counted exactly once in each of these.
COMPLETE_TABLES = (
    "daily_summary",
    "hourly_volume",
    "category_average",
    "account_profile",
)
GOLD_TABLES = (*COMPLETE_TABLES, "top_merchants", "fraud_cases")

# Columns that the fraud rules and profiles use to split a skewed account into segments.
_CUT_COLUMNS = ("account_id", "event_ts", "transaction_id", "amount", "device_id")


class Gold:
    """The Gold tables under `root`: those in `names`, plus `fraud_cases`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        names: Sequence[str] = GOLD_TABLES,
    ):
        def make_table(name: str, *partition_by: str) -> Table:
            return Table(spark, f"{root}/{name}", partition_by, file_format)

        self.spark = spark
        self.tables = {name: make_table(name) for name in names}
        self.tables["fraud_cases"] = make_table("fraud_cases", "event_date")
        self._totals = make_table("_state/daily_totals", "event_date")
        self._progress = make_table("_state/silver_files")

    def rebuild(self, silver: DataFrame, rules: FraudRules | None = None) -> DataFrame:
        """Replace all tables and return their coverage. Without `rules`, use Silver's flags."""
        with Scratch(self.spark) as scratch:
            stats_df = scratch.store(_profile_silver(silver))
            sample = PrefetchedRows(stats_df.dropna(subset="drawn").select("drawn.*"))
            flagged_df = rules.flag(silver, like=sample) if rules else silver
            staged = self._staged(
                rollups.daily_totals(silver), flagged_df, silver, scratch, sample
            )
            coverage_df = self._checked(staged, stats_df)
            if self._progress.exists:
                self._remember({})
            self._switch(staged)
        return coverage_df

    def catch_up(self, silver: Table) -> int | None:
        """Refresh incrementally from flagged Silver. Return the rows read, or None if unchanged.

        Date partitions are read only if their files changed, and re-aggregated only if their digest
        changed. Their per-account totals then identify the changed accounts. The checkpoint is
        written last, so a failed refresh is redone by the next run.
        """
        checkpoint = self._reflected()
        fingerprints = silver.fingerprints()
        rewritten_dates = {
            name for name, _ in checkpoint.items() ^ fingerprints.items()
        }
        if not rewritten_dates:
            return None
        with Scratch(self.spark) as scratch:
            silver_df = silver.read()
            rewritten_df = silver_df.filter(
                silver.partition_name.isin(*rewritten_dates)
            )
            changed_dates = (
                self._altered_dates(rewritten_df, rewritten_dates)
                if checkpoint
                else rewritten_dates
            )
            changed_df = silver_df.filter(silver.partition_name.isin(*changed_dates))
            totals_df = scratch.store(
                rollups.daily_totals(changed_df, _hash_reported_values())
            )
            if checkpoint:
                staged, dates = (
                    self._revisions(silver_df, totals_df, changed_dates, scratch),
                    changed_dates,
                )
            else:
                staged, dates = (
                    self._staged(totals_df, silver_df, silver_df, scratch),
                    None,
                )
            self._checked(staged, silver_df)
            self._switch(staged, dates)
            needs_shuffle = len(changed_dates) > MAX_PARTITIONS_WITHOUT_SHUFFLE
            self._totals.replace_partitions(totals_df, dates, needs_shuffle)
        self._remember(fingerprints)
        return rewritten_df.count()

    def _altered_dates(self, rows: DataFrame, rewritten_dates: set[str]) -> set[str]:
        """Return the `rewritten_dates` whose digest or row count differs from the saved totals."""
        saved_df = self._totals.read().filter(
            self._totals.partition_name.isin(*rewritten_dates)
        )
        before_df = saved_df.dropna(subset="account_id").select(
            "event_date", "digest", "tx_count"
        )
        after_df = rows.dropna(subset="account_id").select(
            "event_date", _hash_reported_values(), F.lit(-1)
        )
        has_changed = (F.bit_xor("digest") != 0) | (F.sum("tx_count") != 0)
        dates_df = (
            before_df.union(after_df)
            .groupBy("event_date")
            .agg(has_changed.alias("differs"))
        )
        return self._totals.partitions_of(dates_df.filter("differs"))

    def _staged(
        self,
        totals_df: DataFrame,
        flagged_df: DataFrame,
        account_tx_df: DataFrame | None,
        scratch: Scratch,
        like: PrefetchedRows | None = None,
    ) -> dict[str, DataFrame]:
        """Stage the summaries, fraud cases and account profiles, keyed by table name."""
        writes = [
            partial(scratch.store, rollups.roll_up_totals(totals_df), "level"),
            partial(scratch.store, fraud_cases(flagged_df)),
        ]
        if "account_profile" in self.tables:
            writes.append(lambda: scratch.store(account_profiles(account_tx_df, like)))
        rollup_df, cases_df, *profile_dfs = run_concurrently(self.spark, writes)
        staged = {
            "fraud_cases": cases_df,
            **rollups.build_summary_tables(rollup_df, cases_df),
        }
        return staged | dict(zip(["account_profile"], profile_dfs))

    def _revisions(
        self, silver: DataFrame, totals_df: DataFrame, dates: set[str], scratch: Scratch
    ) -> dict[str, DataFrame]:
        """Stage tables updated with the totals for `dates`. Fraud cases cover only those dates."""
        is_affected = self._totals.partition_name.isin(*dates)
        saved_df = self._totals.read()
        account_tx_df = None
        if profile_table := self.tables.get("account_profile"):
            changed_accounts_df = scratch.store(
                _find_changed_accounts(saved_df.filter(is_affected), totals_df)
            )
            account_tx_df = prefilter_by_keys(silver, changed_accounts_df, "account_id")
        totals_df = totals_df.unionByName(
            saved_df.filter(~is_affected & F.isnull("account_id"))
        )
        staged = self._staged(
            totals_df, silver.filter(is_affected), account_tx_df, scratch
        )
        if summary_table := self.tables.get("daily_summary"):
            unchanged_df = summary_table.read().filter(~is_affected)
            staged["daily_summary"] = (
                staged["daily_summary"].filter(is_affected).unionByName(unchanged_df)
            )
        if profile_table:
            # This split also excludes the few false positives that passed the prefilter above.
            _, unchanged_df = split_by_keys(
                profile_table.read(), changed_accounts_df, "account_id"
            )
            staged["account_profile"] = staged["account_profile"].unionByName(
                unchanged_df
            )
        return staged

    def _checked(self, staged: Mapping[str, DataFrame], silver: DataFrame) -> DataFrame:
        coverage_df = compute_coverage(
            {"silver": silver, **{name: staged[name] for name in self.tables}}
        )
        totals = {row.table_name: row for row in coverage_df.collect()}
        expected = totals.pop("silver")
        for actual in (totals[name] for name in COMPLETE_TABLES if name in totals):
            if (actual.tx_count, actual.total_amount) != (
                expected.tx_count,
                expected.total_amount,
            ):
                raise CheckFailed(
                    f"Gold does not add up to Silver: {actual} against {expected}"
                )
        return from_rows(self.spark, totals.values(), coverage_df.schema)

    def _switch(
        self, staged: Mapping[str, DataFrame], dates: set[str] | None = None
    ) -> None:
        writes = [
            partial(
                table.replace_partitions,
                staged[name],
                dates if table.partition_by else None,
            )
            for name, table in self.tables.items()
        ]
        run_concurrently(self.spark, writes)

    def _reflected(self) -> dict[str, str]:
        """Load the checkpointed Silver fingerprints, if saved for this same set of tables."""
        checkpoint = self._progress.read().first() if self._progress.exists else None
        return (
            checkpoint.files
            if checkpoint and checkpoint.tables == sorted(self.tables)
            else {}
        )

    def _remember(self, files: Mapping[str, str]) -> None:
        payload = F.lit(json.dumps({"tables": sorted(self.tables), "files": files}))
        checkpoint = F.from_json(
            payload, "tables array<string>, files map<string,string>"
        )
        self._progress.replace(
            self.spark.range(0, 1, 1, 1).select(F.inline(F.array(checkpoint)))
        )


def refresh_gold(
    spark: SparkSession,
    silver_path: str,
    gold_root: str,
    rules: FraudRules | None = DEFAULT_RULES,
    file_format: str = "parquet",
) -> DataFrame:
    """Rebuild all Gold tables from `silver_path` and return their coverage report.

    With `rules=None`, the fraud flags stored in Silver are used instead of being recomputed.
    """
    silver_df = read_table(spark, silver_path, SILVER if rules else None)
    return Gold(spark, gold_root, file_format).rebuild(silver_df, rules)


def refresh_changes(
    spark: SparkSession, silver_path: str, gold_root: str, file_format: str = "parquet"
) -> Gold:
    """Incrementally refresh all Gold tables and log the run to `job_runs` under `gold_root`."""
    gold = Gold(spark, gold_root, file_format)
    with RunLog(spark, f"{gold_root}/job_runs") as log, log.stage("gold") as stage:
        stage.took_in(
            gold.catch_up(Silver(spark, silver_path, file_format=file_format).table)
        )
    return gold


def compute_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, and the count and sum of the transactions it covers."""
    summary_dfs = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *(
                volume_rollup_aggregates()
                if "tx_count" in df.columns
                else volume_aggregates()
            ),
        )
        for name, df in tables.items()
    ]
    return union_by_name(*summary_dfs)


def refresh_dates(
    gold: Table,
    transactions: DataFrame,
    incoming_df: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
) -> None:
    """Rebuild only the date partitions present in `incoming_df`, from all their `transactions`."""
    dates = gold.partitions_of(with_event_date(incoming_df))
    dated_df = (
        transactions
        if "event_date" in transactions.columns
        else with_event_date(transactions)
    )
    gold.replace_partitions(
        summarise(dated_df.filter(gold.partition_name.isin(*dates))), dates
    )


def _profile_silver(silver: DataFrame) -> DataFrame:
    """Compute reconciliation totals and a row sample (`drawn`) for skew planning in one scan."""
    sampled_row = F.when(
        PrefetchedRows.condition(silver.sparkSession), F.struct(*_CUT_COLUMNS)
    )
    return (
        silver.withColumn("drawn", sampled_row)
        .groupBy("drawn")
        .agg(*volume_aggregates())
    )


def _find_changed_accounts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the accounts whose digests differ between two versions of the daily totals."""
    by_account = (
        before.unionByName(after).dropna(subset="account_id").groupBy("account_id")
    )
    return (
        by_account.agg(F.bit_xor("digest").alias("digest"))
        .filter("digest != 0")
        .drop("digest")
    )


def _hash_reported_values() -> Column:
    """Hash every field of a flagged transaction that Gold reports on."""
    return F.xxhash64(
        *SILVER.names, F.when(F.col("is_suspicious"), F.struct(*FLAG_COLUMNS))
    )
