"""Incremental job that loads new Bronze rows into Silver via a quality gate, then refreshes Gold.

A load is the set of rows ingested in one UTC hour. The load reports table also serves as the
checkpoint, and is written last. All other output is keyed by the run's starting watermark, so an
interrupted run can be retried without creating duplicates.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.bronze.storage import ingestion_date
from tallylake.errors import CheckFailed
from tallylake.functions.money import money_sum
from tallylake.functions.numbers import sum_or_zero
from tallylake.functions.times import (
    HOUR,
    utc_timestamp_literal,
    period_start,
    utc_date,
)
from tallylake.gold.refresh import Gold
from tallylake.plans.run_log import RunLog
from tallylake.schemas import BRONZE, MONEY_TOTAL
from tallylake.silver.store import Silver
from tallylake.silver.validate import failed_checks, reject_reason, cast_to_silver
from tallylake.sources.inline import from_rows, empty_dataframe
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import Table, read_table

_NOTIFICATION_SCHEMA = "kind string, load_hour timestamp, message string"


@dataclass(frozen=True)
class Gate:
    """Holds back a load if more than `allowed_share` of its rows match any of the `failures`."""

    allowed_share: float = 0.05
    failures: Mapping[str, Column] = field(default_factory=failed_checks)


class HourlyRun:
    """Processes hourly Bronze loads incrementally into Silver and Gold.

    Maintains the `load_reports`, `quarantine`, `notifications` and `job_runs` tables under `root`.
    Without a `gate`, every load is published and all loads in a run are treated as one batch.
    """

    def __init__(
        self,
        bronze_path: str,
        silver: Silver,
        gold: Gold,
        root: str,
        gate: Gate | None = None,
    ):
        self.spark = silver.spark
        self.bronze_path = bronze_path
        self.silver = silver
        self.gold = gold
        self.gate = gate
        self.log_path = f"{root}/job_runs"
        self._job_id = crc32(root.encode())
        self.reports, self.quarantine, self.notifications = (
            Table(self.spark, f"{root}/{name}", ["run"], silver.table.file_format)
            for name in ("load_reports", "quarantine", "notifications")
        )

    def run(self, until: str | None = None) -> str | None:
        """Process pending rows ingested before `until` (UTC), and log each layer's outcome.

        Returns the run name, used as `run` in the reports and `merge_id` in Silver, or None if no
        rows were pending. With a gate, only complete hours are processed; if `until` is omitted,
        these are the hours before the latest ingestion hour in Bronze.
        """
        with RunLog(self.spark, self.log_path) as log:
            return self.run_within(log, until)

    def run_within(self, log: RunLog, until: str | None = None) -> str | None:
        """Do the same as `run`, recording stages in the log of an enclosing run."""
        try:
            with Scratch(self.spark) as scratch:
                return self._run(log, until, scratch)
        except Exception as error:
            notification = from_rows(
                self.spark, [("failed_run", None, repr(error))], _NOTIFICATION_SCHEMA
            )
            self.notifications.put_partition(
                notification, f"failed-{log.stages[-1].run_id}"
            )
            raise

    def read_reports(self) -> DataFrame:
        """Return the reports for all loads processed so far."""
        if self.reports.exists:
            return self.reports.read()
        empty_df = self._marked(empty_dataframe(self.spark, BRONZE))
        return _with_insert_totals(
            self._judged(empty_df), cast_to_silver(empty_df, "load_hour")
        )

    def _run(self, log: RunLog, until: str | None, scratch: Scratch) -> str | None:
        with log.stage("bronze") as stage:
            run_name, pending = self._pending(until)
            loads = scratch.store(self._judged(pending))
            held_hours_agg = F.collect_list(
                F.when(F.col("status") == "held", F.unix_micros("load_hour"))
            )
            row_count, held_hours = loads.agg(
                F.sum("input_rows"), held_hours_agg
            ).first()
            stage.took_in(row_count)
        with log.stage("silver") as stage:
            stage.took_in(row_count)
            if row_count:
                loads = self._publish(run_name, pending, loads, held_hours, scratch)
        with log.stage("gold") as stage:
            stage.took_in(self.gold.catch_up(self.silver.table))
            if row_count:
                self.reports.put_partition(loads, run_name)
        return run_name if row_count else None

    def _pending(self, until: str | None) -> tuple[str, DataFrame]:
        """Return the run name and the rows past the watermark, with load hour and reject reason."""
        bronze = read_table(self.spark, self.bronze_path, BRONZE)
        ingested_at = F.col("ingestion_timestamp")
        watermark_micros = None
        if self.reports.exists:
            watermark_micros = (
                self.reports.read()
                .agg(F.max(F.unix_micros("last_ingested")))
                .first()[0]
            )
            watermark = F.timestamp_micros(F.lit(watermark_micros))
            self._require_none_missed(bronze, watermark)
            bronze = bronze.filter(
                (ingestion_date() >= utc_date(watermark)) & (ingested_at > watermark)
            )
        if self.gate:
            latest_micros = (
                None
                if until
                else bronze.agg(F.max(F.unix_micros(ingested_at))).first()[0]
            )
            cutoff = (
                utc_timestamp_literal(until)
                if until
                else F.timestamp_micros(F.lit(latest_micros or 0))
            )
            bronze = bronze.filter(ingested_at < period_start(cutoff, HOUR))
        elif until:
            bronze = bronze.filter(ingested_at < utc_timestamp_literal(until))
        return f"after-{watermark_micros or 'start'}-{self._job_id}", self._marked(
            bronze
        )

    def _marked(self, bronze: DataFrame) -> DataFrame:
        failure_reasons = (
            F.when(condition, name) for name, condition in self._failures.items()
        )
        derived_columns = {
            "load_hour": period_start("ingestion_timestamp", HOUR),
            "reject_reason": F.coalesce(*failure_reasons, reject_reason()),
        }
        return bronze.withColumns(derived_columns)

    def _require_none_missed(self, bronze: DataFrame, watermark: Column) -> None:
        """Raise if late rows have arrived at or before the watermark, checking its date only.

        Ingestion is expected to commit in order, so there should be none.
        """
        day = utc_date(watermark)
        stored_rows = bronze.filter(
            (ingestion_date() == day) & (F.col("ingestion_timestamp") <= watermark)
        )
        reported_count = (
            self.reports.read()
            .filter(utc_date("load_hour") == day)
            .agg(F.sum("input_rows"))
        )
        if (
            late_count := stored_rows.agg(
                F.count("*") - reported_count.scalar()
            ).first()[0]
        ) > 0:
            raise CheckFailed(
                f"Bronze has gained {late_count} rows in loads that were already handled"
            )

    @property
    def _failures(self) -> Mapping[str, Column]:
        return self.gate.failures if self.gate else failed_checks()

    def _judged(self, pending: DataFrame) -> DataFrame:
        reason = F.col("reject_reason")
        threshold = Fraction(str(self.gate.allowed_share if self.gate else 1))
        exceeds_threshold = (
            F.count(reason) * threshold.denominator > F.count("*") * threshold.numerator
        )
        return pending.groupBy("load_hour").agg(
            F.when(exceeds_threshold, "held").otherwise("published").alias("status"),
            F.count("*").alias("input_rows"),
            *(
                F.count_if(reason == name).alias(f"{name}_rows")
                for name in self._failures
            ),
            F.when(exceeds_threshold, F.count("*"))
            .otherwise(F.count(reason))
            .alias("quarantined_rows"),
            F.max("ingestion_timestamp").alias("last_ingested"),
        )

    def _publish(
        self,
        run_name: str,
        pending: DataFrame,
        loads: DataFrame,
        held_hours: list[int],
        scratch: Scratch,
    ) -> DataFrame:
        """Quarantine rejects, insert new rows and notify; return `loads` with their insert totals."""
        held_reason = F.when(F.unix_micros("load_hour").isin(held_hours), "held_load")
        flagged = pending.withColumn(
            "reject_reason", F.coalesce("reject_reason", held_reason)
        )
        self.quarantine.put_partition(flagged.dropna(subset="reject_reason"), run_name)
        valid_rows = cast_to_silver(
            flagged.filter(F.isnull("reject_reason")), "load_hour"
        )
        priority_columns = ["load_hour"] if self.gate else []
        new_rows = scratch.store(
            self.silver.new_rows(valid_rows, run_name, priority_columns, like=pending)
        )
        self.silver.merge(new_rows, run_name)
        if held_hours:
            message = F.format_string("%d rows wait in quarantine", "input_rows").alias(
                "message"
            )
            held_loads = loads.filter("status = 'held'").withColumn(
                "kind", F.lit("held_load")
            )
            self.notifications.put_partition(
                held_loads.select("kind", "load_hour", message), run_name
            )
        reports = _with_insert_totals(loads, new_rows)
        self._require_all_accounted_for(run_name, reports)
        return reports

    def _require_all_accounted_for(self, run_name: str, reports: DataFrame) -> None:
        is_inserted = (F.col("merge_id") == run_name) & (
            F.col("merge_action") == "inserted"
        )
        written = self.silver.read().filter(is_inserted).select("merge_id")
        written = written.union(
            self.quarantine.read({f"run={run_name}"}).select("run")
        ).agg(F.count("*"))
        expected_count = sum_or_zero(F.col("input_rows") - F.col("repeated_rows"))
        if missing_count := reports.agg(expected_count - written.scalar()).first()[0]:
            raise CheckFailed(
                f"{missing_count} Bronze rows were neither quarantined, repeated nor inserted"
            )


def _with_insert_totals(loads: DataFrame, new_rows: DataFrame) -> DataFrame:
    insert_totals = new_rows.groupBy("load_hour").agg(
        F.count("*").alias("rows"), money_sum().alias("sum")
    )
    inserted_count = F.zeroifnull("rows")
    return loads.join(insert_totals, "load_hour", "left").select(
        *loads.columns,
        inserted_count.alias("inserted_rows"),
        F.zeroifnull("sum").cast(MONEY_TOTAL).alias("inserted_amount"),
        (F.col("input_rows") - F.col("quarantined_rows") - inserted_count).alias(
            "repeated_rows"
        ),
    )
