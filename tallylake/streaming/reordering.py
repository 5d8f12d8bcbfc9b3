"""Rule alerts computed from the topic, revised when messages arrive out of broker-time order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.bronze.messages import parse_messages
from tallylake.fraud.rules import DEFAULT_RULES, FraudRules, suspicious
from tallylake.functions.times import utc_date
from tallylake.operators.joins import semi_join
from tallylake.operators.ranking import first_per_key
from tallylake.operators.rows import union_by_name
from tallylake.silver.history import TIME_LOCATION_COLUMNS
from tallylake.silver.validate import reject_reason, cast_to_silver
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import Table
from tallylake.streaming.latest import LatestRows
from tallylake.streaming.runner import Batch, Run
from tallylake.streaming.summaries import flag_from_summaries

BROKER_ORDER = ("kafka_timestamp", "transaction_id", "amount", "partition", "offset")
ALERT_COLUMNS = (
    "transaction_id",
    "account_id",
    "partition",
    "offset",
    "event_ts",
    "kafka_timestamp",
    "amount",
    "is_amount_outlier",
    "is_distant_location",
)


class RevisedAlerts:
    """Evaluates each transaction against earlier ones in `BROKER_ORDER`, even if they arrive late.

    `history` holds the first delivery of each id. Accounts changed by a batch are re-evaluated,
    which may insert, update or retract their `alerts`. Retracted alerts are kept in `withdrawn`,
    and `skipped` counts each batch's invalid messages by reason.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: FraudRules = DEFAULT_RULES
    ):
        self.alerts = Table(
            spark, f"{root}/alerts", ["broker_date"], lookups=["account_id"]
        )
        self.withdrawn = Table(spark, f"{root}/withdrawn_alerts", ["batch"])
        self.skipped = Table(spark, f"{root}/skipped_messages", ["batch"])
        self.history = LatestRows(
            spark, f"{root}/history", ["account_id", "transaction_id"]
        )
        self.rules = rules

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start the query that maintains `alerts`."""
        return run.each_batch(messages, self.apply)

    def apply(self, batch: Batch) -> None:
        """Process a batch against the pre-batch history, so replays are idempotent."""
        parsed = parse_messages(batch.rows).withColumn("reason", reject_reason())
        with Scratch(batch.spark) as scratch:
            records = scratch.store(
                cast_to_silver(parsed, "partition", "offset", "reason")
            )
            skipped_counts = records.dropna(subset="reason").groupBy("reason").count()
            self.skipped.put_partition(skipped_counts, batch.name)
            changes = scratch.store(
                self._changes(batch, records.filter(F.col("reason").isNull()))
            )
            unchanged_history = [
                df.join(changes, list(self.history.keys), "left_anti")
                for df in self.history.before(batch, changes, "account_id")
            ]
            timelines = scratch.store(
                union_by_name(changes, *unchanged_history).filter("counts")
            )
            flagged = suspicious(
                flag_from_summaries(timelines, BROKER_ORDER, self.rules)
            )
            broker_date = utc_date("kafka_timestamp").alias("broker_date")
            self._update(
                batch,
                changes,
                scratch.store(flagged.select(*ALERT_COLUMNS, broker_date)),
            )
            self.history.upsert(batch, changes)

    def _changes(self, batch: Batch, valid: DataFrame) -> DataFrame:
        """Return new first deliveries, plus tombstones for rows they supersede in other accounts.

        A tombstone has `counts` set to false.
        """
        columns = ("account_id", *BROKER_ORDER, *TIME_LOCATION_COLUMNS)
        candidates = first_per_key(
            valid.select(*columns), ["transaction_id"], BROKER_ORDER
        )
        candidates = candidates.withColumn("counts", F.lit(True))
        for prior_state in self.history.before(batch, valid, "transaction_id"):
            existing = prior_state.filter("counts").select(
                "transaction_id", F.struct(*columns).alias("held")
            )
            existing_sort_key = F.struct(*(f"held.{name}" for name in BROKER_ORDER))
            is_earlier = F.struct(*BROKER_ORDER) < existing_sort_key
            upserts = candidates.join(existing, "transaction_id", "left").filter(
                F.isnull("held") | is_earlier
            )
            superseded = upserts.filter("held.account_id != account_id").select(
                "held.*"
            )
            return union_by_name(
                upserts.drop("held"), superseded.withColumn("counts", F.lit(False))
            )
        return candidates

    def _update(self, batch: Batch, changes: DataFrame, new_alerts: DataFrame) -> None:
        """Replace the changed accounts' existing alerts with `new_alerts`."""
        if not self.alerts.exists:
            self.alerts.replace(new_alerts)
            return
        existing = semi_join(self.alerts.read(), changes, "account_id").select(
            *new_alerts.columns
        )
        self.withdrawn.put_partition(
            existing.join(new_alerts, "transaction_id", "left_anti"), batch.name
        )
        diff = (
            existing.union(new_alerts)
            .groupBy(*new_alerts.columns)
            .count()
            .filter("count = 1")
        )
        if dates := self.alerts.partitions_of(diff):
            unaffected = self.alerts.read(dates).join(
                existing, "transaction_id", "left_anti"
            )
            merged = union_by_name(
                unaffected, new_alerts.filter(self.alerts.partition_name.isin(*dates))
            )
            self.alerts.replace_partitions(merged, dates)
