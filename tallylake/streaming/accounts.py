"""Per-account processing of the transaction stream: live profiles and real-time rule alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.fraud.rules import DEFAULT_RULES, FraudRules, suspicious
from tallylake.functions.moments import Moments
from tallylake.operators.rows import union_by_name
from tallylake.silver.history import EVENT_ORDER, TIME_LOCATION_COLUMNS
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import Table
from tallylake.streaming.latest import LatestRows
from tallylake.streaming.runner import Batch, Run
from tallylake.streaming.summaries import flag_from_summaries, summarise

ARRIVAL_ORDER = ("kafka_timestamp", "transaction_id")
ALERT_COLUMNS = (
    "transaction_id",
    "account_id",
    "event_ts",
    "kafka_timestamp",
    "amount",
    "is_amount_outlier",
    "is_distant_location",
)


def live_profiles(transactions: DataFrame) -> DataFrame:
    """Build account profiles from order-independent aggregates, which tolerate late data."""
    moments = Moments.named("all")
    latest = F.max_by(F.struct("merchant", "device_id"), F.struct(*EVENT_ORDER))
    return (
        transactions.groupBy("account_id")
        .agg(
            *Moments.sums("all", F.col("amount")),
            F.max("amount").alias("max_amount"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            latest.alias("latest"),
        )
        .select(
            "account_id",
            moments.count.alias("tx_count"),
            moments.total.alias("total_amount"),
            moments.mean.alias("avg_amount"),
            "max_amount",
            moments.stddev.alias("stddev_amount"),
            "first_ts",
            "last_ts",
            F.col("latest.merchant").alias("last_merchant"),
            F.col("latest.device_id").alias("last_device_id"),
        )
    )


def open_live_profiles(spark: SparkSession, path: str) -> LatestRows:
    """Open the `live_profiles` table at `path`."""
    return LatestRows(spark, path, ["account_id"])


def start_live_profiles(
    transactions: DataFrame, run: Run, profiles: LatestRows
) -> StreamingQuery:
    """Upsert the `live_profiles` changed by each batch. Replays are idempotent."""
    updated_profiles = live_profiles(transactions)
    return run.each_batch(
        updated_profiles, lambda batch: profiles.upsert(batch, batch.rows), "update"
    )


class RuleAlerts:
    """Evaluates the fraud rules on each incoming row, using only its account's earlier arrivals.

    Per-key streaming state would send all of a hot account's rows to one task. Instead, state is
    stored in a table with one summary row per account. That row is prepended to the account's
    timeline in each batch, so the batch can be split across tasks like any other.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: FraudRules = DEFAULT_RULES
    ):
        self.alerts = Table(spark, f"{root}/alerts", ["batch"])
        self.summaries = LatestRows(spark, f"{root}/account_summaries", ["account_id"])
        self.rules = rules

    def start(self, transactions: DataFrame, run: Run) -> StreamingQuery:
        """Start appending to `alerts`."""
        rule_inputs = transactions.select(
            "account_id", *ARRIVAL_ORDER, "amount", *TIME_LOCATION_COLUMNS
        )
        return run.each_batch(rule_inputs, self.apply)

    def apply(self, batch: Batch) -> None:
        """Write a batch's alerts and upsert its account summaries. Replays are idempotent."""
        # A summary has a null arrival time, so it sorts before the account's new rows.
        combined = union_by_name(
            batch.rows, *self.summaries.before(batch, batch.rows, "account_id")
        )
        with Scratch(batch.spark) as scratch:
            timelines = scratch.store(combined)
            flagged = flag_from_summaries(timelines, ARRIVAL_ORDER, self.rules)
            self.alerts.put_partition(
                suspicious(flagged).select(*ALERT_COLUMNS), batch.name
            )
            self.summaries.upsert(batch, summarise(timelines, ARRIVAL_ORDER))
