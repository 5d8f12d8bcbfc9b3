"""Deduplication of the Bronze stream. Rows are never dropped just for arriving late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.times import HOUR, period_number
from tallylake.operators.joins import semi_join
from tallylake.operators.ranking import first_per_key
from tallylake.operators.rows import union_by_name
from tallylake.operators.running import previous_row, with_running_measures
from tallylake.silver.validate import valid_deliveries
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import Table
from tallylake.streaming.latest import LatestRows
from tallylake.streaming.runner import Batch, Run

_OCCURRENCE_COLUMNS = ["transaction_id", "kafka_timestamp"]


class Deduplicator:
    """Appends to `output` the rows whose id was not seen in the preceding `ttl_hours`.

    Every occurrence of an id refreshes its TTL, which `dropDuplicatesWithinWatermark` cannot do,
    and a watermark would drop late rows with unseen ids. State is therefore kept in the `seen`
    table, which holds the latest broker timestamp of each id. Expired ids are ignored, then evicted
    at the next compaction. A late row is dropped only if its id was seen within the TTL of it.
    """

    def __init__(
        self, output: Table, state_path: str, ttl_hours: int = 24, slots: int = 64
    ):
        self.output = output
        self.memory = ttl_hours * HOUR
        self.seen = LatestRows(
            output.spark, state_path, ["transaction_id"], slots=slots
        )

    def start(self, bronze: DataFrame, run: Run) -> StreamingQuery:
        """Start appending to `output`, a table partitioned by `batch`."""
        return run.each_batch(bronze.dropna(subset="transaction_id"), self.apply)

    def apply(self, batch: Batch) -> None:
        """Write a batch's new rows, then upsert the last-seen timestamps of its ids."""
        arrival_micros = F.unix_micros("first.kafka_timestamp")
        gap = F.least(
            arrival_micros - F.col("previous.last"),
            F.abs(arrival_micros - F.col("last_seen")),
        )
        with Scratch(batch.spark) as scratch:
            periods = scratch.store(self._periods(batch))
            new_rows = periods.filter(F.coalesce(gap >= self.memory, F.lit(True)))
            self.output.put_partition(new_rows.select("first.*"), batch.name)
            is_tie = arrival_micros == F.col("last_seen")
            min_arrival, tie_count = periods.agg(
                F.min(arrival_micros), F.count_if(is_tie)
            ).first()
            if tie_count:
                self._settle_ties(periods.filter(is_tie).select("first.*"))
            last_seen = F.max(F.greatest("last", "last_seen")).alias("last_seen")
            within_ttl = F.col("last_seen") > (min_arrival or 0) - self.memory
            self.seen.upsert(
                batch, periods.groupBy("transaction_id").agg(last_seen), keep=within_ttl
            )

    def _periods(self, batch: Batch) -> DataFrame:
        """Group by id and TTL-length period of broker time. Only a group's `first` can be new."""
        precedence = F.struct("kafka_timestamp", F.isnull("amount"), "amount")
        period = period_number("kafka_timestamp", self.memory).alias("period")
        periods = batch.rows.groupBy("transaction_id", period).agg(
            F.min_by(F.struct(*batch.rows.columns), precedence).alias("first"),
            F.max(F.unix_micros("kafka_timestamp")).alias("last"),
        )
        measures = {"previous": previous_row("last")}
        source_rows = batch.rows.select("*", period)
        with_previous = with_running_measures(
            periods, ["transaction_id"], ["period"], measures, like=source_rows
        )
        for prior_state in self.seen.before(batch, batch.rows, "transaction_id"):
            return with_previous.join(prior_state, "transaction_id", "left")
        return with_previous.withColumn("last_seen", F.lit(None).cast("long"))

    def _settle_ties(self, tied_rows: DataFrame) -> None:
        """Break timestamp ties across batches by rewriting the output to keep the lowest amount."""
        emitted = semi_join(self.output.read(), tied_rows, "transaction_id").select(
            *_OCCURRENCE_COLUMNS, "batch"
        )
        matched = tied_rows.join(emitted, _OCCURRENCE_COLUMNS)
        partitions = self.output.partitions_of(matched)
        candidates = union_by_name(self.output.read(partitions), matched)
        deduplicated = first_per_key(
            candidates, _OCCURRENCE_COLUMNS, [F.isnull("amount"), "amount"]
        )
        self.output.replace_partitions(
            deduplicated.select(*candidates.columns), partitions
        )


def start_clean_feed(
    bronze: DataFrame, run: Run, path: str, memory: str = "24 hours"
) -> StreamingQuery:
    """Append valid, deduplicated transactions to a Silver-schema table for downstream streams.

    An id stays in state for `memory` after the batch that first contained it. The watermark uses
    processing time, which is monotonic, so rows from a lagging topic partition are not dropped.
    """
    valid = valid_deliveries(bronze).withColumn("read_at", F.current_timestamp())
    watermarked = valid.withWatermark("read_at", memory)
    deduplicated = watermarked.dropDuplicatesWithinWatermark(["transaction_id"])
    return run.append_to(deduplicated.drop("read_at"), path)
