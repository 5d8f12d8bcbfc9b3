"""The transaction topic, backed by Kafka or by a Parquet directory with the same schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.operators.joins import dimension_join
from tallylake.sources.files import HadoopPath
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import read_table_stream, read_table

DEFAULT_TOPIC = "transactions_raw"
DEFAULT_PARTITIONS = 3

# Producer settings: wait for every replica, retry, compress, and keep order across retries.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.compression.type": "gzip",
    "kafka.max.in.flight.requests.per.connection": "5",
    "kafka.enable.idempotence": "true",
}

PartitionOffsets = Mapping[int, int]
StartingOffsets = Literal["earliest", "latest"] | PartitionOffsets


class Topic(Protocol):
    """A partitioned log of messages with the columns of `schemas.MESSAGE`."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        """Return a message stream for the query checkpointed at `checkpoint`.

        `starting_offsets` applies only to the query's first run. If it maps partitions to offsets,
        omitted partitions start at their end offset. Expired offsets are skipped.
        """

    def publish(self, messages: DataFrame) -> None:
        """Append `key` and `value` rows. Messages with the same key go to the same partition."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, starting_offsets: StartingOffsets) -> dict[str, str]:
        """Return the connector options for subscribing to the topic from `starting_offsets`."""
        if not isinstance(starting_offsets, str):
            latest_offsets = dict.fromkeys(range(self.partitions), -1)
            starting_offsets = json.dumps(
                {self.name: {**latest_offsets, **starting_offsets}}
            )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for producing to the topic."""
        sink_options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return {**sink_options, **PRODUCER_OPTIONS, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        messages = spark.read.load(format="kafka", **self.reader_options("earliest"))
        return messages.withColumnRenamed("timestampType", "timestamp_type")

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        messages = spark.readStream.load(
            format="kafka", **self.reader_options(starting_offsets)
        )
        return messages.withColumnRenamed("timestampType", "timestamp_type")

    def publish(self, messages: DataFrame) -> None:
        messages.select("key", "value").write.save(
            format="kafka", **self.writer_options()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, such as an archive. New files are read as new messages."""

    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    max_files: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, schemas.MESSAGE)

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        offsets_file = HadoopPath(spark, f"{checkpoint}/starting_offsets.json")
        if not offsets_file.exists():
            offsets_file.create_json(self._resolve(spark, starting_offsets))
        offsets = {
            int(partition): offset
            for partition, offset in offsets_file.read_json().items()
        }
        messages = read_table_stream(spark, self.path, schemas.MESSAGE, self.max_files)
        if not offsets:
            return messages
        return messages.filter(
            F.coalesce(F.col("offset") >= offset_for_partition(offsets), F.lit(True))
        )

    def publish(self, messages: DataFrame) -> None:
        spark = messages.sparkSession
        partition = F.pmod(F.hash("key"), F.lit(self.partitions))
        partitioned = (
            messages.select("key", "value", partition.alias("partition"))
            .sortWithinPartitions("partition")
            .withColumns(
                {
                    "task": F.spark_partition_id(),
                    "sent": F.monotonically_increasing_id(),
                }
            )
        )
        metadata_columns = {
            "topic": F.lit(self.name),
            "offset": F.col("sent") + F.col("shift"),
            "timestamp": F.current_timestamp(),
            "timestamp_type": F.lit(0),
        }
        with Scratch(spark) as scratch:
            partitioned = scratch.store(partitioned)
            shifts = _offset_shifts(partitioned, self.end_offsets(spark))
            records = dimension_join(
                partitioned, shifts, ["partition", "task"]
            ).withColumns(metadata_columns)
            records.select(*schemas.MESSAGE.names).write.parquet(
                self.path, mode="append"
            )

    def end_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Return the next offset to be assigned in each partition."""
        if not HadoopPath(spark, self.path).exists():
            return {}
        return dict(
            self.read(spark).groupBy("partition").agg(F.max("offset") + 1).collect()
        )

    def _resolve(
        self, spark: SparkSession, starting_offsets: StartingOffsets
    ) -> PartitionOffsets:
        if starting_offsets == "earliest":
            return {}
        return {
            **self.end_offsets(spark),
            **({} if starting_offsets == "latest" else starting_offsets),
        }


def _offset_shifts(messages: DataFrame, end_offsets: PartitionOffsets) -> DataFrame:
    """Compute the shift from consecutive `sent` ids to offsets, per partition and task.

    This lets offsets be assigned without shuffling the messages.
    """
    task_window = Window.partitionBy("partition").orderBy("task")
    preceding_count = F.sum(F.count("*")).over(task_window) - F.count("*")
    shift = (
        F.coalesce(offset_for_partition(end_offsets), F.lit(0))
        + preceding_count
        - F.min("sent")
    )
    return messages.groupBy("partition", "task").agg(shift.alias("shift"))


def offset_for_partition(offsets: PartitionOffsets) -> Column:
    """Look up the offset for a message's partition, returning null if there is none."""
    offset_map = F.from_json(F.lit(json.dumps(dict(offsets))), "map<string,bigint>")
    return F.try_element_at(offset_map.cast("map<int,bigint>"), F.col("partition"))


def open_topic(uri: str) -> Topic:
    """Open `kafka://host:9092/name` as a Kafka topic, and anything else as a directory path."""
    if not uri.startswith("kafka://"):
        return FolderTopic(uri)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name or DEFAULT_TOPIC)
