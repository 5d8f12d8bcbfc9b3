"""Helpers for starting streaming queries and passing their micro-batches to a handler."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallylake.session import overriding
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import Table


@dataclass(frozen=True)
class Run:
    """Runs a streaming query, either every `interval` until stopped or until its input is drained.

    The query resumes from `checkpoint` if it has run before. `partitions` overrides the session's
    shuffle partition count, which cannot change after a stateful query's first run.
    """

    checkpoint: str
    drain: bool = False
    interval: str = "10 seconds"
    partitions: int | None = None

    def append_to(
        self,
        stream: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> StreamingQuery:
        """Start appending the stream to a file sink with exactly-once semantics."""
        writer = stream.writeStream.format(file_format).partitionBy(*partition_by)
        return self._start(stream.sparkSession, writer.option("path", path))

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[["Batch"], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the stream with `handler` as its sink. A batch may be replayed after a crash."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(Batch(stream.sparkSession, batch_df, query_id, batch_id))

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(stream.sparkSession, writer)

    def keep_current(self, aggregate: DataFrame, table: Table) -> StreamingQuery:
        """Start a small streaming aggregation that overwrites `table` after each batch."""
        return self.each_batch(
            aggregate, lambda batch: table.replace(batch.rows), "complete"
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        # The query copies the session config when it starts.
        with overriding(spark, conf):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. A new checkpoint generates a new `stream_id` and resets `number` to 0."""

    spark: SparkSession
    rows: DataFrame
    stream_id: str
    number: int

    @property
    def name(self) -> str:
        """The batch's output partition name. A replay reuses it to overwrite its earlier output."""
        return f"{self.stream_id}-{self.number:010d}"

    @contextmanager
    def stored(self) -> Iterator[DataFrame]:
        """Materialise the rows once, for a handler that reads them several times or not at all.

        A stateful query commits its state only when the batch is fully consumed.
        """
        with Scratch(self.spark) as scratch:
            yield scratch.store(self.rows)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
