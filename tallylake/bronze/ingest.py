"""Streaming ingestion from the topic into Bronze.

Ingestion is stateless and needs no shuffle. Spark's file sink commits each batch's files only once
they are complete, so messages are written exactly once, even after a restart or crash.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallylake.bronze.messages import parse_messages, value_bytes
from tallylake.functions.times import utc_date
from tallylake.schemas import BRONZE, BINARY, BOOLEAN, INT, LONG, STRING, build_schema
from tallylake.sources.tables import read_table_stream
from tallylake.sources.topic import StartingOffsets, Topic
from tallylake.streaming.runner import Run

INGESTION_DATE = ("ingestion_year", "ingestion_month", "ingestion_day")

# Bronze schema plus each message's topic partition and offset.
BRONZE_WITH_OFFSETS = build_schema(*BRONZE, partition=INT, offset=LONG)

# Adds audit columns, including each message's parse status and the raw bytes of invalid messages.
BRONZE_WITH_AUDIT = build_schema(
    *BRONZE_WITH_OFFSETS,
    status=STRING,
    value_bytes=LONG,
    key_matches=BOOLEAN,
    raw_key=BINARY,
    raw_value=BINARY,
)

_QUARANTINE_COLUMNS = (
    "partition",
    "offset",
    "kafka_timestamp",
    "status",
    "raw_key",
    "raw_value",
)
QUARANTINE = build_schema(*(BRONZE_WITH_AUDIT[name] for name in _QUARANTINE_COLUMNS))


def to_bronze(messages: DataFrame, schema: StructType = BRONZE) -> DataFrame:
    """Convert each message to a row in one of the three Bronze schemas."""
    ingestion_date = utc_date("ingestion_timestamp")
    is_invalid = F.col("status") != "ok"
    derived_columns = {
        "source": F.lit("kafka"),
        "ingestion_year": F.year(ingestion_date),
        "ingestion_month": F.month(ingestion_date),
        "ingestion_day": F.dayofmonth(ingestion_date),
        "value_bytes": value_bytes(),
        "key_matches": F.col("key") == F.col("account_id").cast("binary"),
        "raw_key": F.when(is_invalid, F.col("key")),
        "raw_value": F.when(is_invalid, F.col("value")),
    }
    parsed_df = parse_messages(messages).withColumn(
        "ingestion_timestamp", F.current_timestamp()
    )
    return parsed_df.withColumns(derived_columns).select(*schema.names)


def start_ingestion(
    spark: SparkSession,
    topic: Topic,
    bronze_path: str,
    run: Run,
    starting_offsets: StartingOffsets = "latest",
    schema: StructType = BRONZE,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append the topic's messages to Bronze, partitioned by ingestion date."""
    bronze_df = to_bronze(topic.stream(spark, starting_offsets, run.checkpoint), schema)
    return run.append_to(bronze_df, bronze_path, INGESTION_DATE, file_format)


def backfill(
    spark: SparkSession,
    topic: Topic,
    bronze_path: str,
    quarantine_path: str,
    checkpoint: str,
) -> None:
    """Ingest all retained messages not yet backfilled, and quarantine invalid ones.

    The quarantine table is populated from Bronze, so the topic is read and parsed only once.
    """
    ingestion_runner = Run(f"{checkpoint}/bronze", drain=True)
    start_ingestion(
        spark, topic, bronze_path, ingestion_runner, "earliest", BRONZE_WITH_AUDIT
    ).awaitTermination()
    invalid_df = read_table_stream(spark, bronze_path, BRONZE_WITH_AUDIT).filter(
        F.col("status") != "ok"
    )
    quarantine_runner = Run(f"{checkpoint}/quarantine", drain=True)
    quarantine_runner.append_to(
        invalid_df.select(*QUARANTINE.names), quarantine_path
    ).awaitTermination()
