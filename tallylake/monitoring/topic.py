"""Topic health reports: throughput, offset gaps, consumer lag and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.bronze.messages import parse_messages, value_bytes
from tallylake.functions.fields import is_labelled_fraud
from tallylake.functions.json_text import STRICT_JSON_OPTIONS, is_json_object, json_type
from tallylake.functions.numbers import floor_div, percent, sum_or_zero
from tallylake.functions.times import HOUR, SECOND, period_number, period_start
from tallylake.operators.joins import dimension_join
from tallylake.operators.rows import union_by_name
from tallylake.operators.running import (
    count_before,
    min_before,
    previous_row,
    sum_before,
    with_running_measures,
)
from tallylake.schemas import RECORD
from tallylake.sources.inline import rows_literal
from tallylake.sources.scratch import stored

_JSON_TYPES = {
    "string": "string",
    "double": "number",
    "boolean": "boolean",
    "map": "object",
}

# Messages are pre-aggregated into buckets of this many offsets, except in buckets that contain
# a committed offset.
_OFFSET_BUCKET_SIZE = 4096


def hourly_throughput(messages: DataFrame) -> DataFrame:
    """Compute message count, bytes, peak rate and key skew per partition and broker-time hour."""
    messages_with_hour = messages.withColumn(
        "hour_start", period_start("timestamp", HOUR)
    )
    group_keys = ["partition", "hour_start"]
    rates = (
        messages_with_hour.groupBy(*group_keys, period_number("timestamp", SECOND))
        .agg(F.count("*").alias("count"), F.sum(value_bytes()).alias("bytes"))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("message_count"),
            F.sum("bytes").alias("value_bytes"),
            F.max("count").alias("peak_per_second"),
        )
    )
    keyed_count = F.when(F.col("key").isNotNull(), F.col("count")).otherwise(0)
    key_stats = (
        messages_with_hour.groupBy(*group_keys, "key")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.count("key").alias("key_count"),
            F.max(keyed_count).alias("top_key_messages"),
        )
    )
    hourly_total = F.sum("message_count").over(Window.partitionBy("hour_start"))
    share_pct = percent("message_count", hourly_total)
    return rates.join(key_stats, group_keys).withColumn("hour_share_pct", share_pct)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between each partition's retained messages."""
    measures = {"previous": previous_row("offset", "timestamp")}
    previous_offset = F.col("previous.offset")
    offset = F.col("offset")
    return (
        with_running_measures(messages, ["partition"], ["offset"], measures)
        .filter(offset - previous_offset > 1)
        .select(
            "partition",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing_count"),
            F.col("previous.timestamp").alias("before_ts"),
            F.col("timestamp").alias("after_ts"),
        )
    )


def get_latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed `next_offset` per consumer group and partition, even if rewound."""
    latest_offset = F.max_by("next_offset", "commit_id").alias("next_offset")
    return commits.groupBy("group_id", "partition").agg(latest_offset)


def get_group_offsets(commits: DataFrame, group_id: str) -> dict[int, int]:
    """Return a consumer group's offsets by partition, for use as a stream's starting offsets."""
    committed_offsets = get_latest_committed_offsets(
        commits.filter(F.col("group_id") == group_id)
    )
    return dict(committed_offsets.select("partition", "next_offset").collect())


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count unread messages and offsets that expired unread, per consumer group and partition."""
    offset_ranges = messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )
    # A topic has a bounded number of partitions, so their offset ranges fit in a literal.
    inlined_ranges = F.inline(
        rows_literal(offset_ranges.collect(), offset_ranges.schema)
    )
    group_partitions = (
        commits.select("group_id").distinct().select("group_id", inlined_ranges)
    )
    expired_count = F.col("first_offset") - F.col("next_offset")
    unread_counts = _count_unread_messages(
        messages, get_latest_committed_offsets(commits)
    )
    return group_partitions.join(
        unread_counts, ["group_id", "partition"], "left"
    ).select(
        "group_id",
        "partition",
        "next_offset",
        "end_offset",
        "unread_messages",
        "oldest_unread_ts",
        F.when(expired_count < 0, 0).otherwise(expired_count).alias("expired_offsets"),
    )


def _count_unread_messages(
    messages: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Count messages at or after each committed offset, using a reverse running sum per partition.

    Messages are scanned once, regardless of the number of consumer groups.
    """
    offset = F.col("offset")
    next_offset = F.col("next_offset")
    commit_buckets = committed_offsets.select(
        "partition",
        floor_div(next_offset, _OFFSET_BUCKET_SIZE).alias("stretch"),
        F.lit(True).alias("occupied"),
    ).distinct()
    bucketed = dimension_join(
        messages.select("partition", "offset", "timestamp").withColumn(
            "stretch", floor_div(offset, _OFFSET_BUCKET_SIZE)
        ),
        commit_buckets,
        ["partition", "stretch"],
    )
    start_offset = F.when(F.col("occupied"), offset).otherwise(
        F.col("stretch") * _OFFSET_BUCKET_SIZE
    )
    message_counts = bucketed.groupBy(
        "partition", (-start_offset).alias("from_end")
    ).agg(F.count("*").alias("count"), F.min("timestamp").alias("oldest"))
    # Count rows have a null group_id, so they sort before commit rows at the same offset.
    combined = union_by_name(
        message_counts, committed_offsets.withColumn("from_end", -next_offset)
    )
    measures = {
        "unread_messages": sum_before(F.col("count")),
        "oldest_unread_ts": min_before(F.col("oldest")),
    }
    totals = with_running_measures(
        stored(combined), ["partition"], ["from_end", "group_id"], measures
    )
    return totals.dropna(subset="group_id")


def compute_running_counts(
    messages: DataFrame, progress_interval: int = 100
) -> DataFrame:
    """Number all transactions in arrival order and add a running count of labelled fraud."""
    transactions = stored(
        parse_messages(messages, ["transaction_id", "is_fraud"])
        .dropna(subset="transaction_id")
        .withColumn("labelled", is_labelled_fraud())
        .select("kafka_timestamp", "partition", "offset", "transaction_id", "labelled")
    )
    fraud_flag = F.col("labelled").cast("long")
    seq = F.col("earlier") + 1
    measures = {"earlier": count_before(), "earlier_frauds": sum_before(fraud_flag)}
    return with_running_measures(
        transactions, [], ["kafka_timestamp", "partition", "offset"], measures
    ).select(
        seq.alias("seq"),
        "partition",
        "offset",
        "transaction_id",
        "labelled",
        (F.col("earlier_frauds") + fraud_flag).alias("running_fraud_count"),
        (seq % progress_interval == 0).alias("is_progress_mark"),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Check each top-level field and JSON type seen in the topic against the expected schema."""
    payload = F.col("value").cast("string")
    fields = F.col("fields")
    parsed = F.when(
        is_json_object(payload),
        F.from_json(payload, "map<string,variant>", STRICT_JSON_OPTIONS),
    )
    keys = F.map_keys(fields)
    keys_with_duplicates = F.col("repeated")
    later_keys = F.slice(
        keys_with_duplicates, F.col("pos") + 2, F.size(keys_with_duplicates)
    )
    is_overridden = F.coalesce(
        F.array_contains(later_keys, F.col("col.key")), F.lit(False)
    )
    # Append a null sentinel entry to each object so objects are counted in the same pass.
    entries = F.concat(F.map_entries(fields), F.array(F.lit(None)))
    field_stats = stored(
        messages.select("timestamp", F.explode(F.array(parsed)).alias("fields"))
        .withColumn(
            "repeated", F.when(F.size(F.array_distinct(keys)) < F.size(keys), keys)
        )
        .select("timestamp", "repeated", F.posexplode(entries))
        .filter(~is_overridden)
        .groupBy(
            F.col("col.key").alias("field_name"),
            json_type(F.col("col.value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    object_count = (
        field_stats.filter(F.isnull("field_name"))
        .agg(sum_or_zero("message_count"))
        .first()[0]
    )
    expected_type = F.coalesce(
        *(
            F.when(
                F.col("field_name") == field.name,
                _JSON_TYPES[field.dataType.typeName()],
            )
            for field in RECORD
        )
    )
    drift_status = (
        F.when(expected_type.isNull(), "unknown_field")
        .when(F.col("json_type").isin(F.lit("null"), expected_type), "expected")
        .otherwise("wrong_type")
    )
    return field_stats.dropna(subset="field_name").select(
        "field_name",
        "json_type",
        "message_count",
        percent("message_count", F.lit(object_count)).alias("share_pct"),
        "first_seen",
        "last_seen",
        drift_status.alias("verdict"),
    )
