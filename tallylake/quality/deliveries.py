"""Data quality metrics for deliveries: completeness, validation failures, duplicates and latency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.numbers import percent, sum_or_zero
from tallylake.functions.times import parse_event_time, seconds_between, utc_date
from tallylake.operators.quantiles import percentile, rank_distinct_values
from tallylake.silver.validate import reject_reason

# Deliveries of the same transaction conflict if they differ in any of these columns.
_COMPARED_COLUMNS = ("account_id", "amount", "merchant", "category", "is_fraud")


def completeness(df: DataFrame, layer: str, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values in each column, and how many of them are blank strings."""
    dtypes = dict(df.dtypes)

    def profile_column(name: str) -> Column:
        is_blank = F.trim(name) == "" if dtypes[name] == "string" else F.lit(False)
        return F.struct(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled_count"),
            F.count_if(is_blank).alias("blank_count"),
            percent(F.count(name), F.count("*")).alias("filled_pct"),
        )

    return df.agg(F.array(*map(profile_column, columns)).alias("columns")).select(
        F.inline("columns")
    )


def validation_outcomes(bronze: DataFrame) -> DataFrame:
    """Return row counts and percentages by ingestion date and outcome (valid or reject reason)."""
    counts = bronze.groupBy(
        utc_date("ingestion_timestamp").alias("ingestion_date"),
        F.coalesce(reject_reason(), F.lit("valid")).alias("outcome"),
    ).agg(F.count("*").alias("row_count"))
    daily_total = F.sum("row_count").over(Window.partitionBy("ingestion_date"))
    return counts.withColumn("share_pct", percent("row_count", daily_total))


def find_duplicate_deliveries(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Find transactions duplicated in Bronze or already in Silver, flagging conflicting deliveries."""
    versions = (
        bronze.dropna(subset="transaction_id")
        .groupBy("transaction_id", *_COMPARED_COLUMNS)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("kafka_timestamp").alias("first_delivery"),
            F.max("kafka_timestamp").alias("last_delivery"),
        )
    )
    delivery_stats = versions.groupBy("transaction_id").agg(
        F.sum("deliveries").alias("delivery_count"),
        F.count("*").alias("version_count"),
        (F.count("*") > 1).alias("has_conflict"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )
    silver_ids = silver.select("transaction_id", F.lit(True).alias("in_silver"))
    flagged_df = delivery_stats.join(silver_ids, "transaction_id", "left").fillna(
        False, "in_silver"
    )
    return flagged_df.filter((F.col("delivery_count") > 1) | F.col("in_silver"))


def arrival_latency(bronze: DataFrame) -> DataFrame:
    """Summarize event-to-broker latency and ingestion lag per arrival date."""
    delays = bronze.select(
        utc_date("kafka_timestamp").alias("arrival_date"),
        seconds_between(parse_event_time(F.col("timestamp")), "kafka_timestamp").alias(
            "delay"
        ),
        seconds_between("kafka_timestamp", "ingestion_timestamp").alias("lag"),
    )
    partial_aggs = [F.count("*").alias("rows"), F.max("lag").alias("lag")]
    delay, frequency = F.col("delay"), F.col("copies")
    return (
        rank_distinct_values(delays, ["arrival_date"], "delay", *partial_aggs)
        .groupBy("arrival_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(frequency).alias("timed_count"),
            sum_or_zero(F.when(delay < 0, frequency)).alias("early_count"),
            sum_or_zero(F.when(delay > 3600, frequency)).alias("over_1h_count"),
            sum_or_zero(F.when(delay > 86400, frequency)).alias("over_24h_count"),
            percentile("delay", 50).alias("median_delay_s"),
            percentile("delay", 99).alias("p99_delay_s"),
            F.max("lag").alias("max_ingest_lag_s"),
        )
    )
