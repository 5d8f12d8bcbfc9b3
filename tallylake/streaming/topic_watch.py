"""Streaming consumers of the topic. They tolerate malformed messages and do not deduplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.bronze.messages import parse_messages
from tallylake.functions.fields import is_labelled_fraud
from tallylake.functions.money import format_reais
from tallylake.operators.ranking import top_n_per_group
from tallylake.silver.enrich import with_merchant
from tallylake.sources.tables import Table
from tallylake.streaming.runner import Batch, Run

FRAUD_MARKER = "FRAUD DETECTED"

# Display labels for transaction fields.
_FIELD_LABELS = {
    "transaction_id": "Transaction",
    "account_id": "Account",
    "transaction_type": "Type",
    "amount_text": "Amount",
    "merchant": "Merchant",
    "category": "Category",
    "timestamp": "Time",
}


def fraud_totals(messages: DataFrame) -> DataFrame:
    """Return one row of message, transaction, skipped and fraud counts, plus the fraud rate."""
    is_transaction = F.col("transaction_id").isNotNull()
    counts = parse_messages(messages, ["transaction_id", "is_fraud"]).agg(
        F.count("*").alias("message_count"),
        F.count_if(is_transaction).alias("tx_count"),
        F.count_if(~is_transaction).alias("skipped_count"),
        F.count_if(is_transaction & is_labelled_fraud()).alias("fraud_count"),
    )
    fraud_pct = F.try_divide(
        F.col("fraud_count").cast("decimal(18,0)") * 100, F.col("tx_count")
    )
    return counts.withColumn("fraud_pct", fraud_pct.cast("decimal(4,1)"))


def start_fraud_totals(messages: DataFrame, run: Run, output: Table) -> StreamingQuery:
    """Publish `fraud_totals` after each batch. The running counts are stored in the checkpoint."""
    return run.keep_current(fraud_totals(messages), output)


def display_text() -> Column:
    """Format a transaction as one line, prefixed with `FRAUD_MARKER` if labelled as fraud."""
    parts = [
        F.concat(F.lit(f"{label}: "), F.col(name))
        for name, label in _FIELD_LABELS.items()
    ]
    return F.concat_ws(" | ", F.when(is_labelled_fraud(), FRAUD_MARKER), *parts)


def transaction_feed(messages: DataFrame) -> DataFrame:
    """Return every message that is a JSON object, with its fields formatted for display."""
    return (
        parse_messages(messages)
        .filter(~F.col("status").isin("empty", "malformed"))
        .withColumn("amount_text", format_reais(F.col("amount")))
        .withColumns({"labelled": is_labelled_fraud(), "display_text": display_text()})
        .select("partition", "offset", *_FIELD_LABELS, "labelled", "display_text")
    )


def fraud_alerts(messages: DataFrame) -> DataFrame:
    """Return the `transaction_feed` rows that are labelled as fraud."""
    fraud_rows = transaction_feed(messages).filter("labelled").drop("labelled")
    return fraud_rows.withColumnRenamed("display_text", "alert_text")


def start_fraud_alerts(
    messages: DataFrame, run: Run, alerts_path: str
) -> StreamingQuery:
    """Append `fraud_alerts` to a Parquet table with exactly-once semantics."""
    return run.append_to(fraud_alerts(messages), alerts_path)


def start_top_merchants(
    messages: DataFrame, run: Run, merchants: DataFrame, output: Table, top_n: int = 10
) -> StreamingQuery:
    """Publish each merchant category's top merchants by message count after each batch.

    State holds only a count per merchant, and only those counts are joined to `merchants`.
    """
    counts = (
        parse_messages(messages, ["merchant", "is_fraud"])
        .dropna(subset="merchant")
        .groupBy("merchant")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if("is_fraud").alias("labelled_count"),
        )
    )

    def publish_ranking(batch: Batch) -> None:
        with batch.stored() as totals:
            order_by = [F.desc("message_count"), "merchant"]
            enriched = with_merchant(totals, merchants)
            ranked = top_n_per_group(
                enriched, ["merchant_category"], order_by, top_n, "merchant_rank"
            )
            output.replace(
                ranked.select("merchant_category", "merchant_rank", *counts.columns)
            )

    return run.each_batch(counts, publish_ranking, "complete")
