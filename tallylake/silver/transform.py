"""Batch job that runs a full rebuild of Silver, including all features, from Bronze."""

from dataclasses import asdict, dataclass

from pyspark.sql import functions as F

from tallylake.functions.numbers import sum_or_zero
from tallylake.schemas import BRONZE
from tallylake.silver.store import Silver
from tallylake.silver.validate import first_deliveries, reject_reason, cast_to_silver
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import read_table


@dataclass(frozen=True)
class RowCounts:
    """Counts of Bronze rows read, rejected, dropped as duplicates and kept."""

    read: int
    rejected: int
    repeated: int
    kept: int


def rebuild_silver(bronze_path: str, silver: Silver) -> RowCounts:
    """Validate, deduplicate and enrich Bronze, and overwrite Silver with the result.

    The row counts are returned and also recorded in Silver's `row_counts`.
    """
    # Null out the ids of rejected rows so they aggregate into a single count. Unlike an
    # accumulator, that count stays correct when a stage is retried.
    validated_df = read_table(silver.spark, bronze_path, BRONZE).withColumn(
        "transaction_id", F.when(reject_reason().isNull(), F.col("transaction_id"))
    )
    is_valid = F.col("transaction_id").isNotNull()
    with Scratch(silver.spark) as scratch:
        deduplicated_df = scratch.store(
            first_deliveries(
                cast_to_silver(validated_df), F.count("*").alias("deliveries")
            )
        )
        delivery_count = F.col("deliveries")
        counts = RowCounts(
            *deduplicated_df.agg(
                sum_or_zero(delivery_count),
                sum_or_zero(F.when(~is_valid, delivery_count)),
                sum_or_zero(F.when(is_valid, delivery_count - 1)),
                F.count_if(is_valid),
            ).first()
        )
        silver.build(deduplicated_df.filter(is_valid))
    silver.record(**asdict(counts))
    return counts
