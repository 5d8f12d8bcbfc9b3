"""Helpers for scanning and repartitioning Bronze tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.bronze.ingest import INGESTION_DATE
from tallylake.errors import CheckFailed
from tallylake.sources.tables import Table

CATEGORY_MONTH_PARTITIONS = ("category", "ingestion_year", "ingestion_month")


def ingestion_date() -> Column:
    """Derive the ingestion date from the partition columns, so filters on it prune partitions."""
    return F.try_make_timestamp_ntz(*INGESTION_DATE, F.lit(0), F.lit(0), F.lit(0)).cast(
        "date"
    )


def filter_large_amounts(
    bronze_df: DataFrame, threshold: float, start_date: date, end_date: date
) -> DataFrame:
    """Return rows with a finite amount above `threshold` in an inclusive ingestion date range."""
    amount = F.col("amount")
    return (
        bronze_df.withColumn("ingestion_date", ingestion_date())
        .filter(F.col("ingestion_date").between(start_date, end_date))
        .filter((amount > threshold) & (amount < float("inf")))
    )


def rewrite_layout(
    bronze_df: DataFrame,
    path: str,
    partition_by: Sequence[str] = CATEGORY_MONTH_PARTITIONS,
) -> Table:
    """Copy Bronze into a compacted table with new partitioning, and validate the row count.

    A string column `c` stays in the data files and a derived `c_folder` is used for partitioning,
    because directory names cannot distinguish null from an empty string or represent every value.
    Read the result with `read_layout`.
    """
    dtypes = dict(bronze_df.dtypes)
    label_columns = {
        f"{c}_folder": to_partition_label(F.col(c))
        for c in partition_by
        if dtypes[c] == "string"
    }
    partition_columns = [
        f"{c}_folder" if dtypes[c] == "string" else c for c in partition_by
    ]
    table = Table(bronze_df.sparkSession, path, partition_columns).replace(
        bronze_df.withColumns(label_columns)
    )
    expected_count = bronze_df.count()
    written_count = table.read().count()
    if written_count != expected_count:
        raise CheckFailed(
            f"the rewrite holds {written_count} rows, but Bronze holds {expected_count}"
        )
    return table


def read_layout(table: Table, **filters: object) -> DataFrame:
    """Read the Bronze columns of a rewritten table, pruning partitions by equality `filters`."""
    df = table.read()
    label_columns = [name for name in table.partition_by if name.endswith("_folder")]
    for name, value in filters.items():
        df = df.filter(F.col(name).eqNullSafe(value))
        if f"{name}_folder" in label_columns:
            df = df.filter(
                F.col(f"{name}_folder")
                == to_partition_label(F.lit(value).cast("string"))
            )
    return df.drop(*label_columns)


def to_partition_label(value: Column) -> Column:
    """Return a short lowercase word unchanged; hash other values into 16 `other-` buckets."""
    bucket_label = F.concat(
        F.lit("other-"), F.pmod(F.hash(value), F.lit(16)).cast("string")
    )
    return F.when(value.rlike(r"\A[a-z_]{1,40}\z"), value).otherwise(bucket_label)
