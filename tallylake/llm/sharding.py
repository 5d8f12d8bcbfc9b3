"""Split rows into contiguous, size-balanced shards using a distributed prefix sum.

Rows are range-partitioned, and each task computes a local prefix sum of row sizes. Per-partition
totals convert these to global offsets, which are split at evenly spaced boundaries. Each task
processes only its own partition, so parallelism does not depend on the number of shards.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tallylake.llm.frames import map_batches, temp_column_name
from tallylake.operators.joins import lookup_join
from tallylake.sources.scratch import Scratch, stored

_OUTPUT_COLUMNS = ("size", "shard", "slot")


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    max_group_share: float = 0.1,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard` and zero-based `slot` within that shard.

    `size` defaults to the UTF-8 byte length of the text (0 for null) plus 1 for a separator. Sizes
    that are null or below 1 count as 1. Rows are ordered by `doc_id`, nulls first and ties broken
    by size, and each is assigned to the shard containing its midpoint. A shard therefore deviates
    from its target size by at most the largest row, and may be empty. Duplicate rows get separate
    slots.

    Rows with the same `group` value are placed after the group's first row and kept in one shard.
    To keep shards balanced, a group larger than `max_group_share` of a shard may be split.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.zeroifnull(F.octet_length("text")) + 1 if size is None else size
    df = documents.select(
        F.struct("*").alias("row"),
        F.col("doc_id"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        (F.lit(None).cast("string") if group is None else group).alias("group"),
    )
    with Scratch(documents.sparkSession) as scratch:
        if group is None:
            df = df.withColumns(
                {"leader": F.col("doc_id"), "whole": F.lit(None).cast("long")}
            )
        else:
            df = _with_groups(scratch.store(df), max_group_share / num_shards, scratch)
        prefix_sums = stored(_with_partition_prefix_sums(df))
    sharded = _assign_shards_by_offset(prefix_sums, num_shards)
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    temp_names = {name: temp_column_name() for name in _OUTPUT_COLUMNS}
    exprs = (F.col("size"), F.col("shard"), F.col("rank") - F.col("first_rank"))
    return (
        sharded.join(F.broadcast(first_ranks), "shard")
        .select(
            "row.*",
            *(expr.alias(name) for expr, name in zip(exprs, temp_names.values())),
        )
        .drop(*_OUTPUT_COLUMNS)
        .withColumnsRenamed({temp_name: name for name, temp_name in temp_names.items()})
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write one Parquet directory per shard. Reading its files in name order gives slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_groups(df: DataFrame, max_share: float, scratch: Scratch) -> DataFrame:
    """Add `leader` (the group's minimum `doc_id`) and `whole` (its size, if it cannot be split)."""
    total_size = df.agg(F.sum("size")).first()[0] or 0
    groups = df.groupBy("group").agg(
        F.min("doc_id").alias("leader"),
        F.when(F.sum("size") <= max_share * total_size, F.sum("size")).alias("whole"),
        F.count("*").alias("members"),
    )
    groups = scratch.store(groups.filter("members > 1").drop("members"))
    joined = lookup_join(df, groups, ["group"])
    return joined.withColumn("leader", F.coalesce("leader", "doc_id"))


def _with_partition_prefix_sums(df: DataFrame) -> DataFrame:
    """Sort rows and add the partition ID (`part`), local index (`rank`) and offset (`before`).

    All rows in an unsplittable group share the byte offset of the group's first row.
    """

    def add_prefix_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        total_size = 0
        offsets = np.zeros(1, np.int64)
        prev_unit = 0
        for batch in batches:
            sizes = batch["size"].to_numpy()
            units = batch["unit"].to_numpy()
            is_unit_start = (units == 0) | (units != np.append(prev_unit, units[:-1]))
            starts = total_size + np.cumsum(sizes) - sizes
            offsets = np.maximum.accumulate(
                np.where(is_unit_start, starts, offsets[-1])
            )
            ranks = pa.array(count + np.arange(len(batch)))
            yield batch.append_column("rank", ranks).append_column(
                "before", pa.array(offsets)
            )
            count = count + len(batch)
            total_size = total_size + sizes.sum()
            prev_unit = units[-1]

    is_unsplittable = F.col("whole").isNotNull()
    unit = F.when(is_unsplittable, F.xxhash64("group").bitwiseOR(1)).otherwise(0)
    # Rows in an unsplittable group share a range key, so the group never spans partitions.
    range_keys = ["leader", "unit", F.when(~is_unsplittable, F.col("doc_id"))]
    ordered = (
        df.withColumn("unit", unit)
        .repartitionByRange(*range_keys)
        .sortWithinPartitions("leader", "unit", "doc_id", "size")
        .select("row", "size", "unit", F.coalesce("whole", "size").alias("span"))
    )
    schema = (
        StructType(list(ordered.schema))
        .add("rank", LongType())
        .add("before", LongType())
    )
    return map_batches(ordered, add_prefix_sums, schema).withColumn(
        "part", F.spark_partition_id()
    )


def _assign_shards_by_offset(df: DataFrame, num_shards: int) -> DataFrame:
    """Convert local prefix sums to global offsets and assign each row's `shard` by its midpoint."""
    totals = df.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    # Unpartitioned windows are safe here: the input has only one row per partition.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = totals.select(
        "part",
        F.zeroifnull(F.sum("bytes").over(preceding_window)).alias("earlier_bytes"),
        F.zeroifnull(F.sum("rows").over(preceding_window)).alias("earlier_rows"),
        F.sum("bytes").over(full_window).alias("total"),
    )
    doubled_midpoint = "CAST(2 * (earlier_bytes + before) + span AS DECIMAL(20))"
    return df.join(F.broadcast(offsets), "part").select(
        "row",
        "size",
        F.expr(f"int({doubled_midpoint} * {num_shards} DIV (2 * total))").alias(
            "shard"
        ),
        (F.col("earlier_rows") + F.col("rank")).alias("rank"),
    )
