"""Test the size of the Arrow batches that `map_batches` passes to its function."""

import pyarrow as pa
from pyspark.sql import functions as F

from tallylake.llm.frames import MAX_BATCH_BYTES, map_batches
from tallylake.session import overriding


def get_batch_row_counts(spark):
    """Return the row count of each batch for an input of twelve 1 MiB texts."""

    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = spark.range(0, 12, 1, 1).select(F.repeat(F.lit("x"), 2**20))
    return [
        row_count
        for (row_count,) in map_batches(texts_df, count_rows, "rows long").collect()
    ]


def test_long_texts_produce_small_batches(spark):
    assert get_batch_row_counts(spark) == [2] * 6


def test_respects_session_batch_size_limit(spark):
    with overriding(spark, {MAX_BATCH_BYTES: "64m"}):
        assert get_batch_row_counts(spark) == [12]
