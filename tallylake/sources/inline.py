"""Helpers for building small DataFrames from Python values and previewing rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.streaming import StreamingQuery


def rows_literal(rows: Iterable[Sequence], schema: StructType | str) -> Column:
    """Convert a small number of rows to a literal array of structs."""
    struct_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    literals = F.array(*(F.struct(*map(F.lit, row)).cast(struct_type) for row in rows))
    return literals.cast(ArrayType(struct_type))


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals, so that evaluating it needs no Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(rows_literal(rows, schema))
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return from_rows(spark, [], schema).limit(0)


def preview(df: DataFrame, num_rows: int = 20) -> StreamingQuery | None:
    """Print the first rows of `df`, or for a stream, start a query that does so per micro-batch."""
    if df.isStreaming:
        return df.writeStream.start(format="console", numRows=num_rows, truncate=False)
    df.show(num_rows, truncate=False)
    return None
