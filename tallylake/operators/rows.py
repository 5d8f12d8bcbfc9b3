"""Union, repartition and filter helpers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_key(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Repartition `df` by `key`, which must not be skewed.

    Sorting first makes each key's repeated `sort_cols` values adjacent, so they compress well in
    the shuffle.
    """
    return df.sortWithinPartitions(key, *sort_cols).repartition(key)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that are expensive to compute, preventing predicate pushdown.

    Spark inlines those columns' expressions into a regular filter. That evaluates them twice and
    can make the generated method too large for the JVM to compile. A generator avoids the inlining.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )
