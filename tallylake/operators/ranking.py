"""First, last and top-N row selection per group, pruning other rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the full row that sorts first for each key, plus any `extra_aggs`."""
    return _select_row_per_key(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by)), extra_aggs
    )


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the full row that sorts last for each key, plus any `extra_aggs`."""
    return _select_row_per_key(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order_by)), extra_aggs
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark optimises this filter into a window group limit, so each task shuffles at most `n` rows
    per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts to their non-null mode, breaking ties by lowest value."""
    return F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value)))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(row_agg.alias("_row"), *extra_aggs)
    return aggregated.select(
        *("_row.*" if name == "_row" else name for name in aggregated.columns)
    )
