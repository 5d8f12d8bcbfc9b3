"""Change detection between two snapshots of a keyed table. Null equals null, and NaN equals NaN."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classify_change(before: Column, after: Column) -> Column:
    """Classify a row change as `inserted`, `updated`, `deleted` or `none`.

    `before` and `after` are structs, null where the row does not exist.
    """
    return (
        F.when(before.eqNullSafe(after), "none")
        .when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )


def diff_by_key(
    before: DataFrame, after: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return `before` and `after` structs and the `change` type for each key in either snapshot."""
    old = before.select(*keys, F.struct(*value_cols).alias("before"))
    new = after.select(*keys, F.struct(*value_cols).alias("after"))
    joined = old.join(new, list(keys), "full")
    return joined.withColumn("change", classify_change(F.col("before"), F.col("after")))
