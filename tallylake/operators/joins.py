"""Joins that mitigate key skew and reduce shuffle volume on large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.skew import Salts
from tallylake.sources.scratch import Scratch

# Session config: the maximum size of a broadcast dimension, measured as serialised JSON.
MAX_BROADCAST_BYTES = "spark.tallylake.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

# Maximum Bloom filter size in 64-bit words: ample for ten million keys.
_FILTER_WORDS = 2**21
# The keys of up to this many rows are pushed down to the scan as an IN list.
_MAX_IN_LIST_KEYS = 200


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup of any size with one row per key, salting the hot keys of `rows`.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregation on the same key, as most lookups do.
    """
    return Salts.plan(rows, keys).join(rows, lookup, how)


def dimension_join(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a dimension if its measured size allows, else fall back to `lookup_join`."""
    if _fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), list(keys), how)
    return lookup_join(rows, dimension, keys, how)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter `rows` to the keys in `keys_df` without a shuffle, allowing false positives only.

    Spark cannot broadcast the left side of an outer or anti join, so looking up a small batch in
    a huge table would shuffle that table. A fixed-size Bloom filter reduces it first. Small key
    sets are pushed down to the scan instead, which then skips row groups without those keys.
    """
    predicate = _build_in_predicate(keys_df, key)
    return (
        _apply_bitmap_filter(rows, keys_df, key)
        if predicate is None
        else rows.filter(predicate)
    )


def semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the `rows` whose key is in `keys_df`. Null keys never match.

    Uses the same optimisations as `prefilter_by_keys`, but the result is exact.
    """
    predicate = _build_in_predicate(keys_df, key)
    if predicate is not None:
        return rows.filter(predicate)
    keys = keys_df.select(key).distinct()
    if _fits_broadcast(keys_df.select(key)):
        return rows.join(F.broadcast(keys), key, "left_semi")
    return lookup_join(
        _apply_bitmap_filter(rows, keys_df, key), keys, [key], "left_semi"
    )


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into `prefilter_by_keys` candidates and the rest, keeping each key together."""
    predicate = _build_in_predicate(keys_df, key)
    if predicate is None:
        return _apply_bitmap_filter(rows, keys_df, key), _apply_bitmap_filter(
            rows, keys_df, key, "left_anti"
        )
    return rows.filter(predicate), rows.filter(~F.coalesce(predicate, F.lit(False)))


def anti_join(
    rows: DataFrame, excluded_df: DataFrame, key: str, scratch: Scratch | None = None
) -> DataFrame:
    """Return exactly the `rows` whose key is not in `excluded_df`.

    Only candidate matches are shuffled. With `scratch`, candidates are first joined using only
    the key column, so that few full rows are shuffled just to be dropped.
    """
    keys = excluded_df.select(key)
    if _fits_broadcast(keys):
        return rows.join(F.broadcast(keys), key, "left_anti")
    candidates, unmatched = split_by_keys(rows, keys, key)
    if scratch:
        false_positives = scratch.store(
            candidates.select(key).join(keys, key, "left_anti")
        )
        candidates = _apply_bitmap_filter(candidates, false_positives, key)
        keys = _apply_bitmap_filter(keys, false_positives, key)
    return unmatched.unionByName(candidates.join(keys, key, "left_anti"))


def _fits_broadcast(rows: DataFrame) -> bool:
    max_bytes = rows.sparkSession.conf.get(
        MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BROADCAST_BYTES)
    )
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return size_bytes <= int(max_bytes)


def _build_in_predicate(keys_df: DataFrame, key: str) -> Column | None:
    """Return an IN predicate for the keys in `keys_df`, or None if there are too many."""
    keys = [value for (value,) in keys_df.select(key).take(_MAX_IN_LIST_KEYS + 1)]
    return (
        F.col(key).isin(*{*keys} - {None}) if len(keys) <= _MAX_IN_LIST_KEYS else None
    )


def _apply_bitmap_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    key_hash = F.xxhash64(key)
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(key_hash, F.lit(probe))
        )
        for probe in range(3)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bitmap), might_contain, how)
