"""Hot key detection and skew mitigation by range splitting and salting.

Hot keys, those too large for one task, are detected from a fixed-size sample. Sampling affects
only partitioning: every row is processed, and results do not depend on which keys are selected.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Session config: keys with fewer rows than this are never worth splitting.
MIN_SPLIT_ROWS_CONF = "spark.tallylake.minSplitRows"
_DEFAULT_MIN_SPLIT_ROWS = 16_000

# Maximum number of equal-sized logical splits per table. A key larger than one split is hot.
_MAX_SPLITS = 16_384
_SPLITS_PER_TASK = 4
_SAMPLES_PER_SPLIT = 32


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the minimum split size: the rows per key that a single task can always handle."""
    return int(spark.conf.get(MIN_SPLIT_ROWS_CONF, str(_DEFAULT_MIN_SPLIT_ROWS)))


@dataclass(frozen=True)
class PrefetchedRows:
    """Rows already sampled with `condition`, so planning does not need to rescan the table."""

    rows: DataFrame

    @staticmethod
    def condition(spark: SparkSession) -> Column:
        """Return a predicate that samples rows at the rate for the minimum split size."""
        return F.rand(seed=0) < _SAMPLES_PER_SPLIT / get_min_split_rows(spark)


@contextmanager
def _sample_rows(
    rows: DataFrame | PrefetchedRows,
    columns: Sequence[str],
    min_share: int | None = None,
) -> Iterator[DataFrame | None]:
    """Yield about `_SAMPLES_PER_SPLIT` rows per split, or None if all rows fit in one split.

    A single scan samples at the rate for the minimum split size. That sample gives an estimate of
    the table size and is then downsampled.
    """
    if isinstance(rows, PrefetchedRows):
        rows, min_share = rows.rows, 1
    rows, spark = rows.select(*columns), rows.sparkSession
    sample_rate = min(
        1.0, _SAMPLES_PER_SPLIT / (min_share or get_min_split_rows(spark))
    )
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_size = _SAMPLES_PER_SPLIT * min(_MAX_SPLITS, _SPLITS_PER_TASK * num_tasks)
    sampled_df = (
        rows.sample(fraction=sample_rate, seed=0).persist() if sample_rate < 1 else rows
    )
    try:
        count = sampled_df.count()
        is_small = count < _SAMPLES_PER_SPLIT
        yield (
            None
            if is_small
            else sampled_df.sample(fraction=min(1.0, target_size / count), seed=1)
        )
    finally:
        if sampled_df is not rows:
            sampled_df.unpersist()


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash a key of any type, including null. Colliding keys just get the same skew handling."""
    return F.xxhash64(F.lit(0), *keys)


def _position(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a struct that sorts by key hash, then `order_by`, and round-trips through JSON."""
    converters = {"timestamp": F.unix_micros, "date": F.unix_date}
    dtypes = dict(rows.dtypes)
    sort_cols = [
        converters.get(dtypes[name], F.col)(name).alias(name) for name in order_by
    ]
    return F.struct(_key_hash(keys).alias("_key"), *sort_cols)


@dataclass(frozen=True)
class Segments:
    """Range boundaries that split each hot key's ordered rows into task-sized segments.

    There is about one boundary per split, so their number is bounded regardless of table size.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot_hashes: Sequence[int]
    cuts: Sequence[str]

    @classmethod
    def plan(
        cls,
        rows: DataFrame | PrefetchedRows,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> "Segments":
        """Pick boundaries from a sample of `rows`. Without keys, the whole table is one hot key."""
        with _sample_rows(
            rows, [*keys, *order_by], min_share=None if keys else 1
        ) as sample:
            if sample is None:
                return cls(keys, order_by, (), ())
            key_window = Window.partitionBy("position._key").orderBy("position")
            bounds = sorted(
                sample.select(_position(sample, keys, order_by).alias("position"))
                .withColumn("rank", F.row_number().over(key_window))
                .filter(F.col("rank") % _SAMPLES_PER_SPLIT == 0)
                .select("position._key", "rank", F.to_json("position"))
                .collect()
            )
        return cls(
            keys,
            order_by,
            sorted({key_hash for key_hash, *_ in bounds}),
            [bound for *_, bound in bounds],
        )

    def delayed(
        self, delays: Sequence[int], timestamp_col: str, kind_col: str
    ) -> "Segments":
        """Return segments for rows replicated and time-shifted once per delay.

        Rows sort by the shifted `timestamp_col`, then by `kind_col`, the index into `delays`. The
        first order column must be a timestamp.
        """
        bounds = [
            (
                bound["_key"],
                bound[self.order[0]] + delay,
                delay_index,
                bound_index,
                bound,
            )
            for bound_index, bound in enumerate(map(json.loads, self.cuts))
            for delay_index, delay in enumerate(delays)
            if self.order[0] in bound
        ]
        json_bounds = [
            json.dumps({**bound, timestamp_col: micros, kind_col: kind})
            for _, micros, kind, _, bound in sorted(bounds)
        ]
        return Segments(
            self.keys,
            [timestamp_col, kind_col, *self.order[1:]],
            self.hot_hashes,
            json_bounds,
        )

    @property
    def is_hot(self) -> Column:
        """Whether a row belongs to a hot key, meaning one with segment boundaries."""
        return _key_hash(self.keys).isin(*self.hot_hashes)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `_position` and `_segment`, the number of boundaries at or before that position.

        Uses a binary search, unrolled into one projection per bit so that codegen can compile it.
        """
        position = F.col("_position")
        segment = F.col("_segment")
        segmented = rows.withColumn("_position", _position(rows, self.keys, self.order))
        bounds_type = ArrayType(segmented.schema["_position"].dataType.toNullable())
        segmented = segmented.withColumns(
            {"_position": position.cast(bounds_type.elementType), "_segment": F.lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            midpoint = F.get(
                F.from_json(F.lit(f"[{','.join(midpoints)}]"), bounds_type), segment
            )
            segment_bit = F.when(midpoint <= position, 1).otherwise(0)
            segmented = segmented.withColumn("_segment", segment * 2 + segment_bit)
        return segmented


@dataclass(frozen=True)
class Salts:
    """A salting plan for a skewed join. `tiers` maps each salt count to its hot key hashes."""

    keys: Sequence[str]
    tiers: dict[int, list[int]]

    @classmethod
    def plan(cls, rows: DataFrame, keys: Sequence[str]) -> "Salts":
        """Assign each hot key of `rows` at least one salt per split that it fills."""
        tiers = defaultdict(list)
        with _sample_rows(rows, keys) as sample:
            if sample is not None:
                counts = sample.groupBy(_key_hash(keys)).count()
                for key_hash, count in counts.filter(
                    F.col("count") >= _SAMPLES_PER_SPLIT
                ).collect():
                    tiers[1 << (count // _SAMPLES_PER_SPLIT).bit_length()].append(
                        key_hash
                    )
        return cls(keys, dict(tiers))

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join on the keys, salting hot keys and replicating their lookup rows for every salt."""
        if not self.tiers:
            return rows.join(lookup, list(self.keys), how)
        num_salts = F.lit(1)
        for count, hashes in self.tiers.items():
            num_salts = F.when(_key_hash(self.keys).isin(*hashes), count).otherwise(
                num_salts
            )
        # Hash only one column so the others can still be pruned. The partition ID spreads rows
        # with the same value in that column, and is stable across task retries.
        hashable_cols = [
            name
            for name, dtype in rows.dtypes
            if name not in self.keys and "map" not in dtype
        ]
        salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols[:1]), num_salts)
        salted_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return (
            rows.withColumn("_salt", salt)
            .join(salted_lookup, [*self.keys, "_salt"], how)
            .drop("_salt")
        )
