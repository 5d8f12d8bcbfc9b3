"""Impossible travel detection: find transactions too far from a recent one on the same account.

A pairwise comparison within the time window would be quadratic for a high-volume account.
Instead, each timeline is split into blocks of bounded size and searched backwards from each
transaction, pruning ranges whose bounding volumes are entirely within the distance threshold.
The transaction's own block is searched first, followed by earlier blocks if needed.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.fraud.rules import DEFAULT_RULES, FraudRules
from tallylake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    is_valid_location,
    unit_vector,
)
from tallylake.functions.numbers import floor_div
from tallylake.functions.times import SECOND, seconds_between
from tallylake.operators.joins import lookup_join
from tallylake.operators.ranking import last_per_key, top_n_per_group
from tallylake.operators.rows import union_by_name
from tallylake.operators.running import count_before, next_row, previous_row
from tallylake.operators.skew import get_min_split_rows
from tallylake.silver.history import with_timeline_measures
from tallylake.sources.scratch import Scratch, stored

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum traversal steps per tree level. Exceeding it means the bounds are too loose to prune well.
_BLOCKS_PER_LEVEL = 4
# Spatial grid resolution: the number of cells spanning the distance threshold.
_CELLS_PER_LIMIT = 32

_BLOCK_KEYS = ["account_id", "block"]
_SEARCH_KEYS = [*_BLOCK_KEYS, "target"]
_CONFLICT_SCHEMA = (
    "transaction_id string, account_id string, other_transaction_id string, "
    "seconds_apart double, km_apart double, other_position long"
)


def find_travel_conflicts(
    transactions: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Match transactions to the latest prior one inside the time window and over the distance threshold."""
    block_size = get_min_split_rows(transactions.sparkSession)
    points = stored(_select_candidate_points(transactions, rules, block_size))
    num_batches = points.count() // block_size + 1
    same_block_cols = {
        "target": F.col("block"),
        "asks": F.lit(True),
        "answers": F.lit(True),
    }
    conflict_dfs = [
        stored(
            _search_in_batches(points.withColumns(same_block_cols), num_batches, rules)
        )
    ]

    pending = points.filter(F.col("block") > 0).withColumn("searched", F.col("block"))
    if not pending.isEmpty():
        with Scratch(transactions.sparkSession) as scratch:
            conflict_dfs += _search_earlier_blocks(
                points, pending, conflict_dfs[0], rules, scratch
            )
    return union_by_name(*conflict_dfs).drop("other_position")


def _search_earlier_blocks(
    points: DataFrame,
    pending: DataFrame,
    conflicts: DataFrame,
    rules: FraudRules,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield conflicts for `pending` rows, searching four times as many blocks each iteration."""
    pending = scratch.store(pending.join(conflicts, "transaction_id", "left_anti"))
    pending = scratch.store(_prefilter_by_grid_cell(pending, points, rules))
    points = scratch.store(_prefilter_by_grid_cell(points, pending, rules))
    block_bounds = _compute_bounding_boxes(points, _BLOCK_KEYS)
    lookback_blocks = 1
    while not pending.isEmpty():
        block_pairs = scratch.store(
            _find_candidate_blocks(pending, block_bounds, lookback_blocks, rules)
        )
        probes = (
            pending.drop("searched")
            .join(block_pairs, _BLOCK_KEYS)
            .withColumn("asks", F.lit(True))
        )
        candidates = points.withColumnRenamed("block", "target").join(
            block_pairs, ["account_id", "target"]
        )
        search_df = probes.unionByName(candidates.withColumn("asks", F.lit(False)))
        matches = _search_in_batches(
            search_df.withColumn("answers", ~F.col("asks")),
            block_pairs.count() + 1,
            rules,
        )
        conflicts = stored(
            last_per_key(matches, ["transaction_id"], ["other_position"])
        )
        yield conflicts
        progress = block_pairs.groupBy(*_BLOCK_KEYS).agg(
            F.min("target").alias("searched")
        )
        pending = pending.drop("searched").join(
            conflicts, "transaction_id", "left_anti"
        )
        pending = scratch.store(pending.join(progress, _BLOCK_KEYS))
        lookback_blocks = lookback_blocks * 4


def _prefilter_by_grid_cell(
    df: DataFrame, other_df: DataFrame, rules: FraudRules
) -> DataFrame:
    """Filter `df` to rows whose spatiotemporal grid cell may conflict with a cell in `other_df`.

    This prunes accounts that stay within the distance threshold, regardless of their row count.
    """
    window_micros = rules.within_seconds * SECOND
    cell_size = _km_to_chord_length(rules.max_km) / _CELLS_PER_LIMIT
    grid_cols = {
        "slot": floor_div(F.col("micros"), window_micros),
        "cell": F.xxhash64(
            *(F.floor(F.try_divide(axis, F.lit(cell_size))) for axis in AXES)
        ),
    }
    keys = ["account_id", *grid_cols]
    grid_df = df.withColumns(grid_cols)
    targets = _compute_bounding_boxes(other_df.withColumns(grid_cols), keys).select(
        F.col("account_id").alias("target_account"),
        F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias(
            "target_slot"
        ),
        F.col("low").alias("target_low"),
        F.col("high").alias("target_high"),
    )
    is_near_in_time = F.expr("account_id = target_account AND slot = target_slot")
    cells = _compute_bounding_boxes(grid_df, keys).join(
        targets, is_near_in_time & _may_exceed_distance(rules), "left_semi"
    )
    return lookup_join(grid_df, cells.select(*keys), keys, "left_semi").drop(*grid_cols)


def _may_exceed_distance(rules: FraudRules) -> Column:
    """Check whether the maximum distance between a bounding box and its target exceeds the threshold."""

    def max_axis_distance(axis: str) -> Column:
        return F.greatest(
            F.col(f"high.{axis}") - F.col(f"target_low.{axis}"),
            F.col(f"target_high.{axis}") - F.col(f"low.{axis}"),
        )

    return (
        sum(max_axis_distance(axis) ** 2 for axis in AXES)
        > _km_to_chord_length(rules.max_km) ** 2
    )


def _select_candidate_points(
    transactions: DataFrame, rules: FraudRules, block_size: int
) -> DataFrame:
    """Select transactions with a valid location and a neighbour in the time window; only these can conflict."""
    lat, lon = F.col("lat"), F.col("lon")
    measures = {
        "position": count_before(),
        "previous": previous_row("event_ts"),
        "next": next_row("event_ts"),
    }
    min_gap_seconds = F.least(
        seconds_between("previous.event_ts", "event_ts"),
        seconds_between("event_ts", "next.event_ts"),
    )
    return (
        with_timeline_measures(
            transactions.filter(is_valid_location(lat, lon)), measures
        )
        .filter(min_gap_seconds < rules.within_seconds)
        .select(
            "transaction_id",
            "account_id",
            "position",
            floor_div(F.col("position"), block_size).alias("block"),
            F.unix_micros("event_ts").alias("micros"),
            *(value.alias(axis) for axis, value in unit_vector(lat, lon).items()),
        )
    )


def _compute_bounding_boxes(points: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the `low` and `high` corners of each group's spatiotemporal bounding box."""
    corners = [
        F.struct(*(agg_func(name).alias(name) for name in ("micros", *AXES))).alias(
            corner
        )
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]
    return points.groupBy(*keys).agg(*corners)


def _find_candidate_blocks(
    pending: DataFrame, block_bounds: DataFrame, lookback_blocks: int, rules: FraudRules
) -> DataFrame:
    """For each block with pending rows, find the next `lookback_blocks` earlier blocks that may conflict."""
    window_micros = rules.within_seconds * SECOND
    first_slot = floor_div(F.col("low.micros"), window_micros)
    pending_bounds = _compute_bounding_boxes(
        pending, [*_BLOCK_KEYS, "searched"]
    ).withColumn("slot", F.explode(F.array(first_slot - 1, first_slot)))
    target_bounds = block_bounds.select(
        "account_id",
        floor_div(F.col("high.micros"), window_micros).alias("slot"),
        F.col("block").alias("target"),
        F.col("low").alias("target_low"),
        F.col("high").alias("target_high"),
    )
    candidates = pending_bounds.join(target_bounds, ["account_id", "slot"]).filter(
        (F.col("target") < F.col("searched"))
        & (F.col("low.micros") - F.col("target_high.micros") < window_micros)
        & _may_exceed_distance(rules)
    )
    return top_n_per_group(
        candidates, _BLOCK_KEYS, [F.desc("target")], lookback_blocks, "turn"
    ).select(*_SEARCH_KEYS)


def _search_in_batches(df: DataFrame, num_batches: int, rules: FraudRules) -> DataFrame:
    """Match probe rows (`asks`) to candidate rows (`answers`), batching small search groups by hash."""
    window_micros = rules.within_seconds * SECOND
    max_chord = _km_to_chord_length(rules.max_km)
    batched_df = df.withColumn(
        "batch", F.pmod(F.xxhash64(*_SEARCH_KEYS), F.lit(num_batches))
    )

    def search_batch(batch: pd.DataFrame) -> pd.DataFrame:
        return _find_batch_conflicts(batch, window_micros, max_chord)

    return batched_df.groupBy("batch").applyInPandas(search_batch, _CONFLICT_SCHEMA)


def _km_to_chord_length(km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def _find_batch_conflicts(
    batch: pd.DataFrame, window_micros: int, max_chord: float
) -> pd.DataFrame:
    batch = batch.sort_values([*_SEARCH_KEYS, "position"], ignore_index=True)
    micros = batch["micros"].to_numpy()
    points = batch[list(AXES)].to_numpy()
    # Build one monotonic time axis, with search groups a full window apart to prevent cross-group matches.
    gaps = np.minimum(np.diff(micros, prepend=micros[0]), window_micros)
    time_axis = np.where(batch.duplicated(_SEARCH_KEYS), gaps, window_micros).cumsum()
    probe_idx = np.flatnonzero(batch["asks"])
    candidate_idx = np.flatnonzero(batch["answers"])
    starts = np.searchsorted(
        time_axis[candidate_idx], time_axis[probe_idx] - window_micros, side="right"
    )
    matches = _find_last_distant_point(
        points[probe_idx],
        points[candidate_idx],
        starts,
        np.searchsorted(candidate_idx, probe_idx),
        max_chord,
    )
    current_idx = probe_idx[matches >= 0]
    other_idx = candidate_idx[matches[matches >= 0]]
    chord = np.linalg.norm(points[current_idx] - points[other_idx], axis=1)
    antipodal_chord = np.linalg.norm(points[current_idx] + points[other_idx], axis=1)
    ids = batch["transaction_id"].to_numpy()
    return pd.DataFrame(
        {
            "transaction_id": ids[current_idx],
            "account_id": batch["account_id"].to_numpy()[current_idx],
            "other_transaction_id": ids[other_idx],
            "seconds_apart": (micros[current_idx] - micros[other_idx]) / SECOND,
            "km_apart": 2 * EARTH_RADIUS_KM * np.arctan2(chord, antipodal_chord),
            "other_position": batch["position"].to_numpy()[other_idx],
        }
    )


def _find_last_distant_point(
    probes: np.ndarray,
    points: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    max_chord: float,
) -> np.ndarray:
    """For each probe, return the last index in `[start, end)` of a point beyond `max_chord`, or -1.

    The bounding tree traversal is vectorized across probes. It skips nodes entirely within the
    threshold and otherwise descends into the right child. If the bounds are too loose to finish
    within the step limit (e.g. an account alternates between three cities), the remaining points
    are split into two spatial partitions and searched recursively.
    """
    num_leaves = 1 << len(points).bit_length()
    centre, extent, radius = _build_bounding_tree(
        np.pad(points, ((0, num_leaves - len(points)), (0, 0)))
    )
    matches = np.full(len(probes), -1)
    active = np.flatnonzero(ends > starts)
    end, width = ends[active], np.ones_like(active)
    for _ in range(_BLOCKS_PER_LEVEL * num_leaves.bit_length()):
        node = (num_leaves + end - 1) // width
        offset = np.abs(probes[active] - centre[node])
        box_bound = np.linalg.norm(offset + extent[node], axis=1)
        sphere_bound = np.linalg.norm(offset, axis=1) + radius[node]
        can_prune = np.minimum(box_bound, sphere_bound) <= max_chord
        is_match = ~can_prune & (width == 1)
        matches[active[is_match]] = end[is_match] - 1
        end = np.where(can_prune, end - width, end)
        width = np.where(can_prune, end & -end, width // 2)
        still_active = ~is_match & (end > starts[active])
        active = active[still_active]
        end = end[still_active]
        width = width[still_active]
    if len(active):
        matches[active] = _find_last_distant_point_by_split(
            probes[active], points, starts[active], end, max_chord
        )
    return matches


def _find_last_distant_point_by_split(
    probes: np.ndarray,
    points: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    max_chord: float,
) -> np.ndarray:
    """Split the remaining points on their widest axis and run `_find_last_distant_point` on each half."""
    candidate_idx = np.arange(starts.min(), ends.max())
    split_coords = points[candidate_idx, np.ptp(points[candidate_idx], axis=0).argmax()]
    matches = np.full(len(probes), -1)
    for half_idx in map(
        np.sort, np.array_split(candidate_idx[split_coords.argsort()], 2)
    ):
        half_matches = _find_last_distant_point(
            probes,
            points[half_idx],
            *np.searchsorted(half_idx, [starts, ends]),
            max_chord,
        )
        matches = np.maximum(matches, np.append(half_idx, -1)[half_matches])
    return matches


def _build_bounding_tree(
    points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each tree node's centre, bounding box half-extents and bounding sphere radius.

    The point count must be a power of two. The root is node 1; node `n` has children `2n` and `2n + 1`.
    """
    centre, extent = np.zeros((2, 2 * len(points), 3))
    radius = np.zeros(2 * len(points))
    for level in range(len(points).bit_length()):
        nodes = slice(1 << level, 2 << level)
        groups = points.reshape(1 << level, -1, 3)
        low, high = groups.min(axis=1), groups.max(axis=1)
        centre[nodes], extent[nodes] = (low + high) / 2, (high - low) / 2
        radius[nodes] = np.linalg.norm(groups - centre[nodes, None], axis=2).max(axis=1)
    return centre, extent, radius
