"""Ordered window calculations that distribute hot keys across tasks.

Non-skewed keys use a regular window with one shuffle. Each hot key is split into consecutive
segments. The window is evaluated per segment, and a small table of per-segment summaries supplies
the carry-over from the other segments.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.operators.skew import PrefetchedRows, Segments


@dataclass(frozen=True)
class RunningMeasure:
    """A window calculation that can be computed per segment and then merged.

    `over` evaluates it on ordered values, either rows or segment summaries. `summarise` is the
    aggregate that reduces a segment to one value. `combine` merges the carry-over from other
    segments with the result within the row's own segment. Null values are skipped.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class TrailingSum:
    """A rolling sum over `(t - span, t]`, where `t` is the first order column, a timestamp.

    `span` is in microseconds. Rows with the same timestamp are included in each other's sums.
    """

    value: Column
    span: int


Measures = Mapping[str, RunningMeasure | TrailingSum]


def sum_before(value: Column) -> RunningMeasure:
    """Sum `value` over all preceding rows, giving 0 for the first row."""
    return RunningMeasure(
        value, lambda v, w: _sum_over(v, _preceding_rows_frame(w)), F.sum, operator.add
    )


def count_before() -> RunningMeasure:
    """Count the preceding rows."""
    return sum_before(F.lit(1))


def sum_overall(value: Column) -> RunningMeasure:
    """Sum `value` over all rows with the same key."""

    def over(values: Column, window: WindowSpec) -> Column:
        unbounded_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return _sum_over(values, unbounded_frame)

    return RunningMeasure(value, over, F.sum, lambda carry, _: carry)


def min_before(value: Column) -> RunningMeasure:
    """Get the minimum `value` over all preceding rows, or null for the first row."""
    return RunningMeasure(
        value, lambda v, w: F.min(v).over(_preceding_rows_frame(w)), F.min, F.least
    )


def last_before(value: Column) -> RunningMeasure:
    """Get the last non-null `value` among the preceding rows."""
    return RunningMeasure(
        value,
        lambda v, w: F.last(v, ignorenulls=True).over(_preceding_rows_frame(w)),
        lambda v: F.max_by(v, F.when(v.isNotNull(), F.col("_position"))),
        lambda carry, local: F.coalesce(local, carry),
    )


def previous_row(*columns: Column | str) -> RunningMeasure:
    """Get the previous row's `columns` as a struct (lag), or null for the first row."""
    return last_before(F.struct(*columns))


def next_row(*columns: Column | str) -> RunningMeasure:
    """Get the next row's `columns` as a struct (lead), or null for the last row.

    Cannot share a step with a `TrailingSum`, whose marker rows are interleaved with the data rows.
    """
    return RunningMeasure(
        F.struct(*columns),
        _lead_over,
        lambda v: F.min_by(v, "_position"),
        lambda carry, local: F.coalesce(local, carry),
    )


def with_running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Measures,
    like: DataFrame | PrefetchedRows | Segments | None = None,
) -> DataFrame:
    """Add a column per measure, computed over each key's rows sorted ascending by `order_by`.

    `order_by` must be unique within a key. A step may use the columns of earlier steps.

    Hot keys are detected eagerly, and `rows` is scanned more than once if there are any, so
    materialise expensive input first. If `rows` is an aggregate, pass its input as `like` to
    detect hot keys there without running the aggregation. `like` also accepts a `PrefetchedRows`
    sample shared between calls, or precomputed `Segments`, which are used as is.
    """
    for measures in filter(_has_trailing_sum, steps):
        if any(
            isinstance(m, RunningMeasure) and m.over is _lead_over
            for m in measures.values()
        ):
            raise ValueError("next_row and TrailingSum need separate steps")
    like = rows if like is None else like
    segments = (
        like if isinstance(like, Segments) else Segments.plan(like, keys, order_by)
    )
    if not segments.cuts:
        return _compute_by_key(rows, keys, order_by, steps)
    # Each segmented step shuffles, so with multiple steps, process non-skewed keys separately.
    isolate_hot_keys = len(steps) > 1 and bool(keys)
    segmented = rows.filter(segments.is_hot) if isolate_hot_keys else rows
    for measures in steps:
        segmented = (
            _compute_with_marker_rows
            if _has_trailing_sum(measures)
            else _compute_by_segment
        )(segmented, segments, measures)
    if not isolate_hot_keys:
        return segmented
    return _compute_by_key(
        rows.filter(~segments.is_hot), keys, order_by, steps
    ).unionByName(segmented)


def _compute_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[Measures],
) -> DataFrame:
    """Compute the measures with one window partition per key."""
    if any(map(_has_trailing_sum, steps)):
        # Ordering every frame by the same numeric column lets them share one sort.
        rows, order_by = rows.withColumn("_micros", F.unix_micros(order_by[0])), [
            "_micros",
            *order_by[1:],
        ]
    key_window = Window.partitionBy(*keys)

    def build_expr(measure: RunningMeasure | TrailingSum) -> Column:
        if isinstance(measure, RunningMeasure):
            return measure.over(measure.value, key_window.orderBy(*order_by))
        return _trailing_sum(
            measure.value, measure.value, measure.span, key_window.orderBy("_micros")
        )

    for measures in steps:
        rows = rows.withColumns(
            {name: build_expr(measure) for name, measure in measures.items()}
        )
    return rows.drop("_micros")


def _compute_by_segment(
    rows: DataFrame,
    segments: Segments,
    measures: Mapping[str, RunningMeasure],
    local: Mapping[str, Column] | None = None,
    once_placed: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the measures per segment, then merge in the summaries of the key's other segments.

    A non-skewed key is a single segment. `local` overrides the within-segment expression for some
    measures. `once_placed` replaces columns after segment assignment but before the shuffle.
    """

    def assign_segments(df: DataFrame) -> DataFrame:
        # Wrapping the keys in a struct makes the join null-safe.
        return segments.assign(df).withColumn(
            "_group", F.struct(F.lit(0), *segments.keys)
        )

    summaries = (
        assign_segments(rows.filter(segments.is_hot))
        .groupBy("_group", "_segment")
        .agg(
            *(
                measure.summarise(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    summary_window = Window.partitionBy("_group").orderBy("_segment")
    carry_exprs = [
        measure.over(F.col(name), summary_window).alias(name)
        for name, measure in measures.items()
    ]
    carry_df = summaries.select(
        "_group", "_segment", F.struct(*carry_exprs).alias("_carried")
    )
    segment_window = Window.partitionBy(*segments.keys, "_segment").orderBy(
        *segments.order
    )
    default_exprs = {
        name: measure.over(measure.value, segment_window)
        for name, measure in measures.items()
    }
    combined_exprs = {
        name: F.when(F.isnull("_carried"), F.col(name)).otherwise(
            measure.combine(F.col("_carried")[name], F.col(name))
        )
        for name, measure in measures.items()
    }
    # Safe to broadcast: one carry-over row per hot-key segment, bounded by `Segments.plan`.
    return (
        assign_segments(rows)
        .withColumns(dict(once_placed or {}))
        .withColumns({**default_exprs, **(local or {})})
        .join(F.broadcast(carry_df), ["_group", "_segment"], "left")
        .withColumns(combined_exprs)
        .drop("_group", "_segment", "_position", "_carried")
    )


def _compute_with_marker_rows(
    rows: DataFrame, segments: Segments, measures: Measures
) -> DataFrame:
    """Compute a step by segment, rewriting its trailing sums as running sums over marker rows.

    Each row of a hot key is preceded by a marker that adds its value, and followed one span later
    by a marker that subtracts it. Markers sort before data rows with the same timestamp.
    """
    keys, (timestamp_col, *tiebreakers) = segments.keys, segments.order
    spans = sorted({m.span for m in measures.values() if isinstance(m, TrailingSum)})
    delays, kind = [0, *spans, 0], F.col("_kind")
    kinds = list(range(len(delays)))
    is_data_row = kind == kinds[-1]
    is_hot = segments.is_hot

    def rewrite_measure(measure: RunningMeasure | TrailingSum) -> RunningMeasure:
        if isinstance(measure, RunningMeasure):
            return replace(measure, value=F.when(is_data_row, measure.value))
        is_addition = (kind == 0) | ~is_hot
        is_expiry = kind == 1 + spans.index(measure.span)
        return sum_before(
            F.when(is_addition, measure.value).when(is_expiry, -measure.value)
        )

    rewritten = {name: rewrite_measure(measure) for name, measure in measures.items()}
    payload_cols = [name for name in rows.columns if name not in (*keys, *tiebreakers)]
    exploded_kinds = F.explode(
        F.when(is_hot, F.lit(kinds)).otherwise(F.lit(kinds[-1:]))
    )
    rows_with_markers = rows.withColumn("_kind", exploded_kinds).select(
        *keys,
        (F.unix_micros(timestamp_col) + F.lit(delays)[kind]).alias("_at"),
        "_kind",
        *tiebreakers,
        *(F.when(is_data_row, F.col(name)).alias(name) for name in payload_cols),
        *(measure.value.alias(name) for name, measure in rewritten.items()),
    )
    time_window = Window.partitionBy(*keys, "_segment").orderBy("_at")
    local_exprs = {
        name: _trailing_sum(
            F.col(name), F.when(~is_hot, F.col(name)), measure.span, time_window
        )
        for name, measure in measures.items()
        if isinstance(measure, TrailingSum)
    }
    segment_measures = {
        name: replace(measure, value=F.col(name)) for name, measure in rewritten.items()
    }
    # Tiebreakers spread markers with the same timestamp across segments. Their order within a
    # segment does not matter, so their tiebreakers are nulled after assignment.
    masked_tiebreakers = {
        name: F.when(is_data_row, F.col(name)) for name in tiebreakers
    }
    result = _compute_by_segment(
        rows_with_markers,
        segments.delayed(delays, "_at", "_kind"),
        segment_measures,
        local_exprs,
        masked_tiebreakers,
    )
    return result.filter(is_data_row).drop("_at", "_kind")


def _trailing_sum(
    added: Column, expiring: Column, span: int, time_window: WindowSpec
) -> Column:
    """Compute a trailing sum as the difference of two cumulative sums.

    Two expanding frames take linear time, whereas a sliding frame is re-aggregated for every row.
    """
    cumulative_frame, expired_frame = (
        time_window.rangeBetween(Window.unboundedPreceding, end) for end in (0, -span)
    )
    return _sum_over(added, cumulative_frame) - _sum_over(expiring, expired_frame)


def _has_trailing_sum(measures: Measures) -> bool:
    return any(isinstance(measure, TrailingSum) for measure in measures.values())


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_over(value: Column, frame: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(frame), F.lit(0))


def _lead_over(value: Column, window: WindowSpec) -> Column:
    return F.lead(value).over(window)
