"""Windowed aggregations over the transaction stream that never drop late data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.money import (
    volume_rollup_aggregates,
    money_sum,
    volume_aggregates,
)
from tallylake.functions.numbers import floor_div
from tallylake.functions.times import (
    DAY,
    HOUR,
    period_number,
    period_start,
    add_microseconds,
)
from tallylake.operators.rows import union_by_name
from tallylake.sources.scratch import Scratch
from tallylake.sources.tables import Table
from tallylake.streaming.latest import LatestRows
from tallylake.streaming.runner import Batch, Run

_GRAINS = {"hour": HOUR, "day": DAY}


def window_volumes(transactions: DataFrame, grace_period: int = HOUR) -> DataFrame:
    """Aggregate volume by event hour and day, reporting late rows separately.

    A row is late if its own broker time is more than `grace_period` after the window ends. A
    watermark would drop late rows uncounted, and would let one fast clock make other rows late.
    """
    windows = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("event_ts", duration).alias("window_start"),
            F.lit(duration + grace_period).alias("open_for"),
        )
        for grain, duration in _GRAINS.items()
    ]
    is_late = F.col("kafka_timestamp") > add_microseconds(
        "window_start", F.col("open_for")
    )
    return (
        transactions.select("amount", "kafka_timestamp", F.inline(F.array(*windows)))
        .groupBy("grain", "window_start")
        .agg(
            F.count_if(~is_late).alias("tx_count"),
            money_sum(where=~is_late).alias("total_amount"),
            F.count_if(is_late).alias("late_count"),
            money_sum(where=is_late).alias("late_amount"),
        )
    )


def start_window_volumes(
    transactions: DataFrame, run: Run, output: Table
) -> StreamingQuery:
    """Maintain `window_volumes` in a table. The state grows by 25 rows per calendar day."""
    return run.keep_current(window_volumes(transactions), output)


class VelocityMonitor:
    """Tracks 24-hour windows, sliding hourly, with at least `min_count` transactions per account.

    Late data can change any window, so the state cannot expire. It is stored as a table of counts
    per account and hour. A batch reads and writes only its own accounts, on the days it covers and
    the adjacent days.
    """

    def __init__(self, spark: SparkSession, root: str, min_count: int = 10):
        self.hours, self.windows = (
            LatestRows(
                spark, f"{root}/{name}", ["account_id", time_column], by_day=True
            )
            for name, time_column in (
                ("account_hours", "hour"),
                ("busy_windows", "window_start"),
            )
        )
        self.min_count = min_count

    def start(self, transactions: DataFrame, run: Run) -> StreamingQuery:
        """Start the query that maintains `windows`."""
        return run.each_batch(
            transactions.select("account_id", "event_ts", "amount"), self.apply
        )

    def apply(self, batch: Batch) -> None:
        """Merge a batch's counts into the prior state and recompute its accounts' windows."""
        hour = period_number("event_ts", HOUR)
        day = F.col("day")
        counts = batch.rows.groupBy(
            "account_id",
            hour.alias("hour"),
            floor_div(hour, 24).cast("int").alias("day"),
        ).agg(*volume_aggregates(), F.lit(True).alias("changed"))
        batch_days = {row.day for row in counts.select("day").distinct().collect()}
        window_start_days = batch_days | {day_number - 1 for day_number in batch_days}
        days_to_read = window_start_days | {day_number + 1 for day_number in batch_days}
        prior_state = self.hours.before(batch, batch.rows, "account_id", days_to_read)
        grouped = union_by_name(counts, *prior_state).groupBy(
            "account_id", "hour", "day"
        )
        with Scratch(batch.spark) as scratch:
            hourly_totals = scratch.store(
                grouped.agg(
                    *volume_rollup_aggregates(), F.max("changed").alias("changed")
                )
            )
            self.hours.upsert(
                batch, hourly_totals.filter("changed").drop("changed"), batch_days
            )
            recomputed = self._busy_windows(hourly_totals).filter(
                day.isin(window_start_days)
            )
            self.windows.upsert(batch, recomputed, window_start_days)

    def _busy_windows(self, hourly_totals: DataFrame) -> DataFrame:
        """Return the windows with at least `min_count` transactions.

        A window lies within its start day and the next, so day pairs below that count are pruned.
        """
        day, hour = F.col("day"), F.col("hour")
        two_day_count = F.sum("tx_count").over(Window.partitionBy("account_id", "day"))
        start_hours = F.sequence(
            F.greatest(hour - 23, day * 24), F.least(hour, day * 24 + 23)
        )
        return (
            hourly_totals.withColumn(
                "day", F.explode(F.sequence(floor_div(hour - 23, 24), day))
            )
            .withColumn("in_two_days", two_day_count)
            .filter(F.col("in_two_days") >= self.min_count)
            .withColumn("start", F.explode(start_hours))
            .withColumn("window_start", F.timestamp_micros(F.col("start") * HOUR))
            .groupBy("account_id", "day", "window_start")
            .agg(*volume_rollup_aggregates())
            .filter(F.col("tx_count") >= self.min_count)
        )
