"""Reports on the job run log, which may contain duplicate records for a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.numbers import safe_divide
from tallylake.functions.times import seconds_between, utc_date
from tallylake.operators.quantiles import percentile, rank_distinct_values
from tallylake.operators.running import sum_before, with_running_measures


def summarise_processing_times(runs: DataFrame) -> DataFrame:
    """Summarise runs, failures, and successful runs' duration and throughput per layer and day."""
    elapsed = seconds_between("started_at", "finished_at")
    status = F.col("status")
    group_cols = ["layer", "run_date"]
    metrics = runs.select(
        "run_id",
        "layer",
        utc_date("started_at").alias("run_date"),
        F.when((status == "succeeded") & (elapsed >= 0), elapsed).alias("seconds"),
        (status == "failed").alias("failed"),
        "input_rows",
    )
    partial_aggs = [
        F.count("*").alias("runs"),
        F.count_if("failed").alias("failures"),
        F.count("input_rows").alias("sized_runs"),
        F.sum(F.col("input_rows").cast("decimal(20,0)")).alias("input_rows"),
    ]
    seconds = F.col("seconds")
    timed_rows = F.sum(F.when(seconds.isNotNull(), F.col("input_rows")))
    return (
        rank_distinct_values(
            metrics.distinct(), group_cols, "seconds", *partial_aggs, like=metrics
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("runs").alias("run_count"),
            F.sum("failures").alias("failed_count"),
            F.sum("copies").alias("timed_count"),
            safe_divide(F.sum(seconds * F.col("copies")), F.sum("copies")).alias(
                "avg_seconds"
            ),
            percentile("seconds", 95).alias("p95_seconds"),
            F.max(seconds).alias("max_seconds"),
            safe_divide(timed_rows, F.sum(seconds * F.col("sized_runs"))).alias(
                "rows_per_second"
            ),
        )
    )


def find_incidents(runs: DataFrame) -> DataFrame:
    """Return one row per streak of failed runs in a layer, with its cause and recovery time.

    Uses gaps-and-islands grouping: consecutive failures and the success that ends them all have
    the same number of preceding successes.
    """
    is_failed = F.col("status") == "failed"
    started_at = F.col("started_at")
    order_cols = ["started_at", "run_id"]
    outcomes = runs.filter(F.col("status").isin("failed", "succeeded")).select(
        "layer",
        *order_cols,
        "status",
        F.substring_index("error_text", "\n", 1).alias("cause")
    )
    measures = {"successes": sum_before((~is_failed).cast("int"))}
    first_failure = F.min(F.when(is_failed, F.struct(*order_cols, "cause")))
    return (
        with_running_measures(
            outcomes.distinct(), ["layer"], order_cols, measures, like=outcomes
        )
        .groupBy("layer", "successes")
        .agg(
            first_failure["run_id"].alias("first_run_id"),
            first_failure["started_at"].alias("first_failed_at"),
            F.max(F.when(is_failed, started_at)).alias("last_failed_at"),
            F.count_if(is_failed).alias("failed_runs"),
            first_failure["cause"].alias("cause"),
            F.max(F.when(~is_failed, started_at)).alias("recovered_at"),
        )
        .filter(F.col("failed_runs") > 0)
        .drop("successes")
    )
