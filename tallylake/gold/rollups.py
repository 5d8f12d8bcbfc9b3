"""A daily aggregate of Silver, and the Gold tables that are rolled up from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import volume_aggregates
from tallylake.functions.numbers import percent, safe_divide
from tallylake.functions.times import HOUR, period_start
from tallylake.schemas import MONEY_TOTAL
from tallylake.silver.history import with_event_date

TOP_MERCHANTS = 10


def daily_totals(transactions: DataFrame, row_hash: Column | None = None) -> DataFrame:
    """Aggregate each event date by hour and category, by merchant and by account in one scan.

    In each grouping set, the keys of the other two are null. Besides its count, each populates only
    the metrics used downstream: all but `digest` for hours, the total amount for merchants, and
    `digest` (the XOR of `row_hash`) for accounts.
    """
    dated_df = with_event_date(transactions).withColumns(
        {
            "hour_start": period_start("event_ts", HOUR),
            "row_hash": F.lit(0).cast("long") if row_hash is None else row_hash,
        }
    )
    by_hour, by_merchant, by_account = grouping_ids = [0, 1, 2]
    column_groupings = {
        "hour_start": [by_hour],
        "category": [by_hour],
        "merchant": [by_merchant],
        "account_id": [by_account],
        "amount": [by_hour, by_merchant],
        "is_fraud": [by_hour],
        "row_hash": [by_account],
    }
    expanded_df = dated_df.withColumn(
        "breakdown", F.explode(F.lit(grouping_ids))
    ).withColumns(
        {
            name: F.when(F.col("breakdown").isin(ids), F.col(name))
            for name, ids in column_groupings.items()
        }
    )
    hourly_amount = F.when(F.isnotnull("hour_start"), F.col("amount"))
    group_keys = ("event_date", "hour_start", "category", "merchant", "account_id")
    totals_df = expanded_df.groupBy(*group_keys, "breakdown").agg(
        *volume_aggregates(),
        F.min(hourly_amount).alias("min_amount"),
        F.max(hourly_amount).alias("max_amount"),
        F.count_if("is_fraud").alias("labelled_count"),
        F.bit_xor("row_hash").alias("digest"),
    )
    return totals_df.drop("breakdown")


def roll_up_totals(totals_df: DataFrame) -> DataFrame:
    """Roll up `daily_totals` separately by date, hour, category and merchant in one pass.

    The `level` column names each row's grouping key.
    """
    levels = ("event_date", "hour_start", "category", "merchant")
    is_hourly = F.col("hour_start").isNotNull()

    def sum_metric(name: str) -> Column:
        # A date's transactions appear in every grouping set; sum only one to avoid double counting.
        return F.coalesce(F.sum(F.when(is_hourly, F.col(name))), F.sum(name))

    aggregated_df = totals_df.groupingSets([[level] for level in levels], *levels).agg(
        sum_metric("tx_count").alias("tx_count"),
        sum_metric("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
        F.count("account_id").alias("account_count"),
        F.count("merchant").alias("merchant_count"),
        sum_metric("labelled_count").alias("labelled_count"),
    )
    level = F.coalesce(*(F.when(F.isnotnull(level), level) for level in levels))
    rollup_df = aggregated_df.withColumns(
        {"avg_amount": safe_divide("total_amount", "tx_count"), "level": level}
    )
    return rollup_df.dropna(subset="level")


def daily_summary(rollup_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Return consolidated metrics per event date, with the labelled and detected fraud rates."""
    count_cols = ("account_count", "merchant_count", "labelled_count")
    daily_df = _select_rollup_level(
        rollup_df, "event_date", "avg_amount", "min_amount", "max_amount", *count_cols
    )
    case_counts_df = cases_df.groupBy("event_date").agg(
        F.count("*").alias("suspicious_count")
    )
    rates = {
        f"{kind}_pct": percent(f"{kind}_count", "tx_count")
        for kind in ("labelled", "suspicious")
    }
    summary_df = daily_df.join(case_counts_df, "event_date", "left").fillna(
        0, "suspicious_count"
    )
    return summary_df.withColumns(rates)


def build_summary_tables(
    rollup_df: DataFrame, cases_df: DataFrame
) -> dict[str, DataFrame]:
    """Build the four Gold tables derived from `roll_up_totals`, keyed by table name."""
    merchants_df = _select_rollup_level(rollup_df, "merchant").orderBy(
        F.desc("tx_count"), "merchant"
    )
    return {
        "daily_summary": daily_summary(rollup_df, cases_df),
        "hourly_volume": _select_rollup_level(rollup_df, "hour_start"),
        "category_average": _select_rollup_level(rollup_df, "category", "avg_amount"),
        "top_merchants": merchants_df.limit(TOP_MERCHANTS),
    }


def _select_rollup_level(rollup_df: DataFrame, key: str, *metrics: str) -> DataFrame:
    return rollup_df.filter(F.col("level") == key).select(
        key, "tx_count", "total_amount", *metrics
    )
