"""Enrich transactions with merchant attributes and account statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.moments import Moments
from tallylake.functions.numbers import is_finite, safe_divide
from tallylake.operators.joins import dimension_join, lookup_join
from tallylake.operators.quantiles import median
from tallylake.operators.ranking import most_frequent
from tallylake.profiles.accounts import amount_statistics

UNKNOWN_CATEGORY = "unknown"


def with_merchant(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Join `merchants` to add `is_listed`, `listed_category` and a non-null `merchant_category`."""
    merchant_lookup = merchants.select(
        "merchant",
        F.col("merchant_category").alias("listed_category"),
        F.lit(True).alias("is_listed"),
    )
    return dimension_join(df, merchant_lookup, ["merchant"]).withColumns(
        {
            "is_listed": F.col("is_listed").isNotNull(),
            "merchant_category": F.coalesce("listed_category", F.lit(UNKNOWN_CATEGORY)),
        }
    )


def merchant_dimension(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build a dimension table of all merchants found in `merchants` or `transactions`.

    A merchant with no listed category falls back to its most frequent transaction category.
    """
    merchant_stats = (
        transactions.groupBy("merchant", "category")
        .count()
        .groupBy("merchant")
        .agg(
            most_frequent(F.col("category"), F.col("count")).alias("observed_category"),
            F.sum("count").alias("tx_count"),
        )
    )
    category = F.coalesce(
        "merchant_category", "observed_category", F.lit(UNKNOWN_CATEGORY)
    )
    return merchant_stats.join(
        merchants.withColumn("listed", F.lit(True)), "merchant", "full"
    ).select(
        "merchant",
        category.alias("merchant_category"),
        "observed_category",
        F.coalesce("tx_count", F.lit(0)).alias("tx_count"),
        F.col("listed").isNotNull().alias("is_listed"),
    )


def compute_amount_baselines(history: DataFrame) -> DataFrame:
    """Compute each account's transaction count, mean amount and exact median amount."""
    return amount_statistics(history).select(
        "account_id",
        F.col("tx_count").alias("history_count"),
        F.col("avg_amount").alias("account_avg_amount"),
        F.col("median_amount").alias("account_median_amount"),
    )


def with_amount_baselines(transactions: DataFrame) -> DataFrame:
    """Add the same mean and median as `compute_amount_baselines`, using window functions.

    Each account's rows must fit in a single task.
    """
    account_window = Window.partitionBy("account_id")
    rank_columns = {
        "values_below": F.row_number().over(
            account_window.orderBy(F.asc_nulls_last("amount"))
        )
        - 1,
        "value_count": F.count("amount").over(account_window),
    }
    terms = Moments.terms("all", F.col("amount"))
    moment_sums = {
        name: F.sum(term).over(account_window) for name, term in terms.items()
    }
    return (
        transactions.withColumns(rank_columns)
        .withColumns(
            {**moment_sums, "account_median_amount": median("amount", account_window)}
        )
        .withColumn("account_avg_amount", Moments.named("all").mean)
        .drop(*rank_columns, *moment_sums)
    )


def with_account_history(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Add account amount baselines and the ratio of each delivery's amount to the account median."""
    amount = F.col("amount")
    return lookup_join(
        deliveries, compute_amount_baselines(history), ["account_id"]
    ).withColumns(
        {
            "history_count": F.coalesce("history_count", F.lit(0)),
            "amount_to_median": F.when(
                is_finite(amount), safe_divide(amount, "account_median_amount")
            ),
        }
    )
