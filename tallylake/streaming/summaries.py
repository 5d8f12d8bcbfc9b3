"""Summary rows that aggregate each account's prior transactions.

The fraud rules need only two things from an account's history: the moments of the amounts, and the
last event's time and location. A summary row holds these, has no transaction id, and sorts before
newer transactions. It is built by aggregation, which avoids shuffling or sorting the history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.fraud.rules import FraudRules
from tallylake.functions.moments import Moments
from tallylake.operators.running import sum_before, with_running_measures
from tallylake.silver.history import TIME_LOCATION_COLUMNS, previous_event


def summarise(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Aggregate transactions and any earlier summary rows into one summary row per account."""
    sums = F.struct(
        *(F.sum(term).alias(name) for name, term in _summary_terms(df).items())
    )
    last_event = F.max_by(F.struct(*TIME_LOCATION_COLUMNS), F.struct(*order_by))
    summaries = df.groupBy("account_id").agg(
        sums.alias("summary"), last_event.alias("last")
    )
    return summaries.select("account_id", "summary", "last.*")


def flag_from_summaries(
    df: DataFrame, order_by: Sequence[str], rules: FraudRules
) -> DataFrame:
    """Flag transactions as `FraudRules.flag` does, using summary rows in `df` as initial state."""
    measures = {
        name: sum_before(term) for name, term in _summary_terms(df).items()
    } | previous_event()
    with_measures = with_running_measures(df, ["account_id"], order_by, measures)
    return (
        rules.assess(with_measures)
        .dropna(subset="transaction_id")
        .drop("summary", *measures)
    )


def _summary_terms(df: DataFrame) -> dict[str, Column]:
    terms = Moments.terms("prior", F.col("amount"))
    if "summary" not in df.columns:
        return terms
    return {
        name: F.coalesce(F.col("summary")[name], term) for name, term in terms.items()
    }
