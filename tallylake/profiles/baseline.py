"""Per-account spending baselines, sigma-clipped so that past fraud does not mask new fraud.

Clipping removes only the highest amounts, so the retained set is always a prefix of the sorted
amounts. The moments of every candidate prefix are computed once, as cumulative sums. Clipping then
scans the candidates in descending order and does not need to revisit the transactions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.moments import Moments
from tallylake.operators.joins import dimension_join
from tallylake.operators.rows import union_by_name
from tallylake.operators.running import (
    count_before,
    sum_before,
    sum_overall,
    with_running_measures,
)
from tallylake.operators.skew import get_min_split_rows
from tallylake.sources.scratch import stored


def clipped_baselines(transactions: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Iteratively remove amounts over `sigmas` standard deviations above each account's mean.

    The first pass scans a bounded number of each account's highest candidates, within which nearly
    all accounts converge. The rest take one distributed pass per additional round.
    """
    max_candidates = get_min_split_rows(transactions.sparkSession)
    states = stored(
        _clip_top_candidates(_candidates(transactions, sigmas), max_candidates, sigmas)
    )
    converged = [states.filter("kept.is_stable")]
    candidates = None
    while not (unconverged := states.filter(~F.col("kept.is_stable"))).isEmpty():
        if candidates is None:
            unconverged_transactions = dimension_join(
                transactions, unconverged, ["account_id"], "left_semi"
            )
            candidates = stored(_candidates(unconverged_transactions, sigmas))
        states = stored(
            dimension_join(candidates, unconverged, ["account_id"], "inner")
            .filter(~_is_outlier(F.col("kept"), F.col("candidate.amount"), sigmas))
            .groupBy("account_id")
            .agg(
                F.max("candidate").alias("kept"), (F.max("rounds") + 1).alias("rounds")
            )
        )
        converged.append(states.filter("kept.is_stable"))
    moments = Moments.named("kept", F.col("kept"))
    return union_by_name(*converged).select(
        "account_id",
        moments.count.alias("kept_count"),
        (F.col("kept.tx_count") - moments.count).alias("removed_count"),
        "rounds",
        moments.mean.alias("baseline_avg"),
        F.col("kept.amount").alias("baseline_max"),
        moments.stddev.alias("baseline_stddev"),
    )


def _candidates(transactions: DataFrame, sigmas: float) -> DataFrame:
    """Return the `candidate` prefix ending at each amount, and its descending rank as `depth`."""
    amount = F.col("amount")
    frequency = F.col("count")
    terms = Moments.terms("kept", amount, frequency)
    measures = {
        **{name: sum_before(term) for name, term in terms.items()},
        "tx_count": sum_overall(frequency),
        "lower_amounts": count_before(),
        "all_amounts": sum_overall(F.lit(1)),
    }
    histogram = transactions.groupBy("account_id", "amount").count()
    cumulative = with_running_measures(
        histogram, ["account_id"], ["amount"], measures, like=transactions
    )
    is_stable = ~Moments.named("kept").exceeded_by(amount, sigmas)
    return cumulative.withColumns(
        {name: F.col(name) + term for name, term in terms.items()}
    ).select(
        "account_id",
        (F.col("all_amounts") - F.col("lower_amounts")).alias("depth"),
        F.struct("amount", *terms, "tx_count", is_stable.alias("is_stable")).alias(
            "candidate"
        ),
    )


def _clip_top_candidates(
    candidates: DataFrame, max_candidates: int, sigmas: float
) -> DataFrame:
    """Clip within the top `max_candidates`; return the `kept` candidate and number of `rounds`."""

    def make_state(retained: Column, rounds: Column) -> Column:
        return F.struct(retained.alias("kept"), rounds.alias("rounds"))

    def update_state(acc: Column, candidate: Column) -> Column:
        should_skip = acc["kept"]["is_stable"] | _is_outlier(
            acc["kept"], candidate["amount"], sigmas
        )
        return F.when(should_skip, acc).otherwise(
            make_state(candidate, acc["rounds"] + 1)
        )

    top_candidates = F.col("highest")
    return (
        candidates.filter(F.col("depth") <= max_candidates)
        .groupBy("account_id")
        .agg(F.sort_array(F.collect_list("candidate"), asc=False).alias("highest"))
        .withColumn(
            "end",
            F.aggregate(
                top_candidates, make_state(top_candidates[0], F.lit(0)), update_state
            ),
        )
        .select("account_id", "end.*")
    )


def _is_outlier(retained: Column, amount: Column, sigmas: float) -> Column:
    return Moments.named("kept", retained).exceeded_by(amount, sigmas)
