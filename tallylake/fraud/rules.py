"""Amount outlier and distant location fraud rules. Neither uses the producer's fraud label."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.moments import Moments
from tallylake.operators.rows import filter_without_pushdown
from tallylake.operators.running import Measures
from tallylake.operators.skew import PrefetchedRows
from tallylake.silver import history

FLAG_COLUMNS = (
    "seconds_since_last",
    "km_from_last",
    "is_amount_outlier",
    "is_distant_location",
    "is_suspicious",
)


@dataclass(frozen=True)
class FraudRules:
    """Fraud detection rules with configurable thresholds.

    An amount is an outlier if it is more than `sigmas` sample standard deviations above the mean
    of the account's prior amounts, given at least `min_history` of them with non-zero variance.
    A location is distant if it is more than `max_km` from the account's previous transaction and
    the two are less than `within_seconds` apart.
    """

    sigmas: float = 3.0
    min_history: int = 5
    max_km: float = 500.0
    within_seconds: int = 1800

    def flag(
        self,
        transactions: DataFrame,
        extra_measures: Measures | None = None,
        like: DataFrame | PrefetchedRows | None = None,
    ) -> DataFrame:
        """Add the `FLAG_COLUMNS`, computing any `extra_measures` in the same shuffle."""
        rule_measures = {**history.previous_event(), **history.prior_amount_moments()}
        history_df = history.with_timeline_measures(
            transactions, {**rule_measures, **(extra_measures or {})}, like=like
        )
        return self.assess(history_df).drop(*rule_measures)

    def assess(self, history_df: DataFrame) -> DataFrame:
        """Add the `FLAG_COLUMNS`. Requires the previous event and prior amount moment columns."""
        return (
            self.assess_location(history_df)
            .withColumn("is_amount_outlier", self.is_amount_outlier())
            .withColumn(
                "is_suspicious",
                F.col("is_amount_outlier") | F.col("is_distant_location"),
            )
        )

    def assess_location(self, history_df: DataFrame) -> DataFrame:
        """Add `seconds_since_last`, `km_from_last` and `is_distant_location`."""
        travel_df = history_df.withColumns(
            {
                "seconds_since_last": history.seconds_since_previous(),
                "km_from_last": history.km_from_previous(),
            }
        )
        is_within_window = F.abs("seconds_since_last") < self.within_seconds
        exceeds_distance = F.col("km_from_last") > self.max_km
        return travel_df.withColumn(
            "is_distant_location",
            F.coalesce(is_within_window & exceeds_distance, F.lit(False)),
        )

    def is_amount_outlier(self) -> Column:
        """Return the amount outlier flag, which is never null. Requires the prior amount moments."""
        prior = Moments.named("prior")
        return (prior.count >= self.min_history) & prior.exceeded_by(
            F.col("amount"), self.sigmas
        )


DEFAULT_RULES = FraudRules()


def suspicious(flagged_df: DataFrame) -> DataFrame:
    """Filter to transactions that triggered at least one rule."""
    return filter_without_pushdown(flagged_df, F.col("is_suspicious"))
