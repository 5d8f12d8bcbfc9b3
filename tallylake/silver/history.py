"""Window features over each account's transactions, ordered by event time, then transaction ID.

The helpers below define measures. Combine several in one `with_timeline_measures` call to
compute them all in a single shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.geo import distance_km
from tallylake.functions.moments import Moments
from tallylake.functions.times import (
    DAY,
    day_of_week,
    hour_of_day,
    seconds_between,
    utc_date,
)
from tallylake.operators.running import (
    Measures,
    TrailingSum,
    previous_row,
    sum_before,
    with_running_measures,
)
from tallylake.operators.skew import PrefetchedRows

EVENT_ORDER = ("event_ts", "transaction_id")
TIME_LOCATION_COLUMNS = ("event_ts", "lat", "lon")


def with_timeline_measures(
    transactions: DataFrame,
    *steps: Measures,
    like: DataFrame | PrefetchedRows | None = None
) -> DataFrame:
    """Add measures computed per account in event order; see `with_running_measures`."""
    return with_running_measures(
        transactions, ["account_id"], EVENT_ORDER, *steps, like=like
    )


def previous_event() -> Measures:
    """Define `previous`, the event time and location of the account's previous transaction."""
    return {"previous": previous_row(*TIME_LOCATION_COLUMNS)}


def prior_amount_moments() -> Measures:
    """Define moments over the account's prior amounts. Read them with `Moments.named("prior")`."""
    terms = Moments.terms("prior", F.col("amount"))
    return {name: sum_before(term) for name, term in terms.items()}


def count_24h() -> Measures:
    """Define the account's rolling 24-hour transaction count, including the current row."""
    return {"tx_count_24h": TrailingSum(F.lit(1), DAY)}


def spending_24h() -> Measures:
    """Define the account's rolling total amount over the same window as `count_24h`."""
    return {"amount_24h": TrailingSum(F.col("amount"), DAY)}


def seconds_since_previous() -> Column:
    """Return the seconds elapsed since the `previous` transaction."""
    return seconds_between("previous.event_ts", "event_ts")


def km_from_previous() -> Column:
    """Return the distance in kilometers from the `previous` transaction."""
    return distance_km(*map(F.col, ("previous.lat", "previous.lon", "lat", "lon")))


def with_event_date(df: DataFrame) -> DataFrame:
    """Add `event_date`, the partition column for Silver and Gold."""
    return df.withColumn("event_date", utc_date("event_ts"))


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add `event_date`, `hour_of_day` and `day_of_week`."""
    return with_event_date(df).withColumns(
        {"hour_of_day": hour_of_day("event_ts"), "day_of_week": day_of_week("event_ts")}
    )
