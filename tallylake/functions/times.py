"""Event time helpers. Date and time parts use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.numbers import floor_div

# Durations in microseconds.
SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

_EVENT_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?\z"
)


def utc_timestamp_literal(utc_text: str) -> Column:
    """Create a timestamp literal from a timezone-naive ISO 8601 string, interpreted as UTC."""
    return F.lit(f"{utc_text}Z").cast("timestamp")


def parse_event_time(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM]` to a timestamp, or null if invalid.

    The format is validated first, because a cast alone would also accept a bare year or date.
    """
    has_timezone = text.endswith("Z") | text.substr(-6, 1).isin("+", "-")
    text_with_timezone = F.when(has_timezone, text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return F.when(
        text.rlike(_EVENT_TIME_PATTERN), text_with_timezone.try_cast("timestamp")
    )


def format_event_time(ts: Column | str) -> Column:
    """Format as ISO 8601 in UTC without an offset, including six-digit microseconds if non-zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(DAY))
    seconds = floor_div(micros, SECOND)
    fraction = micros % SECOND
    parts = (floor_div(seconds, 3600), floor_div(seconds, 60) % 60, seconds % 60)
    time_text = F.concat_ws(
        ":", *(F.lpad(part.cast("string"), 2, "0") for part in parts)
    )
    fraction_text = F.when(fraction > 0, F.lpad(fraction.cast("string"), 6, "0"))
    return F.concat(
        utc_date(ts).cast("string"),
        F.lit("T"),
        F.concat_ws(".", time_text, fraction_text),
    )


def period_number(ts: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing `ts`, counted from the Unix epoch."""
    return floor_div(F.unix_micros(ts), period_micros)


def period_start(ts: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return F.timestamp_micros(period_number(ts, period_micros) * period_micros)


def add_microseconds(ts: Column | str, micros: Column | int) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(period_number(ts, HOUR), F.lit(24)).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(utc_date(ts))


def format_month(date: Column | str) -> Column:
    """Format a date as `YYYY-MM`."""
    return F.regexp_replace(F.trunc(date, "month").cast("string"), "-01$", "")


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the seconds from `start_ts` to `end_ts`, with microsecond precision."""
    return (F.unix_micros(end_ts) - F.unix_micros(start_ts)) / SECOND
