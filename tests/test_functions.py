"""Edge-case tests for column expressions."""

import math
import statistics
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions import times
from tallylake.functions.geo import distance_km
from tallylake.functions.moments import Moments
from tallylake.functions.money import format_reais, to_money
from tallylake.functions.numbers import ceil_div, floor_div
from tests.builders import collect_dicts, make_df


def apply(spark, column_fn, data_type, values):
    df = make_df(
        spark, [{"x": value} for value in values], schemas.build_schema(x=data_type)
    )
    return df.select(column_fn(F.col("x"))).toArrow().column(0).to_pylist()


def test_parse_event_time_handles_offsets_and_fractional_seconds(spark):
    inputs = [
        "2024-12-31T23:30:00.5",
        "2024-12-31T23:30:00.500Z",
        "2025-01-01T05:00:00.5+05:30",
    ]
    expected = datetime(2024, 12, 31, 23, 30, 0, 500_000, tzinfo=UTC)
    assert (
        apply(spark, times.parse_event_time, schemas.STRING, inputs) == [expected] * 3
    )


def test_parse_event_time_is_stricter_than_cast(spark):
    inputs = [
        "2024",
        "2024-12-31",
        " 2024-12-31T10:00:00",
        "2024-12-31T10:00",
        "2024-1-1T1:00:00",
    ]
    inputs += [
        "2023-02-29T10:00:00",
        "2024-12-31T23:59:60",
        "2024-12-31T10:00:00+0300",
        "now",
        None,
    ]
    assert apply(spark, times.parse_event_time, schemas.STRING, inputs) == [None] * len(
        inputs
    )


def test_event_time_parse_and_format_round_trip(spark):
    inputs = [
        "2024-01-07T09:05:02",
        "2024-01-07T00:00:00.000120",
        "1969-12-31T23:59:59.999999",
    ]

    def round_trip(column):
        return times.format_event_time(times.parse_event_time(column))

    assert apply(spark, round_trip, schemas.STRING, [*inputs, None]) == [*inputs, None]


def test_date_parts_use_utc_before_and_after_epoch(spark):
    def extract_date_parts(ts):
        return F.struct(
            times.utc_date(ts), times.hour_of_day(ts), times.day_of_week(ts)
        )

    inputs = [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(2024, 1, 7, tzinfo=UTC),
    ]
    actual = [
        tuple(row.values())
        for row in apply(spark, extract_date_parts, schemas.TIMESTAMP, inputs)
    ]
    assert actual == [(date(1969, 12, 31), 23, 4), (date(2024, 1, 7), 0, 1)]


def test_integer_division_is_exact_beyond_double_precision(spark):
    values = [-7, 0, 7, 2**62 + 1]
    actual = apply(
        spark, lambda x: F.array(floor_div(x, 2), ceil_div(x, 2)), schemas.LONG, values
    )
    assert actual == [[value // 2, -(-value // 2)] for value in values]


def test_to_money_rounds_half_up_and_returns_null_for_overflow_or_nan(spark):
    amounts = [0.125, -0.125, 0.004, 1e16, math.nan, -math.inf, None]
    expected = [Decimal("0.13"), Decimal("-0.13"), Decimal(0), None, None, None, None]
    assert apply(spark, to_money, schemas.DOUBLE, amounts) == expected


def test_format_reais_rounds_half_to_even(spark):
    amounts = [1200.5, -3.0, 28.125, 28.375, 2.675, 0.004, 3e19]
    expected = [f"R$ {amount:.2f}" for amount in amounts]
    assert apply(spark, format_reais, schemas.DOUBLE, [*amounts, None]) == [
        *expected,
        None,
    ]


def test_distance_along_the_equator(spark):
    def distance_from_date_line(lon):
        return distance_km(F.lit(0.0), F.lit(180.0), F.lit(0.0), lon)

    actual = apply(
        spark,
        distance_from_date_line,
        schemas.DOUBLE,
        [180, -179, 0, 181, math.nan, None],
    )
    assert actual == [
        0,
        pytest.approx(111.19508),
        pytest.approx(20015.114),
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "amounts",
    [
        ["33.33"] * 7,
        ["9999999999999999.99"] * 30,
        ["123456789012.01", "123456789012.02", "123456789012.04"],
        ["0.01", "9999999999999999.99"],
        ["9999999999999999.99"] * 200,
        ["9999999999999999.99"] * 200 + ["9999999999999999.98"],
        ["9999999999999999.99"] * 200 + ["0.01"],
    ],
)
def test_moments_avoid_catastrophic_cancellation_and_overflow(spark, amounts):
    values = [Decimal(amount) for amount in amounts]
    df = make_df(
        spark, [{"x": value} for value in values], schemas.build_schema(x=schemas.MONEY)
    )
    moments = Moments.named("m")
    stat_columns = {
        "total": moments.total,
        "mean": moments.mean,
        "stddev": moments.stddev,
    }
    (actual,) = collect_dicts(
        df.agg(*Moments.sums("m", F.col("x"))).withColumns(stat_columns)
    )
    assert actual["total"] == sum(values)
    assert actual["mean"] == pytest.approx(float(statistics.mean(values)), rel=1e-12)
    assert actual["stddev"] == pytest.approx(
        float(statistics.stdev(values)), rel=1e-12, abs=0
    )
