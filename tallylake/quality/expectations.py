"""A configurable suite of data quality expectations, evaluated in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.geo import unpack_location
from tallylake.functions.numbers import percent, safe_divide
from tallylake.schemas import CATEGORIES, TRANSACTION_TYPES
from tallylake.silver.validate import REQUIRED_FIELDS
from tallylake.sources.tables import Table


@dataclass(frozen=True)
class Expectation:
    """A named column check, defined by two aggregates that count checked and failed rows."""

    name: str
    column: str
    checked: Column
    failed: Column


def not_null(column: str) -> Expectation:
    """Expect the column to contain no nulls."""
    return Expectation("not_null", column, F.count("*"), F.count_if(F.isnull(column)))


def in_range(
    column: str, lower: float, upper: float, inclusive: bool = True
) -> Expectation:
    """Expect non-null values to be within the bounds. NaN fails the check."""
    value = F.col(column)
    in_bounds = (
        value.between(lower, upper) if inclusive else (value > lower) & (value < upper)
    )
    return Expectation("in_range", column, F.count(column), F.count_if(~in_bounds))


def in_set(column: str, allowed: Sequence[str]) -> Expectation:
    """Expect non-null values to be in `allowed`."""
    return Expectation(
        "in_set", column, F.count(column), F.count_if(~F.col(column).isin(*allowed))
    )


def unique(column: str) -> Expectation:
    """Expect non-null values to be unique. Each occurrence after the first counts as a failure."""
    non_null_count = F.count(column)
    return Expectation(
        "unique", column, non_null_count, non_null_count - F.count_distinct(column)
    )


def bronze_suite() -> list[Expectation]:
    """Return the default expectation suite for Bronze."""
    return [
        *map(not_null, REQUIRED_FIELDS),
        in_range("amount", 0, float("inf"), inclusive=False),
        in_range("lat", -90, 90),
        in_range("lon", -180, 180),
        in_set("transaction_type", TRANSACTION_TYPES),
        in_set("category", CATEGORIES),
        unique("transaction_id"),
    ]


def evaluate(
    df: DataFrame, suite: Sequence[Expectation], allowed_share: float
) -> DataFrame:
    """Return one row per expectation; each passes if its failure rate is at most `allowed_share`."""
    outcomes = [
        F.struct(
            F.lit(check.name).alias("expectation"),
            F.lit(check.column).alias("column_name"),
            check.checked.alias("checked_rows"),
            check.failed.alias("failed_rows"),
            percent(check.failed, check.checked).alias("failed_pct"),
            (
                (check.checked == 0)
                | (safe_divide(check.failed, check.checked) <= allowed_share)
            ).alias("passed"),
        )
        for check in suite
    ]
    all_passed = F.forall("outcomes", lambda outcome: outcome["passed"])
    summary = df.agg(F.array(*outcomes).alias("outcomes"))
    return summary.select(F.inline("outcomes"), all_passed.alias("suite_passed"))


def check_bronze_quality(
    bronze: DataFrame,
    report_table: Table,
    suite: Sequence[Expectation] | None = None,
    allowed_share: float = 0.01,
) -> bool:
    """Write the Bronze quality report, even if checks fail, and return whether the suite passed."""
    report_table.replace(
        evaluate(unpack_location(bronze), suite or bronze_suite(), allowed_share)
    )
    return report_table.read().first().suite_passed
