"""Monetary amounts in reais, ingested as doubles and stored as exact decimals from Silver onwards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.numbers import is_finite, sum_or_zero
from tallylake.schemas import MONEY, MONEY_TOTAL


def to_money(amount: Column) -> Column:
    """Cast to `MONEY`, rounding half up to cents. Return null on overflow or non-finite input."""
    return F.when(is_finite(amount), amount.try_cast(MONEY))


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("long")


def money_sum(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Return the exact sum of a group's amounts that match `where`, or 0 if there are none."""
    value = F.col(amount) if isinstance(amount, str) else amount
    return sum_or_zero(value if where is None else F.when(where, value)).cast(
        MONEY_TOTAL
    )


def volume_aggregates() -> list[Column]:
    """Return the `tx_count` and `total_amount` aggregate expressions for transactions."""
    return [F.count("*").alias("tx_count"), money_sum().alias("total_amount")]


def volume_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up `tx_count` and `total_amount` from `volume_aggregates`."""
    return [
        sum_or_zero("tx_count").alias("tx_count"),
        money_sum("total_amount").alias("total_amount"),
    ]


def format_reais(amount: Column) -> Column:
    """Format as `R$ 1200.50`, with half-even rounding and no thousands separator. Null if not finite."""
    formatted = F.call_function("format_number", amount, F.lit("0.00"))
    return F.when(is_finite(amount), F.concat(F.lit("R$ "), formatted))
