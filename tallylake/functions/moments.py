"""Mean and standard deviation of amounts, computed from exact sums.

The count, sum and sum of squares of integer cents can be merged in any order or grouping, so
results are deterministic across tasks, micro-batches and reruns, and equal amounts have a standard
deviation of exactly zero. Each square is stored as high and low parts by splitting one factor at
`_SPLIT_BASE`. This lets a 38-digit decimal hold the sums for 10^10 maximum-value amounts.
"""

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.money import to_cents
from tallylake.schemas import MONEY_TOTAL

_CENTS_TYPE = "decimal(18,0)"
_SPLIT_BASE = 10**9


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of squares of amounts in cents."""

    count: Column
    cents: Column
    low_squares: Column
    high_squares: Column

    @staticmethod
    def terms(
        prefix: str, amount: Column, frequency: Column | None = None
    ) -> dict[str, Column]:
        """Return the per-row terms to sum, keyed by column name and optionally weighted by `frequency`."""
        cents = to_cents(amount).cast(_CENTS_TYPE)
        total = cents if frequency is None else cents * frequency.cast(_CENTS_TYPE)
        high, low = _split_high_low(to_cents(amount))
        return {
            f"{prefix}_count": (
                amount.isNotNull().cast("long") if frequency is None else frequency
            ),
            f"{prefix}_cents": total,
            f"{prefix}_low_squares": total * low,
            f"{prefix}_high_squares": F.when(high != 0, total * high),
        }

    @classmethod
    def sums(
        cls, prefix: str, amount: Column, frequency: Column | None = None
    ) -> list[Column]:
        """Return aggregate expressions that sum each of the `terms`."""
        return [
            F.sum(term).alias(name)
            for name, term in cls.terms(prefix, amount, frequency).items()
        ]

    @classmethod
    def named(cls, prefix: str, struct_col: Column | None = None) -> "Moments":
        """Build `Moments` from the columns named by `terms`, or the same fields of `struct_col`."""
        names = (f"{prefix}_{field.name}" for field in fields(cls))
        *sums, high = (
            F.col(name) if struct_col is None else struct_col[name] for name in names
        )
        return cls(*sums, F.zeroifnull(high))

    @property
    def total(self) -> Column:
        """The exact sum in reais."""
        return (self.cents / 100).cast(MONEY_TOTAL)

    @property
    def mean(self) -> Column:
        """The mean in reais, or null if there are no amounts."""
        return F.try_divide(self.cents.cast("double"), self.count * 100.0)

    @property
    def stddev(self) -> Column:
        """The sample standard deviation in reais, or null for fewer than two amounts."""
        n = self.count.cast("double")
        return F.when(n > 1, F.sqrt(self._spread / (n * (n - 1))) / 100)

    def exceeded_by(self, amount: Column, sigmas: Column | float) -> Column:
        """Check whether the z-score of `amount` exceeds `sigmas`. False if the variance is zero."""
        n = self.count.cast("double")
        scaled_deviation = (
            to_cents(amount).cast(_CENTS_TYPE) * self.count - self.cents
        ).cast("double")
        # Compare squares so that square root rounding cannot flag an amount exactly at the threshold.
        exceeds_threshold = (
            F.try_divide(scaled_deviation**2 * (n - 1), self._spread) > n * sigmas**2
        )
        return (scaled_deviation > 0) & F.coalesce(exceeds_threshold, F.lit(False))

    @property
    def _spread(self) -> Column:
        """The count times the sum of squared deviations from the mean."""
        sum_squares = self.high_squares.cast(
            "double"
        ) * _SPLIT_BASE + self.low_squares.cast("double")
        scaled_squares = self.count * sum_squares
        squared_sum = self.cents.cast("double") ** 2
        return F.when(
            squared_sum < 0.999 * scaled_squares, scaled_squares - squared_sum
        ).otherwise(self._narrow_spread)

    @property
    def _narrow_spread(self) -> Column:
        """`_spread` for nearly equal amounts, where doubles would suffer catastrophic cancellation.

        The sums are first centred, using exact arithmetic, on an integer number of cents near the mean.
        """
        shift = F.try_divide(self.cents.cast("double"), self.count).cast("long")
        shifted_sum = self.cents - shift.cast("decimal(19,0)") * self.count
        high, low = (
            squares_part - (self.cents + shifted_sum) * shift_part
            for squares_part, shift_part in zip(
                (self.high_squares, self.low_squares), _split_high_low(shift)
            )
        )
        # If recombining the parts overflows, the low part is negligible and can be dropped.
        exact_sum_squares = F.try_add(
            F.try_multiply(high, F.lit(_SPLIT_BASE)), low
        ).cast("double")
        sum_squares = F.coalesce(exact_sum_squares, high.cast("double") * _SPLIT_BASE)
        return self.count * sum_squares - shifted_sum.cast("double") ** 2


def _split_high_low(cents: Column) -> tuple[Column, Column]:
    return F.call_function("div", cents, F.lit(_SPLIT_BASE)), cents % _SPLIT_BASE
