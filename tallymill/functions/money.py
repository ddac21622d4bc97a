"""Exact sums and means of monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    log1p,
    nullifzero,
    try_divide,
)

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
MEAN_TYPE = "decimal(22,6)"
UNROUNDED_MEAN_TYPE = "decimal(23,7)"


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def average_amounts(amount: Column | str) -> Column:
    """Average the non-null amounts in a group, truncating to seven decimal places. Return null if there are none.

    `avg` rounds to six places, so rounding its result again can cause a double-rounding error. A truncated
    mean is rounded exactly once when cast to any smaller scale.
    """
    total = F.sum(amount).cast(TOTAL_TYPE)
    count = nullifzero(F.count(amount))
    unit = lit(Decimal("0.0000001"))
    # Integer division is much faster than decimal division, so use it whenever the scaled total fits in a bigint.
    mean_by_integer_div = (
        call_function("div", (total * 10**7).try_cast("bigint"), count) * unit
    )
    mean_by_decimal_div = (total - total % (count * unit)) / count
    return coalesce(
        mean_by_integer_div.cast(UNROUNDED_MEAN_TYPE),
        mean_by_decimal_div.cast(UNROUNDED_MEAN_TYPE),
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def log_amount(amount: Column) -> Column:
    """Log-transform an amount for use in models: ln(1 + amount), with refunds clipped to 0."""
    return log1p(greatest(amount.cast("double"), lit(0.0)))
