"""Exact sums, means and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName, as_column

# Output type for all monetary totals.
MONEY = "decimal(18,2)"


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the amounts as ``MONEY``, returning null if there are none."""
    return F.sum(amount).cast(MONEY)


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by ``where``, returning 0 if there are none."""
    return F.zeroifnull(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def exact_mean(value: ColumnOrName) -> Column:
    """Average decimals using an exact sum, so the result does not depend on partitioning."""
    return ratio(F.sum(value), F.count(value))


def clip_at_zero(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the exact integer quotient as a bigint, truncated towards zero."""
    return F.call_function("div", dividend, divisor)


def divide_half_even(total: Column, count: Column) -> Column:
    """Divide and round half to even, returning an integer, or null if ``count`` is 0.

    Double precision is enough to detect ties while the absolute total is below 2^52. The much
    slower decimal arithmetic is only needed for larger totals.
    """
    remainder = F.pmod(total, count)
    floor = integer_divide(total - remainder, count)
    rounds_up = remainder * 2 + floor.bitwiseAND(1) > count
    approx_total = total.cast("double")
    return F.when(
        F.abs(approx_total) < 2**52,
        F.rint(F.try_divide(approx_total, count)).cast("bigint"),
    ).when(count > 0, floor + rounds_up.cast("int"))


def multiply_divide(left: Column, right: Column, divisor: Column) -> Column:
    """Compute ``left * right / divisor`` on bigints, truncated towards zero, even if the product overflows."""
    return F.coalesce(
        integer_divide(F.try_multiply(left, right), divisor),
        integer_divide(left.cast("decimal(19,0)") * right, divisor),
    )
