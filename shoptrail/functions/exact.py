"""Sums and ratios that treat doubles as their printed decimal values.

A floating-point sum depends on row order, so a total that lies exactly on a rounding
tie could round up in one run and down in the next. These expressions are deterministic
regardless of row order and partitioning.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

_MILLION = 1e6


def exact_sum(amount: Column | str, times: Column | None = None) -> Column:
    """Aggregate ``amount`` into its decimal sum as a double, or 0 if there are no non-null values.

    Each amount is weighted by ``times``, if given. Whole cents and the remaining millionths are
    summed as two integers, which is exact up to 9e16 and several times faster than Spark's wide
    decimals. Finer digits and out-of-range amounts are summed in floating point, so an overflow
    cannot fail the job.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    rounded_cents = rint(amount * 100)
    sub_cent = amount - rounded_cents / 100
    cents = rounded_cents.try_cast("long")
    millionths = rint(sub_cent * _MILLION).try_cast("long")
    residual = when(
        sub_cent != 0, amount - rint(amount * _MILLION) / _MILLION
    ).otherwise(0.0)
    if times is not None:
        cents = try_multiply(cents, times)
        millionths = try_multiply(millionths, times)
        amount = amount * times
        residual = residual * times
    exact_total = _divide_to_nearest_double(
        try_sum(cents), try_sum(when(cents.isNotNull(), millionths))
    )
    return coalesce(
        exact_total + F.sum(when(cents.isNull(), amount).otherwise(residual)),
        F.sum(amount),
        lit(0.0),
    )


def exact_ratio(total: Column, count: Column) -> Column:
    """Return the double nearest to decimal ``total`` divided by integer ``count``, or null if ``count`` is 0.

    Scaling to whole millionths makes the division the only inexact step: 60.03 / 6
    gives 10.005 rather than an adjacent double, so ``F.round`` treats it as a tie.
    """
    millionths = rint(total * _MILLION)
    return when(
        millionths / _MILLION == total, try_divide(millionths, count * _MILLION)
    ).otherwise(try_divide(total, count))


def rounded_ratio(total: Column, count: Column, scale: int) -> Column:
    """Return ``total / count`` rounded to ``scale`` decimal places, with ties away from zero."""
    return F.round(exact_ratio(total, count), scale)


def rounded_mean(col_name: str, scale: int) -> Column:
    """Aggregate a column into its mean, rounded to ``scale`` decimal places with ties away from zero."""
    return rounded_ratio(exact_sum(col_name), F.count(col_name), scale)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def _divide_to_nearest_double(cents: Column, millionths: Column) -> Column:
    """Combine cents and millionths into the nearest double.

    Both branches give the same result. The floating-point branch is cheaper, but requires
    a total that is exactly representable as a double.
    """
    total_millionths = cents * 1e4 + millionths
    decimal_total = (cents.cast("decimal(19)") * 10_000 + millionths) * lit(
        Decimal("0.000001")
    )
    return when(
        F.abs(total_millionths) < 2.0**52, total_millionths / _MILLION
    ).otherwise(decimal_total.cast("double"))
