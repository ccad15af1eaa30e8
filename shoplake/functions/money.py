"""Monetary aggregates that are exact to the cent.

Staging stores amounts as doubles, and floating-point sums depend on row order. Summing cents as
64-bit integers gives the same result for any input partitioning, without the cost of decimal
arithmetic. Overflow raises an error instead of returning an incorrect total.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.numeric import floor_divide

CENTS_PER_UNIT = 100


def to_cents(amount: Column) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return F.rint(amount.cast("double") * CENTS_PER_UNIT).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert cents to an amount in currency units."""
    return cents.cast("double") / CENTS_PER_UNIT


def mean_amount(total_cents: Column, count: Column) -> Column:
    """Return the mean amount in currency units, or null if ``count`` is zero."""
    return F.try_divide(total_cents, count * CENTS_PER_UNIT)


def rounded_mean_amount(total_cents: Column, count: Column) -> Column:
    """Return the mean amount as a decimal, rounded once to the cent (half away from zero)."""
    magnitude = floor_divide(
        2 * F.abs(total_cents).cast("decimal(30,0)") + count, 2 * count
    )
    rounded_cents = F.when(total_cents < 0, -magnitude).otherwise(magnitude)
    return (rounded_cents.cast("decimal(20,0)") / CENTS_PER_UNIT).cast("decimal(20,2)")
