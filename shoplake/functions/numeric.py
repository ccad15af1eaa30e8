"""Numeric expressions that are safe on dirty data and independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return (value > float("-inf")) & (value < float("inf"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type and can therefore contain NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def null_if_missing(field: StructField) -> Column:
    """Return the field's column, replacing NaN with null if it has a floating-point type."""
    return nan_to_null(F.col(field.name)) if is_floating(field) else F.col(field.name)


def clip_upper(value: Column, upper_bound: float) -> Column:
    """Cap ``value`` at ``upper_bound``. Unlike ``least``, this returns null for null or NaN."""
    cleaned = nan_to_null(value)
    return F.when(cleaned > upper_bound, upper_bound).otherwise(cleaned)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Compute exact floor division of integers or decimals. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def deterministic_uniform(key: Column, seed: int) -> Column:
    """Hash the key and seed to a uniform pseudorandom value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)
