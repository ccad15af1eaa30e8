"""Survival functions (upper-tail probabilities) that compute p-values for the drift tests.

They are evaluated once per tested column, after Spark has aggregated the counts.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smaller p-values are reported as 0 because the asymptotic tests are not that precise.
MIN_P_VALUE = 1e-9

# Apache Commons Math is bundled with every Spark distribution.
_GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"

# Five terms reach double precision for each Kolmogorov series in its range (x < 1 or x >= 1).
_SERIES_TERMS = range(1, 6)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return P(X >= statistic) for a chi-square distribution, or 1 for zero degrees of freedom."""
    p_value = F.java_method(
        F.lit(_GAMMA_CLASS), F.lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0
    ).cast("double")
    return (
        F.when(statistic.isNull() | dof.isNull(), None)
        .when((dof < 1) | (statistic <= 0), 1.0)
        .otherwise(_zero_if_negligible(p_value))
    )


def two_sided_normal_tail(z: Column) -> Column:
    """Return P(|Z| >= |z|) for the standard normal distribution."""
    return chi_square_tail(z * z, F.lit(1))


def kolmogorov_tail(x: Column) -> Column:
    """Return P(K >= x) for the asymptotic Kolmogorov distribution."""
    x_sq = x * x
    p_small_x = 1 - math.sqrt(2 * math.pi) / x * sum(
        F.exp(-(((2 * k - 1) * math.pi) ** 2) / 8 / x_sq) for k in _SERIES_TERMS
    )
    p_large_x = 2 * sum(
        (-1) ** (k - 1) * F.exp(-2 * k * k * x_sq) for k in _SERIES_TERMS
    )
    return (
        F.when(x_sq == 0, 1.0)
        .when(x < 1, p_small_x)
        .otherwise(_zero_if_negligible(p_large_x))
    )


def _zero_if_negligible(p_value: Column) -> Column:
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
