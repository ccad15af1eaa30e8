"""Edge case tests for the column expressions."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions import money, numeric, tails, temporal


@pytest.fixture
def values(spark):
    """Return a function that evaluates column expressions on a single row."""
    return lambda *columns: list(spark.range(1).select(*columns).first())


def number(value):
    return F.lit(value).cast("double")


def test_is_finite_excludes_nan_and_infinity(values):
    inputs = (0.0, -1e308, math.nan, math.inf, -math.inf, None)
    actual = values(*(numeric.is_finite(number(x)) for x in inputs))
    assert actual == [True, True, False, False, False, None]


def test_clip_upper_returns_null_for_missing_values(values):
    actual = values(
        *(
            numeric.clip_upper(number(x), 1.0)
            for x in (0.4, 1.2, math.inf, math.nan, None)
        )
    )
    assert actual == [0.4, 1.0, 1.0, None, None]


def test_floor_divide_rounds_negatives_down_and_is_exact_beyond_double_precision(
    values,
):
    dividends = (7, -7, -6, 2**62 + 1)
    assert values(*(numeric.floor_divide(F.lit(n), 3) for n in dividends)) == [
        n // 3 for n in dividends
    ]


def test_summing_cents_avoids_floating_point_error(spark):
    amounts_df = spark.createDataFrame(
        [(0.1,), (0.2,), (-0.3,)], "amount double"
    ).coalesce(1)
    double_sum, cents_sum = amounts_df.agg(
        F.sum("amount"), F.sum(money.to_cents(F.col("amount")))
    ).first()
    assert double_sum != 0
    assert cents_sum == 0


def test_mean_amount_is_rounded_once_half_away_from_zero(values):
    cases = ((201, 2), (-201, 2), (4_999_999, 10_000_000), (0, 3))
    actual = values(
        *(money.rounded_mean_amount(number(cents), F.lit(n)) for cents, n in cases)
    )
    assert actual == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("0.00"),
        Decimal("0.00"),
    ]


def test_time_arithmetic_ignores_session_time_zone_dst(values):
    before_dst = temporal.timestamp_of(datetime(2024, 3, 10, 1, 30))
    in_dst_gap = temporal.timestamp_of(datetime(2024, 3, 10, 2, 30, 0, 7))
    assert values(
        temporal.micros_between(before_dst, in_dst_gap),
        temporal.next_midnight(in_dst_gap),
        temporal.days_between(in_dst_gap, temporal.timestamp_of(date(2024, 3, 9))),
    ) == [3_600_000_007, datetime(2024, 3, 11), -1]


@pytest.mark.parametrize(
    ("statistic", "degrees", "p_value"),
    [
        (3.841458821, 1, 0.05),
        (9.210340372, 2, 0.01),
        (124.3421134, 100, 0.05),
        (0.0, 0, 1.0),
    ],
)
def test_chi_square_tail_matches_published_critical_values(
    values, statistic, degrees, p_value
):
    actual = values(tails.chi_square_tail(number(statistic), F.lit(degrees)))
    assert actual == pytest.approx([p_value], rel=1e-7)


def test_normal_tail_matches_erfc(values):
    z_scores = (0.0, -0.3, 1.96, -5.5)
    actual = values(*(tails.two_sided_normal_tail(number(z)) for z in z_scores))
    assert actual == pytest.approx(
        [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores], rel=1e-10
    )


def test_kolmogorov_tail_matches_series_expansion_below_and_above_one(values):
    inputs = (0.1, 0.5, 0.999, 1.0, 1.3581, 3.0)
    expected = [
        2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 500))
        for x in inputs
    ]
    actual = values(*(tails.kolmogorov_tail(number(x)) for x in inputs))
    assert actual == pytest.approx(expected, rel=1e-12)


def test_tail_probabilities_propagate_null_and_are_zero_when_negligible(values):
    assert values(
        tails.kolmogorov_tail(number(None)),
        tails.two_sided_normal_tail(number(None)),
        tails.kolmogorov_tail(number(0)),
        tails.kolmogorov_tail(number(4)),
        tails.two_sided_normal_tail(number(7)),
        tails.chi_square_tail(number(1e15), F.lit(3)),
    ) == [None, None, 1.0, 0.0, 0.0, 0.0]


def test_sum_of_cents_is_exact_beyond_double_precision(spark):
    total_cents = F.sum(money.to_cents(number(99_999_999.99)))
    assert (
        spark.range(3_000_001).agg(total_cents).first()[0] == 3_000_001 * 9_999_999_999
    )
