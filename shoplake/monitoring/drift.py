"""Two-sample tests and distances, computed exactly from the value counts in ``distributions``.

Each function returns one row per column, with ``baseline_rows`` and ``current_rows``. If either
batch is empty, the statistics and the ``drifted`` flag are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import ratio_or_zero
from shoplake.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    two_sided_normal_tail,
)
from shoplake.monitoring.batches import BATCH_COLUMN, in_baseline
from shoplake.monitoring.distributions import column_totals
from shoplake.operators.ordering import with_running_totals
from shoplake.scratch import checkpointed

# Drift is flagged when a p-value is below SIGNIFICANCE_LEVEL or a distance reaches the threshold.
SIGNIFICANCE_LEVEL = 0.05
DISTANCE_THRESHOLD = 0.1

# Lower bound on the baseline standard deviation used to normalize the Wasserstein distance.
MIN_STDDEV = 0.001

# Above this baseline size, tests flag even negligible drift, so the report uses distances instead.
MAX_ROWS_FOR_TESTS = 1000
MAX_CATEGORIES = 5
DATASET_DRIFT_SHARE = 0.5

_SIZE_COLUMNS = ("column_name", "baseline_rows", "current_rows")


def kolmogorov_smirnov(counts: DataFrame) -> DataFrame:
    """Compute the two-sample KS statistic (maximum CDF difference) and its asymptotic p-value."""
    stats_df = _aggregate_statistics(counts, ordered=True, statistic=_ks_statistic())
    return _with_test_result(
        stats_df.select(*_SIZE_COLUMNS, "statistic"), _ks_p_value(F.col("statistic"))
    )


def wasserstein(counts: DataFrame) -> DataFrame:
    """Compute the Wasserstein distance, raw and as a ``score`` in baseline standard deviations."""
    stats_df = _aggregate_statistics(
        counts,
        ordered=True,
        distance=_wasserstein_distance(),
        score=_normalized_wasserstein_distance(),
    )
    return stats_df.select(
        *_SIZE_COLUMNS,
        "distance",
        "score",
        (F.col("score") >= DISTANCE_THRESHOLD).alias("drifted")
    )


def chi_square(counts: DataFrame) -> DataFrame:
    """Run Pearson's homogeneity test on batch-by-category counts, without continuity correction."""
    stats_df = _aggregate_statistics(counts, statistic=_chi_square_statistic())
    return _with_test_result(
        stats_df, chi_square_tail(F.col("statistic"), F.col("categories") - 1)
    )


def jensen_shannon(counts: DataFrame) -> DataFrame:
    """Compute the Jensen-Shannon distance (natural log) between the category distributions."""
    return _aggregate_statistics(counts, distance=_jensen_shannon_distance()).select(
        *_SIZE_COLUMNS,
        "distance",
        (F.col("distance") >= DISTANCE_THRESHOLD).alias("drifted")
    )


def run_proportion_z_test(
    batches_df: DataFrame, flag_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run a pooled two-proportion z-test for each group and boolean column, ignoring nulls."""
    flag = F.col("flag")
    n = F.col("baseline_rows")
    m = F.col("current_rows")
    pooled_rate = (F.col("baseline_true") + F.col("current_true")) / (n + m)
    rate_diff = F.col("current_true") / m - F.col("baseline_true") / n
    standard_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n + 1 / m))
    stats_df = (
        batches_df.unpivot(
            [*by, BATCH_COLUMN], list(flag_columns), "column_name", "flag"
        )
        .groupBy(*by, "column_name")
        .agg(
            F.count(F.when(in_baseline(), flag)).alias("baseline_rows"),
            F.count(F.when(~in_baseline(), flag)).alias("current_rows"),
            F.count_if(in_baseline() & flag).alias("baseline_true"),
            F.count_if(~in_baseline() & flag).alias("current_true"),
        )
        .select(
            *by,
            *_SIZE_COLUMNS,
            F.when(_has_both_batches(), ratio_or_zero(rate_diff, standard_error)).alias(
                "z"
            )
        )
    )
    return _with_test_result(stats_df, two_sided_normal_tail(F.col("z")))


def build_drift_report(counts: DataFrame) -> DataFrame:
    """Report drift per numeric column, and dataset drift based on the share of drifted columns.

    Small baselines use hypothesis tests and large ones use distance metrics. Low-cardinality
    columns are treated as categorical. A column with an empty batch is reported as not drifted.
    """
    stats_df = _aggregate_statistics(
        counts,
        ordered=True,
        gap=_ks_statistic(),
        area=_normalized_wasserstein_distance(),
        pearson=_chi_square_statistic(),
        divergence=_jensen_shannon_distance(),
    )
    use_test = F.col("baseline_rows") <= MAX_ROWS_FOR_TESTS
    is_continuous = F.col("categories") > MAX_CATEGORIES
    method = (
        F.when(use_test & is_continuous, "ks")
        .when(use_test & (F.col("categories") == 2), "proportion")
        .when(use_test, "chi_square")
        .when(is_continuous, "wasserstein")
        .otherwise("jensen_shannon")
    )
    # With two categories, z squared equals the chi-square statistic, so the p-values are the same.
    score = (
        F.when(use_test & is_continuous, _ks_p_value(F.col("gap")))
        .when(use_test, chi_square_tail(F.col("pearson"), F.col("categories") - 1))
        .when(is_continuous, F.col("area"))
        .otherwise(F.col("divergence"))
    )
    threshold = F.when(use_test, SIGNIFICANCE_LEVEL).otherwise(DISTANCE_THRESHOLD)
    has_drifted = F.when(use_test, F.col("score") < threshold).otherwise(
        F.col("score") >= threshold
    )
    return (
        stats_df.select(*_SIZE_COLUMNS, method.alias("method"), score.alias("score"))
        .withColumns({"threshold": threshold, "drifted": has_drifted.eqNullSafe(True)})
        .agg(
            F.sort_array(F.collect_list(F.struct("*"))).alias("columns"),
            F.avg(F.col("drifted").cast("int")).alias("drifted_share"),
        )
        .select(F.inline("columns"), "drifted_share")
        .withColumn("dataset_drifted", F.col("drifted_share") >= DATASET_DRIFT_SHARE)
    )


def _aggregate_statistics(
    counts: DataFrame, ordered: bool = False, **statistics: Column
) -> DataFrame:
    """Aggregate each column's value counts into the given statistics.

    The expressions can reference the column totals and, if ``ordered``, the cumulative counts.
    """
    values_df = counts = checkpointed(counts)
    if ordered:
        running_total_exprs = {
            "baseline_so_far": F.col("baseline_count"),
            "current_so_far": F.col("current_count"),
        }
        values_df = with_running_totals(
            counts, running_total_exprs, ["value"], group_by=["column_name"]
        )
    return (
        values_df.join(column_totals(counts), "column_name")
        .groupBy(*_SIZE_COLUMNS, "categories")
        .agg(
            *(
                F.when(_has_both_batches(), expr).alias(name)
                for name, expr in statistics.items()
            )
        )
    )


def _with_test_result(stats_df: DataFrame, p_value: Column) -> DataFrame:
    result_df = stats_df.withColumn("p_value", p_value)
    return result_df.withColumn("drifted", F.col("p_value") < SIGNIFICANCE_LEVEL)


def _has_both_batches() -> Column:
    return (F.col("baseline_rows") > 0) & (F.col("current_rows") > 0)


def _shares(baseline_count: Column, current_count: Column) -> tuple[Column, Column]:
    return F.try_divide(baseline_count, "baseline_rows"), F.try_divide(
        current_count, "current_rows"
    )


def _cdf_differences() -> tuple[Column, Column]:
    """Return the absolute difference between the empirical CDFs just below and at each value."""
    baseline_cumsum = F.col("baseline_so_far")
    current_cumsum = F.col("current_so_far")
    cdfs_below = _shares(
        baseline_cumsum - F.col("baseline_count"),
        current_cumsum - F.col("current_count"),
    )
    cdfs_at = _shares(baseline_cumsum, current_cumsum)
    return F.abs(cdfs_below[0] - cdfs_below[1]), F.abs(cdfs_at[0] - cdfs_at[1])


def _ks_statistic() -> Column:
    return F.max(_cdf_differences()[1])


def _ks_p_value(statistic: Column) -> Column:
    n = F.col("baseline_rows").cast("double")
    m = F.col("current_rows")
    return kolmogorov_tail(statistic * F.sqrt(F.try_divide(n * m, n + m)))


def _wasserstein_distance() -> Column:
    """Compute the area between the CDFs, using summation by parts to avoid a ``lead`` window."""
    diff_below, diff_at = _cdf_differences()
    return F.abs(
        F.sum((F.col("value") - F.col("baseline_mean")) * (diff_below - diff_at))
    )


def _normalized_wasserstein_distance() -> Column:
    sum_of_squares = F.sum(
        F.col("baseline_count") * (F.col("value") - F.col("baseline_mean")) ** 2
    )
    stddev = F.sqrt(F.try_divide(sum_of_squares, "baseline_rows"))
    return _wasserstein_distance() / F.greatest(stddev, F.lit(MIN_STDDEV))


def _chi_square_statistic() -> Column:
    """Compute Pearson's statistic using the closed form for a two-row contingency table."""
    baseline_count = F.col("baseline_count")
    current_count = F.col("current_count")
    p, q = _shares(baseline_count, current_count)
    weighted_sum_of_squares = F.sum(
        F.try_divide((p - q) ** 2, baseline_count + current_count)
    )
    return weighted_sum_of_squares * F.col("baseline_rows") * F.col("current_rows")


def _jensen_shannon_distance() -> Column:
    p, q = _shares(F.col("baseline_count"), F.col("current_count"))

    def kl_term(share: Column) -> Column:
        return F.when(share > 0, share * F.log(2 * share / (p + q))).otherwise(0.0)

    return F.sqrt(F.greatest(F.sum(kl_term(p) + kl_term(q)) / 2, F.lit(0.0)))
