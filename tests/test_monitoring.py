"""Tests for drift statistics and data profiles against NumPy and hand-computed results."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.monitoring import batches, drift, profiling, queries, sketches
from shoplake.monitoring.distributions import (
    bin_counts,
    count_categorical_values,
    count_numeric_values,
    compute_bucket_shares,
)
from shoplake.sources.parquet import read_dataset
from tests.support import assert_same_rows, index_by_key, to_sorted_tuples


def make_combined_batches(spark, baseline, current, dtype="double"):
    dfs = (
        spark.createDataFrame([(x,) for x in xs], f"x {dtype}")
        for xs in (baseline, current)
    )
    return batches.union_batches(*dfs)


def compute_cdf_differences(baseline, current) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the absolute difference between the empirical CDFs at each."""
    values = np.union1d(baseline, current)
    baseline_cdf, current_cdf = (
        np.sort(x).searchsorted(values, "right") / len(x) for x in (baseline, current)
    )
    return values, np.abs(baseline_cdf - current_cdf)


def test_ks_and_wasserstein_match_numpy(spark):
    rng = np.random.default_rng(0)
    baseline = rng.normal(1e6, 1, 900).round(1)
    current = rng.normal(1e6 + 0.3, 2, 400).round(3)
    baseline_with_missing = [*baseline.tolist(), None, math.nan]
    counts_df = count_numeric_values(
        make_combined_batches(spark, baseline_with_missing, current.tolist()), ["x"]
    )
    values, cdf_diffs = compute_cdf_differences(baseline, current)
    distance = (cdf_diffs[:-1] * np.diff(values)).sum()
    assert drift.kolmogorov_smirnov(counts_df).first().statistic == pytest.approx(
        cdf_diffs.max()
    )
    assert_same_rows(
        drift.wasserstein(counts_df).collect(),
        [("x", 900, 400, distance, distance / baseline.std(), True)],
    )


def test_categorical_statistics_match_hand_computed_values(spark):
    counts_df = count_categorical_values(
        make_combined_batches(spark, "aaab", "bbcc", "string"), ["x"]
    )
    assert_same_rows(
        drift.chi_square(counts_df).collect(),
        [("x", 4, 4, 3, 16 / 3, math.exp(-8 / 3), False)],
    )
    disjoint_df = count_categorical_values(
        make_combined_batches(spark, "ab", "c", "string"), ["x"]
    )
    assert drift.jensen_shannon(disjoint_df).first().distance == pytest.approx(
        math.sqrt(math.log(2))
    )


METHODS = [
    drift.kolmogorov_smirnov,
    drift.wasserstein,
    drift.chi_square,
    drift.jensen_shannon,
]


@pytest.mark.parametrize("method", METHODS)
def test_drift_flag_is_false_for_equal_distributions_and_null_for_empty_batch(
    spark, method
):
    df = make_combined_batches(
        spark, [0.1, 0.3, 7.0], [0.1, 0.1 + 0.2, 7.0] * 3
    ).withColumns(
        {
            "one_sided": F.when(batches.in_baseline(), 1.0),
            "empty": F.lit(None).cast("double"),
        }
    )
    results = index_by_key(
        method(count_numeric_values(df, ["x", "one_sided", "empty"])), "column_name"
    )
    metric_col = "statistic" if "statistic" in results["x"] else "distance"
    assert (results["x"][metric_col], results["x"].drifted) == (0, False)
    for name in ("one_sided", "empty"):
        assert (results[name][metric_col], results[name].drifted) == (None, None)


@pytest.mark.parametrize(
    ("baseline_rows", "methods"),
    [
        (1000, ["chi_square", "proportion", "chi_square", "ks"]),
        (1001, ["jensen_shannon", "jensen_shannon", "jensen_shannon", "wasserstein"]),
    ],
)
def test_drift_report_selects_method_by_sample_size_and_cardinality(
    spark, baseline_rows, methods
):
    columns = {
        f"values_{cardinality}": F.col("id") % cardinality
        for cardinality in (1, 2, 5, 6)
    }
    baseline_df = spark.range(baseline_rows).withColumns(columns)
    current_df = baseline_df.withColumns({"values_2": F.lit(1), "values_6": F.lit(5)})
    report_df = drift.build_drift_report(
        count_numeric_values(batches.union_batches(baseline_df, current_df), columns)
    )
    assert to_sorted_tuples(report_df, "column_name", "method", "drifted") == list(
        zip(columns, methods, [False, True, False, True], strict=True)
    )
    assert set(to_sorted_tuples(report_df, "drifted_share", "dataset_drifted")) == {
        (0.5, True)
    }


def test_bin_lower_bound_is_inclusive(spark):
    df = make_combined_batches(spark, [0.1, 0.3, 0.7], [1.1]).withColumn(
        "constant", F.lit(4)
    )
    shares_df = compute_bucket_shares(
        bin_counts(count_numeric_values(df, ["x", "constant"]))
    )
    assert to_sorted_tuples(
        shares_df, "column_name", "bucket", "baseline_count", "current_share"
    ) == [
        ("constant", "0", 3, 1.0),
        ("x", "0", 1, 0.0),
        ("x", "2", 1, 0.0),
        ("x", "6", 1, 0.0),
        ("x", "9", 0, 1.0),
    ]


@pytest.mark.parametrize(("rows", "baseline_rows"), [(3, 3), (5, 4), (11, 5)])
def test_baseline_is_first_half_with_minimum_of_four_rows(spark, rows, baseline_rows):
    baseline_df = batches.split_by_position(spark.range(rows), ["id"]).filter(
        batches.in_baseline()
    )
    assert to_sorted_tuples(baseline_df, "id") == [(i,) for i in range(baseline_rows)]


def test_profiles_handle_single_value_all_null_and_empty_inputs(spark):
    df = spark.createDataFrame(
        [(2.0, None), (math.nan, None)], "single double, blank string"
    )
    profile_df = profiling.column_profile(
        {"some": df, "none": df.select("single").limit(0)}
    )
    null_stats = (None,) * 9
    assert to_sorted_tuples(profile_df) == [
        ("none", "single", 0, None, 0, *null_stats),
        ("some", "blank", 0, 1.0, 0, *null_stats),
        ("some", "single", 1, 0.5, 1, 2.0, None, *(2.0,) * 6, None),
    ]
    assert to_sorted_tuples(
        profiling.summarize_tables({"some": df, "none": df.limit(0)})
    ) == [
        ("none", 0, 2, 0, 0, 2, 0),
        ("some", 2, 2, 3, 0, 1, 1),
    ]
    approx_profile_df = sketches.approximate_profile(
        {"none": df.select("single").limit(0)}
    )
    assert to_sorted_tuples(approx_profile_df) == [
        ("none", "single", 0, 0, *(None,) * 5)
    ]


def finite(values) -> np.ndarray:
    numbers = np.array(
        [math.nan if value is None else float(value) for value in values]
    )
    return numbers[np.isfinite(numbers)]


@pytest.mark.parametrize("folder", ["large_dir", "messy_dir"])
def test_approximate_profile_matches_exact_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles = queries.column_profile_approx(spark, data_dir).collect()
    assert len(profiles) == 4
    for profile in profiles:
        column_df = read_dataset(spark, data_dir, profile.table_name).select(
            profile.column_name
        )
        values = finite(column_df.toArrow()[0].to_pylist())
        assert (profile.value_count, profile.min_value) == (len(values), values.min())
        assert profile.max_value == values.max()
        assert profile.distinct_count == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )
        for name, fraction in profiling.QUARTILES.items():
            assert (values < profile[name]).mean() <= fraction + 0.01
            assert (values <= profile[name]).mean() >= fraction - 0.01


@pytest.mark.parametrize("folder", ["large_dir", "messy_dir"])
def test_approximate_daily_drift_is_within_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = defaultdict(list)
    for row in read_dataset(spark, data_dir, "prediction_log").distinct().collect():
        if len(finite([row.score])):
            day = (
                row.scored_at.date()
                if row.scored_at.date() >= date(2024, 2, 1)
                else None
            )
            scores[row.experiment, row.run_name, day].append(row.score)

    actual = to_sorted_tuples(queries.daily_score_drift_approx(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(key for key in scores if key[2])
    error_bound = 1 / sketches.GRID_POINTS + 2 / sketches.PERCENTILE_ACCURACY
    for experiment, run_name, day, baseline_rows, current_rows, statistic in actual:
        baseline = scores[experiment, run_name, None]
        current = scores[experiment, run_name, day]
        assert (baseline_rows, current_rows) == (len(baseline), len(current))
        exact_ks = (
            compute_cdf_differences(baseline, current)[1].max() if baseline else None
        )
        assert statistic == pytest.approx(exact_ks, abs=error_bound)
