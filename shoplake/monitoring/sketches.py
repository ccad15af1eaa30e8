"""Approximate statistics from mergeable sketches, for data too large for exact value counts."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import is_finite
from shoplake.monitoring.profiling import QUARTILES
from shoplake.operators.rows import with_constant_columns, union_all
from shoplake.scratch import checkpointed

# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# HyperLogLog with 2**14 registers estimates a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Number of evenly spaced quantiles used to summarize a distribution.
GRID_POINTS = 200


def approximate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's exact count, min and max, and approximate distinct count and quartiles.

    The columns must be numeric. Non-finite values are ignored.
    """
    return union_all(
        with_constant_columns(
            _sketch_column(df, column), table_name=name, column_name=column
        )
        for name, df in tables.items()
        for column in df.columns
    )


def estimate_daily_drift(
    df: DataFrame, value_column: str, time_column: str, by: Sequence[str], cutoff: date
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov ``statistic`` per group and ``day``, starting at the cutoff.

    Each group's baseline is its finite values before the cutoff. A single aggregation reduces the
    baseline and each day to quantile grids, which are compared instead of the raw values.
    The error is at most 1 / GRID_POINTS + 2 / PERCENTILE_ACCURACY, even with ties.
    """
    day = F.col(time_column).cast("date")
    probabilities = [(index + 0.5) / GRID_POINTS for index in range(GRID_POINTS)]
    grids_df = checkpointed(
        df.filter(is_finite(F.col(value_column)) & day.isNotNull())
        .groupBy(*by, F.when(day >= cutoff, day).alias("day"))
        .agg(
            F.count("*").alias("current_rows"),
            F.percentile_approx(value_column, probabilities, PERCENTILE_ACCURACY).alias(
                "current"
            ),
        )
    )
    baselines_df = grids_df.filter(F.col("day").isNull()).select(
        *by,
        F.col("current_rows").alias("baseline_rows"),
        F.col("current").alias("baseline"),
    )
    return (
        grids_df.filter(F.col("day").isNotNull())
        .join(baselines_df, list(by), "left")
        .select(
            *by,
            "day",
            F.zeroifnull("baseline_rows").alias("baseline_rows"),
            "current_rows",
            _ks_statistic(F.col("baseline"), F.col("current")).alias("statistic"),
        )
    )


def _sketch_column(df: DataFrame, column: str) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0.
    value = F.col(column).cast("double") + 0.0
    sketch_df = df.filter(is_finite(value)).agg(
        F.count("*").alias("value_count"),
        F.hll_sketch_agg(F.xxhash64(value), DISTINCT_SKETCH_BITS).alias("distinct"),
        F.percentile_approx(value, list(QUARTILES.values()), PERCENTILE_ACCURACY).alias(
            "quartiles"
        ),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return sketch_df.select(
        "value_count",
        F.hll_sketch_estimate("distinct").alias("distinct_count"),
        "min_value",
        *(
            F.get("quartiles", index).alias(name)
            for index, name in enumerate(QUARTILES)
        ),
        "max_value",
    )


def _ks_statistic(baseline_grid: Column, current_grid: Column) -> Column:
    """Compute the maximum CDF difference of two quantile grids by scanning their sorted points."""

    def to_cdf_steps(grid: Column, sign: int) -> Column:
        return F.transform(
            grid, lambda value: F.struct(value.alias("at"), F.lit(sign).alias("sign"))
        )

    def build_state(value: Column, diff: Column, max_diff: Column) -> Column:
        return F.struct(
            value.alias("at"), diff.alias("lead"), max_diff.alias("largest")
        )

    def update_state(acc: Column, step: Column) -> Column:
        # The CDF difference is only valid after all steps tied at the same value are applied.
        previous_diff = F.when(step["at"] > acc["at"], F.abs(acc["lead"]))
        return build_state(
            step["at"],
            acc["lead"] + step["sign"],
            F.greatest(acc["largest"], previous_diff),
        )

    sorted_steps = F.sort_array(
        F.concat(to_cdf_steps(baseline_grid, 1), to_cdf_steps(current_grid, -1))
    )
    initial_state = build_state(F.lit(float("-inf")), F.lit(0), F.lit(0))
    return F.aggregate(
        sorted_steps,
        initial_state,
        update_state,
        lambda acc: acc["largest"] / GRID_POINTS,
    )
