"""Helpers that label rows as baseline or current in the ``batch`` column."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.temporal import timestamp_of
from shoplake.operators.ordering import with_position

BATCH_COLUMN = "batch"
BASELINE, CURRENT = "baseline", "current"

MIN_BASELINE_ROWS = 4


def in_baseline() -> Column:
    """Return a predicate that matches rows in the baseline batch."""
    return F.col(BATCH_COLUMN) == BASELINE


def union_batches(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union two DataFrames with the same columns, labeling each row with its batch."""
    return baseline_df.withColumn(BATCH_COLUMN, F.lit(BASELINE)).unionByName(
        current_df.withColumn(BATCH_COLUMN, F.lit(CURRENT))
    )


def split_by_condition(df: DataFrame, is_baseline: Column) -> DataFrame:
    """Label rows matching ``is_baseline`` as baseline and all other rows as current."""
    return df.withColumn(BATCH_COLUMN, F.when(is_baseline, BASELINE).otherwise(CURRENT))


def split_by_time(df: DataFrame, time_column: str, cutoff: date) -> DataFrame:
    """Label rows before the cutoff as baseline and the rest as current; drop null timestamps."""
    timestamped_df = df.filter(F.col(time_column).isNotNull())
    return split_by_condition(timestamped_df, F.col(time_column) < timestamp_of(cutoff))


def split_by_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``row_position`` and label the first half (at least four rows) as baseline.

    ``df`` is evaluated several times, so checkpoint it first if it is expensive to compute.
    """
    baseline_size = max(MIN_BASELINE_ROWS, df.count() // 2)
    numbered_df = with_position(df, order_by)
    return split_by_condition(numbered_df, F.col("row_position") <= baseline_size)
