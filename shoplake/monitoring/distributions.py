"""Distributions of the monitored columns in the baseline and current batches.

Rows are aggregated once into counts per distinct value. All comparisons use this much smaller
table, where a hot value occupies a single row and causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import floor_divide, is_finite, is_floating
from shoplake.monitoring.batches import in_baseline
from shoplake.operators.rows import create_literal_df
from shoplake.scratch import checkpointed

# Round floats to this many decimal places so that floating-point error is not reported as drift.
DECIMALS = 6
BINS = 10


def count_numeric_values(
    batches_df: DataFrame, columns: Sequence[str], weight_column: str | None = None
) -> DataFrame:
    """Count the occurrences of each value per batch for numeric columns.

    Returns ``column_name``, ``value``, ``baseline_count`` and ``current_count``. Missing values are
    excluded. Each column also gets a placeholder row with a null value and zero counts, so empty
    columns are still reported. ``weight_column`` names an optional column of frequency weights.
    """
    value_exprs = {}
    for name in columns:
        value = F.col(name)
        if is_floating(batches_df.schema[name]):
            value = F.when(is_finite(value), F.round(value, DECIMALS))
        value_exprs[name] = value.cast("double")
    return _value_counts(
        batches_df.withColumns(value_exprs), columns, weight_column, "double"
    )


def count_categorical_values(
    batches_df: DataFrame, columns: Sequence[str], weight_column: str | None = None
) -> DataFrame:
    """Count categorical values per batch, casting them to strings without normalization.

    See ``count_numeric_values`` for the output columns and weighting.
    """
    value_exprs = {name: F.col(name).cast("string") for name in columns}
    return _value_counts(
        batches_df.withColumns(value_exprs), columns, weight_column, "string"
    )


def column_totals(counts: DataFrame) -> DataFrame:
    """Return the batch sizes, distinct count and baseline mean (if numeric) for each column.

    The result has only one row per monitored column, so it carries a broadcast hint.
    """
    numeric_value = F.col("value").try_cast("double")
    totals_df = counts.groupBy("column_name").agg(
        F.sum("baseline_count").alias("baseline_rows"),
        F.sum("current_count").alias("current_rows"),
        F.count("value").alias("categories"),
        F.try_divide(
            F.sum(numeric_value * F.col("baseline_count")), F.sum("baseline_count")
        ).alias("baseline_mean"),
    )
    return F.broadcast(totals_df)


def bin_counts(counts: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Aggregate ``count_numeric_values`` output into equal-width bins spanning both batches.

    Bins are labeled from '0'. Each includes its lower edge, and the last also includes the maximum.
    Edges use decimal arithmetic so that boundary values are assigned to the correct bin.
    """
    decimal_df = checkpointed(counts).withColumn(
        "value", F.col("value").cast(f"decimal(32,{DECIMALS})")
    )
    # One row per column, so this is small enough to broadcast.
    ranges_df = decimal_df.groupBy("column_name").agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
    )
    offset = F.col("value") - F.col("low")
    span = F.col("span")
    bin_index = F.when(offset == 0, 0).when(offset == span, num_bins - 1)
    bin_index = bin_index.when(offset < span, floor_divide(offset * num_bins, span))
    return (
        decimal_df.join(F.broadcast(ranges_df), "column_name")
        .groupBy("column_name", bin_index.cast("string").alias("value"))
        .agg(*(F.sum(name).alias(name) for name in ("baseline_count", "current_count")))
    )


def compute_bucket_shares(counts: DataFrame) -> DataFrame:
    """Return each value as a ``bucket`` with its count and relative frequency in each batch."""
    counts = checkpointed(counts)
    return (
        counts.filter(F.col("value").isNotNull())
        .join(column_totals(counts), "column_name")
        .select(
            "column_name",
            F.col("value").alias("bucket"),
            "baseline_count",
            "current_count",
            F.try_divide("baseline_count", "baseline_rows").alias("baseline_share"),
            F.try_divide("current_count", "current_rows").alias("current_share"),
        )
    )


def _value_counts(
    batches_df: DataFrame,
    columns: Sequence[str],
    weight_column: str | None,
    value_type: str,
) -> DataFrame:
    weight = F.col(weight_column) if weight_column else F.lit(1)
    count_exprs = {
        "baseline_count": F.when(in_baseline(), weight).otherwise(0),
        "current_count": F.when(in_baseline(), 0).otherwise(weight),
    }
    unpivoted_df = (
        batches_df.withColumns(count_exprs)
        .unpivot(list(count_exprs), list(columns), "column_name", "value")
        .filter(F.col("value").isNotNull())
    )
    placeholder_df = create_literal_df(
        batches_df.sparkSession,
        [(name, None, 0, 0) for name in columns],
        f"column_name string, value {value_type}, baseline_count bigint, current_count bigint",
    )
    return (
        unpivoted_df.unionByName(placeholder_df)
        .groupBy("column_name", "value")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
