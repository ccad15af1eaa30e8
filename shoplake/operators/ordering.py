"""Rankings, row numbers and running totals that never put a whole table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.slices import SLICE_COLUMN, Slices


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, with their 1-based rank in a leading ``place`` column.

    Each task keeps its local top ``k``, and the final ranking window processes only ``k`` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank within the group in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column per measure with its cumulative sum within the group, including the current row.

    ``order_by`` is ascending and must be unique within a group. Each slice of that order is summed
    independently, starting from an offset row that holds the group's total over the earlier slices.
    ``df`` is scanned several times, so checkpoint it first if it is expensive to compute.
    """
    sliced_df = (
        Slices.fit(df, [*group_by, *order_by]).assign(df).withColumns(dict(measures))
    )

    slice_window = Window.partitionBy(*group_by).orderBy(SLICE_COLUMN)
    prior_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        sliced_df.groupBy(*group_by, SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns({name: F.sum(name).over(prior_window) for name in measures})
    )
    running_window = (
        Window.partitionBy(*group_by, SLICE_COLUMN)
        .orderBy(F.desc("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.withColumn("_opening", F.lit(False))
        .unionByName(
            offsets_df.withColumn("_opening", F.lit(True)), allowMissingColumns=True
        )
        .withColumns({name: F.sum(name).over(running_window) for name in measures})
        .filter(~F.col("_opening"))
        .drop(SLICE_COLUMN, "_opening")
    )


def with_position(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_position``, the 1-based row number within each group by ascending ``order_by``."""
    return with_running_totals(df, {"row_position": F.lit(1)}, order_by, group_by)
