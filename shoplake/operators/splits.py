"""Seeded train/test splits that depend only on the keys, not on partitioning or row order."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.defaults import SEED
from shoplake.functions.numeric import deterministic_uniform
from shoplake.operators.joins import broadcast_if_small
from shoplake.operators.ordering import with_position

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.3


def random_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``, assigned independently per key. Assignments are stable as the table grows."""
    return df.withColumn(
        "split", _split_name(deterministic_uniform(F.col(key), seed) < test_fraction)
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``class_rows``, ``class_test_rows`` and ``split``, holding out an exact fraction per class.

    Each class's test rows are those with the lowest random values; their count is rounded half up.
    ``df`` is scanned several times, so checkpoint it first if it is expensive to compute.
    """
    random_df = df.withColumns(
        {
            "_draw": deterministic_uniform(F.col(key), seed),
            "_class": F.struct(label_col),
        }
    )
    test_count = F.round(F.count("*") * F.lit(Decimal(str(test_fraction)))).cast(
        "bigint"
    )
    counts_df = df.groupBy(label_col).agg(
        F.count("*").alias("class_rows"), test_count.alias("class_test_rows")
    )
    # Joining on a struct is null-safe, so a null label is treated as its own class.
    class_sizes_df = counts_df.withColumn("_class", F.struct(label_col)).drop(label_col)
    return (
        with_position(random_df, ["_draw", key], group_by=[label_col])
        .join(broadcast_if_small(class_sizes_df), "_class")
        .withColumn(
            "split", _split_name(F.col("row_position") <= F.col("class_test_rows"))
        )
        .select(*df.columns, "class_rows", "class_test_rows", "split")
    )


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)
