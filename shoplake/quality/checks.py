"""Data quality checks that return a table's failures. An empty result means the check passed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shoplake.operators.joins import lookup_join


def not_null_failures(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``column_name`` and ``row_id`` for every null in ``columns``, using a single scan."""
    any_null = F.lit(False)
    for name in columns:
        any_null |= F.col(name).isNull()
    null_columns = F.array(*(F.when(F.col(name).isNull(), name) for name in columns))
    return df.filter(any_null).select(
        F.explode(F.array_compact(null_columns)).alias("column_name"),
        F.col(id_column).alias("row_id"),
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value, cast to string, with its row count."""
    return (
        _value_counts(df.filter(F.col(column).isNotNull()), column)
        .filter(F.col("n_records") > 1)
        .select(F.col("value").cast("string").alias("unique_field"), "n_records")
    )


@dataclass(frozen=True)
class Census:
    """Table profile from one cheap aggregation: row count, null counts and key uniqueness."""

    rows: int
    nulls: Mapping[str, int]
    proven_unique: str | None

    @classmethod
    def take(
        cls, df: DataFrame, columns: Sequence[str], keys: Sequence[str]
    ) -> "Census":
        """Count rows and nulls in ``columns``, and check the first integer key for uniqueness.

        Key values are bucketed into 64-bit bitmaps; a bucket with more non-null values than set
        bits contains a duplicate. For sequential IDs this shuffles far less than counting by key.
        """
        key = next(
            (k for k in keys if isinstance(df.schema[k].dataType, IntegralType)), None
        )
        key_value = (F.col(key) if key else F.lit(None)).cast("bigint")
        bit_position = key_value.bitwiseAND(63).cast("int")
        bitmask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
        counts = [
            F.count("*"),
            F.count(key_value) - F.bit_count(F.bit_or(bitmask)),
            *map(F.count, columns),
        ]
        agg_exprs = (
            count.alias(f"count_{index}") for index, count in enumerate(counts)
        )
        buckets_df = (
            df.groupBy(F.shiftright(key_value, 6).alias("block"))
            .agg(*agg_exprs)
            .drop("block")
        )
        row_count, duplicate_count, *non_null_counts = (
            count or 0 for count in buckets_df.groupBy().sum().first()
        )
        null_counts = {
            name: row_count - count
            for name, count in zip(columns, non_null_counts, strict=True)
        }
        return cls(row_count, null_counts, None if duplicate_count else key)


def accepted_values_failures(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return each non-null value not in ``accepted_values``, cast to string, with its row count."""
    invalid_df = _value_counts(df.filter(~F.col(column).isin(*accepted_values)), column)
    return invalid_df.select(
        F.col("value").cast("string").alias("value_field"), "n_records"
    )


def orphan_rows(
    child_df: DataFrame,
    id_column: str,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Return ``row_id`` and ``missing_key`` for rows whose non-null foreign key has no parent."""
    child_keys_df = child_df.filter(F.col(foreign_key).isNotNull()).select(
        F.col(id_column).alias("row_id"), F.col(foreign_key).alias("missing_key")
    )
    parent_keys_df = parent_df.select(F.col(parent_key).alias("missing_key"))
    return lookup_join(
        child_keys_df, parent_keys_df, "missing_key", "left_anti"
    ).select("row_id", "missing_key")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n_records"))
