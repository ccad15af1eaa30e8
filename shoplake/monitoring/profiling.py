"""Exact table and column profiling. Both NaN and null are treated as missing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from shoplake.functions.numeric import null_if_missing
from shoplake.operators.ordering import with_running_totals
from shoplake.operators.rows import with_constant_columns, create_literal_df, union_all
from shoplake.scratch import checkpointed

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_COLUMN_KEY = ["table_name", "column_name"]


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each table's size, missing cells, duplicate rows, and empty and constant columns."""
    return union_all(
        with_constant_columns(_summarize_table(df), table_name=name)
        for name, df in tables.items()
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts and the mode for every column, plus summary statistics for numeric columns.

    All statistics are derived from value counts. Quartiles are interpolated between two ranks,
    located with a cumulative count to avoid collecting a whole column on one node. Ties for the
    mode resolve to the smallest value, and ``deviation`` is the sample standard deviation.
    """
    counts = checkpointed(_value_counts(tables))
    numeric_value = F.col("number")
    frequency = F.col("rows")
    has_value = numeric_value.isNotNull() | F.col("text").isNotNull()
    value_count = F.zeroifnull(F.sum(F.when(has_value, frequency)))
    mode = F.min(F.when(has_value, F.struct(-frequency, "number", "text")))
    # This and ``numeric_stats_df`` have one row per column, so both are small enough to broadcast.
    summary_df = checkpointed(
        counts.groupBy(_COLUMN_KEY).agg(
            value_count.alias("value_count"),
            F.try_divide(F.sum(frequency) - value_count, F.sum(frequency)).alias(
                "missing_share"
            ),
            F.count_if(has_value).alias("distinct_count"),
            mode["number"].alias("mode_number"),
            mode["text"].alias("mode_text"),
            F.try_divide(F.sum(numeric_value * frequency), value_count).alias("mean"),
        )
    )

    sum_of_squares = F.sum(frequency * (numeric_value - F.col("mean")) ** 2)
    numeric_counts = counts.filter(numeric_value.isNotNull())
    numeric_stats_df = (
        with_running_totals(
            numeric_counts, {"rows_so_far": frequency}, ["number"], group_by=_COLUMN_KEY
        )
        .join(F.broadcast(summary_df), _COLUMN_KEY)
        .groupBy(_COLUMN_KEY)
        .agg(
            F.min(numeric_value).alias("min_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(numeric_value).alias("max_value"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(frequency) - 1)).alias(
                "deviation"
            ),
        )
    )
    return summary_df.join(F.broadcast(numeric_stats_df), _COLUMN_KEY, "left").select(
        *summary_df.drop("mean").columns,
        "min_value",
        *QUARTILES,
        "max_value",
        "mean",
        "deviation",
    )


def _summarize_table(df: DataFrame) -> DataFrame:
    normalized_columns = [
        null_if_missing(field).alias(field.name) for field in df.schema
    ]
    frequency = F.col("_copies")

    def count_true(conditions: list[Column]) -> Column:
        return sum(F.when(condition, 1).otherwise(0) for condition in conditions)

    missing_per_row = count_true([F.col(name).isNull() for name in df.columns])
    return (
        df.groupBy(normalized_columns)
        .agg(F.count("*").alias("_copies"))
        .agg(
            F.zeroifnull(F.sum(frequency)).alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.zeroifnull(F.sum(frequency * missing_per_row)).alias("missing_cells"),
            F.zeroifnull(F.sum(frequency - 1)).alias("duplicate_rows"),
            count_true([F.count(name) == 0 for name in df.columns]).alias(
                "empty_columns"
            ),
            count_true([F.min(name) == F.max(name) for name in df.columns]).alias(
                "constant_columns"
            ),
        )
    )


def _value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``rows`` per column and value (``number`` or ``text``), including empty columns."""

    def to_cell_struct(field: StructField) -> Column:
        is_numeric = isinstance(field.dataType, NumericType)
        numeric_value = null_if_missing(field) if is_numeric else F.lit(None)
        text_value = F.lit(None) if is_numeric else null_if_missing(field)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            numeric_value.cast("double").alias("number"),
            text_value.cast("string").alias("text"),
        )

    unpivoted_dfs = [
        with_constant_columns(
            df.select(F.inline(F.array(*map(to_cell_struct, df.schema)))),
            table_name=name,
            rows=1,
        )
        for name, df in tables.items()
    ]
    placeholder_df = create_literal_df(
        unpivoted_dfs[0].sparkSession,
        [(name, column, 0) for name, df in tables.items() for column in df.columns],
        "table_name string, column_name string, rows int",
    )
    return (
        union_all([*unpivoted_dfs, placeholder_df])
        .groupBy(*_COLUMN_KEY, "number", "text")
        .agg(F.sum("rows").alias("rows"))
    )


def _quantile(probability: float) -> Column:
    """Linearly interpolate the sorted values at zero-based position ``probability * (n - 1)``."""
    position = probability * (F.col("value_count") - 1)

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("rows_so_far") > index, F.col("number")))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
