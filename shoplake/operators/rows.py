"""Helpers to create, union, count and replicate rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, StructType

COPIES_PER_CHUNK = 10_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_constant_columns(rows: DataFrame, /, **constants: object) -> DataFrame:
    """Prepend constant columns, to identify each row's source after a union."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in constants.items()), "*"
    )


def row_hash(rows: DataFrame) -> Column:
    """Hash each row's atomic columns. Unlike ``rand``, this is deterministic across task retries."""
    return F.xxhash64(
        *(field.name for field in rows.schema if isinstance(field.dataType, AtomicType))
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    return union_all(
        with_constant_columns(df.agg(F.count("*").alias("row_count")), table_name=name)
        for name, df in tables.items()
    )


def repeat_rows(
    rows: DataFrame, num_copies: Column, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Emit each row ``num_copies`` times.

    Rows with up to ``chunk`` copies are exploded without a shuffle. The few with more are split
    into chunks and repartitioned first, so that no task has to emit all copies of a hot row.
    """
    total, offset = F.col("_copies"), F.col("_done")
    counted_df = rows.withColumn("_copies", num_copies.cast("bigint"))
    chunks_df = (
        counted_df.where(total > chunk)
        .withColumn("_done", F.explode(F.sequence(F.lit(0), total - 1, F.lit(chunk))))
        .repartition(*rows.columns, "_done")
        .withColumn("_copies", F.least(total - offset, F.lit(chunk)))
        .drop("_done")
    )
    return (
        counted_df.where(total <= chunk)
        .unionByName(chunks_df)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), total.cast("int"))))
        .select(*rows.columns)
    )
