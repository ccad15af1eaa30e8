"""Parquet I/O. Dataset NAME is the file or directory ``NAME.parquet`` in the data directory."""

import math
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.errors import MissingTablesError
from shoplake.sources.files import Location
from shoplake.sources.footers import (
    read_file_schemas,
    merge_schemas,
    require_declared_columns,
)
from shoplake.sources.schemas import (
    OPTIONAL_COLUMNS,
    DATASETS,
    RAW_PREFIX,
    SHOP_TABLES,
    to_ddl,
)

SUFFIX = ".parquet"

# Spark pads part file numbers to five digits, so names stop sorting correctly beyond this limit.
MAX_SORTED_FILES = 100_000
ROWS_PER_SORTED_FILE = 2_000_000


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from ``data_dir`` with its declared schema.

    Raises ``SchemaError`` if a file lacks a required column, which Spark would fill with nulls.
    """
    path = f"{data_dir}/{name}{SUFFIX}"
    schema = DATASETS[name]
    try:
        df = spark.read.schema(to_ddl(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingTablesError(f"{path} has not been delivered") from error
        raise
    require_declared_columns(read_file_schemas(df), schema, optional=OPTIONAL_COLUMNS)
    return df


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a dataset as a streaming file source.

    Files present at startup are validated as in ``read_dataset``.
    """
    with suppress(MissingTablesError):
        read_dataset(spark, data_dir, name)
    reader = spark.readStream.schema(to_ddl(DATASETS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal streaming source path must be a directory, but a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}{SUFFIX}}}")


@dataclass(frozen=True)
class LandedFiles:
    """A table source for a sync's landing directory, where table NAME is ``raw_NAME.parquet``."""

    spark: SparkSession = field(repr=False)
    folder: str

    def path(self, name: str) -> str:
        """Return the path to the table's files."""
        return f"{self.folder}/{RAW_PREFIX}{name}{SUFFIX}"

    def table_names(self) -> list[str]:
        """Return the names of the tables in the landing directory."""
        return [
            entry.removeprefix(RAW_PREFIX).removesuffix(SUFFIX)
            for entry in Location(self.spark, self.folder).names()
            if entry.startswith(RAW_PREFIX) and entry.endswith(SUFFIX)
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table with the merged schema of all its files.

        Columns added by the source are null in older files. Raises ``SchemaError`` if a column
        declared in ``SHOP_TABLES`` is present in only some files, or if types are incompatible.
        """
        schemas = read_file_schemas(
            self.spark.read.schema("listed int").parquet(self.path(name))
        )
        if not schemas:
            raise MissingTablesError(f"{self.path(name)} holds no files")
        columns = merge_schemas(schemas)
        require_declared_columns(
            schemas, columns, optional=columns.keys() - SHOP_TABLES.get(name, ())
        )
        return self.spark.read.schema(to_ddl(columns)).parquet(self.path(name))


def write_sorted(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Overwrite ``path`` with files that are globally sorted by ``key`` when read in name order.

    Returns the written rows with a 1-based ``row_position``. The position is the row's index within
    its file plus the row count of all preceding files, so only per-file counts are shuffled. The
    file count is capped at ``MAX_SORTED_FILES``; larger inputs produce larger files.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_files = min(
        max(parallelism, math.ceil(rows.count() / ROWS_PER_SORTED_FILE)),
        MAX_SORTED_FILES,
    )
    sorted_df = rows.repartitionByRange(num_files, key).sortWithinPartitions(key)
    sorted_df.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    indexed_df = written_df.withColumns(
        {"_file": F.col("_metadata.file_name"), "_index": F.col("_metadata.row_index")}
    )
    file_offset = F.sum("count").over(Window.orderBy("_file")) - F.col("count")
    offsets_df = (
        indexed_df.groupBy("_file")
        .count()
        .select("_file", file_offset.alias("_before"))
    )
    position = F.col("_before") + F.col("_index") + 1
    return indexed_df.join(F.broadcast(offsets_df), "_file").select(
        position.alias("row_position"), *rows.columns
    )
