"""Materialize large intermediate tables as temporary Parquet files in the shared scratch folder."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoplake.scratch import get_scratch_folder
from shoplake.sources.files import Location, FolderAllocator

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(
    spark: SparkSession, **options: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame and reads it back. Delete the tables on exit.

    Unlike checkpoints, these tables support column pruning. Anything needed after the ``with``
    block must be checkpointed inside it. ``options`` are passed to the Parquet writer.
    """
    allocator = FolderAllocator(Location(spark, get_scratch_folder(spark)))

    def materialize(df: DataFrame) -> DataFrame:
        path = allocator.new().path
        df.write.options(**options).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        allocator.remove_all()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends, rather than at a later GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
