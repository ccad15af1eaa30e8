"""Readers and writers for Parquet directories, CSV snapshots, databases and catalog tables."""

from typing import Protocol

from pyspark.sql import DataFrame


class TableSource(Protocol):
    """A source of named shop tables, such as landed files, a database or a catalog namespace."""

    def table_names(self) -> list[str]:
        """Return the names of the currently available tables."""

    def read(self, name: str) -> DataFrame:
        """Read a table with its actual source schema."""
