"""Spark catalog namespaces."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.rows import create_literal_df
from shoplake.session import run_concurrently
from shoplake.sources.entries import PARTS_NAMESPACE
from shoplake.sources.files import Location
from shoplake.sources.table import Table


class Namespace:
    """A catalog namespace with tables stored under ``home``. Created if it does not exist."""

    def __init__(self, name: str, home: Location) -> None:
        self.name = name
        self.home = home.absolute()
        self.spark = home.spark
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {self.home.as_sql()}"
        )

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(f"{self.name}.{name}", self.home / name)

    def stored_tables(self) -> list[Table]:
        """List the tables in storage, including those not registered in this session's catalog."""
        return [table for table in map(self.table, self.home.names()) if table.exists()]

    def copy_to(self, target_namespace: str) -> None:
        """Copy all tables to a namespace in another catalog, replacing any with the same name.

        The target catalog determines the table format and whether the replacement is atomic.
        """

        def copy_table(table: Table) -> None:
            table.read().writeTo(
                target_namespace + table.name.removeprefix(self.name)
            ).createOrReplace()

        run_concurrently(self.spark, copy_table, self.stored_tables())


@dataclass(frozen=True)
class CatalogTables:
    """A table source for any catalog namespace, regardless of writer or table format."""

    spark: SparkSession = field(repr=False)
    namespace: str

    def table_names(self) -> list[str]:
        """Return the sorted table names, or an empty list if the namespace does not exist."""
        if not self.spark.catalog.databaseExists(self.namespace):
            return []
        tables = self.spark.sql(f"SHOW TABLES IN {self.namespace}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def read(self, name: str) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.table(f"{self.namespace}.{name}")


def list_tables(
    spark: SparkSession, namespaces: Sequence[str] | None = None
) -> DataFrame:
    """Return ``namespace`` and ``table_name`` per table, defaulting to all user namespaces."""
    if namespaces is None:
        all_namespaces = {db.name for db in spark.catalog.listDatabases()}
        namespaces = sorted(all_namespaces - {PARTS_NAMESPACE})
    tables = [
        (namespace, name)
        for namespace in namespaces
        for name in CatalogTables(spark, namespace).table_names()
    ]
    return create_literal_df(spark, tables, "namespace string, table_name string")
