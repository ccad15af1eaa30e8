"""Catalog entries for stored tables. Changing an entry never modifies data files.

A stored table is always exposed as a view, so a single statement can switch it to a new version.
Its data directories are registered as external tables in a separate, internal namespace.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplake.errors import ShoplakeError
from shoplake.sources.files import Location
from shoplake.sources.schemas import Columns, to_ddl

PARTS_NAMESPACE = "shoplake_parts"

# A struct of a bucketed row's key columns. The struct itself is never null, so plain equality also
# matches null keys. This matters because only a plain equi-join can use bucketing.
BUCKET_KEY = "_key"


@dataclass(frozen=True)
class TablePart:
    """A Parquet directory with a fixed schema, bucketed by ``BUCKET_KEY`` if ``buckets`` is set."""

    folder: Location
    columns: Columns
    buckets: int = 0

    @property
    def name(self) -> str:
        """The qualified catalog name, derived from a hash of the path and schema."""
        identity = f"{self.folder.path} {to_ddl(self.columns)}".encode()
        return f"{PARTS_NAMESPACE}.part_{hashlib.sha256(identity).hexdigest()[:24]}"

    def write_buckets(self, df: DataFrame) -> None:
        """Write ``df`` to the directory as one sorted file per bucket."""
        self._create_namespace()
        writer = df.repartition(self.buckets, BUCKET_KEY).write.format("parquet")
        writer = writer.bucketBy(self.buckets, BUCKET_KEY).sortBy(BUCKET_KEY)
        writer.option("path", self.folder.path).saveAsTable(self.name)

    def declare(self, refresh: bool = False) -> None:
        """Register the part in the catalog if needed. With ``refresh``, pick up new files."""
        spark = self.folder.spark
        if not spark.catalog.tableExists(self.name):
            layout_clause = "OPTIONS (recursiveFileLookup true)"
            if self.buckets:
                layout_clause = (
                    f"CLUSTERED BY ({BUCKET_KEY}) INTO {self.buckets} BUCKETS"
                )
            self._create_namespace()
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.columns)}) "
                f"USING parquet {layout_clause} LOCATION {self.folder.as_sql()}"
            )
        elif refresh:
            spark.catalog.refreshTable(self.name)

    def withdraw(self) -> None:
        """Drop the part from the catalog. Queries already planned can still read its files."""
        self.folder.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def _create_namespace(self) -> None:
        if not self.folder.spark.catalog.databaseExists(PARTS_NAMESPACE):
            location = self.folder.parent() / f"_{PARTS_NAMESPACE}"
            self.folder.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {PARTS_NAMESPACE} LOCATION {location.as_sql()}"
            )


def get_entry_type(spark: SparkSession, name: str) -> str | None:
    """Return 'TABLE', 'VIEW' or None. Reject managed tables, as dropping one deletes its files."""
    if not spark.catalog.tableExists(name):
        return None
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        raise ShoplakeError(
            f"{name} is someone's managed table; drop it or use another namespace"
        )
    return "VIEW" if table_type == "VIEW" else "TABLE"


def create_or_replace_view(
    spark: SparkSession, name: str, entry_type: str | None, query: str
) -> None:
    """Define ``name`` as a view of ``query``, given its current type from ``get_entry_type``."""
    if entry_type == "TABLE":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"{'ALTER' if entry_type == 'VIEW' else 'CREATE'} VIEW {name} AS {query}")
