"""Data lake storage layout: the namespaces and directories under a single root."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from shoplake.scratch import get_scratch_folder
from shoplake.sources.catalog import Namespace
from shoplake.sources.files import Location
from shoplake.sources.table import Table

RAW_NAMESPACE = "retail_raw"


class Lake:
    """The tables and directories of one deployment.

    If ``root`` is omitted, a temporary lake is created in the cluster's shared scratch space. Its
    namespaces get a unique suffix to avoid overwriting existing tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._suffix = "" if root else f"_{uuid.uuid4().hex[:12]}"
        self.root = Location(
            spark, root or f"{get_scratch_folder(spark)}/lake{self._suffix}"
        )
        self.features = self.root / "features"
        self.feature_history = self.root / "feature_history"
        self.models = self.root / "models"
        self.snapshots = self.root / "snapshots"
        self.exports = self.root / "exports"
        self.suites = self.root / "suites"
        self.progress = self.root / "progress"
        self.manifest = self.root / "manifest.json"

    @cached_property
    def raw(self) -> Namespace:
        """Unmodified copies of the source tables."""
        return self._namespace(RAW_NAMESPACE)

    @cached_property
    def analytics(self) -> Namespace:
        """Staging tables and marts."""
        return self._namespace("analytics")

    @cached_property
    def online(self) -> Namespace:
        """The online feature store: each feature view's latest values per entity."""
        return self._namespace("online")

    @cached_property
    def ml(self) -> Namespace:
        """Run logs, scores and inference responses."""
        return self._namespace("ml")

    @cached_property
    def quality(self) -> Namespace:
        """Results of builds, expectation suites and monitoring."""
        return self._namespace("quality")

    def namespaces(self) -> dict[str, Namespace]:
        """Return all namespaces, keyed by name without the temporary lake suffix."""
        namespaces = (self.raw, self.analytics, self.online, self.ml, self.quality)
        return {ns.name.removesuffix(self._suffix): ns for ns in namespaces}

    def stored_tables(self) -> list[Table]:
        """List the stored tables across all namespaces."""
        return [
            table for ns in self.namespaces().values() for table in ns.stored_tables()
        ]

    def attach(self) -> None:
        """Register all stored tables so a session without a metastore can query them with SQL."""
        for table in self.stored_tables():
            table.refresh()

    def _namespace(self, name: str) -> Namespace:
        return Namespace(name + self._suffix, self.root / name)
