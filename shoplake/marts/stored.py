"""Access to marts materialized in the lake, so reports do not recompute them from raw tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.defaults import SNAPSHOT_DATE
from shoplake.marts.live import LiveMarts
from shoplake.sources.lake import Lake
from shoplake.sources.table import Table


@dataclass(frozen=True)
class StoredMarts:
    """A lake-backed alternative to ``LiveMarts``.

    A table missing from the lake falls back to ``live``, or raises an error if ``live`` is not set.
    A materialized mart keeps the snapshot date it was built with.
    """

    lake: Lake
    live: LiveMarts | None = None

    @property
    def spark(self) -> SparkSession:
        """The lake's Spark session."""
        return self.lake.spark

    def raw(self, table: str) -> DataFrame:
        """Read a raw source table."""
        return self._read(self.lake.raw.table(table), lambda live: live.raw(table))

    def customer_stats(self) -> DataFrame:
        """Return at least the ``customer_360`` columns derived from customers and orders."""
        return self._mart("customer_360", LiveMarts.customer_stats)

    def churn_profile(self) -> DataFrame:
        """Return at least the non-payment columns of ``customer_360``."""
        return self._mart("customer_360", LiveMarts.churn_profile)

    def customer_360(self) -> DataFrame:
        """Return the main customer mart."""
        return self._mart("customer_360", LiveMarts.customer_360)

    def customer_behavior(self) -> DataFrame:
        """Return the engagement mart."""
        return self._mart("customer_behavior", LiveMarts.customer_behavior)

    def churn_training_dataset(self) -> DataFrame:
        """Return the training mart."""
        return self._mart("churn_training_dataset", LiveMarts.churn_training_dataset)

    def product_performance(self) -> DataFrame:
        """Return the product mart."""
        return self._mart("product_performance", LiveMarts.product_performance)

    def _mart(self, name: str, fallback: Callable[[LiveMarts], DataFrame]) -> DataFrame:
        return self._read(self.lake.analytics.table(name), fallback)

    def _read(
        self, table: Table, fallback: Callable[[LiveMarts], DataFrame]
    ) -> DataFrame:
        return fallback(self.live) if self.live and not table.exists() else table.read()


Marts = LiveMarts | StoredMarts


def open_marts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> Marts:
    """Return the marts for ``data_dir``, preferring those materialized in ``lake_dir`` if given."""
    live = LiveMarts(spark, data_dir, snapshot_date)
    return StoredMarts(Lake(spark, lake_dir), live) if lake_dir else live
