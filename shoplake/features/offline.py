"""Offline feature store in Parquet: published snapshots and history for training sets."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.features.views import (
    TIMESTAMP_COLUMN,
    VIEWS,
    FeatureView,
    TimeRange,
    resolve_feature_selectors,
    filter_by_time_range,
)
from shoplake.functions.temporal import timestamp_of
from shoplake.operators.asof import VersionedTable, as_of_join
from shoplake.session import run_concurrently
from shoplake.sources.lake import Lake
from shoplake.sources.schemas import to_ddl

# Partition column for history: the snapshot date for snapshots, or the month for daily rows.
PERIOD_COLUMN = "period"

logger = logging.getLogger(__name__)


class OfflineStore:
    """Reads and writes a lake's published features and feature history."""

    def __init__(self, lake: Lake, views: Sequence[FeatureView] = VIEWS) -> None:
        self._lake = lake
        self._views = views

    def publish(self, sources: Mapping[FeatureView, DataFrame]) -> dict[str, int]:
        """Overwrite each view's published dataset with its source and return row counts per view.

        All sources are validated against their view schemas before anything is written.
        """
        conformed = {view.name: view.conform(df) for view, df in sources.items()}

        def publish_view(name: str) -> tuple[str, int]:
            row_count = self.overwrite(name, conformed[name]).count()
            logger.info("Published %d rows of %s", row_count, name)
            return name, row_count

        return dict(run_concurrently(self._lake.spark, publish_view, conformed))

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a published dataset with ``df`` as is and return the stored rows."""
        path = (self._lake.features / name).path
        df.write.mode("overwrite").parquet(path)
        return self._lake.spark.read.schema(df.schema).parquet(path)

    def published(self, view: FeatureView) -> DataFrame:
        """Read the view's published snapshot."""
        path = (self._lake.features / view.name).path
        return self._lake.spark.read.schema(to_ddl(view.columns)).parquet(path)

    def store_history(self, view: FeatureView, df: DataFrame) -> None:
        """Overwrite the view's history or, for snapshot views, only the partitions in ``df``."""
        period = (
            F.col(TIMESTAMP_COLUMN).cast("date")
            if view.snapshots
            else _truncate_to_month(F.col(TIMESTAMP_COLUMN))
        )
        writer = (
            view.conform(df)
            .withColumn(PERIOD_COLUMN, period)
            .write.partitionBy(PERIOD_COLUMN)
        )
        writer = writer.option(
            "partitionOverwriteMode", "dynamic" if view.snapshots else "static"
        )
        writer.mode("overwrite").parquet((self._lake.feature_history / view.name).path)

    def history(
        self, view: FeatureView, time_range: TimeRange | None = None
    ) -> DataFrame:
        """Read the view's history, optionally filtered to ``time_range`` with partition pruning."""
        folder = self._lake.feature_history / view.name
        reader = self._lake.spark.read
        if not any(name.startswith(PERIOD_COLUMN) for name in folder.names()):
            reader = reader.schema(to_ddl({**view.columns, PERIOD_COLUMN: "date"}))
        df = reader.parquet(folder.path)
        if not time_range:
            return view.conform(df)
        start, end = map(timestamp_of, time_range)
        partition_filter = F.col(PERIOD_COLUMN).between(
            _truncate_to_month(start), end.cast("date")
        )
        return filter_by_time_range(
            view.conform(df.filter(partition_filter)), time_range
        )

    def historical_features(
        self,
        entities: DataFrame,
        selectors: Sequence[str],
        from_published: bool = False,
    ) -> DataFrame:
        """Add ``view:feature`` columns with a point-in-time join on each row's ``event_timestamp``.

        Each view is joined on its own key and within its own TTL. Values with later timestamps are
        never used, so future data cannot leak into training. If ``from_published`` is set, values
        come from the published snapshot instead of the history.
        """
        read_view = self.published if from_published else self.history
        histories = [
            VersionedTable(
                read_view(view),
                [view.key],
                TIMESTAMP_COLUMN,
                columns,
                view.time_to_live,
            )
            for view, columns in resolve_feature_selectors(
                selectors, entities.columns, self._views
            ).items()
        ]
        return as_of_join(entities, TIMESTAMP_COLUMN, *histories)


def _truncate_to_month(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")
