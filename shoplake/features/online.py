"""Online feature store: one serving table per view, holding the latest row per entity."""

from collections.abc import Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.features.offline import OfflineStore
from shoplake.features.views import (
    TIMESTAMP_COLUMN,
    VIEWS,
    FeatureView,
    resolve_feature_selectors,
    filter_by_time_range,
)
from shoplake.operators.joins import lookup_join
from shoplake.sources.files import Location
from shoplake.sources.lake import Lake


class OnlineStore:
    """A lake's online feature tables, materialized from its feature history."""

    def __init__(self, lake: Lake, views: Sequence[FeatureView] = VIEWS) -> None:
        self._offline = OfflineStore(lake, views)
        self._tables = {view: lake.online.table(view.name) for view in views}

    def materialized_until(self, view: FeatureView) -> datetime | None:
        """Return the view's high-water mark, or None if it has never been materialized."""
        progress = self._tables[view].exists() and self._progress(view).read_json()
        return datetime.fromisoformat(progress["end"]) if progress else None

    def next_start(self, view: FeatureView, end: datetime) -> datetime:
        """Return the next run's start: the high-water mark, or ``end`` minus TTL on a first run."""
        return self.materialized_until(view) or end - view.time_to_live

    def materialize(
        self,
        view: FeatureView,
        end: datetime,
        start: datetime | None = None,
        source: DataFrame | None = None,
    ) -> None:
        """Upsert rows between ``start`` and ``end`` from ``source`` (default: the stored history).

        Older rows never overwrite newer ones and nothing is evicted. The high-water mark is saved
        after the upsert, so an interrupted run can safely be retried.
        """
        start = start or self.next_start(view, end)
        if start > end:
            return
        if source is None:
            updates = self._offline.history(view, (start, end))
        else:
            updates = filter_by_time_range(view.conform(source), (start, end))
        self._tables[view].upsert(
            updates.dropna(subset=view.key), [view.key], order_by=[TIMESTAMP_COLUMN]
        )
        high_water_mark = max(end, self.materialized_until(view) or end)
        self._progress(view).write_json({"end": high_water_mark.isoformat()})

    def latest(self, view: FeatureView) -> DataFrame:
        """Read the view's online table."""
        return self._tables[view].read()

    def lookup(self, entities: DataFrame, selectors: Sequence[str]) -> DataFrame:
        """Add the online ``view:feature`` values to each row, with nulls for unmatched keys."""
        columns_by_view = resolve_feature_selectors(
            selectors, entities.columns, self._tables
        )
        # Join views that share a join key first, so the entity rows are shuffled once per join key.
        features_by_key: dict[str, DataFrame] = {}
        for view, columns in columns_by_view.items():
            feature_columns = [
                F.col(feature).alias(name) for name, feature in columns.items()
            ]
            online_df = self.latest(view).select(view.key, *feature_columns)
            if view.key in features_by_key:
                online_df = online_df.join(features_by_key[view.key], view.key, "full")
            features_by_key[view.key] = online_df

        enriched_df = entities
        for key, online_df in features_by_key.items():
            enriched_df = lookup_join(enriched_df, online_df, key)
        return enriched_df.select(
            *entities.columns, *chain.from_iterable(columns_by_view.values())
        )

    def _progress(self, view: FeatureView) -> Location:
        return self._tables[view].progress("materialized.json")
