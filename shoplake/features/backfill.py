"""Backfill job that rebuilds feature history from the raw tables and stores it."""

from collections.abc import Sequence

from shoplake.features import history
from shoplake.features.offline import OfflineStore
from shoplake.features.views import VIEWS, FeatureView
from shoplake.marts.live import LiveMarts
from shoplake.session import run_concurrently
from shoplake.sources.lake import Lake


def backfill(
    lake: Lake, marts: LiveMarts, views: Sequence[FeatureView] = VIEWS
) -> OfflineStore:
    """Backfill each view's history. Reruns are idempotent and preserve older monthly snapshots."""
    store = OfflineStore(lake)

    def backfill_view(view: FeatureView) -> None:
        store.store_history(view, history.rebuild_history(view, marts))

    run_concurrently(lake.spark, backfill_view, views)
    return store
