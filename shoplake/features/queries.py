"""Feature queries over a data directory.

Retrieval and serving queries first rebuild the history they need, so each query can be run
independently.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.defaults import SNAPSHOT_DATE
from shoplake.features import engineering, health, history, vectors
from shoplake.features.backfill import backfill
from shoplake.features.offline import OfflineStore
from shoplake.features.online import OnlineStore
from shoplake.features.views import (
    CUSTOMER_BEHAVIOR,
    CUSTOMER_STATS,
    PRODUCT_STATS,
    TIMESTAMP_COLUMN,
    VIEWS,
    FeatureView,
    resolve_feature_selectors,
    union_views,
    filter_by_time_range,
)
from shoplake.marts.customers import MODEL_FEATURES
from shoplake.marts.live import LiveMarts
from shoplake.operators import neighbors
from shoplake.operators.asof import VersionedTable, as_of_join
from shoplake.operators.joins import lookup_join
from shoplake.operators.rows import union_all
from shoplake.scratch import checkpointed
from shoplake.session import run_concurrently, run_actions_concurrently
from shoplake.sources.lake import Lake
from shoplake.sources.parquet import read_dataset

MATERIALIZATION_END_TIMES = (
    datetime(2024, 2, 1),
    datetime(2024, 2, 15),
    datetime(2024, 3, 1),
)
TRAINING_SIGNUP_CUTOFF = date(2023, 1, 1)
EMBEDDING_DIMENSIONS = 64

ORDER_FEATURES = (
    "customer_stats:total_orders",
    "customer_stats:lifetime_value",
    "customer_stats:days_since_last_order",
    "customer_stats:is_premium",
    "customer_behavior:support_tickets",
    "customer_behavior:page_views_30d",
)
ORDER_LINE_FEATURES = (
    "product_stats:unit_price",
    "product_stats:units_sold",
    "product_stats:revenue",
    "customer_stats:total_orders",
    "customer_stats:avg_order_value",
)
TICKET_FEATURES = (
    "customer_stats:total_orders",
    "customer_stats:lifetime_value",
    "customer_behavior:support_tickets",
)

_CUSTOMER_VIEWS = (CUSTOMER_STATS, CUSTOMER_BEHAVIOR)


def publish_feature_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the three feature views from the marts and return the union of their rows."""
    marts = LiveMarts(spark, data_dir, snapshot_date)
    store = OfflineStore(Lake(spark, lake_dir))
    store.publish(
        {
            CUSTOMER_STATS: marts.customer_stats(),
            CUSTOMER_BEHAVIOR: marts.customer_behavior(),
            PRODUCT_STATS: marts.product_performance(),
        }
    )
    return union_views({view: store.published(view) for view in VIEWS})


def engineer_customer_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the customer statistics with two log-transformed features and a recency bucket."""
    stats = LiveMarts(spark, data_dir, snapshot_date).customer_stats()
    features_df = engineering.with_engineered_features(
        stats.select(CUSTOMER_STATS.key, *CUSTOMER_STATS.fields, TIMESTAMP_COLUMN)
    )
    return OfflineStore(Lake(spark, lake_dir)).overwrite(
        CUSTOMER_STATS.name, features_df
    )


def backfill_customer_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
    months: int = history.BACKFILL_MONTHS,
) -> DataFrame:
    """Backfill monthly snapshots of the customer statistics, preserving other stored snapshots."""
    read_staged = LiveMarts(spark, data_dir).staged
    store = OfflineStore(Lake(spark, lake_dir))
    snapshots = history.customer_stats_history(
        read_staged("customers"),
        read_staged("orders"),
        history.month_starts(snapshot_date, months),
    )
    store.store_history(CUSTOMER_STATS, snapshots)
    return store.history(CUSTOMER_STATS)


def backfill_customer_behavior(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the behaviour history with one end-of-day row per customer and active day."""
    store = backfill(
        Lake(spark, lake_dir), LiveMarts(spark, data_dir), [CUSTOMER_BEHAVIOR]
    )
    return store.history(CUSTOMER_BEHAVIOR)


def backfill_product_stats(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the product history with one end-of-day row per product and day with orders."""
    store = backfill(Lake(spark, lake_dir), LiveMarts(spark, data_dir), [PRODUCT_STATS])
    return store.history(PRODUCT_STATS)


def historical_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    features: Sequence[str] = ORDER_FEATURES,
) -> DataFrame:
    """Enrich each order with its customer's features as of the order time."""
    marts = LiveMarts(spark, data_dir)
    orders = marts.staged("orders").select(
        "order_id", "customer_id", F.col("order_date").alias(TIMESTAMP_COLUMN)
    )
    store = backfill(
        Lake(spark, lake_dir),
        marts,
        list(resolve_feature_selectors(features, orders.columns)),
    )
    return store.historical_features(orders, features)


def order_line_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    features: Sequence[str] = ORDER_LINE_FEATURES,
) -> DataFrame:
    """Enrich each order line with its product and customer features as of the order time."""
    marts = LiveMarts(spark, data_dir)
    orders = marts.staged("orders").withColumnRenamed("order_date", TIMESTAMP_COLUMN)
    lines = lookup_join(marts.staged("order_items"), orders, "order_id").select(
        "item_id", "product_id", "customer_id", TIMESTAMP_COLUMN, "unit_price"
    )
    views = list(resolve_feature_selectors(features, lines.columns))
    store, checkpointed_lines = run_actions_concurrently(
        spark,
        lambda: backfill(Lake(spark, lake_dir), marts, views),
        lambda: checkpointed(lines),
    )
    return store.historical_features(checkpointed_lines, features)


def events_with_latest_order(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Join each site event to its customer's latest order in the preceding ``days`` days."""
    marts = LiveMarts(spark, data_dir)
    output_columns = {
        "order_id": "order_id",
        "order_date": "order_date",
        "order_status": "status",
        "total_amount": "total_amount",
    }
    orders = VersionedTable(
        marts.raw("orders"),
        ["customer_id"],
        "order_date",
        output_columns,
        timedelta(days),
        "order_id",
    )
    events = marts.raw("events").select("event_id", "customer_id", "event_ts")
    return as_of_join(events, "event_ts", orders)


def trailing_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trailing 30-day page views, add-to-carts and checkouts per customer and active day."""
    return history.trailing_event_counts(LiveMarts(spark, data_dir).staged("events"))


def materialize_online_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    run_ends: Sequence[datetime] = MATERIALIZATION_END_TIMES,
) -> DataFrame:
    """Incrementally materialize the online tables up to each end time and return their rows."""
    marts = LiveMarts(spark, data_dir, max(run_ends))
    online = OnlineStore(Lake(spark, lake_dir))

    def materialize_view(view: FeatureView) -> None:
        time_range = online.next_start(view, run_ends[0]), max(run_ends)
        source = checkpointed(
            filter_by_time_range(history.rebuild_history(view, marts), time_range)
        )
        for end in run_ends:
            online.materialize(view, end, source=source)

    run_concurrently(spark, materialize_view, VIEWS)
    return union_views({view: online.latest(view) for view in VIEWS})


def lookup_online_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    features: Sequence[str] = TICKET_FEATURES,
) -> DataFrame:
    """Enrich each support ticket with its customer's online features."""
    marts = LiveMarts(spark, data_dir)
    tickets = marts.staged("support_tickets").select("ticket_id", "customer_id")
    return _ensure_customer_views_materialized(Lake(spark, lake_dir), marts).lookup(
        tickets, features
    )


def training_serving_skew(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Count, per model feature, the customers whose online value matches the training value."""
    marts = LiveMarts(spark, data_dir, snapshot_date)
    online = _ensure_customer_views_materialized(Lake(spark, lake_dir), marts)
    training_df = checkpointed(marts.churn_training_dataset())
    return union_all(
        health.compute_serving_skew(
            view,
            training_df,
            online.latest(view),
            [f for f in MODEL_FEATURES if f in view.fields],
        )
        for view in _CUSTOMER_VIEWS
    )


def feature_freshness(
    spark: SparkSession, data_dir: str, *, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count the entities with fresh, expired or missing features in each feature view."""
    marts = LiveMarts(spark, data_dir, snapshot_date)
    entities = {
        "customer_id": marts.raw("customers"),
        "product_id": marts.raw("products"),
    }
    return union_all(
        health.compute_freshness(
            view,
            entities[view.key],
            history.rebuild_history(view, marts),
            snapshot_date,
        )
        for view in VIEWS
    )


def normalize_features(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    signups_before: date = TRAINING_SIGNUP_CUTOFF,
) -> DataFrame:
    """Apply z-score and min-max scaling to model features, fitted on signups before the cutoff."""
    profile = LiveMarts(spark, data_dir, snapshot_date).churn_profile()
    features_df = checkpointed(
        profile.select("customer_id", "signup_date", *MODEL_FEATURES)
    )
    is_training = F.col("signup_date") < signups_before
    return engineering.normalize(
        features_df, "customer_id", MODEL_FEATURES, is_training
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each segment's centroid."""
    valid_vectors = vectors.filter_valid_vectors(
        read_dataset(spark, data_dir, "embeddings"), dimensions
    )
    return neighbors.find_exact_neighbors(
        vectors.segment_means(valid_vectors), valid_vectors, k
    ).select(
        F.col("id").cast("int").alias("query_label"),
        "place",
        F.col("neighbor_id").alias("vec_id"),
        "similarity",
    )


def nearest_vectors_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each entity without comparing all pairs."""
    valid_vectors = vectors.filter_valid_vectors(
        read_dataset(spark, data_dir, "embeddings"), dimensions
    )
    return neighbors.find_approximate_neighbors(valid_vectors, k).withColumnRenamed(
        "id", "vec_id"
    )


def _ensure_customer_views_materialized(lake: Lake, marts: LiveMarts) -> OnlineStore:
    """Return the online store after a one-run initial load of any unmaterialized customer view."""
    online = OnlineStore(lake)

    def materialize_if_missing(view: FeatureView) -> None:
        if online.materialized_until(view) is None:
            start = online.next_start(view, MATERIALIZATION_END_TIMES[0])
            online.materialize(
                view,
                MATERIALIZATION_END_TIMES[-1],
                start,
                history.rebuild_history(view, marts),
            )

    run_concurrently(lake.spark, materialize_if_missing, _CUSTOMER_VIEWS)
    return online
