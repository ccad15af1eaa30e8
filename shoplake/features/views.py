"""Feature view definitions and the ``view:feature`` selectors that jobs use to request features."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.errors import UnknownFeatureError
from shoplake.functions.temporal import timestamp_of
from shoplake.operators.rows import with_constant_columns, union_all
from shoplake.sources.schemas import Columns, conform, require_types

TIMESTAMP_COLUMN = "event_timestamp"

# (start, end), both inclusive.
TimeRange = tuple[datetime, datetime]


@dataclass(frozen=True)
class FeatureView:
    """A group of typed features for one entity type.

    Attributes:
        name: The view name, also used for its directories and tables.
        key: The entity's integer ID column.
        time_to_live: How long a row remains valid after its event timestamp.
        fields: Mapping of feature names to data types.
        snapshots: Whether the history consists of full snapshots of all entities, rather than one
            row per entity change.
    """

    name: str
    key: str
    time_to_live: timedelta
    fields: Columns = field(hash=False)
    snapshots: bool = False

    @property
    def columns(self) -> Columns:
        """The view's schema: entity key, event timestamp and features."""
        return {self.key: "bigint", TIMESTAMP_COLUMN: "timestamp_ntz", **self.fields}

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the view's schema.

        Extra columns are dropped; missing or incompatible columns raise an error.
        """
        source_label = f"The source of {self.name}"
        require_types(df, self.columns, source_label)
        return conform(df, self.columns, source_label)


CUSTOMER_STATS = FeatureView(
    "customer_stats",
    "customer_id",
    timedelta(days=30),
    {
        "age": "bigint",
        "country": "string",
        "is_premium": "boolean",
        "total_orders": "bigint",
        "lifetime_value": "double",
        "days_since_last_order": "bigint",
        "avg_order_value": "double",
    },
    snapshots=True,
)
CUSTOMER_BEHAVIOR = FeatureView(
    "customer_behavior",
    "customer_id",
    timedelta(days=14),
    {
        "page_views_30d": "bigint",
        "add_to_cart_30d": "bigint",
        "support_tickets": "bigint",
        "checkout_rate": "double",
    },
)
PRODUCT_STATS = FeatureView(
    "product_stats",
    "product_id",
    timedelta(days=7),
    {
        "category": "string",
        "unit_price": "double",
        "times_ordered": "bigint",
        "units_sold": "bigint",
        "revenue": "double",
        "stock_qty": "bigint",
    },
)
VIEWS = (CUSTOMER_STATS, CUSTOMER_BEHAVIOR, PRODUCT_STATS)


def resolve_feature_selectors(
    selectors: Iterable[str],
    reserved_names: Iterable[str],
    views: Iterable[FeatureView] = VIEWS,
) -> dict[FeatureView, dict[str, str]]:
    """Resolve ``view:feature`` selectors to a per-view mapping of output column to feature.

    A feature is aliased to ``view__feature`` if its name is in ``reserved_names`` or is requested
    from more than one view.
    """
    views_by_name = {view.name: view for view in views}
    requested = []
    for selector in dict.fromkeys(selectors):
        view_name, _, feature = selector.partition(":")
        if view_name not in views_by_name:
            raise UnknownFeatureError(
                f"{selector!r} names none of the views {sorted(views_by_name)}"
            )
        if feature not in views_by_name[view_name].fields:
            raise UnknownFeatureError(
                f"The view {view_name} has no feature {feature!r}"
            )
        requested.append((views_by_name[view_name], feature))

    all_names = [*reserved_names, *(feature for _, feature in requested)]
    resolved: dict[FeatureView, dict[str, str]] = {}
    for view, feature in requested:
        output_name = (
            f"{view.name}__{feature}" if all_names.count(feature) > 1 else feature
        )
        resolved.setdefault(view, {})[output_name] = feature
    return resolved


def filter_by_time_range(df: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return the rows whose event timestamp is within ``time_range`` (inclusive)."""
    return df.filter(F.col(TIMESTAMP_COLUMN).between(*map(timestamp_of, time_range)))


def union_views(dfs_by_view: Mapping[FeatureView, DataFrame]) -> DataFrame:
    """Union several views into one DataFrame with ``view_name`` and ``entity_id`` columns."""
    return union_all(
        with_constant_columns(
            df.withColumnRenamed(view.key, "entity_id"), view_name=view.name
        )
        for view, df in dfs_by_view.items()
    )
