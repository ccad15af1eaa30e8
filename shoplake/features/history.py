"""Rebuild historical feature values from the staging tables.

Each row includes only facts strictly before its timestamp. Facts are pre-aggregated to one row per
entity and day or snapshot, so window partition size is bounded by the number of dates, regardless
of how many facts an entity has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplake.features.views import (
    CUSTOMER_BEHAVIOR,
    CUSTOMER_STATS,
    PRODUCT_STATS,
    TIMESTAMP_COLUMN,
    FeatureView,
)
from shoplake.functions.money import from_cents, mean_amount, to_cents
from shoplake.functions.temporal import days_between, next_midnight, timestamp_of
from shoplake.marts.behavior import (
    EVENT_COUNTS,
    event_count_aggregates,
    with_checkout_rate,
)
from shoplake.marts.customers import ORDER_MEASURES, completed_amount
from shoplake.marts.live import LiveMarts
from shoplake.marts.products import SALES_TOTAL_COLUMNS, sales_aggregates, with_revenue
from shoplake.operators.joins import lookup_join

BACKFILL_MONTHS = 12
TRAILING_COUNTS = ("page_views_30d", "add_to_cart_30d", "checkout_events_30d")


def month_starts(end_date: date, months: int = BACKFILL_MONTHS) -> list[date]:
    """Return the first day of each of the last ``months`` months, through ``end_date``'s month."""
    last_month = end_date.year * 12 + end_date.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(last_month - months + 1, last_month + 1)
    ]


def rebuild_history(view: FeatureView, marts: LiveMarts) -> DataFrame:
    """Rebuild the history of a declared feature view from the staging tables."""
    read_staged = marts.staged
    builders = {
        CUSTOMER_STATS: lambda: customer_stats_history(
            read_staged("customers"),
            read_staged("orders"),
            month_starts(marts.snapshot_date),
        ),
        CUSTOMER_BEHAVIOR: lambda: customer_behavior_history(read_staged("events")),
        PRODUCT_STATS: lambda: product_stats_history(
            read_staged("products"), read_staged("order_items"), read_staged("orders")
        ),
    }
    return builders[view]()


def customer_stats_history(
    customers: DataFrame, orders: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute every customer's statistics as of the start of each snapshot date.

    Each order is aggregated once, into the first snapshot that includes it. Each running total is
    valid for a range of snapshots, which is exploded last, after all shuffles.
    """
    timestamps = [timestamp_of(day) for day in sorted(set(snapshot_dates))]
    order_date = F.col("order_date")
    first_snapshot_index = F.coalesce(
        *(F.when(order_date < ts, index) for index, ts in enumerate(timestamps))
    )
    amount_cents = to_cents(completed_amount())
    window = Window.partitionBy("customer_id").orderBy("counted_from")
    totals = (
        orders.filter(order_date < timestamps[-1])
        .groupBy("customer_id", first_snapshot_index.alias("counted_from"))
        .agg(
            F.count("*").alias("orders"),
            F.sum(amount_cents).alias("cents"),
            F.count(amount_cents).alias("amounts"),
            F.max(order_date).alias("last_order"),
        )
        .withColumns(
            {
                **{
                    name: F.sum(name).over(window)
                    for name in ("orders", "cents", "amounts")
                },
                "shown_from": F.when(
                    F.row_number().over(window) > 1, F.col("counted_from")
                ),
                "shown_until": F.lead("counted_from").over(window) - 1,
            }
        )
    )

    # A customer's first totals row also generates the earlier snapshots, which get default values.
    snapshots = (
        customers.join(totals, "customer_id", "left")
        .fillna({"shown_from": 0, "shown_until": len(timestamps) - 1})
        .withColumn("shown", F.explode(F.sequence("shown_from", "shown_until")))
        .withColumn(TIMESTAMP_COLUMN, F.get(F.array(*timestamps), "shown"))
    )
    has_prior_orders = F.col("shown") >= F.col("counted_from")
    measures = {
        "total_orders": F.col("orders"),
        "lifetime_value": from_cents(F.col("cents")),
        "avg_order_value": mean_amount(F.col("cents"), F.col("amounts")),
        "days_since_last_order": days_between(
            F.col("last_order"), F.col(TIMESTAMP_COLUMN)
        ),
    }
    measures_with_defaults = {
        name: F.coalesce(F.when(has_prior_orders, value), F.lit(ORDER_MEASURES[name]))
        for name, value in measures.items()
    }
    return CUSTOMER_STATS.conform(snapshots.withColumns(measures_with_defaults))


def customer_behavior_history(events: DataFrame) -> DataFrame:
    """Compute cumulative event counts per customer as of the midnight after each active day."""
    window = _cumulative_window("customer_id", "activity_date")
    totals = _daily_event_counts(events).withColumns(
        {
            **{name: F.sum(name).over(window) for name in EVENT_COUNTS},
            TIMESTAMP_COLUMN: next_midnight(F.col("activity_date")),
        }
    )
    return CUSTOMER_BEHAVIOR.conform(with_checkout_rate(totals))


def product_stats_history(
    products: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute cumulative sales per product as of the midnight after each day it was ordered."""
    order_timestamps = orders.dropna(subset="order_date").select(
        "order_id", next_midnight(F.col("order_date")).alias(TIMESTAMP_COLUMN)
    )
    window = _cumulative_window("product_id", TIMESTAMP_COLUMN)
    totals = (
        lookup_join(items, order_timestamps, "order_id", "inner")
        .groupBy("product_id", TIMESTAMP_COLUMN)
        .agg(*sales_aggregates())
        .withColumns({name: F.sum(name).over(window) for name in SALES_TOTAL_COLUMNS})
    )
    return PRODUCT_STATS.conform(with_revenue(totals).join(products, "product_id"))


def trailing_event_counts(events: DataFrame, days: int = 30) -> DataFrame:
    """Count events in a trailing window of ``days`` calendar days, per customer and active day."""
    trailing_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("activity_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    return _daily_event_counts(events).select(
        "customer_id",
        "activity_date",
        *(F.sum(name).over(trailing_window).alias(name) for name in TRAILING_COUNTS),
    )


def _daily_event_counts(events: DataFrame) -> DataFrame:
    return (
        events.filter(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("customer_id", F.col("event_ts").cast("date").alias("activity_date"))
        .agg(*event_count_aggregates())
    )


def _cumulative_window(key: str, time_col: str) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
