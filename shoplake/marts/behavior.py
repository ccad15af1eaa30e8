"""Site engagement metrics per customer, aggregated from the event log."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import ratio_or_zero
from shoplake.functions.temporal import timestamp_of

# Maps each count column to its event type. Consumers depend on the "_30d" names, but the marts
# hold all-time counts; see ``features.history.trailing_event_counts`` for true 30-day counts.
EVENT_COUNTS = {
    "page_views_30d": "page_view",
    "add_to_cart_30d": "add_to_cart",
    "checkout_events_30d": "checkout",
    "support_tickets": "support_ticket",
}


def event_count_aggregates(names: Iterable[str] = EVENT_COUNTS) -> list[Column]:
    """Return the aggregate expressions for the given count columns."""
    return [
        F.count_if(F.col("event_type") == EVENT_COUNTS[name]).alias(name)
        for name in names
    ]


def with_checkout_rate(counts: DataFrame) -> DataFrame:
    """Add checkouts per add-to-cart event. The ratio is 0 with no such events and can exceed 1."""
    rate = ratio_or_zero(F.col("checkout_events_30d"), F.col("add_to_cart_30d"))
    return counts.withColumn("checkout_rate", rate)


def compute_engagement(events: DataFrame) -> DataFrame:
    """Compute event counts and checkout rate per customer id, including null.

    Supports both batch and streaming DataFrames.
    """
    return with_checkout_rate(
        events.groupBy("customer_id").agg(*event_count_aggregates())
    )


def customer_behavior(events: DataFrame, snapshot_date: date) -> DataFrame:
    """Build the engagement mart, with the snapshot date as ``event_timestamp``."""
    return compute_engagement(events).withColumn(
        "event_timestamp", timestamp_of(snapshot_date)
    )
