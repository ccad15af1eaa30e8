"""The customer marts and the churn label.

Every fact table is aggregated to one row per customer before it is joined. A hot customer key thus
shuffles only one row per task, and all joins share the same partitioning by ``customer_id``.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import from_cents, mean_amount, to_cents
from shoplake.functions.temporal import days_between, timestamp_of
from shoplake.sources.schemas import SHOP_TABLES

# Default recency for customers with no dated order.
NEVER_ORDERED_DAYS = 999

LABEL = "churn_label"

# Model input features. The order is fixed because inference requests pass them by position.
MODEL_FEATURES = (
    "age",
    "total_orders",
    "lifetime_value",
    "avg_order_value",
    "days_since_last_order",
    "page_views_30d",
    "support_tickets",
    "return_rate",
)

# Order measures and their defaults for customers with no orders.
ORDER_MEASURES = {
    "total_orders": 0,
    "lifetime_value": 0.0,
    "avg_order_value": 0.0,
    "days_since_last_order": NEVER_ORDERED_DAYS,
    "return_rate": 0.0,
}
BEHAVIOR_MEASURES = (
    "page_views_30d",
    "add_to_cart_30d",
    "checkout_events_30d",
    "checkout_rate",
)

CUSTOMER_360_COLUMNS = (
    *SHOP_TABLES["customers"],
    *ORDER_MEASURES,
    "successful_payments",
    "support_tickets",
    *BEHAVIOR_MEASURES,
    LABEL,
    "event_timestamp",
)


@dataclass(frozen=True)
class ChurnRule:
    """Thresholds on inactivity, support tickets and return rate, any of which indicates churn."""

    max_inactive_days: int = 35
    min_tickets: int = 2
    min_return_rate: float = 0.30

    def label(self) -> Column:
        """Return 1 for a churned customer, else 0. Null recency is treated as never ordered."""
        recency = F.coalesce("days_since_last_order", F.lit(NEVER_ORDERED_DAYS))
        churned = (
            (recency > self.max_inactive_days)
            | (F.col("support_tickets") >= self.min_tickets)
            | (F.col("return_rate") >= self.min_return_rate)
        )
        return F.when(churned, 1).otherwise(0)


CHURN_RULE = ChurnRule()


def completed_amount() -> Column:
    """Return the order amount if completed, else null. Only completed orders count as spend."""
    return F.when(F.col("status") == "completed", F.col("total_amount"))


def compute_order_stats(orders: DataFrame, snapshot_date: date) -> DataFrame:
    """Compute the order measures per customer id. Count and recency include every order status.

    Orders are not filtered by the snapshot date, so a later order gives a negative recency.
    """
    spend_cents = to_cents(completed_amount())
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        from_cents(F.zeroifnull(F.sum(spend_cents))).alias("lifetime_value"),
        mean_amount(F.sum(spend_cents), F.count(spend_cents)).alias("avg_order_value"),
        days_between(F.max("order_date"), timestamp_of(snapshot_date)).alias(
            "days_since_last_order"
        ),
        (F.count_if(F.col("status") == "returned") / F.count("*")).alias("return_rate"),
    )


def successful_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Count captured payments per customer id that has any, ignoring those for unknown orders."""
    payment_counts = (
        payments.filter(F.col("payment_status") == "captured")
        .groupBy("order_id")
        .count()
    )
    return (
        orders.join(payment_counts, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("count").alias("successful_payments"))
    )


def count_tickets(tickets: DataFrame) -> DataFrame:
    """Count support tickets, open or resolved, per customer id."""
    return tickets.groupBy("customer_id").agg(F.count("*").alias("support_tickets"))


def customer_stats(
    customers: DataFrame, orders: DataFrame, snapshot_date: date
) -> DataFrame:
    """Add the order measures and the snapshot timestamp to every customer."""
    return (
        customers.join(
            compute_order_stats(orders, snapshot_date), "customer_id", "left"
        )
        .fillna(ORDER_MEASURES)
        .withColumn("event_timestamp", timestamp_of(snapshot_date))
    )


def churn_profile(
    stats: DataFrame,
    tickets: DataFrame,
    behavior: DataFrame,
    rule: ChurnRule = CHURN_RULE,
) -> DataFrame:
    """Add ticket counts, site behaviour and the churn label to ``customer_stats``.

    ``support_tickets`` counts ticket rows here, not the events of that name in ``behavior``.
    """
    return (
        stats.join(count_tickets(tickets), "customer_id", "left")
        .join(behavior.select("customer_id", *BEHAVIOR_MEASURES), "customer_id", "left")
        .fillna(0, ["support_tickets", *BEHAVIOR_MEASURES])
        .withColumn(LABEL, rule.label())
    )


def customer_360(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    tickets: DataFrame,
    behavior: DataFrame,
    snapshot_date: date,
    rule: ChurnRule = CHURN_RULE,
) -> DataFrame:
    """Build the main customer mart. Missing measures other than recency default to 0."""
    stats = customer_stats(customers, orders, snapshot_date)
    return _with_payments(
        churn_profile(stats, tickets, behavior, rule), payments, orders
    )


def refresh_customer_360(
    mart: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    snapshot_date: date,
    rule: ChurnRule = CHURN_RULE,
) -> DataFrame:
    """Refresh ``customer_360`` for updated orders and a new snapshot date.

    Ticket and event measures are reused from ``mart``, which avoids rescanning the event log.
    """
    unchanged = mart.drop(*ORDER_MEASURES, "successful_payments")
    profile = customer_stats(unchanged, orders, snapshot_date).withColumn(
        LABEL, rule.label()
    )
    return _with_payments(profile, payments, orders)


def churn_training_dataset(profile: DataFrame) -> DataFrame:
    """Select the training mart's columns from ``customer_360`` or ``churn_profile``."""
    return profile.select("customer_id", *MODEL_FEATURES, LABEL, "event_timestamp")


def _with_payments(
    profile: DataFrame, payments: DataFrame, orders: DataFrame
) -> DataFrame:
    return (
        profile.join(successful_payments(payments, orders), "customer_id", "left")
        .fillna(0, "successful_payments")
        .select(*CUSTOMER_360_COLUMNS)
    )
