"""Data quality constraints and expectation suites for the raw tables and marts."""

from shoplake.quality.constraints import (
    AcceptedValues,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Unique,
)
from shoplake.quality.expectations import (
    ExpectBetween,
    ExpectInSet,
    ExpectNotNull,
    ExpectationSuite,
)
from shoplake.sources.schemas import RAW_PREFIX, SHOP_TABLES

ORDER_STATUSES = ("completed", "returned", "pending")
BINARY_VALUES = (0, 1)

# Source database constraints, applied to the raw tables.
PRIMARY_KEYS = tuple(
    PrimaryKey(RAW_PREFIX + table, next(iter(columns)))
    for table, columns in SHOP_TABLES.items()
)
ACCEPTED_VALUES_CONSTRAINTS = (
    AcceptedValues("raw_orders", "status", ORDER_STATUSES),
    AcceptedValues(
        "raw_payments", "payment_status", ("captured", "failed", "refunded")
    ),
    AcceptedValues(
        "raw_shipments",
        "shipment_status",
        ("pending", "shipped", "delivered", "returned"),
    ),
    AcceptedValues("raw_support_tickets", "priority", ("low", "medium", "high")),
    AcceptedValues("raw_support_tickets", "status", ("open", "resolved")),
)
FOREIGN_KEYS = (
    ForeignKey("raw_orders", "customer_id", "raw_customers"),
    ForeignKey("raw_order_items", "order_id", "raw_orders"),
    ForeignKey("raw_order_items", "product_id", "raw_products"),
    ForeignKey("raw_events", "customer_id", "raw_customers"),
    ForeignKey("raw_payments", "order_id", "raw_orders"),
    ForeignKey("raw_shipments", "order_id", "raw_orders"),
    ForeignKey("raw_support_tickets", "customer_id", "raw_customers"),
)
SOURCE_CONSTRAINTS = (
    *PRIMARY_KEYS,
    Unique("raw_customers", "email"),
    *ACCEPTED_VALUES_CONSTRAINTS,
    *FOREIGN_KEYS,
)

# Raw columns that the marts or the model depend on, although they are nullable in the source.
NOT_NULL_COLUMNS = {
    "raw_customers": ("age",),
    "raw_orders": ("customer_id", "order_date", "status", "total_amount"),
    "raw_order_items": ("product_id", "quantity", "unit_price"),
    "raw_events": ("customer_id", "event_type"),
}

# Columns where duplicates should be investigated, even if the source allows them.
SOFT_UNIQUE_CONSTRAINTS = (
    Unique("raw_customers", "email"),
    Unique("raw_payments", "order_id"),
    Unique("raw_shipments", "order_id"),
    Unique("order_changes", "change_seq"),
)

# Blocking tests that must pass before anything is published from the marts.
MART_TESTS = (
    NotNull("customer_360", "customer_id"),
    Unique("customer_360", "customer_id"),
    NotNull("customer_360", "total_orders"),
    NotNull("customer_360", "lifetime_value"),
    AcceptedValues("customer_360", "churn_label", BINARY_VALUES),
)

_MART_EXPECTATIONS = (
    ExpectNotNull("customer_id"),
    ExpectBetween("total_orders", low=0),
    ExpectBetween("lifetime_value", low=0),
    ExpectInSet("churn_label", BINARY_VALUES),
)
MART_SUITES = {
    "customer_360": ExpectationSuite(
        "customer_360_suite", _MART_EXPECTATIONS, ("customer_id",)
    ),
    "churn_training_dataset": ExpectationSuite(
        "churn_training_suite", _MART_EXPECTATIONS, ("customer_id",)
    ),
}

RAW_SUITE = ExpectationSuite(
    "raw_suite",
    (
        ExpectNotNull("customer_id"),
        ExpectBetween("total_amount", low=0),
        ExpectBetween("quantity", low=1),
        ExpectBetween("score", low=0, high=1),
        ExpectInSet("status", ORDER_STATUSES),
        ExpectInSet("outcome", BINARY_VALUES),
    ),
)
