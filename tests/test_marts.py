"""Tests for marts and analyst views, using a dataset small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from shoplake.errors import SchemaError
from shoplake.marts import queries
from shoplake.marts.customers import ChurnRule
from shoplake.marts.live import LiveMarts
from shoplake.marts.staging import stage_table
from shoplake.reports import adhoc
from shoplake.reports import queries as reports
from tests.support import index_by_key, make_data_dir, to_sorted_tuples


def make_order(
    order_id: int, customer_id: int, order_date: datetime, status: str, amount: str
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": order_date,
        "status": status,
        "total_amount": Decimal(amount),
    }


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> LiveMarts:
    """Customer 1 is a repeat buyer, 2 ordered only after the snapshot date, and 3 has no orders."""
    old_event_ts = datetime(2020, 1, 1)
    events = [
        (1, "add_to_cart"),
        (1, "checkout"),
        (1, "checkout"),
        (1, "support_ticket"),
    ]
    events += [(2, "checkout"), (None, "page_view")]
    data_dir = make_data_dir(
        tmp_path_factory.mktemp("shop"),
        # Customer names are fictional.
        raw_customers=[
            {
                "customer_id": 1,
                "first_name": "Ilo",
                "last_name": "Venn",
                "country": "North",
            },
            {"customer_id": 2, "first_name": "Oru", "country": "North"},
            {"customer_id": 3},
        ],
        raw_orders=[
            make_order(1, 1, datetime(2024, 1, 5), "completed", "10.10"),
            make_order(2, 1, datetime(2024, 2, 1), "completed", "20.21"),
            make_order(3, 1, datetime(2024, 2, 10), "returned", "99.00"),
            make_order(4, 1, datetime(2024, 2, 28, 23, 59), "Completed", "99.00"),
            make_order(5, 2, datetime(2024, 3, 2), "pending", "5.00"),
        ],
        raw_payments=[
            {
                "payment_id": payment_id,
                "order_id": order_id,
                "payment_status": "captured",
            }
            for payment_id, order_id in enumerate((1, 1, 404))
        ],
        raw_events=[
            {
                "event_id": event_id,
                "customer_id": customer_id,
                "event_type": event_type,
                "event_ts": old_event_ts,
            }
            for event_id, (customer_id, event_type) in enumerate(events)
        ],
        raw_products=[{"product_id": 1, "unit_price": Decimal(50)}, {"product_id": 2}],
        raw_order_items=[
            {
                "item_id": 1,
                "product_id": 1,
                "quantity": 3,
                "unit_price": Decimal("1.10"),
            },
            {"item_id": 2, "product_id": 1, "quantity": 2},
        ],
    )
    return LiveMarts(spark, data_dir)


def test_churn_label_at_threshold_boundaries(spark):
    cases = [
        (35, 1, 1 / 4, 0),
        (36, 0, 0.0, 1),
        (-1, 2, 0.0, 1),
        (0, 0, 3 / 10, 1),
        (None, None, None, 1),
        (0, None, None, 0),
    ]
    schema = "days_since_last_order int, support_tickets int, return_rate double, expected int"
    df = spark.createDataFrame(cases, schema)
    assert df.filter(ChurnRule().label() != df.expected).isEmpty()
    assert (
        df.filter(ChurnRule(max_inactive_days=36).label() != df.expected).count() == 1
    )


def test_spend_uses_completed_orders_while_count_and_recency_use_all_orders(shop):
    customer = index_by_key(shop.customer_360(), "customer_id")[1]
    assert (customer.lifetime_value, customer.avg_order_value) == (30.31, 15.155)
    assert (customer.total_orders, customer.days_since_last_order) == (4, 2)
    assert (
        customer.return_rate,
        customer.successful_payments,
        customer.churn_label,
    ) == (0.25, 2, 0)


def test_recency_can_be_negative_and_customers_without_orders_are_churned(shop):
    actual = to_sorted_tuples(
        shop.customer_360(), "customer_id", "days_since_last_order", "churn_label"
    )
    assert actual[1:] == [(2, -1, 0), (3, 999, 1)]


def test_behavior_counts_full_history_and_checkout_rate_can_exceed_one(shop):
    actual = to_sorted_tuples(
        shop.customer_behavior(), "customer_id", "checkout_events_30d", "checkout_rate"
    )
    assert actual == [(None, 0, 0.0), (1, 2, 2.0), (2, 1, 0.0)]


def test_support_tickets_count_events_in_behavior_and_ticket_rows_in_customer_360(shop):
    assert index_by_key(shop.customer_behavior(), "customer_id")[1].support_tickets == 1
    assert index_by_key(shop.customer_360(), "customer_id")[1].support_tickets == 0


def test_point_in_time_marts_use_only_rows_strictly_before_snapshot_date(shop):
    as_of_marts = LiveMarts(shop.spark, shop.data_dir, date(2024, 2, 1), rewound=True)
    customer = index_by_key(as_of_marts.churn_training_dataset(), "customer_id")[1]
    assert (customer.total_orders, customer.days_since_last_order) == (1, 27)


def test_new_snapshot_date_overwrites_stored_mart(shop, lake):
    for snapshot_date in (date(2024, 3, 1), date(2024, 6, 1)):
        queries.customer_360(
            shop.spark,
            shop.data_dir,
            lake_dir=lake.root.path,
            snapshot_date=snapshot_date,
        )
    stored_df = shop.spark.table("analytics.customer_360")
    assert (
        to_sorted_tuples(stored_df, "event_timestamp", "churn_label")
        == [(datetime(2024, 6, 1), 1)] * 3
    )


def test_unsold_product_has_zeros_in_mart_and_nulls_in_view(shop):
    columns = ("product_id", "times_ordered", "units_sold", "revenue")
    view_df = reports.product_sales_view(shop.spark, shop.data_dir)
    assert to_sorted_tuples(shop.product_performance(), *columns) == [
        (1, 2, 5, 3.3),
        (2, 0, 0, 0.0),
    ]
    assert to_sorted_tuples(view_df, *columns) == [
        (1, 2, 5, Decimal("3.30")),
        (2, 0, None, None),
    ]


def test_customer_summary_has_join_fan_out_unless_corrected(shop):
    columns = ("customer_id", "full_name", "total_spend", "support_tickets")
    inflated = to_sorted_tuples(
        reports.customer_summary(shop.spark, shop.data_dir), *columns
    )
    corrected = to_sorted_tuples(
        reports.customer_summary_corrected(shop.spark, shop.data_dir), *columns
    )
    assert inflated[0] == (1, "Ilo Venn", 4 * Decimal("30.31"), 4)
    assert corrected[0] == (1, "Ilo Venn", Decimal("30.31"), 1)
    assert inflated[1:] == corrected[1:] == [(2, None, 0, 0), (3, None, 0, 0)]


def test_ltv_by_country_sorts_by_mean_descending_and_rounds_half_up(shop):
    actual = [
        tuple(row)
        for row in reports.ltv_by_country(shop.spark, shop.data_dir).collect()
    ]
    assert actual == [
        ("North", 2, 15.155, Decimal("15.16")),
        (None, 1, 0.0, Decimal("0.00")),
    ]


def test_run_sql_exposes_all_marts_and_views_and_binds_parameters_as_literals(shop):
    for view_name in adhoc.named_views(shop):
        assert not adhoc.run_sql(shop, f"SELECT * FROM {view_name.upper()}").isEmpty()
    statement = "WITH c AS (SELECT * FROM customer_360) SELECT 1 FROM c WHERE country = :country"
    assert adhoc.run_sql(shop, statement, {"country": "North"}).count() == 2
    assert adhoc.run_sql(shop, statement, {"country": "x' OR '1' = '1"}).count() == 0


def test_staging_fails_on_missing_source_column(shop):
    with pytest.raises(SchemaError, match="orders lacks the columns: status"):
        stage_table("orders", shop.raw("orders").drop("status"))
