"""The source database's analyst views. They read the raw tables, so amounts are exact decimals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.marts.behavior import event_count_aggregates
from shoplake.marts.customers import completed_amount
from shoplake.operators.joins import hot_keys
from shoplake.operators.rows import repeat_rows, union_all

_EXACT_TOTAL_TYPE = "decimal(38,2)"

ORDER_OPS_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "payment_status",
    "shipment_status",
    "total_amount",
    "order_date",
)


def customer_summary(
    customers_df: DataFrame,
    orders_df: DataFrame,
    events_df: DataFrame,
    fan_out: bool = True,
) -> DataFrame:
    """Return each customer's name, order count, completed spend, last order and support events.

    The source view joins each of a customer's orders to each of their events, which inflates spend
    by the event count and support events by the order count. ``fan_out`` reproduces those figures
    by multiplication, avoiding the many-to-many join. Disable it to get the correct totals.
    """
    order_stats_df = orders_df.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum(completed_amount()).alias("spend"),
        F.max("order_date").alias("last_order_date"),
    )
    event_stats_df = events_df.groupBy("customer_id").agg(
        F.count("*").alias("events"), *event_count_aggregates(["support_tickets"])
    )
    spend = F.zeroifnull("spend")
    tickets = F.zeroifnull("support_tickets")
    if fan_out:
        spend = spend * _left_join_row_count("events")
        tickets = tickets * _left_join_row_count("orders")
    return (
        customers_df.join(order_stats_df, "customer_id", "left")
        .join(event_stats_df, "customer_id", "left")
        .select(
            "customer_id",
            F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
            "country",
            "age",
            "is_premium",
            F.zeroifnull("orders").alias("total_orders"),
            spend.cast(_EXACT_TOTAL_TYPE).alias("total_spend"),
            "last_order_date",
            tickets.alias("support_tickets"),
        )
    )


def product_sales(products_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return line count, units and revenue per product. Unlike in the mart, empty sums are null."""
    sales_df = items_df.groupBy("product_id").agg(
        F.count("*").alias("times_ordered"),
        F.sum("quantity").alias("units_sold"),
        F.sum(F.col("quantity") * F.col("unit_price"))
        .cast(_EXACT_TOTAL_TYPE)
        .alias("revenue"),
    )
    return (
        products_df.select("product_id", "name", "category")
        .join(sales_df, "product_id", "left")
        .fillna(0, "times_ordered")
    )


def order_ops_overview(
    orders_df: DataFrame,
    payments_df: DataFrame,
    shipments_df: DataFrame,
    skewed: bool = False,
) -> DataFrame:
    """Return one row per order, payment and shipment, with a null status where there is no match.

    Spark cannot split a skewed key on the right side of a left join. If any order is a hot key,
    payments and shipments are pre-aggregated to counts per status and expanded after the join.
    Setting ``skewed`` forces that plan and skips the skew detection job.
    """

    def join_to_orders(
        payment_status_df: DataFrame, shipment_status_df: DataFrame
    ) -> DataFrame:
        renamed_df = orders_df.withColumnRenamed("status", "order_status")
        return renamed_df.join(payment_status_df, "order_id", "left").join(
            shipment_status_df, "order_id", "left"
        )

    right_side_df = union_all([payments_df, shipments_df]).dropna(subset="order_id")
    if not (skewed or hot_keys(right_side_df, "order_id")):
        return join_to_orders(payments_df, shipments_df).select(*ORDER_OPS_COLUMNS)
    status_counts_df = join_to_orders(
        payments_df.groupBy("order_id", "payment_status").agg(
            F.count("*").alias("payments")
        ),
        shipments_df.groupBy("order_id", "shipment_status").agg(
            F.count("*").alias("shipments")
        ),
    )
    repeat_count = _left_join_row_count("payments") * _left_join_row_count("shipments")
    return repeat_rows(status_counts_df, repeat_count).select(*ORDER_OPS_COLUMNS)


def _left_join_row_count(count_column: str) -> Column:
    """Return the number of rows a left join produces: the match count, or 1 if unmatched."""
    return F.coalesce(F.col(count_column), F.lit(1))
