"""Top-k rankings. Ties are broken by ascending ID, so results are deterministic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.ordering import top_k, top_k_per_group
from shoplake.scratch import checkpointed


def top_customers(mart_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` customers by lifetime value, with their churn labels."""
    report_df = mart_df.select(
        "customer_id", "country", "total_orders", "lifetime_value", "churn_label"
    )
    return top_k(report_df, [F.desc("lifetime_value"), "customer_id"], k)


def top_products(mart_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` products by revenue."""
    report_df = mart_df.select(
        "product_id", "name", "category", "units_sold", "revenue"
    )
    return top_k(report_df, [F.desc("revenue"), "product_id"], k)


def top_orders(
    orders_df: DataFrame, payments_df: DataFrame, shipments_df: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` rows of the order operations view by descending amount.

    Every order has a row in that view, so only the ``k`` largest orders can appear, each with its
    first ``k`` payments and shipments. Filtering to these first avoids shuffling any full table.
    """
    by_amount = [F.desc_nulls_last("total_amount"), "order_id"]
    top_orders_df = checkpointed(
        orders_df.select("order_id", "status", "total_amount")
        .orderBy(*by_amount)
        .limit(k)
    )

    def get_first_k_statuses(df: DataFrame, status_column: str) -> DataFrame:
        matched_df = df.join(
            F.broadcast(top_orders_df), "order_id", "left_semi"
        ).select("order_id", status_column)
        ranked_df = top_k_per_group(
            matched_df, ["order_id"], [F.asc_nulls_last(status_column)], k
        )
        return F.broadcast(ranked_df.drop("place"))

    report_df = (
        top_orders_df.withColumnRenamed("status", "order_status")
        .join(get_first_k_statuses(payments_df, "payment_status"), "order_id", "left")
        .join(get_first_k_statuses(shipments_df, "shipment_status"), "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "payment_status",
            "shipment_status",
            "total_amount",
        )
    )
    by_status = [
        F.asc_nulls_last("payment_status"),
        F.asc_nulls_last("shipment_status"),
    ]
    return top_k(report_df, [*by_amount, *by_status], k)
