"""Read-only report queries over a data directory.

When ``lake_dir`` is provided, a report reads the marts stored there instead of recomputing them.
"""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shoplake.defaults import SNAPSHOT_DATE
from shoplake.marts.customers import LABEL
from shoplake.marts.live import LiveMarts
from shoplake.marts.stored import open_marts
from shoplake.reports import adhoc, breakdowns, rankings, views
from shoplake.sources.parquet import read_dataset


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source database's customer summary, with spend and tickets inflated by fan-out."""
    read_raw = LiveMarts(spark, data_dir).raw
    return views.customer_summary(
        read_raw("customers"), read_raw("orders"), read_raw("events")
    )


def customer_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer summary without join fan-out, counting each order and event once."""
    read_raw = LiveMarts(spark, data_dir).raw
    return views.customer_summary(
        read_raw("customers"), read_raw("orders"), read_raw("events"), fan_out=False
    )


def product_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source database's product sales view, with exact revenue and nulls if unsold."""
    read_raw = LiveMarts(spark, data_dir).raw
    return views.product_sales(read_raw("products"), read_raw("order_items"))


def order_ops_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with the status of each of its payments and shipments."""
    read_raw = LiveMarts(spark, data_dir).raw
    return views.order_ops_overview(
        read_raw("orders"), read_raw("payments"), read_raw("shipments")
    )


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and total amount per status."""
    return breakdowns.orders_by_status(LiveMarts(spark, data_dir).raw("orders"))


def ltv_by_country(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return the customer count and mean lifetime value per country, highest mean first."""
    return breakdowns.ltv_by_country(
        open_marts(spark, data_dir, lake_dir).customer_stats()
    )


def label_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Count customers per churn label to check the class balance before training."""
    training_df = open_marts(
        spark, data_dir, lake_dir, snapshot_date
    ).churn_training_dataset()
    return breakdowns.label_distribution(training_df, LABEL)


def value_at_risk_by_country(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Sum the lifetime value of customers whose latest score predicts churn, per country."""
    return breakdowns.value_at_risk_by_country(
        open_marts(spark, data_dir, lake_dir).customer_stats(),
        read_dataset(spark, data_dir, "prediction_log"),
    )


def top_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    k: int = 20,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return the top ``k`` customers by lifetime value, with their churn labels."""
    marts = open_marts(spark, data_dir, lake_dir, snapshot_date)
    return rankings.top_customers(marts.churn_profile(), k)


def top_products(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by revenue."""
    return rankings.top_products(
        open_marts(spark, data_dir, lake_dir).product_performance(), k
    )


def top_orders(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` order operations rows by amount, with payment and shipment status."""
    read_raw = LiveMarts(spark, data_dir).raw
    return rankings.top_orders(
        read_raw("orders"), read_raw("payments"), read_raw("shipments"), k
    )


def adhoc_sql_report(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    statement: str = adhoc.FAILED_PAYMENTS_BY_COUNTRY,
    parameters: Mapping[str, Any] | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Run ad hoc SQL over the marts and views. Defaults to churned customers' failed payments."""
    if parameters is None:
        parameters = {"label": 1, "min_orders": 3}
    marts = open_marts(spark, data_dir, lake_dir, snapshot_date)
    return adhoc.run_sql(marts, statement, parameters)
