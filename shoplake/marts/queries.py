"""Staging and mart queries over a data directory.

Queries that accept ``lake_dir`` write their tables there, or to a temporary lake if it is omitted.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.defaults import SNAPSHOT_DATE
from shoplake.marts import customers
from shoplake.marts.live import LiveMarts
from shoplake.marts.staging import STAGED_TABLES, STAGING_PREFIX, stage_table
from shoplake.operators.rows import with_constant_columns, union_all
from shoplake.session import run_concurrently
from shoplake.sources.lake import Lake
from shoplake.sources.parquet import LandedFiles


def customer_360(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Build the main mart: each customer's orders, payments, tickets, behaviour and churn label."""
    mart = LiveMarts(spark, data_dir, snapshot_date).customer_360()
    return Lake(spark, lake_dir).analytics.table("customer_360").replace(mart)


def customer_behavior(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Build the engagement mart: all-time event counts and checkout rate per customer id."""
    mart = LiveMarts(spark, data_dir, snapshot_date).customer_behavior()
    return Lake(spark, lake_dir).analytics.table("customer_behavior").replace(mart)


def product_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Build the product mart: order lines, units and revenue per product, including unsold ones."""
    mart = LiveMarts(spark, data_dir, snapshot_date).product_performance()
    return Lake(spark, lake_dir).analytics.table("product_performance").replace(mart)


def churn_training_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Build the training mart: the model's eight features and the churn label per customer."""
    mart = LiveMarts(spark, data_dir, snapshot_date).churn_training_dataset()
    return Lake(spark, lake_dir).analytics.table("churn_training_dataset").replace(mart)


def build_staging_tables(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Build the eight staging tables and return each column's position, type and null count."""
    source = LandedFiles(spark, data_dir)
    analytics = Lake(spark, lake_dir).analytics

    def build_table(table: str) -> DataFrame:
        name = STAGING_PREFIX + table
        staged_df = analytics.table(name).replace(
            stage_table(table, source.read(table))
        )
        return with_constant_columns(_describe_columns(staged_df), table_name=name)

    return union_all(run_concurrently(spark, build_table, STAGED_TABLES))


def order_stats(
    spark: SparkSession, data_dir: str, *, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute order count, spend, recency and return rate per customer id in the orders table."""
    return customers.compute_order_stats(
        LiveMarts(spark, data_dir).staged("orders"), snapshot_date
    )


def successful_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate captured payments per customer id, omitting customers with none."""
    marts = LiveMarts(spark, data_dir)
    return customers.successful_payments(
        marts.staged("payments"), marts.staged("orders")
    )


def ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per customer id in the support tickets table."""
    return customers.count_tickets(LiveMarts(spark, data_dir).staged("support_tickets"))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged customers, unchanged from the raw table."""
    return LiveMarts(spark, data_dir).staged("customers")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged products, with the price cast to double."""
    return LiveMarts(spark, data_dir).staged("products")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders, with the amount cast to double."""
    return LiveMarts(spark, data_dir).staged("orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged order lines, with the price cast to double."""
    return LiveMarts(spark, data_dir).staged("order_items")


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged site events, with the metadata dropped."""
    return LiveMarts(spark, data_dir).staged("events")


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged payments, with the amount cast to double."""
    return LiveMarts(spark, data_dir).staged("payments")


def stg_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged shipments, unchanged from the raw table."""
    return LiveMarts(spark, data_dir).staged("shipments")


def stg_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged support tickets, with ``issue_type`` moved after ``status``."""
    return LiveMarts(spark, data_dir).staged("support_tickets")


def _describe_columns(df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
