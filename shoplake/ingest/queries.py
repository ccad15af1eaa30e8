"""Ingestion and export queries. The raw tables in ``data_dir`` represent the shop database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shoplake.ingest.changes import apply_changes
from shoplake.ingest.cursor import sync_by_cursor
from shoplake.ingest.orders import (
    ORDER_COLUMNS,
    ORDER_KEY,
    merge_order_changes,
    get_or_create_orders_table,
    read_orders_with_tracking_column,
)
from shoplake.operators import rows as row_operators
from shoplake.operators.rows import with_constant_columns, union_all
from shoplake.session import run_concurrently
from shoplake.sources import catalog
from shoplake.sources.catalog import Namespace
from shoplake.sources.csv import read_snapshot, write_snapshot
from shoplake.sources.lake import RAW_NAMESPACE, Lake
from shoplake.sources.parquet import LandedFiles, read_dataset
from shoplake.sources.schemas import RAW_PREFIX, SHOP_TABLES, to_ddl


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each shop table."""
    return row_operators.table_row_counts(_read_shop_tables(spark, data_dir))


def apply_order_changes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Merge CDC inserts, updates and deletes into the orders table and return its rows."""
    orders = get_or_create_orders_table(Lake(spark, lake_dir), data_dir)
    merge_order_changes(orders, read_dataset(spark, data_dir, "order_changes"))
    return orders.read().select(*ORDER_COLUMNS)


def sync_orders_by_cursor(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Upsert each day's new and updated orders using a timestamp cursor and return the table."""
    upserts_df = (
        read_dataset(spark, data_dir, "order_changes")
        .filter(F.col("change_type").isin("insert", "update"))
        .select(*ORDER_COLUMNS, "changed_at", "change_seq", "sync_date")
    )
    orders = get_or_create_orders_table(Lake(spark, lake_dir), data_dir)
    sync_by_cursor(
        orders, upserts_df, ORDER_KEY, "changed_at", tie_break=["change_seq"]
    )
    return read_orders_with_tracking_column(orders, "changed_at", "timestamp_ntz")


def evolve_order_schema(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Append new orders to an append-only order log, evolving its schema to add a column."""
    order_log = Lake(spark, lake_dir).raw.table("order_log")
    if not order_log.exists():
        order_log.replace(read_dataset(spark, data_dir, "raw_orders"))
    inserts_df = (
        read_dataset(spark, data_dir, "order_changes")
        .filter(F.col("change_type") == "insert")
        .select("change_seq", *ORDER_COLUMNS, "sales_channel")
        .distinct()
    )
    order_log.append(inserts_df.drop("change_seq"))
    return order_log.read()


def export_customer_snapshot(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Export customers and products as CSV snapshots, then read back the customer snapshot."""
    snapshot_dir = Lake(spark, lake_dir).snapshots

    def export_table(name: str) -> None:
        write_snapshot(
            read_dataset(spark, data_dir, RAW_PREFIX + name), snapshot_dir, name
        )

    run_concurrently(spark, export_table, ["customers", "products"])
    return read_snapshot(
        snapshot_dir, "customers/*.csv", to_ddl(SHOP_TABLES["customers"])
    )


def _read_shop_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_dataset(spark, data_dir, RAW_PREFIX + name) for name in SHOP_TABLES
    }


def _profile_table(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count("*").alias("row_count"),
        sum(F.count("*") - F.count(name) for name in df.columns).alias("null_cells"),
        F.min(df.columns[0]).alias("min_id"),
        F.max(df.columns[0]).alias("max_id"),
    )
