"""Helpers for the raw orders table, which is updated incrementally between full refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.ingest.changes import merge_changes
from shoplake.sources.lake import Lake
from shoplake.sources.parquet import read_dataset
from shoplake.sources.schemas import SHOP_TABLES
from shoplake.sources.table import Table

ORDER_KEY = ("order_id",)
ORDER_COLUMNS = tuple(SHOP_TABLES["orders"])


def get_or_create_orders_table(lake: Lake, data_dir: str) -> Table:
    """Return the raw orders table, initializing it from ``data_dir`` if it does not exist."""
    table = lake.raw.table("orders")
    if not table.exists():
        table.replace(read_dataset(lake.spark, data_dir, "raw_orders"))
    return table


def merge_order_changes(orders: Table, changes: DataFrame) -> None:
    """Merge a batch of the order change feed into the orders table."""
    merge_changes(orders, changes, ORDER_KEY, ORDER_COLUMNS)


def read_orders_with_tracking_column(
    orders: Table, name: str, data_type: str
) -> DataFrame:
    """Read orders with a change-tracking column, which is null until the first change adds it."""
    df = orders.read()
    tracking_col = (
        F.col(name) if name in df.columns else F.lit(None).cast(data_type).alias(name)
    )
    return df.select(*ORDER_COLUMNS, tracking_col)
