"""Refresh the customer mart from order changes between full builds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.temporal import timestamp_of
from shoplake.ingest.orders import merge_order_changes
from shoplake.marts.customers import LABEL, refresh_customer_360
from shoplake.marts.staging import stage_table
from shoplake.plans.build import run_mart_tests
from shoplake.sources.lake import Lake
from shoplake.sources.table import Table

PREVIOUS_LABELS_TABLE = "previous_churn_labels"


def refresh_customer_mart(
    lake: Lake,
    orders_table: Table,
    changes_df: DataFrame,
    payments_df: DataFrame,
    snapshot_date: date,
) -> DataFrame:
    """Merge the changes into the stored orders, then update and test the stored ``customer_360``.

    Returns the refreshed mart with each customer's ``previous_churn_label``. Recency changes for
    every customer, so all order measures are recomputed. Previous labels are saved before the mart
    advances to the new snapshot date and retained while it has that date, so retries are safe.
    """
    mart_table, labels_table = map(
        lake.analytics.table, ("customer_360", PREVIOUS_LABELS_TABLE)
    )
    previous_df = mart_table.read()
    snapshot_ts = timestamp_of(snapshot_date)

    def is_at_snapshot(table: Table) -> bool:
        return (
            not table.read()
            .limit(1)
            .filter(F.col("event_timestamp") == snapshot_ts)
            .isEmpty()
        )

    if not (
        labels_table.exists()
        and is_at_snapshot(labels_table)
        and is_at_snapshot(mart_table)
    ):
        labels_df = previous_df.select(
            "customer_id", F.col(LABEL).alias("previous_churn_label")
        )
        labels_table.replace(labels_df.withColumn("event_timestamp", snapshot_ts))
    merge_order_changes(orders_table, changes_df)
    orders_df = stage_table("orders", orders_table.read())
    refreshed_df = mart_table.replace(
        refresh_customer_360(previous_df, orders_df, payments_df, snapshot_date)
    )
    run_mart_tests(lake)
    return refreshed_df.join(labels_table.read().drop("event_timestamp"), "customer_id")
