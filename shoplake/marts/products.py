"""The product mart."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import from_cents, to_cents
from shoplake.functions.temporal import timestamp_of

SALES_TOTAL_COLUMNS = ("times_ordered", "units_sold", "revenue_cents")


def sales_aggregates() -> list[Column]:
    """Return the order line aggregates. Revenue uses the price charged, not the catalogue price."""
    # Use a decimal because even a single line total in cents can overflow 64 bits.
    line_total_cents = F.col("quantity").cast("decimal(10,0)") * to_cents(
        F.col("unit_price")
    )
    return [
        F.count("*").alias("times_ordered"),
        F.sum("quantity").alias("units_sold"),
        F.sum(line_total_cents).alias("revenue_cents"),
    ]


def with_revenue(totals: DataFrame) -> DataFrame:
    """Fill null ``sales_aggregates`` totals with 0 and convert ``revenue_cents`` to ``revenue``."""
    return (
        totals.fillna(0, list(SALES_TOTAL_COLUMNS))
        .withColumn("revenue", from_cents(F.col("revenue_cents")))
        .drop("revenue_cents")
    )


def product_performance(
    products: DataFrame, items: DataFrame, snapshot_date: date
) -> DataFrame:
    """Compute order line count, units and revenue for every product, regardless of order status."""
    sales = items.groupBy("product_id").agg(*sales_aggregates())
    mart = with_revenue(products.join(sales, "product_id", "left"))
    return mart.withColumn("event_timestamp", timestamp_of(snapshot_date))
