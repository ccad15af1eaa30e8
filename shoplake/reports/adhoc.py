"""Ad hoc SQL over the marts and analyst views."""

from collections.abc import Callable, Mapping
from functools import cache
from typing import Any

from pyspark.sql import DataFrame

from shoplake.errors import MissingTablesError
from shoplake.marts.stored import Marts
from shoplake.reports import views
from shoplake.session import run_concurrently

# Example ad hoc query: failed payments among churned repeat customers, by country.
FAILED_PAYMENTS_BY_COUNTRY = """
WITH failed AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders
    FROM order_ops_overview
    WHERE payment_status = 'failed'
    GROUP BY customer_id
)
SELECT
    country,
    count(*) AS customers,
    CAST(sum(CAST(lifetime_value AS decimal(20, 2))) AS double) AS lifetime_value,
    coalesce(sum(failed.orders), 0) AS failed_orders
FROM customer_360 LEFT JOIN failed USING (customer_id)
WHERE churn_label = :label AND total_orders >= :min_orders
GROUP BY country
"""


def named_views(marts: Marts) -> dict[str, Callable[[], DataFrame]]:
    """Return DataFrame builders for the marts and analyst views, keyed by SQL view name."""
    read_raw = cache(marts.raw)
    return {
        "customer_360": marts.customer_360,
        "customer_behavior": marts.customer_behavior,
        "churn_training_dataset": marts.churn_training_dataset,
        "product_performance": marts.product_performance,
        "customer_summary": lambda: views.customer_summary(
            read_raw("customers"), read_raw("orders"), read_raw("events")
        ),
        "product_sales_view": lambda: views.product_sales(
            read_raw("products"), read_raw("order_items")
        ),
        "order_ops_overview": lambda: views.order_ops_overview(
            read_raw("orders"), read_raw("payments"), read_raw("shipments"), skewed=True
        ),
    }


def run_sql(
    marts: Marts, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register the marts and analyst views as temp views, which reads no rows, and run a query.

    A view with missing source tables is dropped, so it never serves stale data from an earlier
    call. Spark binds ``:name`` parameters as values instead of interpolating them into the SQL.
    """
    builders = named_views(marts)

    def register_view(name: str) -> None:
        try:
            builders[name]().createOrReplaceTempView(name)
        except MissingTablesError:
            marts.spark.catalog.dropTempView(name)

    run_concurrently(marts.spark, register_view, builders)
    return marts.spark.sql(statement, args=dict(parameters or {}))
