"""Marts computed on demand from a data directory, without persisting intermediate tables."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.defaults import SNAPSHOT_DATE
from shoplake.functions.temporal import timestamp_of
from shoplake.marts import behavior, customers, products
from shoplake.marts.staging import stage_table
from shoplake.sources.parquet import read_dataset
from shoplake.sources.schemas import RAW_PREFIX

_ACTIVITY_TIME_COLUMNS = {
    "orders": "order_date",
    "events": "event_ts",
    "support_tickets": "created_at",
}


@dataclass(frozen=True)
class LiveMarts:
    """Lazily evaluated marts, so Spark can prune the columns and joins a query does not use.

    By default the snapshot date is only the reference date for recency. With ``rewound``, orders,
    events and tickets are also filtered to before that date, giving a point-in-time view.
    """

    spark: SparkSession = field(repr=False)
    data_dir: str
    snapshot_date: date = SNAPSHOT_DATE
    rewound: bool = False

    def raw(self, table: str) -> DataFrame:
        """Read a raw source table, applying the point-in-time filter if ``rewound`` is set."""
        df = read_dataset(self.spark, self.data_dir, RAW_PREFIX + table)
        if self.rewound and table in _ACTIVITY_TIME_COLUMNS:
            df = df.filter(
                F.col(_ACTIVITY_TIME_COLUMNS[table]) < timestamp_of(self.snapshot_date)
            )
        return df

    def staged(self, table: str) -> DataFrame:
        """Read a source table and conform it to its staging schema."""
        return stage_table(table, self.raw(table))

    def customer_stats(self) -> DataFrame:
        """Return the ``customer_360`` columns that depend only on customers and orders."""
        return customers.customer_stats(
            self.staged("customers"), self.staged("orders"), self.snapshot_date
        )

    def churn_profile(self) -> DataFrame:
        """Return ``customer_360`` without the payment data."""
        return customers.churn_profile(
            self.customer_stats(),
            self.staged("support_tickets"),
            self.customer_behavior(),
        )

    def customer_360(self) -> DataFrame:
        """Return the main customer mart."""
        return customers.customer_360(
            self.staged("customers"),
            self.staged("orders"),
            self.staged("payments"),
            self.staged("support_tickets"),
            self.customer_behavior(),
            self.snapshot_date,
        )

    def customer_behavior(self) -> DataFrame:
        """Return the engagement mart."""
        return behavior.customer_behavior(self.staged("events"), self.snapshot_date)

    def churn_training_dataset(self) -> DataFrame:
        """Return the training mart."""
        return customers.churn_training_dataset(self.churn_profile())

    def product_performance(self) -> DataFrame:
        """Return the product mart."""
        return products.product_performance(
            self.staged("products"), self.staged("order_items"), self.snapshot_date
        )

    def training_datasets_since(self, earlier_date: date) -> DataFrame:
        """Return the training mart plus its snapshot as of ``earlier_date``, flagged ``rewound``.

        Both snapshots are computed together on the composite key (``customer_id``, ``rewound``),
        so each table is read and shuffled only once.
        """

        def explode_snapshots(table: str) -> DataFrame:
            time_col = _ACTIVITY_TIME_COLUMNS.get(table)
            before_cutoff = (
                F.col(time_col) < timestamp_of(earlier_date)
                if time_col
                else F.lit(True)
            )
            rewound_flag = F.explode(
                F.when(before_cutoff, F.lit([False, True])).otherwise(F.lit([False]))
            )
            df = self.staged(table).withColumn("rewound", rewound_flag)
            return df.withColumn("customer_id", F.struct("customer_id", "rewound"))

        stats = customers.customer_stats(
            explode_snapshots("customers"),
            explode_snapshots("orders"),
            self.snapshot_date,
        )
        rewound_with_orders = F.col("rewound") & (F.col("total_orders") > 0)
        offset_days = F.when(
            rewound_with_orders, (self.snapshot_date - earlier_date).days
        ).otherwise(0)
        profile = customers.churn_profile(
            stats.withColumn(
                "days_since_last_order", F.col("days_since_last_order") - offset_days
            ),
            explode_snapshots("support_tickets"),
            behavior.compute_engagement(explode_snapshots("events")),
        )
        dataset = customers.churn_training_dataset(profile)
        return dataset.select("customer_id.*", *dataset.columns[1:])
