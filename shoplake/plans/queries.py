"""Query entry points that run the scheduled jobs against a data directory.

Each query first prepares its job's upstream dependencies, so it can run standalone.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.defaults import SNAPSHOT_DATE
from shoplake.ingest.orders import get_or_create_orders_table
from shoplake.marts.customers import (
    LABEL,
    ORDER_MEASURES,
    churn_profile,
    churn_training_dataset,
)
from shoplake.marts.live import LiveMarts
from shoplake.ml.runs import TrainingLog
from shoplake.ml.training import SCORED_DATASET, train_and_score
from shoplake.plans.build import build_and_test
from shoplake.plans.daily import run_daily, summarize_outputs
from shoplake.plans.monitor import monitor
from shoplake.plans.publish import publish_and_train, retrain
from shoplake.plans.refresh import refresh_customer_mart
from shoplake.scratch import checkpointed
from shoplake.session import run_concurrently
from shoplake.sources.csv import has_snapshot
from shoplake.sources.lake import Lake
from shoplake.sources.parquet import LandedFiles, read_dataset

REFRESH_DATE = date(2024, 3, 10)


def daily_retail_run(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Run the full daily job and return the row count of each dataset it maintains."""
    lake = Lake(spark, lake_dir)
    run_daily(lake, LandedFiles(spark, data_dir), snapshot_date)
    return summarize_outputs(lake)


def build_and_test_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Rebuild all staging tables and marts, run the blocking tests, and report on each."""
    return build_and_test(
        Lake(spark, lake_dir), LandedFiles(spark, data_dir), snapshot_date
    )


def publish_features_and_train(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the feature views, train and score the churn model, and return the logged run."""
    lake = Lake(spark, lake_dir)
    live_marts = LiveMarts(spark, data_dir, snapshot_date)
    stats_df, behavior_df = run_concurrently(
        spark,
        checkpointed,
        [live_marts.customer_stats(), live_marts.customer_behavior()],
    )
    profile_df = churn_profile(
        stats_df, live_marts.staged("support_tickets"), behavior_df
    )
    marts = {
        # The job only needs the customer_360 columns derived from customers and orders.
        "customer_360": stats_df,
        "customer_behavior": behavior_df,
        "product_performance": live_marts.product_performance(),
        "churn_training_dataset": churn_training_dataset(profile_df),
    }
    run = publish_and_train(lake, marts=marts)

    parameters = F.col("parameters")
    metrics = F.col("metrics")
    count_metrics = ("usable_rows", "rejected_rows", "train_rows", "test_rows")
    run_log_df = TrainingLog(lake).run(run.run_id)
    return run_log_df.select(
        *(
            parameters[name].cast("int").alias(name)
            for name in ("num_trees", "max_depth")
        ),
        *(metrics[name].cast("bigint").alias(name) for name in count_metrics),
        *(metrics[name].alias(name) for name in ("accuracy", "auc")),
    )


def retrain_stratified_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Retrain a 50-tree random forest on a stratified split and return per-label metrics."""
    lake = Lake(spark, lake_dir)
    training_df = LiveMarts(spark, data_dir, snapshot_date).churn_training_dataset()
    lake.analytics.table("churn_training_dataset").replace(training_df)
    return retrain(lake).per_label()


def monitor_scored_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Report feature, label and prediction drift between older and newer scored customers."""
    lake = Lake(spark, lake_dir)
    if not has_snapshot(lake.snapshots, SCORED_DATASET):
        train_and_score(
            lake, LiveMarts(spark, data_dir, snapshot_date).churn_training_dataset()
        )
    return monitor(lake)


def refresh_marts_from_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
    refresh_date: date = REFRESH_DATE,
) -> DataFrame:
    """Refresh the customer mart from the order change feed and return old and new churn labels."""
    lake = Lake(spark, lake_dir)
    live_marts = LiveMarts(spark, data_dir, snapshot_date)
    mart_table = lake.analytics.table("customer_360")
    if not mart_table.exists():
        mart_table.replace(live_marts.customer_360())
    changes_df = read_dataset(spark, data_dir, "order_changes")
    refreshed_df = refresh_customer_mart(
        lake,
        get_or_create_orders_table(lake, data_dir),
        changes_df,
        live_marts.staged("payments"),
        refresh_date,
    )
    return refreshed_df.select(
        "customer_id",
        *ORDER_MEASURES,
        "successful_payments",
        LABEL,
        "previous_churn_label",
    )
