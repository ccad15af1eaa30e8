"""Streaming queries. Each processes the files in a data directory and returns its target table.

Rerunning with the same ``lake_dir`` resumes from the checkpoint and processes only new files. If
``every`` is set (e.g. "1 minute"), the query keeps running and polls at that trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.ingest.changes import LAST_CHANGE_SEQ_COLUMN
from shoplake.ingest.orders import (
    get_or_create_orders_table,
    read_orders_with_tracking_column,
)
from shoplake.marts.live import LiveMarts
from shoplake.ml.registry import MODEL_NAME, MODEL_VERSION
from shoplake.ml.training import load_or_train_model
from shoplake.sources.lake import Lake
from shoplake.sources.parquet import stream_dataset
from shoplake.sources.table import Table
from shoplake.streaming import jobs
from shoplake.streaming.sinks import append_to


def stream_ingest_events(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each new file of site events to the raw table exactly once."""
    events = stream_dataset(spark, data_dir, "raw_events", files_per_batch)
    table = Lake(spark, lake_dir).raw.table("events")
    return _await_and_read(append_to(table, events, every), table)


def stream_apply_order_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply the CDC feed to the raw orders and return each with its last change sequence number."""
    changes = stream_dataset(spark, data_dir, "order_changes", files_per_batch)
    orders = get_or_create_orders_table(Lake(spark, lake_dir), data_dir)
    jobs.maintain_orders(changes, orders, every).awaitTermination()
    return read_orders_with_tracking_column(orders, LAST_CHANGE_SEQ_COLUMN, "bigint")


def stream_customer_behavior(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the engagement mart incrementally from events instead of rebuilding it daily."""
    events = stream_dataset(spark, data_dir, "raw_events", files_per_batch)
    table = Lake(spark, lake_dir).analytics.table("customer_behavior_live")
    return _await_and_read(jobs.maintain_engagement(events, table, every), table)


def stream_materialize_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Materialize each customer's latest churn score to the online table."""
    predictions = stream_dataset(spark, data_dir, "prediction_log", files_per_batch)
    table = Lake(spark, lake_dir).online.table("churn_scores")
    return _await_and_read(
        jobs.maintain_latest_scores(predictions, table, every), table
    )


def stream_score_checkouts(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    model_name: str = MODEL_NAME,
    version: str = MODEL_VERSION,
) -> DataFrame:
    """Score customers at checkout using the stored training mart and a saved model."""
    lake = Lake(spark, lake_dir)
    mart = lake.analytics.table("churn_training_dataset")
    if not mart.exists():
        mart.replace(LiveMarts(spark, data_dir).churn_training_dataset())
    features = mart.read()
    scores = lake.ml.table("checkout_customer_scores")
    jobs.store_customer_scores(
        features, load_or_train_model(lake, features, version, model_name), scores
    )
    events = stream_dataset(spark, data_dir, "raw_events", files_per_batch)
    table = lake.ml.table("checkout_scores")
    return _await_and_read(jobs.score_checkouts(events, scores, table, every), table)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    model_name: str = MODEL_NAME,
    version: str = MODEL_VERSION,
) -> DataFrame:
    """Serve each incoming inference request exactly once using a saved model."""
    lake = Lake(spark, lake_dir)
    dataset = LiveMarts(spark, data_dir).churn_training_dataset()
    model = load_or_train_model(lake, dataset, version, model_name)
    requests = stream_dataset(spark, data_dir, "inference_requests", files_per_batch)
    table = lake.ml.table("responses")
    return _await_and_read(
        jobs.serve_inference_requests(requests, model, table, every), table
    )


def _await_and_read(query: StreamingQuery, table: Table) -> DataFrame:
    query.awaitTermination()
    table.refresh()
    return table.read()
