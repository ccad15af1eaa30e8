"""Read-only profiling and drift queries over a data directory."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.defaults import SNAPSHOT_DATE
from shoplake.functions.numeric import clip_upper, is_finite, nan_to_null
from shoplake.marts.customers import LABEL, MODEL_FEATURES
from shoplake.marts.live import LiveMarts
from shoplake.marts.stored import open_marts
from shoplake.ml import requests
from shoplake.ml.evaluation import DECISION_THRESHOLD
from shoplake.ml.runs import RUN_KEY, deduplicate_predictions
from shoplake.monitoring import batches, drift, profiling, sketches
from shoplake.monitoring.batches import BATCH_COLUMN
from shoplake.monitoring.distributions import (
    bin_counts,
    count_categorical_values,
    count_numeric_values,
    compute_bucket_shares,
)
from shoplake.operators.joins import lookup_join
from shoplake.operators.rows import union_all
from shoplake.scratch import checkpointed
from shoplake.sources.parquet import read_dataset

# Exclusive end dates of the baseline period for shop activity and for logged predictions.
ACTIVITY_CUTOFF = date(2024, 1, 1)
PREDICTION_CUTOFF = date(2024, 2, 1)

SUMMARIZED_TABLES = ("raw_orders", "raw_events", "order_changes", "prediction_log")
PROFILED_COLUMNS = {
    "raw_customers": ("age", "country"),
    "raw_orders": ("total_amount", "status"),
    "raw_order_items": ("quantity", "unit_price"),
    "raw_events": ("event_type",),
}
SKETCHED_COLUMNS = {
    "raw_orders": ("total_amount",),
    "raw_order_items": ("unit_price",),
    "raw_payments": ("amount",),
    "prediction_log": ("score",),
}


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, missing cells and duplicates of the large tables.

    The ID column is excluded so that a row submitted twice is detected as a duplicate.
    """
    tables = {name: read_dataset(spark, data_dir, name) for name in SUMMARIZED_TABLES}
    return profiling.summarize_tables(
        {name: df.drop(df.columns[0]) for name, df in tables.items()}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact missing rate, cardinality, mode, quartiles, mean and stddev of key columns."""
    return profiling.column_profile(
        _read_selected_columns(spark, data_dir, PROFILED_COLUMNS)
    )


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the largest numeric columns in one pass, estimating distinct counts and quartiles."""
    return sketches.approximate_profile(
        _read_selected_columns(spark, data_dir, SKETCHED_COLUMNS)
    )


def split_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the logged predictions chronologically into baseline and current halves."""
    log_df = read_dataset(spark, data_dir, "prediction_log")
    predictions_df = checkpointed(deduplicate_predictions(log_df, "scored_at", "score"))
    raw_score = F.col("score")
    score = F.when(batches.in_baseline(), nan_to_null(raw_score)).otherwise(
        clip_upper(raw_score, 1.0)
    )
    return batches.split_by_position(
        predictions_df, ["scored_at", "prediction_id"]
    ).select("prediction_id", "row_position", BATCH_COLUMN, score.alias("score"))


def compare_distributions(
    spark: SparkSession, data_dir: str, *, cutoff: date = ACTIVITY_CUTOFF
) -> DataFrame:
    """Compare order amount, status, buyer age and country distributions before and after a date."""
    read_raw = LiveMarts(spark, data_dir).raw
    orders_df = batches.split_by_time(read_raw("orders"), "order_date", cutoff)
    buyers_df = _join_activity_counts(orders_df, read_raw("customers"))
    numeric_counts = [
        count_numeric_values(orders_df, ["total_amount"]),
        count_numeric_values(buyers_df, ["age"], "count"),
    ]
    categorical_counts = [
        count_categorical_values(orders_df, ["status"]),
        count_categorical_values(buyers_df, ["country"], "count"),
    ]
    return compute_bucket_shares(
        union_all([bin_counts(union_all(numeric_counts)), *categorical_counts])
    )


def ks_drift(
    spark: SparkSession, data_dir: str, *, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Run a KS test on each model feature, comparing older and newer customers."""
    training_df = checkpointed(
        LiveMarts(spark, data_dir, snapshot_date).churn_training_dataset()
    )
    batches_df = batches.split_by_position(training_df, ["customer_id"])
    return drift.kolmogorov_smirnov(count_numeric_values(batches_df, MODEL_FEATURES))


def wasserstein_drift(
    spark: SparkSession, data_dir: str, *, cutoff: date = ACTIVITY_CUTOFF
) -> DataFrame:
    """Measure drift in order amounts, item quantities and unit prices since the cutoff."""
    read_raw = LiveMarts(spark, data_dir).raw
    orders_df = batches.split_by_time(read_raw("orders"), "order_date", cutoff)
    order_items_df = lookup_join(
        read_raw("order_items"), orders_df, "order_id", "inner"
    )
    counts = [
        count_numeric_values(orders_df, ["total_amount"]),
        count_numeric_values(order_items_df, ["quantity", "unit_price"]),
    ]
    return drift.wasserstein(union_all(counts))


def chi_square_drift(
    spark: SparkSession, data_dir: str, *, cutoff: date = ACTIVITY_CUTOFF
) -> DataFrame:
    """Test for drift in the distributions of payment methods, payment statuses and carriers."""
    read_raw = LiveMarts(spark, data_dir).raw
    payments_df = batches.split_by_time(read_raw("payments"), "paid_at", cutoff)
    shipments_df = batches.split_by_time(read_raw("shipments"), "shipped_at", cutoff)
    counts = [
        count_categorical_values(payments_df, ["payment_method", "payment_status"]),
        count_categorical_values(shipments_df, ["carrier"]),
    ]
    return drift.chi_square(union_all(counts))


def jensen_shannon_drift(
    spark: SparkSession, data_dir: str, *, cutoff: date = ACTIVITY_CUTOFF
) -> DataFrame:
    """Measure drift in event types and event-weighted customer attributes since the cutoff."""
    read_raw = LiveMarts(spark, data_dir).raw
    events_df = batches.split_by_time(read_raw("events"), "event_ts", cutoff)
    visitors_df = _join_activity_counts(events_df, read_raw("customers"))
    counts = [
        count_categorical_values(events_df, ["event_type"]),
        count_categorical_values(visitors_df, ["country", "is_premium"], "count"),
    ]
    return drift.jensen_shannon(union_all(counts))


def proportion_drift(
    spark: SparkSession, data_dir: str, *, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Test whether each model run's predicted and observed churn rates have changed."""
    log_df = read_dataset(spark, data_dir, "prediction_log")
    predictions_df = deduplicate_predictions(
        log_df, *RUN_KEY, "scored_at", "score", "outcome"
    )
    score, outcome = F.col("score"), F.col("outcome")
    flags = {
        "prediction": F.when(is_finite(score), score > DECISION_THRESHOLD),
        "outcome": F.when(outcome.isin(0, 1), outcome == 1),
    }
    batches_df = batches.split_by_time(predictions_df, "scored_at", cutoff).withColumns(
        flags
    )
    return drift.run_proportion_z_test(batches_df, list(flags), by=RUN_KEY)


def snapshot_drift_report(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_date: date = ACTIVITY_CUTOFF,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Report feature and label drift between the baseline and current training mart snapshots."""
    snapshots_df = LiveMarts(spark, data_dir, snapshot_date).training_datasets_since(
        baseline_date
    )
    batches_df = batches.split_by_condition(snapshots_df, F.col("rewound"))
    return drift.build_drift_report(
        count_numeric_values(batches_df, [*MODEL_FEATURES, LABEL])
    )


def serving_feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Report feature drift between the training data and inference requests."""
    training_df = open_marts(
        spark, data_dir, lake_dir, snapshot_date
    ).churn_training_dataset()
    decoded_df = requests.decode_requests(
        read_dataset(spark, data_dir, "inference_requests")
    )
    serving_df = decoded_df.withColumns(requests.named_features(MODEL_FEATURES))
    batches_df = batches.union_batches(
        training_df.select(*MODEL_FEATURES), serving_df.select(*MODEL_FEATURES)
    )
    return drift.build_drift_report(count_numeric_values(batches_df, MODEL_FEATURES))


def daily_score_drift_approx(
    spark: SparkSession, data_dir: str, *, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Estimate daily score drift for each model run against that run's baseline."""
    log_df = read_dataset(spark, data_dir, "prediction_log")
    scores_df = deduplicate_predictions(log_df, *RUN_KEY, "scored_at", "score")
    daily_drift_df = sketches.estimate_daily_drift(
        scores_df, "score", "scored_at", RUN_KEY, cutoff
    )
    return daily_drift_df.withColumnRenamed("day", "score_date")


def _read_selected_columns(
    spark: SparkSession, data_dir: str, columns_by_table: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    return {
        name: read_dataset(spark, data_dir, name).select(*columns_by_table[name])
        for name in columns_by_table
    }


def _join_activity_counts(activity_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Inner-join customers to their activity ``count`` per batch.

    Aggregating first avoids join skew, since even a hot key contributes at most two rows.
    """
    return (
        activity_df.groupBy("customer_id", BATCH_COLUMN)
        .count()
        .join(customers_df, "customer_id")
    )
