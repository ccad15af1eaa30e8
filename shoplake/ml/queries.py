"""Splitting, training, scoring and evaluation queries over a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.defaults import SEED, SNAPSHOT_DATE
from shoplake.marts.customers import LABEL, MODEL_FEATURES
from shoplake.marts.live import LiveMarts
from shoplake.ml import evaluation, requests, runs, training
from shoplake.ml.model import (
    PROBABILITY_COLUMN,
    ChurnModel,
    ForestConfig,
    build_feature_assembler,
    has_all_features,
)
from shoplake.ml.registry import MODEL_NAME, MODEL_VERSION, ModelRegistry
from shoplake.ml.runs import RUN_KEY, RunMetadata
from shoplake.ml.training import TrainingSet
from shoplake.operators import splits
from shoplake.operators.rows import create_literal_df
from shoplake.scratch import checkpointed
from shoplake.sources.lake import Lake
from shoplake.sources.parquet import read_dataset, write_sorted

EARLIER_MODEL_NAME = "churn_month_old"
EARLIER_TRAINING_DATE = date(2024, 2, 1)
EARLY_FEATURES_DATE = date(2024, 1, 1)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    seed: int = SEED,
) -> DataFrame:
    """Reproducibly assign each training mart customer to the test set with 30% probability."""
    labels = _build_training_dataset(spark, data_dir, snapshot_date).select(
        "customer_id", LABEL
    )
    return splits.random_split(labels, "customer_id", seed=seed)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    seed: int = SEED,
) -> DataFrame:
    """Assign exactly 30% of each class to the test set, preserving the class balance."""
    labels = checkpointed(
        _build_training_dataset(spark, data_dir, snapshot_date).select(
            "customer_id", LABEL
        )
    )
    return splits.stratified_split(labels, "customer_id", LABEL, seed=seed)


def assemble_features(
    spark: SparkSession, data_dir: str, *, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the assembled feature vector and label for each customer with complete features."""
    valid_df = _build_training_dataset(spark, data_dir, snapshot_date).filter(
        has_all_features()
    )
    return (
        build_feature_assembler()
        .transform(valid_df)
        .select(
            "customer_id",
            vector_to_array(F.col("features")).alias("features"),
            F.col(LABEL).cast("double"),
        )
    )


def export_sorted_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Export the training mart sorted by customer id, and return it with each row's position."""
    dataset = checkpointed(
        _build_training_dataset(spark, data_dir, snapshot_date).drop("event_timestamp")
    )
    export_dir = Lake(spark, lake_dir).exports / "churn_training_dataset"
    return write_sorted(dataset, "customer_id", export_dir.path)


def train_and_score_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Train and save the churn model for serving, and return every customer's exported score."""
    lake = Lake(spark, lake_dir)
    training.train_and_score(
        lake, _build_training_dataset(spark, data_dir, snapshot_date), name=model_name
    )
    return training.read_scored_dataset(lake)


def batch_score_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
    model_name: str = EARLIER_MODEL_NAME,
    version: str = MODEL_VERSION,
    trained_on: date = EARLIER_TRAINING_DATE,
) -> DataFrame:
    """Score the current customers with a saved model version, and overwrite the scores table.

    If no model is registered under ``model_name``, one is first trained on the data as of
    ``trained_on``. It uses a separate name so that the daily job does not overwrite it.
    """
    lake = Lake(spark, lake_dir)
    registry = ModelRegistry(lake.models, model_name)
    if not registry.versions():
        historical_df = LiveMarts(
            spark, data_dir, trained_on, rewound=True
        ).churn_training_dataset()
        registry.save(
            ChurnModel.fit(checkpointed(historical_df.filter(has_all_features()))),
            MODEL_VERSION,
        )
    scores = (
        registry.load(version)
        .score(_build_training_dataset(spark, data_dir, snapshot_date))
        .withColumn("model_version", F.lit(version))
        .select(
            "customer_id",
            "model_version",
            LABEL,
            "scored",
            "prediction",
            PROBABILITY_COLUMN,
        )
    )
    return lake.ml.table("customer_scores").replace(scores)


def train_point_in_time_model(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
    features_date: date = EARLY_FEATURES_DATE,
) -> DataFrame:
    """Train on features from well before the label date, and return every customer's score.

    The label is derived from three features, so using features from the same date causes target
    leakage. The logged metrics only reflect predictive performance when the features are earlier.
    """
    lake = Lake(spark, lake_dir)
    historical_df = LiveMarts(
        spark, data_dir, features_date, rewound=True
    ).churn_training_dataset()
    labels = _build_training_dataset(spark, data_dir, snapshot_date).select(
        "customer_id", LABEL
    )
    training_set = TrainingSet.prepare(
        lake, historical_df.drop(LABEL).join(labels, "customer_id")
    )
    scored_df = training.train(lake, training_set, "point_in_time_forest").scored
    features = [F.col(name).cast("double") for name in MODEL_FEATURES]
    return scored_df.select(
        "customer_id", *features, LABEL, "split", PROBABILITY_COLUMN
    )


def compare_forest_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
    sizes: Sequence[int] = (20, 50),
) -> DataFrame:
    """Train and log a forest of each size on the same split, and flag the best by test AUC."""
    lake = Lake(spark, lake_dir)
    training_set = TrainingSet.prepare(
        lake, _build_training_dataset(spark, data_dir, snapshot_date)
    )
    results = {
        size: training.train(
            lake, training_set, f"forest_of_{size}", ForestConfig(num_trees=size)
        ).metrics
        for size in sorted(sizes)
    }
    # ``max`` returns the first maximum, so ties go to the smaller forest.
    best_size = max(results, key=lambda size: results[size]["auc"] or 0.0)
    metric_names = ("usable_rows", "test_rows", "accuracy", "auc", "f1_score")
    rows = [
        (size, *map(results[size].get, metric_names), size == best_size)
        for size in results
    ]
    return create_literal_df(
        spark,
        rows,
        "num_trees int, usable_rows bigint, test_rows bigint, accuracy double, auc double, "
        "f1_score double, is_best boolean",
    )


def score_inference_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    model_name: str = MODEL_NAME,
    version: str = MODEL_VERSION,
) -> DataFrame:
    """Predict churn for each instance in the logged requests, reporting errors for invalid ones."""
    dataset = _build_training_dataset(spark, data_dir, SNAPSHOT_DATE)
    model = training.load_or_train_model(
        Lake(spark, lake_dir), dataset, version, model_name
    )
    requests_df = read_dataset(spark, data_dir, "inference_requests")
    return requests.score_instances(model, requests_df).drop("received_at")


def run_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and F1 of each model run's logged predictions."""
    return evaluation.classification_metrics(
        _read_logged_outcomes(spark, data_dir), RUN_KEY
    )


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model run's logged predictions."""
    metrics = evaluation.evaluate(_read_logged_outcomes(spark, data_dir), RUN_KEY)
    return metrics.select(*RUN_KEY, "positives", "negatives", "auc")


def compare_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    notes: Sequence[RunMetadata] = (),
) -> DataFrame:
    """Record each model run's metrics in the runs table, and rank the runs of each experiment."""
    prediction_log = read_dataset(spark, data_dir, "prediction_log")
    runs_df = runs.record_run_metrics(Lake(spark, lake_dir), prediction_log, notes)
    return runs.rank_runs(runs_df.drop("parameters", "tags"))


def _build_training_dataset(
    spark: SparkSession, data_dir: str, snapshot_date: date
) -> DataFrame:
    return LiveMarts(spark, data_dir, snapshot_date).churn_training_dataset()


def _read_logged_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    prediction_log = read_dataset(spark, data_dir, "prediction_log")
    return runs.deduplicate_predictions(prediction_log, *RUN_KEY, "score", "outcome")
