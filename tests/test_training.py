"""Tests for model training, persistence and scoring: holdout accuracy and save/load consistency."""

from datetime import date

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoplake.errors import BuildError, SchemaError, UnknownModelError
from shoplake.marts.customers import CHURN_RULE, LABEL, MODEL_FEATURES
from shoplake.marts.live import LiveMarts
from shoplake.ml import queries
from shoplake.ml.evaluation import evaluate
from shoplake.ml.model import PROBABILITY_COLUMN, ChurnModel, ForestConfig
from shoplake.ml.registry import ModelRegistry
from shoplake.ml.requests import named_features
from shoplake.ml.runs import TrainingLog
from shoplake.ml.training import read_scored_dataset, load_or_train_model
from tests.support import index_by_key, to_sorted_tuples

SCORE_COLUMNS = ("customer_id", "prediction", PROBABILITY_COLUMN)


@pytest.fixture(scope="module")
def dataset(spark, sample_dir):
    return LiveMarts(spark, sample_dir).churn_training_dataset()


def get_matching_fraction(df, condition) -> float:
    return df.agg(F.avg(condition.cast("int"))).first()[0]


def test_scores_valid_customers_and_rejects_null_features(trained_lake, dataset):
    columns = ("customer_id", *MODEL_FEATURES, LABEL)
    rejected_df = trained_lake.ml.table("rejected_customers").read()
    assert to_sorted_tuples(
        read_scored_dataset(trained_lake), *columns
    ) == to_sorted_tuples(dataset.dropna(), *columns)
    assert (
        to_sorted_tuples(rejected_df)
        == to_sorted_tuples(dataset.filter("age IS NULL"), *columns)
        != []
    )


def test_training_log_records_metrics_parameters_and_tags(trained_lake):
    holdout_df = read_scored_dataset(trained_lake).filter("split = 'test'")
    accuracy = get_matching_fraction(holdout_df, F.col("prediction") == F.col(LABEL))
    (run,) = TrainingLog(trained_lake).runs().collect()
    assert run.metrics["accuracy"] == pytest.approx(accuracy)
    assert run.metrics["test_rows"] == holdout_df.count()
    assert min(accuracy, run.metrics["auc"]) >= 0.9
    assert (run.parameters["num_trees"], run.parameters["max_depth"]) == ("20", "5")
    assert run.tags["model_version"] == "v1"


def test_loaded_model_reproduces_original_scores(trained_lake, dataset):
    model = ModelRegistry(trained_lake.models).load("v1")
    assert model.features == list(MODEL_FEATURES)
    assert model.forest == ForestConfig(20, 5, 42)
    scored_df = model.score(dataset.select(*reversed(dataset.columns)))
    exported_df = read_scored_dataset(trained_lake)
    assert to_sorted_tuples(
        scored_df.filter("scored"), *SCORE_COLUMNS
    ) == to_sorted_tuples(exported_df, *SCORE_COLUMNS)
    assert set(
        to_sorted_tuples(scored_df.filter("NOT scored"), "age", *SCORE_COLUMNS[1:])
    ) == {(None, None, None)}


def test_training_is_independent_of_partitioning(trained_lake, lake, dataset):
    scored_df = (
        load_or_train_model(lake, dataset.repartition(3, "age"))
        .score(dataset)
        .filter("scored")
    )
    assert to_sorted_tuples(scored_df, *SCORE_COLUMNS) == to_sorted_tuples(
        read_scored_dataset(trained_lake), *SCORE_COLUMNS
    )


def test_registers_logged_model_as_new_version(trained_lake):
    registry = ModelRegistry(trained_lake.models)
    (run,) = TrainingLog(trained_lake).runs().collect()
    registry.serve("fallback", run.model_path, MODEL_FEATURES)
    assert registry.versions() == ["fallback", "v1"]
    assert registry.load("fallback").pipeline.uid == registry.load("v1").pipeline.uid


def test_unknown_version_or_missing_feature_raises(trained_lake, dataset):
    registry = ModelRegistry(trained_lake.models)
    with pytest.raises(UnknownModelError, match="no version 'v9'"):
        registry.load("v9")
    with pytest.raises(SchemaError, match="return_rate"):
        registry.load("v1").score(dataset.drop("return_rate"))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_predicts_that_class_with_probability_one(spark, label):
    features = dict.fromkeys(("customer_id", *MODEL_FEATURES), F.col("id"))
    df = spark.range(20).withColumns({**features, LABEL: F.lit(label)})
    df.observe(Observation(), F.count("*")).collect()
    assert set(to_sorted_tuples(ChurnModel.fit(df).score(df), *SCORE_COLUMNS[1:])) == {
        (label, label)
    }


def test_training_on_empty_dataset_raises(dataset):
    with pytest.raises(BuildError, match="no customer"):
        ChurnModel.fit(dataset.limit(0))


def test_saved_model_scores_current_customers_accurately(spark, sample_dir, dataset):
    scored_df = queries.batch_score_saved_model(spark, sample_dir)
    expected_df = dataset.select(
        "customer_id", F.lit("v1"), LABEL, F.col("age").isNotNull()
    )
    assert to_sorted_tuples(scored_df.drop(*SCORE_COLUMNS[1:])) == to_sorted_tuples(
        expected_df
    )
    assert get_matching_fraction(scored_df, F.col("prediction") == F.col(LABEL)) >= 0.9


def test_point_in_time_model_predicts_future_churn(spark, sample_dir, dataset):
    scored_df = queries.train_point_in_time_model(spark, sample_dir)
    snapshot_df = LiveMarts(
        spark, sample_dir, date(2024, 1, 1), rewound=True
    ).churn_training_dataset()
    features = ("customer_id", *MODEL_FEATURES)
    assert to_sorted_tuples(scored_df, *features) == to_sorted_tuples(
        snapshot_df.dropna(), *features
    )
    assert to_sorted_tuples(scored_df, "customer_id", LABEL) == to_sorted_tuples(
        dataset.dropna(), "customer_id", LABEL
    )
    holdout_df = (
        scored_df.filter("split = 'test'")
        .select(PROBABILITY_COLUMN, LABEL)
        .toDF("score", "outcome")
    )
    assert evaluate(holdout_df).first().auc >= 0.6


def test_forest_comparison_logs_both_runs_and_selects_highest_auc(
    spark, sample_dir, lake
):
    comparison_df = queries.compare_forest_sizes(
        spark, sample_dir, lake_dir=lake.root.path
    )
    small, large = map(index_by_key(comparison_df, "num_trees").get, (20, 50))
    assert small.test_rows == large.test_rows
    assert (small.is_best, large.is_best) == (
        small.auc >= large.auc,
        large.auc > small.auc,
    )
    assert all(
        min(run.accuracy, run.auc, run.f1_score) >= 0.9 for run in (small, large)
    )
    logged_runs = TrainingLog(lake).runs().collect()
    assert sorted(run.parameters["num_trees"] for run in logged_runs) == ["20", "50"]
    assert len({run.model_path for run in logged_runs}) == 2


def test_inference_predictions_mostly_match_churn_rule(spark, sample_dir, trained_lake):
    scored_df = queries.score_inference_requests(
        spark, sample_dir, lake_dir=trained_lake.root.path
    )
    features_df = scored_df.withColumns(named_features(MODEL_FEATURES))
    assert (
        get_matching_fraction(features_df, F.col("prediction") == CHURN_RULE.label())
        >= 0.85
    )
    outcomes_df = scored_df.selectExpr(
        "is_valid", "prediction IS NULL", "error IS NULL"
    ).distinct()
    assert to_sorted_tuples(outcomes_df) == [(False, True, False), (True, False, True)]
