"""Tests for classifier metrics (against pairwise AUC and MLlib) and for the runs table."""

import math
import random
from datetime import datetime

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from shoplake.ml.evaluation import evaluate
from shoplake.ml.runs import RunMetadata, rank_runs, record_run_metrics
from shoplake.sources.schemas import DATASETS, to_ddl
from tests.support import index_by_key, to_sorted_tuples


def test_metrics_match_pairwise_auc_and_mllib(spark):
    rng = random.Random(2)
    scores = [round(rng.random(), rng.choice((1, 6))) for _ in range(600)]
    data = [(score, float(rng.random() < score)) for score in scores]
    df = spark.createDataFrame(data, "score double, outcome double")
    metrics = evaluate(df).first()

    positives, negatives = (
        [s for s, outcome in data if outcome == label] for label in (1, 0)
    )
    concordance = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
    assert metrics.auc == pytest.approx(sum(concordance) / len(concordance), abs=1e-12)

    df = df.withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    binary_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="outcome", numBins=0
    )
    multiclass_evaluator = MulticlassClassificationEvaluator(
        labelCol="outcome", metricLabel=1
    )
    assert metrics.auc == pytest.approx(binary_evaluator.evaluate(df))
    assert metrics.accuracy == pytest.approx(
        multiclass_evaluator.setMetricName("accuracy").evaluate(df)
    )
    assert metrics.f1_score == pytest.approx(
        multiclass_evaluator.setMetricName("fMeasureByLabel").evaluate(df)
    )


def test_evaluate_handles_runs_with_one_class_or_no_valid_rows(spark):
    data = [("negatives", 0.5, 0), ("unusable", math.nan, 1), ("unusable", 0.9, -1)]
    df = spark.createDataFrame(data, "run string, score double, outcome int")
    assert to_sorted_tuples(
        evaluate(df, ["run"]), "run", "skipped", "accuracy", "f1_score", "auc"
    ) == [
        ("negatives", 0, 1.0, 0.0, None),
        ("unusable", 2, None, 0.0, None),
    ]


def test_runs_table_upsert_preserves_earlier_runs_and_metadata(spark, lake):
    def make_prediction_log(run_name: str, positive_score: float):
        rows = [
            (outcome, "x", run_name, 1, datetime(2024, 1, 1), score, outcome)
            for outcome, score in enumerate((0.5, positive_score))
        ]
        return spark.createDataFrame(rows, to_ddl(DATASETS["prediction_log"]))

    record_run_metrics(
        lake,
        make_prediction_log("first", 0.1),
        [RunMetadata("x", "first", {"trees": 20}, {"by": "a"})],
    )
    record_run_metrics(lake, make_prediction_log("second", 0.5))
    runs = index_by_key(
        rank_runs(record_run_metrics(lake, make_prediction_log("first", 0.9))),
        "run_name",
    )
    assert [(runs[name].auc, runs[name].place) for name in sorted(runs)] == [
        (1.0, 1),
        (0.5, 2),
    ]
    assert (runs["first"].parameters, runs["first"].tags) == (
        {"trees": "20"},
        {"by": "a"},
    )
