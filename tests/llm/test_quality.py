"""Tests for the quality classifier: numerical correctness, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplake.llm import queries
from shoplake.llm.quality import MIN_VARIANCE, fit_quality_model
from shoplake.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_corpus,
    edge_case_documents,
    random_text,
)
from tests.support import to_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    scored_df = queries.quality_classifier(spark, sample_dir)
    labels_df = queries.read_table(spark, sample_dir, "labels")
    pairs = to_sorted_tuples(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [predicted == label for actual, predicted in pairs if actual == label]
            )
            > 0.95
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels_df = queries.read_table(spark, small_dir, "labels")
    flipped_label = F.when(queries.held_out(5), 1 - labels_df.quality).otherwise(
        labels_df.quality
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = queries.read_texts(spark, small_dir)
    baseline_model, flipped_model = (
        queries.quality_model(spark, docs_df, d) for d in (small_dir, str(tmp_path))
    )
    assert baseline_model.poor.mean == pytest.approx(flipped_model.poor.mean)


def test_scores_are_the_posteriors_of_two_gaussians(spark):
    # Odd-numbered IDs are synthetic low-quality texts: the same vocabulary with "!!" added.
    texts = [
        random_text(n, 20 + 3 * n).replace(" ", "!! ", n % 2 * 3) for n in range(60)
    ]
    labels = [(n, 1 - n % 2) for n in range(60)]
    ignored_labels = [
        (0, 1),
        (None, 0),
        (1, None),
        (2, 7),
        (9004, 0),
        (9004, 1),
        (12345, 1),
    ]
    docs_df = create_corpus(spark, [*enumerate(texts), *edge_case_documents()])
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels + ignored_labels, LABELS_SCHEMA), 0, 0
    )

    features = text_statistics(pa.array(texts))
    for gaussian, class_features in (
        (model.good, features[::2]),
        (model.poor, features[1::2]),
    ):
        covariance = np.cov(class_features.T, bias=True) + MIN_VARIANCE * np.eye(
            class_features.shape[1]
        )
        centred = features - class_features.mean(axis=0)
        distances = (centred * np.linalg.solve(covariance, centred.T).T).sum(axis=1)
        expected = np.log(0.5) - (distances + np.linalg.slogdet(covariance)[1]) / 2
        assert gaussian.log_density(features) == pytest.approx(expected, rel=1e-6)

    scored_df = model.score(docs_df.withColumn("Score", F.lit("old")))
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == docs_df.count() and all(0 <= score <= 1 for score in scores)
    assert model.accepted(docs_df).count() == sum(score >= 0.3 for score in scores)
    assert_extra_columns_preserved(scored_df)
    assert_extra_columns_preserved(model.accepted(docs_df))


def test_text_statistics_are_independent_of_batching():
    texts = pa.array([text for _, text in edge_case_documents()])
    unbatched = np.vstack(
        [text_statistics(texts[n : n + 1]) for n in range(len(texts))]
    )
    assert np.isfinite(unbatched).all() and (text_statistics(texts) == unbatched).all()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(9002, 1), (9004, 1)], 0.75)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = create_corpus(spark, edge_case_documents())
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert all(
        row.score == pytest.approx(score) for row in model.score(docs_df).collect()
    )
    assert model.score(create_corpus(spark, [])).count() == 0
