"""A quality classifier using regularised quadratic discriminant analysis over text statistics.

Each class is modelled as a Gaussian over ``text_statistics``. Following Friedman, "Regularized
discriminant analysis" (1989), its covariance is shrunk towards the pooled covariance and then
towards a diagonal matrix. A text's score is the sigmoid of the difference between its two
log-densities.

Fitting scans every labelled row and collects only per-class sums to the driver. Scoring does not
shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.documents import Columns, map_texts, with_computed_column
from shoplake.llm.text_statistics import STATISTICS, text_statistics
from shoplake.llm.texts import Texts
from shoplake.operators.joins import join_aggregate

MIN_QUALITY_SCORE = 0.3

# Keeps the covariance matrix invertible when a feature is constant.
MIN_VARIANCE = 1e-6


class Gaussian(NamedTuple):
    """A class-conditional density with the inverse Cholesky factor of its covariance precomputed."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Factorise the covariance and compute the log weight from the prior and determinant."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)`` for each row, up to an additive constant."""
        squared_mahalanobis = (((features - self.mean) @ self.whitening.T) ** 2).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional densities for low-quality (label 0) and high-quality (label 1) texts."""

    poor: Gaussian
    good: Gaussian

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        features = text_statistics(texts)
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, a value from 0 to 1 computed only from the full ``text``.

        Returns one row per input row. A null text is scored as an empty string.
        """
        return with_computed_column(
            docs, "text", lambda: self.probabilities, "score double"
        )

    def accepted(
        self, docs: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Return the rows whose text scores at least ``min_score``, unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.filter(F.col("score") >= min_score).select("row.*")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
) -> QualityModel:
    """Fit the model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage``
    is the weight of the overall feature variances. Null ids, other label values and ids with
    conflicting labels are excluded. Labels are deduplicated, but documents are not. If either class
    is missing, every text gets the same score: the positive label rate with add-one smoothing.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter(F.col("label") == F.col("highest"))
    )
    features = map_texts(
        docs.select("doc_id", "text"),
        _extract_features,
        "doc_id long, statistics array<double>",
    )
    examples = join_aggregate(features, valid_labels, "doc_id")
    examples = examples.selectExpr("label", "array_prepend(statistics, 1D) AS x")
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    row_idx, col_idx = np.triu_indices_from(moments[0])
    sum_exprs = ", ".join(
        f"sum(x[{i}] * x[{j}])" for i, j in zip(row_idx, col_idx, strict=True)
    )
    for label, totals in (
        examples.groupBy("label").agg(F.expr(f"array({sum_exprs})")).collect()
    ):
        moments[label, row_idx, col_idx] = moments[label, col_idx, row_idx] = totals
    return model_from_moments(moments, pooling, shrinkage)


def model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build the model from per-class sums of ``outer(x, x)``, where ``x = [1, *features]``."""
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        standard_normal = np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
        return QualityModel(*(Gaussian.of(*standard_normal, prior) for prior in priors))
    means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = _mean_and_covariance(moments.sum(axis=0))[1].diagonal()
    ridge = np.diag(shrinkage * variances + MIN_VARIANCE)
    blended = [
        (1 - pooling) * covariance + pooling * pooled for covariance in covariances
    ]
    regularised = [(1 - shrinkage) * covariance + ridge for covariance in blended]
    return QualityModel(*map(Gaussian.of, means, regularised, priors))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _extract_features(batch: pa.RecordBatch) -> Columns:
    offsets = np.arange(len(batch) + 1) * len(STATISTICS)
    features = Texts(text_statistics(batch["text"]).ravel(), offsets)
    return {"doc_id": batch["doc_id"], "statistics": features.to_lists()}
