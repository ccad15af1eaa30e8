"""Binary classification metrics, computed for any number of runs at once.

The input needs ``score`` and ``outcome`` columns. A row is valid if its score is finite and its
outcome is 0 or 1; other rows are counted as skipped. Class 1 (churn) is the positive class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import is_finite, ratio_or_zero
from shoplake.operators.ordering import with_running_totals
from shoplake.scratch import checkpointed

# A score above this predicts churn.
DECISION_THRESHOLD = 0.5


def classification_metrics(
    predictions: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, skipped count, accuracy and positive-class F1 per group."""
    return (
        _count_outcomes_by_score(predictions, group_by)
        .groupBy(*group_by)
        .agg(*_threshold_metrics())
    )


def evaluate(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``classification_metrics`` plus ``positives``, ``negatives`` and the exact ``auc``.

    ROC AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counting as
    half. It is derived from a running count of negatives over the distinct scores, which avoids
    materializing pairs or binning scores. It is null if only one class is present.
    """
    score_counts_df = checkpointed(
        _count_outcomes_by_score(predictions, group_by)
        .groupBy(*group_by, "score")
        .agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives", "skipped"))
        )
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = F.col("negatives_so_far") - negatives / 2
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        with_running_totals(
            score_counts_df,
            {"negatives_so_far": negatives},
            ["score"],
            group_by=group_by,
        )
        .groupBy(*group_by)
        .agg(
            *_threshold_metrics(),
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.try_divide(F.sum(positives * negatives_below), pair_count).alias("auc"),
        )
    )


def _count_outcomes_by_score(
    predictions: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    score, outcome = F.col("score"), F.col("outcome")
    is_valid = is_finite(score) & outcome.isin(0, 1)
    return predictions.select(
        *group_by,
        F.when(is_valid, score).alias("score"),
        F.when(is_valid & (outcome == 1), 1).otherwise(0).alias("positives"),
        F.when(is_valid & (outcome == 0), 1).otherwise(0).alias("negatives"),
        F.when(is_valid, 0).otherwise(1).alias("skipped"),
    )


def _threshold_metrics() -> list[Column]:
    predicted_positive = F.col("score") > DECISION_THRESHOLD

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(count_col))))

    tp = sum_if(predicted_positive, "positives")
    fp = sum_if(predicted_positive, "negatives")
    fn = sum_if(~predicted_positive, "positives")
    tn = sum_if(~predicted_positive, "negatives")
    return [
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        fn.alias("false_negatives"),
        tn.alias("true_negatives"),
        F.zeroifnull(F.sum("skipped")).alias("skipped"),
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    ]
