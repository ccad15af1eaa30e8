"""The churn model: a random forest over ordered numeric features."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.defaults import SEED
from shoplake.errors import BuildError
from shoplake.functions.numeric import is_finite
from shoplake.marts.customers import LABEL, MODEL_FEATURES
from shoplake.ml.evaluation import DECISION_THRESHOLD
from shoplake.sources.schemas import require_columns

PROBABILITY_COLUMN = "prediction_probability"

ROWS_PER_TRAINING_TASK = 500_000
MIN_TRAINING_TASKS = 8

# Declaring both classes keeps a probability for label 1 even if no training row has that label.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters."""

    num_trees: int = 20
    max_depth: int = 5
    seed: int = SEED


DAILY_FOREST_CONFIG = ForestConfig()
LARGE_FOREST_CONFIG = ForestConfig(num_trees=50)


def has_all_features(features: Sequence[str] = MODEL_FEATURES) -> Column:
    """Return a null-safe predicate that is true when every feature is non-null and finite."""
    return reduce(
        operator.and_, (is_finite(F.col(name)) for name in features)
    ).eqNullSafe(True)


def build_feature_assembler(
    features: Sequence[str] = MODEL_FEATURES,
) -> VectorAssembler:
    """Build an assembler for the ``features`` vector, in the given order. It fails on nulls."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


@dataclass(frozen=True)
class ChurnModel:
    """A fitted assembler and random forest pipeline. The assembler defines the feature order."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        config: ForestConfig = DAILY_FOREST_CONFIG,
        features: Sequence[str] = MODEL_FEATURES,
        count: int | None = None,
    ) -> "ChurnModel":
        """Fit the model on customers with complete features. ``count`` is the row count, if known.

        Bootstrap sampling depends on partitioning and row order, so the input is repartitioned and
        sorted by ``customer_id`` first. This makes training reproducible on any cluster.
        """
        count = df.count() if count is None else count
        if not count:
            raise BuildError("There is no customer to train the churn model on")
        num_partitions = max(
            MIN_TRAINING_TASKS, math.ceil(count / ROWS_PER_TRAINING_TASK)
        )
        train_df = (
            df.repartition(num_partitions, "customer_id")
            .sortWithinPartitions("customer_id")
            .select(
                *features,
                F.col(LABEL)
                .cast("double")
                .alias("label", metadata=_BINARY_LABEL_METADATA),
            )
        )
        classifier = RandomForestClassifier(
            numTrees=config.num_trees, maxDepth=config.max_depth, seed=config.seed
        )
        pipeline_model = Pipeline(
            stages=[build_feature_assembler(features), classifier]
        ).fit(train_df)
        # Copy to drop the training summary, which holds the session and is not always serializable.
        return cls(pipeline_model.copy())

    @property
    def features(self) -> list[str]:
        """The feature columns, in the order expected in inference requests."""
        return self.pipeline.stages[0].getInputCols()

    @property
    def forest(self) -> ForestConfig:
        """The hyperparameters read from the fitted forest."""
        forest_model = self.pipeline.stages[-1]
        return ForestConfig(
            forest_model.getNumTrees, forest_model.getMaxDepth(), forest_model.getSeed()
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``scored``, ``prediction`` and ``prediction_probability`` to a batch or stream.

        Rows with a missing feature value are kept, with ``scored`` false and null predictions. A
        missing feature column raises an error.
        """
        require_columns(df, self.features, "The input of the churn model")
        is_complete = has_all_features(self.features)
        filled_features = [
            F.when(is_complete, F.col(name).cast("double")).otherwise(0.0).alias(name)
            for name in self.features
        ]
        input_df = df.select(
            F.struct("*").alias("row"), is_complete.alias("scored"), *filled_features
        )
        probability = F.when(F.col("scored"), vector_to_array(F.col("probability"))[1])
        return (
            self.pipeline.transform(input_df)
            .withColumn(PROBABILITY_COLUMN, probability)
            .withColumn(
                "prediction",
                (F.col(PROBABILITY_COLUMN) > DECISION_THRESHOLD).cast("double"),
            )
            .select("row.*", "scored", "prediction", PROBABILITY_COLUMN)
        )
