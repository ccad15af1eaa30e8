"""Training pipeline: split the data, fit and evaluate a model, save it and log the run."""

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.marts.customers import LABEL, MODEL_FEATURES
from shoplake.ml.evaluation import evaluate
from shoplake.ml.model import (
    DAILY_FOREST_CONFIG,
    PROBABILITY_COLUMN,
    ChurnModel,
    ForestConfig,
    has_all_features,
)
from shoplake.ml.registry import MODEL_NAME, MODEL_VERSION, ModelRegistry
from shoplake.ml.runs import RunMetadata, TrainingLog
from shoplake.operators.rows import union_all
from shoplake.operators.splits import TEST, TRAIN, random_split, stratified_split
from shoplake.scratch import checkpointed
from shoplake.session import run_actions_concurrently
from shoplake.sources.csv import read_snapshot, write_snapshot
from shoplake.sources.lake import Lake
from shoplake.sources.schemas import conform, to_ddl

EXPERIMENT = "customer_churn"
REJECTED_TABLE = "rejected_customers"

SCORED_DATASET = "scored_dataset"
SCORED_COLUMNS = {
    "customer_id": "bigint",
    **dict.fromkeys((*MODEL_FEATURES, LABEL), "double"),
    "split": "string",
    "prediction": "double",
    PROBABILITY_COLUMN: "double",
}


@dataclass(frozen=True)
class TrainingSet:
    """Customers with complete features, their train/test ``split`` and the row counts."""

    rows: DataFrame
    stratified: bool
    counts: Mapping[str, int]

    @classmethod
    def prepare(
        cls, lake: Lake, dataset: DataFrame, stratified: bool = False
    ) -> "TrainingSet":
        """Split a training mart, writing customers with missing features to ``REJECTED_TABLE``."""
        dataset = checkpointed(dataset.select("customer_id", *MODEL_FEATURES, LABEL))
        valid_df = dataset.filter(has_all_features())
        rejected_df = dataset.filter(~has_all_features())
        if stratified:
            split_df = checkpointed(stratified_split(valid_df, "customer_id", LABEL))
        else:
            split_df = random_split(valid_df, "customer_id")
        counts_df = union_all([split_df, rejected_df]).agg(
            F.count("split").alias("usable_rows"),
            F.count_if(F.col("split").isNull()).alias("rejected_rows"),
            F.count_if(F.col("split") == TRAIN).alias("train_rows"),
            F.count_if(F.col("split") == TEST).alias("test_rows"),
        )
        counts, _ = run_actions_concurrently(
            lake.spark,
            counts_df.first,
            lambda: lake.ml.table(REJECTED_TABLE).replace(rejected_df),
        )
        return cls(split_df, stratified, counts.asDict())

    def side(self, split: str) -> DataFrame:
        """Return the rows in the given split (train or test)."""
        return self.rows.filter(F.col("split") == split)


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model, its scores for all valid customers and the logged run details."""

    run_id: str
    scored: DataFrame
    model: ChurnModel
    model_path: str
    metrics: Mapping[str, float | None]

    def per_label(self) -> DataFrame:
        """Count train, test and correctly predicted test rows per label, and add run metrics."""
        is_test = F.col("split") == TEST
        return self.scored.groupBy(LABEL).agg(
            F.count_if(~is_test).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            F.count_if(is_test & (F.col("prediction") == F.col(LABEL))).alias(
                "correct_rows"
            ),
            *(
                F.lit(self.metrics[name]).cast("double").alias(name)
                for name in ("accuracy", "f1_score")
            ),
        )


def train(
    lake: Lake,
    training_set: TrainingSet,
    run_name: str,
    forest_config: ForestConfig = DAILY_FOREST_CONFIG,
    version: str | None = None,
    run_id: str | None = None,
    name: str = MODEL_NAME,
) -> TrainingRun:
    """Fit on the training split, evaluate on the test split, save the model and log the run.

    If ``version`` is given, the model is served under that ``name`` and version, but only after
    the run is logged. Retries with the same ``run_id`` appear as a single run in the log.
    """
    model = ChurnModel.fit(
        training_set.side(TRAIN), forest_config, count=training_set.counts["train_rows"]
    )
    scored_df = checkpointed(model.score(training_set.rows))
    registry = ModelRegistry(lake.models, name)
    test_df = scored_df.filter(F.col("split") == TEST).select(
        F.col(PROBABILITY_COLUMN).alias("score"), F.col(LABEL).alias("outcome")
    )
    test_metrics, model_path = run_actions_concurrently(
        lake.spark, lambda: evaluate(test_df).first(), lambda: registry.save(model)
    )
    metrics = {**training_set.counts, **test_metrics.asDict()}
    run = TrainingRun(run_id or uuid.uuid4().hex, scored_df, model, model_path, metrics)

    parameters = {
        "model_type": "random_forest",
        **asdict(model.forest),
        "split": "stratified" if training_set.stratified else "random",
        "features": ",".join(model.features),
    }
    tags = {
        "framework": "pyspark.ml",
        "model_name": registry.name,
        "model_version": version or "",
    }
    metadata = RunMetadata(EXPERIMENT, run_name, parameters, tags)
    TrainingLog(lake).record(run.run_id, metadata, metrics, model_path)
    if version:
        registry.serve(version, model_path, model.features)
    return run


def train_and_score(
    lake: Lake, dataset: DataFrame, run_id: str | None = None, name: str = MODEL_NAME
) -> TrainingRun:
    """Train the serving model and export its scores for all valid customers for monitoring."""
    training_set = TrainingSet.prepare(lake, dataset)
    run = train(
        lake,
        training_set,
        "daily_forest",
        version=MODEL_VERSION,
        run_id=run_id,
        name=name,
    )
    scored_df = conform(run.scored, SCORED_COLUMNS, "The scored data set")
    write_snapshot(scored_df, lake.snapshots, SCORED_DATASET)
    return run


def read_scored_dataset(lake: Lake) -> DataFrame:
    """Read the latest scores exported by ``train_and_score``."""
    return read_snapshot(lake.snapshots, SCORED_DATASET, to_ddl(SCORED_COLUMNS))


def load_or_train_model(
    lake: Lake, dataset: DataFrame, version: str = MODEL_VERSION, name: str = MODEL_NAME
) -> ChurnModel:
    """Load a model version. If no versions exist, first train ``MODEL_VERSION`` on ``dataset``."""
    registry = ModelRegistry(lake.models, name)
    if not registry.versions():
        valid_df = dataset.filter(has_all_features())
        train_df = random_split(valid_df, "customer_id").filter(F.col("split") == TRAIN)
        registry.save(ChurnModel.fit(checkpointed(train_df)), MODEL_VERSION)
    return registry.load(version)
