"""Experiment tracking: training parameters and prediction metrics for each model run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.ml.evaluation import evaluate
from shoplake.operators.latest import latest_per_key
from shoplake.operators.ordering import with_position
from shoplake.operators.rows import create_literal_df
from shoplake.sources.lake import Lake

RUN_KEY = ["experiment", "run_name"]

_NOTES_SCHEMA = "experiment string, run_name string, parameters map<string,string>, tags map<string,string>"


@dataclass(frozen=True)
class RunMetadata:
    """The experiment, name, parameters and tags of a run."""

    experiment: str
    run_name: str
    parameters: Mapping[str, object] = field(default_factory=dict)
    tags: Mapping[str, object] = field(default_factory=dict)

    def as_row(self) -> tuple:
        """Return the metadata as a row tuple, converting parameter and tag values to strings."""
        string_maps = (
            {k: str(v) for k, v in mapping.items()}
            for mapping in (self.parameters, self.tags)
        )
        return self.experiment, self.run_name, *string_maps


class TrainingLog:
    """The append-only log of training runs."""

    def __init__(self, lake: Lake) -> None:
        self._table = lake.ml.table("training_runs")

    def record(
        self,
        run_id: str,
        metadata: RunMetadata,
        metrics: Mapping[str, float | None],
        model_path: str,
    ) -> None:
        """Append a run to the log."""
        schema = f"{_NOTES_SCHEMA}, metrics map<string,double>, model_path string"
        row = (*metadata.as_row(), dict(metrics), model_path)
        self._table.append_run(
            create_literal_df(self._table.spark, [row], schema), run_id
        )

    def runs(self) -> DataFrame:
        """Return one row per ``run_id``, keeping the latest attempt of a retried run."""
        return latest_per_key(self._table.read(), ["run_id"], ["logged_at"])

    def run(self, run_id: str) -> DataFrame:
        """Return the latest record for the given ``run_id``."""
        return self.runs().filter(F.col("run_id") == run_id)


def deduplicate_predictions(log_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``prediction_id`` and the given columns, dropping duplicate deliveries."""
    return log_df.select("prediction_id", *columns).distinct()


def record_run_metrics(
    lake: Lake, log_df: DataFrame, metadata: Sequence[RunMetadata] = ()
) -> DataFrame:
    """Evaluate each run in a prediction log, upsert into ``run_outcomes`` and return that table.

    Previously recorded runs are retained. Recording a run again updates its metrics and preserves
    its metadata unless new metadata is provided.
    """
    metrics_df = evaluate(
        deduplicate_predictions(log_df, *RUN_KEY, "score", "outcome"), RUN_KEY
    ).select(
        *RUN_KEY,
        (F.col("positives") + F.col("negatives")).alias("evaluated"),
        "accuracy",
        "f1_score",
        "auc",
    )
    time_ranges_df = log_df.groupBy(RUN_KEY).agg(
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
    )
    metadata_df = create_literal_df(
        lake.spark, [entry.as_row() for entry in metadata], _NOTES_SCHEMA
    )

    table = lake.ml.table("run_outcomes")
    if table.exists():
        unchanged_df = (
            table.read()
            .select(*metadata_df.columns)
            .join(metadata_df, RUN_KEY, "left_anti")
        )
        metadata_df = metadata_df.unionByName(unchanged_df)
    table.upsert(
        metrics_df.join(time_ranges_df, RUN_KEY).join(metadata_df, RUN_KEY, "left"),
        RUN_KEY,
    )
    return table.read()


def rank_runs(runs_df: DataFrame) -> DataFrame:
    """Add ``place``, each run's rank within its experiment by descending AUC, then by name."""
    # Round so that AUCs differing only by floating-point error tie. Null AUCs sort last.
    sort_key = F.coalesce(1 - F.round("auc", 9), F.lit(2.0))
    ranked_df = with_position(
        runs_df.withColumn("shortfall", sort_key),
        ["shortfall", "run_name"],
        group_by=["experiment"],
    )
    return ranked_df.select(
        *runs_df.columns, F.col("row_position").cast("int").alias("place")
    )
