"""Monitoring job that reports on the scores exported by model training."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import clip_upper
from shoplake.marts.customers import LABEL, MODEL_FEATURES
from shoplake.ml.model import PROBABILITY_COLUMN
from shoplake.ml.training import read_scored_dataset
from shoplake.monitoring import distributions, drift, profiling
from shoplake.monitoring.batches import (
    BASELINE,
    BATCH_COLUMN,
    CURRENT,
    in_baseline,
    split_by_position,
)
from shoplake.scratch import checkpointed
from shoplake.session import run_concurrently
from shoplake.sources.lake import Lake

MONITORED_COLUMNS = (*MODEL_FEATURES, LABEL, "prediction", PROBABILITY_COLUMN)


def monitor(lake: Lake) -> DataFrame:
    """Compare the newer half of the scored customers with the older, and return the drift report.

    The report is saved along with each batch's summary, column profiles and distributions.
    """
    scored_df = split_by_position(
        checkpointed(read_scored_dataset(lake)), ["customer_id"]
    )
    raw_probability = F.col(PROBABILITY_COLUMN)
    probability = F.when(in_baseline(), raw_probability).otherwise(
        clip_upper(raw_probability, 1.0)
    )
    batches_df = checkpointed(
        scored_df.withColumn(PROBABILITY_COLUMN, probability).select(
            BATCH_COLUMN, *MONITORED_COLUMNS
        )
    )
    dfs_by_batch = {
        name: batches_df.filter(F.col(BATCH_COLUMN) == name).drop(BATCH_COLUMN)
        for name in (BASELINE, CURRENT)
    }
    counts_df = checkpointed(
        distributions.count_numeric_values(batches_df, MONITORED_COLUMNS)
    )
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "scored_summary": lambda: profiling.summarize_tables(dfs_by_batch),
        "scored_profiles": lambda: profiling.column_profile(dfs_by_batch),
        "scored_distributions": lambda: distributions.compute_bucket_shares(
            distributions.bin_counts(counts_df)
        ),
        "scored_drift": lambda: drift.build_drift_report(counts_df),
    }
    quality = lake.quality

    def write_report(name: str) -> None:
        quality.table(name).replace(
            report_builders[name]().withColumnRenamed("table_name", BATCH_COLUMN)
        )

    run_concurrently(lake.spark, write_report, report_builders)
    return quality.table("scored_drift").read()
