"""Daily job that turns raw tables into tested marts, published features and a retrained model."""

import logging
import time
import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.errors import BuildError
from shoplake.features.offline import OfflineStore
from shoplake.features.views import VIEWS
from shoplake.ingest.gate import require_tables
from shoplake.ml.training import SCORED_DATASET, read_scored_dataset
from shoplake.operators.rows import with_constant_columns, table_row_counts, union_all
from shoplake.plans.build import MARTS, STAGING_TABLES, build_and_test
from shoplake.plans.publish import publish_and_train
from shoplake.sources import TableSource
from shoplake.sources.lake import Lake

logger = logging.getLogger(__name__)


def run_daily(
    lake: Lake, source: TableSource, snapshot_date: date, retry_seconds: float = 0
) -> None:
    """Check the raw tables, build and test the marts, publish and train, and verify the manifest.

    Nothing is written if a raw table is missing, and nothing is published if a test fails. A failed
    task is retried once. If the job still fails, the next call for the same source and date resumes
    after the last completed task; once the job has completed, the next call starts a new run.
    Every task overwrites its outputs, so retries and reruns cannot create duplicate rows.
    """
    _run_with_retry("verify", lambda: require_tables(source), retry_seconds)

    progress_file = lake.progress / "daily.json"
    run_params = {"source": str(source), "snapshot_date": snapshot_date.isoformat()}
    progress = progress_file.read_json()
    if (
        not progress
        or progress["request"] != run_params
        or "confirm" in progress["finished"]
    ):
        progress = {"request": run_params, "run_id": uuid.uuid4().hex, "finished": []}
        progress_file.write_json(progress)

    tasks = {
        "build": lambda: build_and_test(lake, source, snapshot_date),
        "publish_and_train": lambda: publish_and_train(lake, progress["run_id"]),
        "confirm": lambda: _verify_manifest(lake, progress["run_id"]),
    }
    for name, task in tasks.items():
        if name not in progress["finished"]:
            _run_with_retry(name, task, retry_seconds)
            progress["finished"].append(name)
            progress_file.write_json(progress)


def summarize_outputs(lake: Lake) -> DataFrame:
    """Return ``layer``, ``output_name`` and ``row_count`` for each dataset the daily job writes."""
    layers = {
        "staging": {name: lake.analytics.table(name).read() for name in STAGING_TABLES},
        "mart": {name: lake.analytics.table(name).read() for name in MARTS},
        "feature": {view.name: OfflineStore(lake).published(view) for view in VIEWS},
        "model": {SCORED_DATASET: read_scored_dataset(lake)},
    }
    counts_df = union_all(
        with_constant_columns(table_row_counts(layers[layer]), layer=layer)
        for layer in layers
    )
    return counts_df.select(
        "layer", F.col("table_name").alias("output_name"), "row_count"
    )


def _run_with_retry(
    name: str, task: Callable[[], object], retry_seconds: float
) -> None:
    try:
        task()
    except Exception as error:
        logger.warning(
            "The task %s is tried again in %g s after: %s", name, retry_seconds, error
        )
        time.sleep(retry_seconds)
        task()


def _verify_manifest(lake: Lake, run_id: str) -> None:
    if (lake.manifest.read_json() or {}).get("run_id") != run_id:
        raise BuildError(f"{lake.manifest.path} is not the manifest of run {run_id}")
