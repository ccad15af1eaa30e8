"""Tests that streaming matches batch results across files, restarts and replayed micro-batches."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoplake import plain_sql
from shoplake.cli import all_queries
from shoplake.errors import SchemaError, ShoplakeError
from shoplake.marts.queries import churn_training_dataset
from shoplake.ml import queries as ml_queries
from shoplake.ml.model import PROBABILITY_COLUMN
from shoplake.ml.registry import ModelRegistry
from shoplake.ml.training import read_scored_dataset
from shoplake.sources.parquet import read_dataset, stream_dataset
from shoplake.streaming import jobs, queries
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_to_dataset,
    make_data_dir,
    to_sorted_tuples,
)


def run_stream_with_restarts(
    spark, query, dataset: str, source_dir: str, tmp_path: Path
):
    """Stream a dataset as four shuffled files, simulating a crash after the second.

    The crash is the worst case: the micro-batch is written to the table but not yet committed
    to the checkpoint, so it is replayed. The final run has no new input.
    """
    data_dir = tmp_path / "data"
    lake_dir = tmp_path / "lake"
    data_dir.mkdir()
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem != dataset:
            (data_dir / path.name).symlink_to(path)
    source_table = pq.read_table(Path(source_dir) / f"{dataset}.parquet")
    shuffled_indices = random.Random(0).sample(
        range(source_table.num_rows), source_table.num_rows
    )

    def run(*parts: int):
        for part in parts:
            append_to_dataset(
                data_dir, dataset, source_table.take(shuffled_indices[part::4])
            )
        return query(spark, str(data_dir), lake_dir=str(lake_dir), files_per_batch=1)

    run(0, 1)
    (commits_dir,) = lake_dir.glob("*/*/_checkpoint*/commits")
    assert (commits_dir / "1").exists()
    for commit_file in commits_dir.glob("*1*"):
        commit_file.unlink()
    run(2, 3)
    run()
    return run()


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (queries.stream_ingest_events, "raw_events"),
        (queries.stream_customer_behavior, "raw_events"),
        (queries.stream_apply_order_changes, "order_changes"),
        (queries.stream_materialize_features, "prediction_log"),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, messy_dir, tmp_path, query, dataset
):
    result_df = run_stream_with_restarts(spark, query, dataset, messy_dir, tmp_path)
    assert_matches_sql(result_df, plain_sql.load(query.__name__), messy_dir)


def test_checkout_scores_match_customer_batch_scores(
    spark, sample_dir, tmp_path, trained_lake
):
    churn_training_dataset(spark, sample_dir, lake_dir=str(tmp_path / "lake"))
    query = queries.stream_score_checkouts
    result_df = run_stream_with_restarts(
        spark, query, "raw_events", sample_dir, tmp_path
    )
    checkouts = read_dataset(spark, sample_dir, "raw_events").filter(
        "event_type = 'checkout'"
    )
    expected_df = checkouts.join(
        read_scored_dataset(trained_lake), "customer_id", "left"
    ).selectExpr(
        "event_id",
        "customer_id",
        "event_ts",
        "prediction IS NOT NULL",
        "prediction",
        PROBABILITY_COLUMN,
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected_df)


def test_each_request_has_one_response_matching_batch_predictions(
    spark, messy_dir, tmp_path
):
    query = queries.stream_score_requests
    result_df = run_stream_with_restarts(
        spark, query, "inference_requests", messy_dir, tmp_path
    )
    lake_dir = str(tmp_path / "lake")
    instances = ml_queries.score_inference_requests(spark, messy_dir, lake_dir=lake_dir)
    predictions_by_request = defaultdict(list)
    for row in instances.orderBy("instance_index").collect():
        predictions_by_request[row.request_id, row.is_valid, row.error] += [
            row.prediction
        ] * row.is_valid
    assert_same_rows(
        to_sorted_tuples(
            result_df,
            "request_id",
            "is_valid",
            "error",
            "instance_count",
            "predictions",
        ),
        [
            (*request, len(predictions), predictions or None)
            for request, predictions in predictions_by_request.items()
        ],
    )


def test_running_stream_processes_new_files(spark, tmp_path, lake):
    page_views = [{"event_id": 1, "customer_id": 1, "event_type": "page_view"}]
    events = stream_dataset(
        spark, make_data_dir(tmp_path, raw_events=page_views), "raw_events"
    )
    table = lake.analytics.table("live")
    query = jobs.maintain_engagement(events, table, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_to_dataset(tmp_path, "raw_events", page_views)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(table.read(), "customer_id", "page_views_30d") == [(1, 2)]


def test_stream_rejects_file_with_missing_column_and_preserves_table(
    spark, tmp_path, lake
):
    data_dir = make_data_dir(
        tmp_path / "data", raw_events=[{"event_id": 1, "event_type": "search"}]
    )
    queries.stream_ingest_events(spark, data_dir, lake_dir=lake.root.path)
    raw_events = pq.read_table(Path(data_dir) / "raw_events.parquet")
    append_to_dataset(
        Path(data_dir), "raw_events", raw_events.drop_columns("event_type")
    )
    with pytest.raises(SchemaError, match="event_type is missing"):
        queries.stream_ingest_events(spark, data_dir, lake_dir=lake.root.path)
    assert to_sorted_tuples(
        lake.raw.table("events").read(), "event_id", "event_type"
    ) == [(1, "search")]


def test_stream_rejects_sink_table_populated_by_another_writer(spark, messy_dir, lake):
    lake.raw.table("events").replace(read_dataset(spark, messy_dir, "raw_events"))
    with pytest.raises(ShoplakeError, match="did not write"):
        queries.stream_ingest_events(spark, messy_dir, lake_dir=lake.root.path)


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name.startswith("stream_")]
)
def test_stream_handles_empty_source_directory(
    spark, small_dir, tmp_path, lake, trained_lake, name
):
    for dataset in (
        "raw_events",
        "order_changes",
        "prediction_log",
        "inference_requests",
    ):
        (tmp_path / f"{dataset}.parquet").mkdir()
    for path in Path(small_dir).glob("raw_[!e]*.parquet"):
        (tmp_path / path.name).symlink_to(path)
    if "score" in name:
        ModelRegistry(lake.models).save(ModelRegistry(trained_lake.models).load(), "v1")
    result_df = all_queries()[name](spark, str(tmp_path), lake_dir=lake.root.path)
    initial_order_count = read_dataset(spark, small_dir, "raw_orders").count()
    assert result_df.count() == (
        initial_order_count if name == "stream_apply_order_changes" else 0
    )
