"""Tests for feature views and the offline and online stores."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shoplake.errors import SchemaError, UnknownFeatureError
from shoplake.features import engineering, history, queries
from shoplake.features.offline import OfflineStore
from shoplake.features.online import OnlineStore
from shoplake.features.views import (
    TIMESTAMP_COLUMN,
    FeatureView,
    resolve_feature_selectors,
)
from shoplake.sources.table import Table
from tests.support import make_data_dir, get_physical_plan, to_sorted_tuples

VISITS = FeatureView("visits", "customer_id", timedelta(days=7), {"count": "bigint"})
CALLS = FeatureView(
    "calls", "customer_id", timedelta(1), {"count": "bigint", "topic": "string"}
)


def day(day_of_month: int, month: int = 2) -> datetime:
    return datetime(2024, month, day_of_month)


def visits(spark, *rows):
    return spark.createDataFrame(
        rows, f"customer_id int, {TIMESTAMP_COLUMN} timestamp_ntz, count int"
    )


@pytest.mark.parametrize(
    "selector", ["nowhere:count", "visits:nothing", "count", "visits"]
)
def test_rejects_unknown_views_and_features(spark, lake, selector):
    entity_df = visits(spark)
    with pytest.raises(UnknownFeatureError):
        OfflineStore(lake, [VISITS]).historical_features(entity_df, [selector])
    with pytest.raises(UnknownFeatureError):
        OnlineStore(lake, [VISITS]).lookup(entity_df, [selector])


def test_only_colliding_features_are_prefixed_with_view_name():
    selectors = ["visits:count", "calls:count", "calls:topic", "calls:topic"]
    assert resolve_feature_selectors(selectors, [], [VISITS, CALLS]) == {
        VISITS: {"visits__count": "count"},
        CALLS: {"calls__count": "count", "topic": "topic"},
    }
    assert resolve_feature_selectors(["calls:topic"], ["topic"], [CALLS]) == {
        CALLS: {"calls__topic": "topic"}
    }


def test_publish_conforms_schema_overwrites_and_returns_row_counts(spark, lake):
    store = OfflineStore(lake, [VISITS])
    store.publish({VISITS: visits(spark, (1, day(1), 1), (2, day(1), 1))})
    replacement_df = visits(spark, (None, day(2), 5)).withColumn(
        "extra", F.lit("ignored")
    )
    assert store.publish({VISITS: replacement_df}) == {"visits": 1}
    stored_df = spark.read.parquet((lake.features / "visits").path)
    assert stored_df.dtypes == list(VISITS.columns.items())
    assert to_sorted_tuples(stored_df) == [(None, day(2), 5)]


def test_published_features_can_be_retrieved_until_they_expire(spark, lake):
    store = OfflineStore(lake, [VISITS])
    store.publish({VISITS: visits(spark, (1, day(2), 5))})
    entity_df = visits(
        spark, *((1, day(day_of_month), 0) for day_of_month in (1, 2, 9, 10))
    ).drop("count")
    features_df = store.historical_features(
        entity_df, ["visits:count"], from_published=True
    )
    assert [count for _, _, count in to_sorted_tuples(features_df)] == [
        None,
        5,
        5,
        None,
    ]


def test_publish_rejects_invalid_schema_before_any_write(spark, lake):
    store = OfflineStore(lake, [VISITS, CALLS])
    visits_df = visits(spark, (1, day(1), 1))
    with pytest.raises(SchemaError, match="calls lacks the columns: topic"):
        store.publish({VISITS: visits_df, CALLS: visits_df})
    with pytest.raises(SchemaError, match="count is double"):
        store.publish({VISITS: visits_df.withColumn("count", F.lit(0.5))})
    assert not lake.features.exists()


def test_single_month_backfill_overwrites_only_that_snapshot(spark, tmp_path, lake):
    def backfill(customer_id: int, **options) -> list[tuple]:
        data_dir = make_data_dir(
            tmp_path / str(customer_id), raw_customers=[{"customer_id": customer_id}]
        )
        stored_df = queries.backfill_customer_stats(
            spark, data_dir, lake_dir=lake.root.path, **options
        )
        return to_sorted_tuples(stored_df, TIMESTAMP_COLUMN, "customer_id")

    backfill(1, months=3)
    actual = backfill(2, months=1, snapshot_date=date(2024, 2, 1))
    assert actual == [(day(1, 1), 1), (day(1, 2), 2), (day(1, 3), 1)]


@pytest.mark.parametrize(
    "query", [queries.backfill_customer_behavior, queries.backfill_product_stats]
)
def test_backfill_is_idempotent(spark, messy_dir, lake, query):
    first_run_rows = to_sorted_tuples(query(spark, messy_dir, lake_dir=lake.root.path))
    assert (
        to_sorted_tuples(query(spark, messy_dir, lake_dir=lake.root.path))
        == first_run_rows
    )


def test_month_starts_crosses_year_boundary():
    assert history.month_starts(date(2024, 1, 31), 2) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]


def test_history_time_range_prunes_partitions(spark, lake):
    store = OfflineStore(lake, [VISITS])
    store.store_history(
        VISITS, visits(spark, *((1, day(15, month), month) for month in (1, 2, 3)))
    )
    history_df = store.history(VISITS, (day(15), day(14, 3)))
    assert to_sorted_tuples(history_df, "count") == [(2,)]
    assert "PartitionFilters: [isnotnull(period" in get_physical_plan(history_df)


def test_materialization_resumes_from_stored_watermark(spark, lake, monkeypatch):
    rows = [
        (1, day(2), 1),
        (2, day(3), 2),
        (3, day(10), 3),
        (3, day(12), None),
        (None, day(9), 0),
    ]
    OfflineStore(lake, [VISITS]).store_history(
        VISITS, visits(spark, *rows, (4, day(21), 9))
    )

    def run(end: datetime, start: datetime | None = None) -> list[tuple]:
        online_store = OnlineStore(lake, [VISITS])
        online_store.materialize(VISITS, end, start)
        return to_sorted_tuples(online_store.latest(VISITS), "customer_id", "count")

    def raise_interrupted(*_, **__):
        raise InterruptedError

    assert run(day(10)) == run(day(10)) == [(2, 2), (3, 3)]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Table, "upsert", raise_interrupted)
        run(day(20))
    assert run(day(20)) == run(day(11)) == [(2, 2), (3, None)]
    assert run(day(11), start=day(1)) == [(1, 1), (2, 2), (3, None)]
    assert OnlineStore(lake, [VISITS]).materialized_until(VISITS) == day(20)


def test_recency_buckets_and_log_features_at_boundary_values(spark):
    input_df = spark.createDataFrame(
        [(7, 0.0, 0), (8, -1.0, 0), (30, -2.0, 0), (31, 0.0, 0), (None, 0.0, 0)],
        "days_since_last_order int, lifetime_value double, total_orders int",
    )
    columns = ("days_since_last_order", "recency_bucket", "log_lifetime_value")
    assert to_sorted_tuples(
        engineering.with_engineered_features(input_df), *columns
    ) == [
        (None, "lapsed", 0.0),
        (7, "recent", 0.0),
        (8, "active", None),
        (30, "active", None),
        (31, "lapsed", 0.0),
    ]


def test_scaling_uses_statistics_from_training_rows_only(spark):
    input_df = spark.createDataFrame(
        [
            (1, 0.0, 0.1, None),
            (2, 4.0, 0.1, None),
            (3, 10.0, 7.0, 1.0),
            (4, None, None, None),
        ],
        "id int, varied double, constant double, unseen double",
    )
    scaled_df = engineering.normalize(
        input_df, "id", input_df.columns[1:], F.col("id") <= 2
    )
    assert to_sorted_tuples(scaled_df.filter("id = 3").drop("id")) == [
        ("constant", 7.0, 0.0, 0.0),
        ("unseen", 1.0, None, None),
        ("varied", 10.0, 4.0, 2.5),
    ]
    assert (
        to_sorted_tuples(scaled_df.filter("id = 4"), "z_score", "min_max")
        == [(None, None)] * 3
    )
