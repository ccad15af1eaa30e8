"""Tests for scheduled jobs: outputs, failure handling, retries and resumption."""

from dataclasses import dataclass, field
from datetime import date

import pytest
from pyspark.sql import DataFrame

from shoplake import plain_sql
from shoplake.defaults import SNAPSHOT_DATE
from shoplake.errors import BuildError, MissingTablesError
from shoplake.ml.registry import ModelRegistry
from shoplake.ml.runs import TrainingLog
from shoplake.ml.training import read_scored_dataset
from shoplake.plans import daily, queries
from shoplake.plans.build import RESULTS_TABLE, build_and_test
from shoplake.plans.monitor import MONITORED_COLUMNS, monitor
from shoplake.plans.publish import RETRAINING_FOLDERS
from shoplake.quality.rules import MART_TESTS
from shoplake.sources.parquet import LandedFiles
from tests.support import (
    assert_matches_sql,
    index_by_key,
    append_to_dataset,
    to_sorted_tuples,
)

# Reshape the exported scores into the baseline and current samples the drift report SQL expects.
BASELINE_AND_CURRENT_SCORES_SQL = f"""
SELECT column_name, in_baseline, round(value::DECIMAL(28, 9), 6)::DOUBLE AS value
FROM (
    SELECT *, rank() OVER (ORDER BY customer_id) <= count(*) OVER () // 2 AS in_baseline FROM scored
)
UNPIVOT (value FOR column_name IN ({", ".join(MONITORED_COLUMNS)}))
"""


@dataclass(frozen=True)
class OverriddenFileSource(LandedFiles):
    """File source that transforms or omits selected tables on read."""

    changes: dict = field(default_factory=dict)

    def table_names(self) -> list[str]:
        return [name for name in super().table_names() if self.changes.get(name, True)]

    def read(self, name: str) -> DataFrame:
        return super().read(name).transform(self.changes.get(name, lambda df: df))


class SimulatedCrash(BaseException):
    """Simulates a killed process; not caught by the retry logic."""


def get_unsuccessful_nodes(lake) -> dict[str, str]:
    results = (
        lake.quality.table(RESULTS_TABLE)
        .read()
        .filter("status NOT IN ('success', 'pass')")
    )
    return dict(to_sorted_tuples(results, "node_name", "status"))


def test_failed_model_preserves_table_and_skips_only_downstream_nodes(
    spark, small_dir, lake
):
    lake.analytics.table("stg_payments").replace(spark.range(3))
    source = OverriddenFileSource(
        spark, small_dir, {"payments": lambda df: df.drop("amount")}
    )
    with pytest.raises(BuildError, match="Failed: stg_payments$"):
        build_and_test(lake, source, SNAPSHOT_DATE)

    statuses = get_unsuccessful_nodes(lake)
    assert statuses.pop("stg_payments") == "error"
    assert set(statuses.values()) == {"skipped"}
    test_nodes = {f"{test.kind}_{test.column}" for test in MART_TESTS}
    assert statuses.keys() == {"customer_360", "churn_training_dataset", *test_nodes}
    assert lake.analytics.table("stg_payments").read().count() == 3
    assert lake.analytics.table("product_performance").exists()


def test_nothing_is_written_when_a_raw_table_is_missing(spark, small_dir, lake):
    source = OverriddenFileSource(spark, small_dir, {"events": None, "shipments": None})
    with pytest.raises(MissingTablesError, match="events, shipments"):
        daily.run_daily(lake, source, SNAPSHOT_DATE)
    assert not lake.root.exists()


def test_nothing_is_published_when_a_data_test_fails(spark, small_dir, lake):
    source = OverriddenFileSource(
        spark, small_dir, {"customers": lambda df: df.union(df.limit(1))}
    )
    with pytest.raises(BuildError, match="unique_customer_id"):
        daily.run_daily(lake, source, SNAPSHOT_DATE)
    assert get_unsuccessful_nodes(lake) == {"unique_customer_id": "fail"}
    assert not any(
        path.exists() for path in (lake.features, lake.models, lake.manifest)
    )


def test_daily_run_resumes_after_crash_and_is_idempotent(
    spark, small_dir, lake, monkeypatch
):
    builds = []
    build = daily.build_and_test
    publish = daily.publish_and_train
    monkeypatch.setattr(
        daily, "build_and_test", lambda *args: builds.append(build(*args))
    )

    def publish_then_crash(*args):
        publish(*args)
        raise SimulatedCrash

    def run() -> DataFrame:
        return queries.daily_retail_run(spark, small_dir, lake_dir=lake.root.path)

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(daily, "publish_and_train", publish_then_crash)
        run()
    assert_matches_sql(run(), plain_sql.load("daily_retail_run"), small_dir)
    assert (len(builds), TrainingLog(lake).runs().count()) == (1, 1)

    scores = to_sorted_tuples(read_scored_dataset(lake))
    assert_matches_sql(run(), plain_sql.load("daily_retail_run"), small_dir)
    assert (len(builds), TrainingLog(lake).runs().count()) == (2, 2)
    assert to_sorted_tuples(read_scored_dataset(lake)) == scores


def test_task_retries_once_and_new_date_starts_new_run(
    spark, small_dir, lake, monkeypatch
):
    calls = []

    def flaky_build(*_):
        calls.append("build")
        if len(calls) == 1:
            raise OSError("storage is briefly away")

    monkeypatch.setattr(daily, "build_and_test", flaky_build)
    monkeypatch.setattr(daily, "publish_and_train", lambda *_: calls.append("publish"))
    for run_date in (date(2024, 3, 1), date(2024, 3, 1), date(2024, 3, 2)):
        with pytest.raises(BuildError, match="manifest"):
            daily.run_daily(lake, LandedFiles(spark, small_dir), run_date)
    assert calls == ["build", "build", "publish", "build", "publish"]


def test_refresh_writes_and_tests_orders_and_mart_idempotently(spark, messy_dir, lake):
    def refresh() -> DataFrame:
        return queries.refresh_marts_from_changes(
            spark, messy_dir, lake_dir=lake.root.path
        )

    refreshed = refresh()
    first_result = to_sorted_tuples(refreshed)
    stored_columns = refreshed.columns[:-1]
    assert to_sorted_tuples(
        spark.table("analytics.customer_360"), *stored_columns
    ) == to_sorted_tuples(refreshed, *stored_columns)
    orders = spark.table("retail_raw.orders").drop("last_change_seq")
    assert_matches_sql(orders, plain_sql.load("apply_order_changes"), messy_dir)
    assert (
        to_sorted_tuples(lake.quality.table(RESULTS_TABLE).read(), "status")
        == [("pass",)] * 5
    )
    assert to_sorted_tuples(refresh()) == first_result


def test_publish_and_train_logs_metrics_and_writes_manifest(spark, sample_dir, lake):
    runs_df = queries.publish_features_and_train(
        spark, sample_dir, lake_dir=lake.root.path
    )
    (run,) = runs_df.collect()
    assert (run.num_trees, run.max_depth) == (20, 5)
    assert run.usable_rows == run.train_rows + run.test_rows == 1200 - run.rejected_rows
    assert run.usable_rows == read_scored_dataset(lake).count()
    assert min(run.accuracy, run.auc) >= 0.9
    for entry in lake.manifest.read_json()["features"].values():
        assert spark.read.parquet(entry["path"]).count() == entry["rows"] > 0


def test_retraining_uses_stratified_split_and_registers_new_model(
    spark, sample_dir, lake
):
    report = queries.retrain_stratified_forest(
        spark, sample_dir, lake_dir=lake.root.path
    )
    retained, churned = map(index_by_key(report, "churn_label").get, (0, 1))
    test_count = retained.test_rows + churned.test_rows
    misclassified = test_count - retained.correct_rows - churned.correct_rows
    for row in (retained, churned):
        assert row.test_rows == (3 * (row.train_rows + row.test_rows) + 5) // 10
        assert row.accuracy == pytest.approx(1 - misclassified / test_count)
        assert row.f1_score == pytest.approx(
            1 - misclassified / (2 * churned.correct_rows + misclassified)
        )
        assert min(row.accuracy, row.f1_score) >= 0.9
    assert ModelRegistry(lake.models).load("v1").forest.num_trees == 50
    for name, features in RETRAINING_FOLDERS.items():
        assert spark.read.parquet((lake.features / name).path).columns[2:] == list(
            features
        )


def test_monitoring_results_match_exported_scores(trained_lake, tmp_path):
    report = monitor(trained_lake)
    append_to_dataset(tmp_path, "scored", read_scored_dataset(trained_lake).toArrow())
    statement = f"WITH samples AS ({BASELINE_AND_CURRENT_SCORES_SQL}) FROM ({plain_sql.load('drift_verdicts')})"
    assert_matches_sql(report, statement, tmp_path)

    get_table = trained_lake.quality.table
    assert to_sorted_tuples(get_table("scored_summary").read(), "batch") == [
        ("baseline",),
        ("current",),
    ]
    assert get_table("scored_profiles").read().count() == 2 * len(MONITORED_COLUMNS)
    totals = (
        get_table("scored_distributions")
        .read()
        .groupBy("column_name")
        .sum("current_count")
    )
    assert to_sorted_tuples(totals) == to_sorted_tuples(
        report, "column_name", "current_rows"
    )
