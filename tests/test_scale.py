"""Scalability tests that check physical plans and task distribution on large, skewed data."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shoplake import plain_sql
from shoplake.cli import all_queries
from shoplake.features.online import OnlineStore
from shoplake.features.views import CUSTOMER_STATS
from shoplake.marts.live import LiveMarts
from shoplake.metrics import counters
from shoplake.operators import joins
from shoplake.operators.asof import VersionedTable, as_of_join
from shoplake.operators.joins import lookup_join
from shoplake.operators.ordering import with_position
from shoplake.quality.checks import orphan_rows
from shoplake.quality.constraints import ForeignKey, audit
from shoplake.reports.views import order_ops_overview
from shoplake.sources.schemas import SHOP_TABLES
from tests.support import (
    assert_matches_sql,
    configured,
    get_physical_plan,
    to_sorted_tuples,
)

# Disable automatic broadcast joins, and AQE so that Spark does not coalesce or split partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.enabled": False,
}
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 7, id)"


def generate_large_df(spark, columns, **expressions: str):
    """Generate 60,000 rows; columns without an expression default to the row ID or a fixed date."""
    defaults = dict.fromkeys(("date", "timestamp_ntz"), "DATE '2024-01-01'")
    return spark.range(60_000).selectExpr(
        *(
            f"CAST({expressions.get(name, defaults.get(dtype, 'id'))} AS {dtype}) AS {name}"
            for name, dtype in columns.items()
        )
    )


def get_max_task_row_fraction(df) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


@pytest.mark.parametrize(
    "name",
    [
        "adhoc_sql_report",
        "column_profile",
        "counter_rate",
        "customer_summary",
        "events_with_latest_order",
        "feature_freshness",
        "normalize_features",
        "orphan_rows",
        "run_roc_auc",
        "series_count",
        "serving_feature_drift",
        "top_orders",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, name):
    plan = get_physical_plan(all_queries()[name](spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InArrow|InPandas", plan
    )


def test_report_prunes_unused_tables_and_columns(spark, small_dir):
    plan = get_physical_plan(all_queries()["top_customers"](spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<customer_id:bigint,country:string>" in plan
    assert "raw_events" not in plan


def test_metric_and_label_filters_are_pushed_down(spark, small_dir):
    plan = get_physical_plan(
        all_queries()["latest_gauge"](spark, small_dir, metric="connections")
    )
    assert "EqualTo(metric,connections)" in plan
    assert "EqualTo(series_labels.datname,retail_db)" in plan


def test_training_mart_shuffles_each_table_once(spark, small_dir):
    with configured(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(all_queries()["assemble_features"](spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 4


def count_plan_nodes(df, node_type: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) {node_type}", get_physical_plan(df), re.MULTILINE)
    )


def test_training_mart_builds_two_snapshots_in_one_pass(spark, small_dir):
    with configured(spark, LARGE_SCALE_CONF):
        snapshots = LiveMarts(spark, small_dir).training_datasets_since(
            date(2024, 1, 1)
        )
        assert (
            count_plan_nodes(snapshots, "Scan parquet"),
            count_plan_nodes(snapshots, "Exchange"),
        ) == (4, 4)


def test_audit_shares_scans_across_row_count_null_and_key_checks(spark, small_dir):
    with configured(spark, LARGE_SCALE_CONF):
        report = all_queries()["check_source_constraints"](spark, small_dir)
        assert (
            count_plan_nodes(report, "Scan parquet"),
            count_plan_nodes(report, "Exchange"),
        ) == (16, 17)


def test_foreign_key_check_preserves_parallelism_for_large_parent(spark):
    tables = {"parent": spark.range(1_200_000), "child": spark.range(5, 1_200_003)}
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 101,
    }
    context = spark.sparkContext
    job_group = "audit of a large parent"
    with configured(spark, conf):
        report = audit(tables, [ForeignKey("child", "id", "parent")])
        context.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            assert to_sorted_tuples(report, "checked_rows", "failures") == [
                (1_199_998, 3)
            ]
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) >= 101


def test_as_of_join_shares_windows_across_tables_with_same_key(spark):
    events, orders = (
        generate_large_df(spark, SHOP_TABLES[name]) for name in ("events", "orders")
    )
    versioned_tables = [
        VersionedTable(orders, ["customer_id"], "order_date", {name: name})
        for name in ("order_id", "status")
    ]
    with configured(spark, LARGE_SCALE_CONF):
        one_table_df, two_table_df = (
            as_of_join(events, "event_ts", *versioned_tables[:count])
            for count in (1, 2)
        )
        assert count_plan_nodes(two_table_df, "Window") == count_plan_nodes(
            one_table_df, "Window"
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_plain_join_and_avoids_skew(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN 2 * id END"
    df = generate_large_df(spark, {"row": "bigint", "key": "bigint"}, key=key_expr)
    lookup_df = generate_large_df(
        spark, {"key": "bigint", "value": "string"}, key="NULLIF(id, 8)"
    )
    with configured(spark, LARGE_SCALE_CONF):
        joined = lookup_join(df, lookup_df, "key", how)
        assert to_sorted_tuples(joined) == to_sorted_tuples(
            df.join(lookup_df, "key", how)
        )
        assert (
            get_max_task_row_fraction(joined)
            < 0.1
            < get_max_task_row_fraction(df.join(lookup_df, "key", how))
        )


def test_join_aggregate_allows_aqe_to_split_skewed_partitions(spark):
    df = generate_large_df(
        spark, {"row": "bigint", "key": "bigint"}, key=SKEWED_KEY_EXPR
    )
    totals = df.groupBy("key").count()
    aqe_conf = {
        "spark.sql.adaptive.enabled": True,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with configured(spark, LARGE_SCALE_CONF | aqe_conf):
        joined = joins.join_aggregate(df, totals, "key")
        baseline_df = df.join(totals, "key")
        assert to_sorted_tuples(joined) == to_sorted_tuples(
            baseline_df, *joined.columns
        )
        assert (
            get_max_task_row_fraction(joined)
            < 0.2
            < get_max_task_row_fraction(baseline_df)
        )


def test_broadcast_if_small_respects_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    with configured(spark, LARGE_SCALE_CONF):
        for row_count in (10, 11):
            plan = get_physical_plan(
                spark.range(99).join(
                    joins.broadcast_if_small(spark.range(row_count)), "id"
                )
            )
            assert ("Broadcast" in plan) == (row_count == 10)


def test_orphan_check_avoids_skew_on_unmatched_hot_key(spark):
    events = generate_large_df(
        spark, SHOP_TABLES["events"], customer_id=f"-{SKEWED_KEY_EXPR}"
    )
    customers = generate_large_df(spark, SHOP_TABLES["customers"])
    with configured(spark, LARGE_SCALE_CONF):
        orphans = orphan_rows(
            events, "event_id", "customer_id", customers, "customer_id"
        )
        assert get_max_task_row_fraction(orphans) < 0.1


def test_online_lookup_avoids_skew_on_hot_key(spark, lake):
    lake.online.table(CUSTOMER_STATS.name).replace(
        generate_large_df(spark, CUSTOMER_STATS.columns)
    )
    tickets = generate_large_df(
        spark, SHOP_TABLES["support_tickets"], customer_id=SKEWED_KEY_EXPR
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert (
            get_max_task_row_fraction(
                OnlineStore(lake).lookup(tickets, ["customer_stats:age"])
            )
            < 0.1
        )


def test_as_of_join_avoids_skew_on_hot_key_with_identical_timestamps(spark):
    events = generate_large_df(
        spark, SHOP_TABLES["events"], customer_id=SKEWED_KEY_EXPR
    )
    orders = generate_large_df(
        spark, SHOP_TABLES["orders"], customer_id=SKEWED_KEY_EXPR
    )
    versioned_orders = VersionedTable(
        orders, ["customer_id"], "order_date", {"last": "order_id"}, None, "order_id"
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert (
            get_max_task_row_fraction(as_of_join(events, "event_ts", versioned_orders))
            < 0.2
        )


def test_row_numbering_avoids_skew_on_large_groups(spark):
    df = generate_large_df(spark, {"id": "bigint", "label": "int"}, label="id % 2")
    with configured(spark, LARGE_SCALE_CONF):
        assert (
            get_max_task_row_fraction(with_position(df, ["id"], group_by=["label"]))
            < 0.2
        )


@pytest.mark.parametrize("per_second", [1, 1000])
def test_counter_rate_avoids_skew_on_long_or_dense_series(
    spark, monkeypatch, per_second
):
    monkeypatch.setattr(counters, "CROWDED_BLOCK_ROWS", 10_000)
    timestamp_expr = (
        f"TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL 1 SECOND / {per_second}"
    )
    columns = {
        "series_id": "bigint",
        "sampled_at": "timestamp_ntz",
        "sample_value": "double",
    }
    samples = generate_large_df(
        spark, columns, series_id="1", sampled_at=timestamp_expr
    )
    with configured(spark, LARGE_SCALE_CONF):
        rates = counters.compute_counter_rates(samples, timedelta(minutes=5))
        rate_counts = rates.groupBy(F.round("rate", 9)).count()
        assert to_sorted_tuples(rate_counts) == [(None, 1), (per_second, 59_999)]
        assert get_max_task_row_fraction(rates) < 0.2


def test_counter_rate_plan_for_dense_series_matches_sql(spark, monkeypatch, messy_dir):
    monkeypatch.setattr(counters, "hot_keys", lambda *_: ["a crowded block"])
    rates = all_queries()["counter_rate"](spark, messy_dir)
    assert_matches_sql(rates, plain_sql.load("counter_rate"), messy_dir)


def test_order_overview_matches_plain_join_and_avoids_payment_skew(spark):
    status_expr = "IF(id % 7 = 0, NULL, 'failed')"
    payments = generate_large_df(
        spark,
        SHOP_TABLES["payments"],
        order_id=SKEWED_KEY_EXPR,
        payment_status=status_expr,
    )
    shipments = generate_large_df(
        spark,
        SHOP_TABLES["shipments"],
        order_id="id DIV 3",
        shipment_status=status_expr,
    )
    orders = generate_large_df(spark, SHOP_TABLES["orders"])
    overview = order_ops_overview(orders, payments, shipments)
    baseline_df = orders.join(payments, "order_id", "left").join(
        shipments, "order_id", "left"
    )
    columns = ("order_id", "payment_status", "shipment_status")
    assert to_sorted_tuples(overview, *columns) == to_sorted_tuples(
        baseline_df, *columns
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert (
            get_max_task_row_fraction(overview)
            < 0.2
            < get_max_task_row_fraction(baseline_df)
        )
