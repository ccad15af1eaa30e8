"""Tests for raw layer ingestion: validation, idempotency and recovery from interruptions."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplake.errors import BuildError, SchemaError, ShoplakeError
from shoplake.ingest import queries
from shoplake.ingest.orders import merge_order_changes, get_or_create_orders_table
from shoplake.marts.queries import build_staging_tables, customer_360
from shoplake.plans.queries import daily_retail_run
from shoplake.sources.parquet import read_dataset
from shoplake.sources.table import Table
from shoplake.streaming.queries import stream_apply_order_changes
from tests.support import append_to_dataset, make_data_dir, to_sorted_tuples


def make_order_change(
    seq: int,
    change_type: str,
    order_id: int,
    status=None,
    day: int = 3,
    synced: int = 4,
) -> dict:
    return {
        "change_seq": seq,
        "change_type": change_type,
        "order_id": order_id,
        "status": status,
        "changed_at": datetime(2024, 3, day),
        "sync_date": date(2024, 3, synced),
    }


def test_late_changes_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, tmp_path, lake
):
    change_feed = [
        make_order_change(1, "update", 1, "stale"),
        make_order_change(2, "update", 2, "stale"),
        make_order_change(3, "delete", 3),
        make_order_change(4, "update", 1, "newest"),
        make_order_change(5, "delete", 2),
        make_order_change(6, "insert", 3, "back"),
        make_order_change(7, "delete", 99),
    ]
    initial_orders = [
        {"order_id": order_id, "status": "copied"} for order_id in (1, 2, 3, 4)
    ]
    data_dir = make_data_dir(
        tmp_path, raw_orders=initial_orders, order_changes=change_feed
    )
    orders_table = get_or_create_orders_table(lake, data_dir)
    changes_df = read_dataset(spark, data_dir, "order_changes")
    for batch_df in (
        changes_df.filter("change_seq > 3"),
        changes_df.filter("change_seq <= 3"),
        changes_df,
    ):
        merge_order_changes(orders_table, batch_df)
        actual = to_sorted_tuples(orders_table.read(), "order_id", "status")
        assert actual == [(1, "newest"), (3, "back"), (4, "copied")]


def test_cursor_persists_across_runs_and_interruptions(spark, tmp_path, monkeypatch):
    data_dir = make_data_dir(
        tmp_path,
        order_changes=[make_order_change(1, "insert", 1, "first", day=4, synced=5)],
    )

    def sync() -> list[tuple]:
        orders_df = queries.sync_orders_by_cursor(
            spark, data_dir, lake_dir=str(tmp_path / "lake")
        )
        return to_sorted_tuples(orders_df, "order_id", "status")

    assert sync() == [(1, "first")]
    new_changes = [
        make_order_change(2, "insert", 2, "too late", day=3, synced=6),
        make_order_change(3, "insert", 3, "at the cursor", day=4, synced=6),
        make_order_change(4, "update", 1, "second", day=5, synced=6),
        make_order_change(5, "delete", 1, day=6, synced=7),
    ]
    append_to_dataset(tmp_path, "order_changes", new_changes)

    original_upsert = Table.upsert

    def upsert_then_interrupt(*args, **kwargs) -> None:
        original_upsert(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Table, "upsert", upsert_then_interrupt)
        sync()
    assert sync() == sync() == [(1, "second"), (3, "at the cursor")]


def test_cursor_sync_cannot_restore_rows_deleted_by_change_feed(spark, tmp_path, lake):
    change_feed = [
        make_order_change(1, "update", 1, "changed"),
        make_order_change(2, "delete", 1),
    ]
    data_dir = make_data_dir(
        tmp_path, raw_orders=[{"order_id": 1}], order_changes=change_feed
    )
    for apply_feed in (queries.apply_order_changes, stream_apply_order_changes):
        apply_feed(spark, data_dir, lake_dir=lake.root.path)
        with pytest.raises(ShoplakeError, match="kept by another job"):
            queries.sync_orders_by_cursor(spark, data_dir, lake_dir=lake.root.path)
        assert lake.raw.table("orders").read().isEmpty()


def make_single_order_table(data_dir: Path) -> pa.Table:
    make_data_dir(data_dir, raw_orders=[{"order_id": 1}])
    return pq.read_table(data_dir / "raw_orders.parquet")


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (build_staging_tables, "stg_orders"),
        (customer_360, "customer_360"),
        (daily_retail_run, "customer_360"),
    ],
)
def test_rejects_file_with_missing_column_and_preserves_existing_table(
    spark, tmp_path, lake, job, output
):
    append_to_dataset(
        tmp_path, "raw_orders", make_single_order_table(tmp_path).drop_columns("status")
    )
    lake.analytics.table(output).replace(spark.range(3))
    with pytest.raises(
        (SchemaError, BuildError), match="status is missing|Failed: stg_orders"
    ):
        job(spark, str(tmp_path), lake_dir=lake.root.path)
    assert lake.analytics.table(output).read().count() == 3
