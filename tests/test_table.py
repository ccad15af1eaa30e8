"""Tests for table contents read via the Table API and SQL after successful and failed writes."""

import random
import re
from contextlib import suppress
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoplake.errors import MissingTablesError, SchemaError, ShoplakeError
from shoplake.sources import table as table_module
from shoplake.sources.catalog import list_tables
from shoplake.sources.lake import Lake
from shoplake.sources.table import DELETED_COLUMN, Table
from tests.support import configured, get_physical_plan, to_sorted_tuples

VERSIONS_SCHEMA = f"id bigint, version int, value string, {DELETED_COLUMN} boolean"


@pytest.fixture
def table(lake) -> Table:
    return lake.analytics.table("things")


def read_and_verify_rows(table: Table) -> list[tuple]:
    """Return the table's sorted rows, asserting that the Table API and SQL results match."""
    api_df = table.read()
    sql_df = table.spark.table(table.name)
    assert api_df.dtypes == sql_df.dtypes
    rows = to_sorted_tuples(api_df)
    assert to_sorted_tuples(sql_df) == rows
    return rows


def inject_failure(df):
    return df.withColumn("id", F.expr("IF(id < 7, id, raise_error('boom'))"))


def test_reading_missing_table_raises(table):
    with pytest.raises(MissingTablesError, match="things"):
        table.read()


def test_replace_supports_self_reads_and_schema_changes(spark, table):
    table.replace(spark.range(3))
    assert read_and_verify_rows(table) == [(0,), (1,), (2,)]
    table.replace(table.read().filter("id > 0"))
    assert read_and_verify_rows(table) == [(1,), (2,)]
    table.replace(table.read().selectExpr("string(id) AS text").limit(0))
    assert read_and_verify_rows(table) == []
    assert table.read().columns == ["text"]


@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, lambda table, df: table.upsert(df, ["id"])]
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError), match="boom"):
        write(table, inject_failure(spark.range(10).withColumn("extra", F.lit(1))))
    assert read_and_verify_rows(table) == [(0,), (1,)]


def test_append_matches_columns_by_name_and_evolves_schema(spark, table):
    table.append(spark.createDataFrame([(1, "a")], "id bigint, name string"))
    table.append(
        spark.createDataFrame([(True, "b", 2)], "added boolean, NAME string, id int")
    )
    assert read_and_verify_rows(table) == [(1, "a", None), (2, "b", True)]
    table.append(spark.range(3, 4))
    assert read_and_verify_rows(table) == [
        (1, "a", None),
        (2, "b", True),
        (3, None, None),
    ]
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("added", "boolean"),
    ]


def test_append_rejects_entire_batch_with_incompatible_schema(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(SchemaError, match="id is string, not bigint"):
        table.append(spark.createDataFrame([("2", "x")], "id string, added string"))
    assert read_and_verify_rows(table) == [(0,)]


@pytest.mark.parametrize("compaction_bytes", [table_module.COMPACTION_BYTES, 0])
def test_out_of_order_upserts_keep_latest_version_per_key(
    spark, table, monkeypatch, compaction_bytes
):
    monkeypatch.setattr(table_module, "COMPACTION_BYTES", compaction_bytes)
    rng = random.Random(5)
    keys = [None, *range(12)]
    values = [None, "a", "b"]
    records = [
        (rng.choice(keys), version, rng.choice(values), rng.random() < 0.3)
        for version in rng.sample(range(48), 48)
    ]
    latest_by_key = {}
    for batch in (records[:16], records[16:32], [], records[32:], records[:32]):
        table.upsert(
            spark.createDataFrame(batch, VERSIONS_SCHEMA), ["id"], order_by=["version"]
        )
        for row in batch:
            latest_by_key[row[0]] = max(
                row, latest_by_key.get(row[0], row), key=lambda record: record[1]
            )
        assert set(read_and_verify_rows(table)) == {
            row[:3] for row in latest_by_key.values() if not row[3]
        }


def test_upsert_writes_only_changed_rows(spark, table, tmp_path):
    table.upsert(spark.range(10_000).withColumn("value", F.lit("old")), ["id"])
    existing_files = set(tmp_path.rglob("*.parquet"))
    table.upsert(spark.range(5, 7).withColumn("value", F.lit("new")), ["id"])
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert spark.read.parquet(*map(str, new_files)).count() == 2
    assert to_sorted_tuples(table.read().groupBy("value").count()) == [
        ("new", 2),
        ("old", 9998),
    ]


def test_compaction_preserves_rows_and_removes_join_from_read_plan(spark):
    analytics = Lake(spark).analytics
    table = analytics.table("things")
    table.upsert(spark.range(2).withColumn("value", F.lit("old")), ["id"])
    table.upsert(spark.range(1, 3).withColumn("value", F.lit("new")), ["id"])
    assert to_sorted_tuples(list_tables(spark, [analytics.name]), "table_name") == [
        ("things",)
    ]
    table.compact()
    assert "Join" not in get_physical_plan(table.read())
    assert read_and_verify_rows(table) == [(0, "old"), (1, "new"), (2, "new")]
    assert to_sorted_tuples(list_tables(spark, [analytics.name]), "table_name") == [
        ("things",)
    ]


def test_readers_keep_snapshot_across_upserts_and_compaction(spark, table, monkeypatch):
    def upsert_version(version: int) -> None:
        df = spark.range(version, version + 2).withColumn("version", F.lit(version))
        table.upsert(df, ["id"])

    upsert_version(0)
    upsert_version(1)
    readers = [table.read(), spark.table(table.name)]
    for version in range(2, 6):
        upsert_version(version)
    monkeypatch.setattr(table_module, "COMPACTION_BYTES", 0)
    upsert_version(6)
    assert all(
        to_sorted_tuples(reader) == [(0, 0), (1, 1), (2, 1)] for reader in readers
    )
    assert read_and_verify_rows(table) == [*((n, n) for n in range(7)), (7, 6)]
    (active_folder,) = {Path(file).parent.name for file in table.read().inputFiles()}
    unused_folders = [Path(folder).name for folder in table.unused_folders()]
    assert len(unused_folders) == 7 and active_folder not in unused_folders


def test_reading_an_upserted_table_neither_shuffles_nor_sorts(spark, table):
    table.replace(spark.range(1000).withColumn("value", F.lit("old")))
    for start in (0, 500):
        table.upsert(
            spark.range(start, start + 100).withColumn("value", F.lit("new")), ["id"]
        )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for df in (table.read(), spark.table(table.name)):
            assert len(df.collect()) == 1000
            assert "LeftAnti" in get_physical_plan(df) and not re.search(
                "Exchange|Sort", get_physical_plan(df)
            )


def test_bucket_count_grows_with_table_size(spark, table, monkeypatch):
    monkeypatch.setattr(table_module, "BUCKET_BYTES", 20_000)
    table.upsert(spark.range(15_000).withColumn("value", F.xxhash64("id")), ["id"])
    assert table.read().count() == 15_000
    assert len(table.read().inputFiles()) > 2 * table_module.MIN_BUCKETS


@pytest.mark.parametrize("statement", ["CREATE TABLE", "ALTER VIEW", "DROP TABLE"])
def test_writes_are_atomic_on_catalog_failure(spark, table, monkeypatch, statement):
    original_sql = spark.sql

    def failing_sql(query: str):
        if query.startswith(statement):
            raise ConnectionError
        return original_sql(query)

    def attempt_write(write, *args) -> list[tuple]:
        with monkeypatch.context() as patched, suppress(ConnectionError):
            patched.setattr(spark, "sql", failing_sql)
            write(*args)
        return read_and_verify_rows(table)

    table.replace(spark.range(1))
    replace_committed = statement == "DROP TABLE"
    after_replace = attempt_write(table.replace, spark.range(2))
    assert after_replace == ([(0,), (1,)] if replace_committed else [(0,)])
    after_upsert = attempt_write(
        table.upsert, spark.range(2).withColumn("value", F.lit(7)), ["id"]
    )
    assert after_upsert == (
        after_replace if statement == "ALTER VIEW" else [(0, 7), (1, 7)]
    )


def test_read_near_prunes_range_partitions(spark, table):
    range_width = 2**table_module.RANGE_BITS
    table.create(like=spark.range(0), ranged_by="id")
    for start in (0, 1):
        table.append(spark.range(start - range_width, 9 * range_width, range_width))
    keys_df = spark.createDataFrame(
        [(0,), (8 * range_width + 5,), (50 * range_width,)], "id bigint"
    )
    assert to_sorted_tuples(table.read_near(keys_df)) == [
        (0,),
        (1,),
        (8 * range_width,),
        (8 * range_width + 1,),
    ]
    table.refresh()
    assert len(read_and_verify_rows(table)) == 20


def test_replace_does_not_drop_existing_managed_table(spark):
    analytics = Lake(spark).analytics
    spark.range(3).write.saveAsTable(f"{analytics.name}.theirs")
    with pytest.raises(ShoplakeError, match="managed"):
        analytics.table("theirs").replace(spark.range(1))
    assert spark.table(f"{analytics.name}.theirs").count() == 3


def test_attach_restores_missing_catalog_entries(spark, tmp_path):
    root = str(tmp_path / "it's a lake")
    Lake(spark, root).ml.table("kept").replace(spark.range(2))
    spark.sql("DROP VIEW ml.kept")
    Lake(spark, root).attach()
    assert spark.table("ml.kept").count() == 2
    assert ("ml", "kept") in to_sorted_tuples(list_tables(spark, ["ml", "absent"]))


def test_temporary_lakes_are_isolated(spark):
    first, second = Lake(spark), Lake(spark)
    assert first.analytics.name != second.analytics.name
    assert first.root != second.root
