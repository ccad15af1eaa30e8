"""Tests for CSV snapshots, sorted Parquet exports and the shared scratch folder."""

import uuid
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shoplake.scratch import CHECKPOINT_SETTING, get_scratch_folder
from shoplake.sources import parquet
from shoplake.sources.csv import read_snapshot, write_snapshot
from shoplake.sources.lake import Lake
from shoplake.sources.parquet import write_sorted
from tests.messy_shop import EDGE_CASE_STRINGS
from tests.support import configured, to_sorted_tuples

EDGE_CASE_TEXT = st.text(
    st.sampled_from(' ",\\\n\r\t#\0\ufeff\u2028a') | st.characters(codec="utf-8")
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.none() | EDGE_CASE_TEXT, min_size=100, max_size=100))
def test_snapshot_round_trips_arbitrary_text(spark, texts):
    texts = [*texts, *EDGE_CASE_STRINGS, "long " * 300_000]
    data = [(text, row_id, text) for row_id, text in enumerate(texts)]
    df = spark.createDataFrame(data, "first string, id int, last string")
    folder = Lake(spark).snapshots
    write_snapshot(df, folder, "texts")
    assert to_sorted_tuples(
        read_snapshot(folder, "texts", df.schema)
    ) == to_sorted_tuples(df)


def test_snapshot_round_trips_doubles_and_timestamps(spark, lake):
    data = [
        (0.1 + 0.2, datetime(2024, 3, 10, 2, 30, 0, 1)),
        (-1e-300, None),
        (None, None),
    ]
    df = spark.createDataFrame(data, "number double, moment timestamp_ntz")
    write_snapshot(df, lake.snapshots, "values")
    assert to_sorted_tuples(
        read_snapshot(lake.snapshots, "values", df.schema)
    ) == to_sorted_tuples(df)


def test_snapshots_support_glob_reads_and_overwrites(spark, lake):
    for name, id_range in (
        ("a_1", (9, 10)),
        ("a_1", (0, 2)),
        ("a_2", (2, 3)),
        ("b_1", (7, 8)),
    ):
        write_snapshot(spark.range(*id_range), lake.snapshots, name)
    assert to_sorted_tuples(read_snapshot(lake.snapshots, "a_[0-9]")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_read_snapshot_rejects_mismatched_header(spark, lake):
    write_snapshot(spark.range(1), lake.snapshots, "ids")
    with pytest.raises(Exception, match="header does not conform"):
        read_snapshot(lake.snapshots, "ids", "amount bigint").collect()


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_scratch_folder():
    session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///scratch"})
    assert get_scratch_folder(session) == "hdfs:///scratch"
    assert session.sparkContext.chosen == ["hdfs:///scratch"]


def test_cluster_does_not_fall_back_to_local_scratch_folder():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_folder(make_stub_session("yarn", {}))


def test_sorted_export_is_globally_sorted_in_filename_order(spark, tmp_path):
    shuffled = spark.range(5000).orderBy(F.xxhash64("id")).repartition(3)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_sorted(spark.range(-9, 0), "id", str(tmp_path))
        numbered = write_sorted(shuffled, "id", str(tmp_path))
    files = sorted(tmp_path.glob("*.parquet"))
    assert len(files) > 1
    assert [n for file in files for n in pq.read_table(file)["id"].to_pylist()] == list(
        range(5000)
    )
    assert to_sorted_tuples(numbered) == [
        (row_id + 1, row_id) for row_id in range(5000)
    ]


def test_sorted_export_respects_max_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "MAX_SORTED_FILES", 3)
    monkeypatch.setattr(parquet, "ROWS_PER_SORTED_FILE", 1)
    with configured(spark, {"spark.sql.shuffle.partitions": 50}):
        numbered = write_sorted(spark.range(100), "id", str(tmp_path))
    assert len(list(tmp_path.glob("*.parquet"))) == 3
    assert to_sorted_tuples(numbered) == [(row_id + 1, row_id) for row_id in range(100)]
