"""Tests for range slices, running totals, ranking and row replication against plain Python."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, groupby

from pyspark.sql import functions as F

from shoplake.operators import slices
from shoplake.operators.latest import latest_per_key
from shoplake.operators.ordering import top_k, with_position, with_running_totals
from shoplake.operators.rows import repeat_rows
from shoplake.operators.slices import SLICE_COLUMN, Slices
from tests.support import configured, to_sorted_tuples


def test_slices_preserve_sort_order_and_split_hot_key(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(30_000).withColumn("key", key)
    sliced_rows = to_sorted_tuples(
        Slices.fit(df, ["key", "id"]).assign(df), "key", "id", SLICE_COLUMN
    )
    slice_ids = [slice_id for _, _, slice_id in sliced_rows]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 3 * len(slice_ids) / len(set(slice_ids))
    assert len({slice_id for key, _, slice_id in sliced_rows if key == 7}) > 1


def test_slices_preserve_microsecond_precision(spark):
    timestamps = [
        (datetime(2024, 3, 10, 2, 30) + timedelta(microseconds=n),) for n in range(500)
    ]
    df = spark.createDataFrame(timestamps, "moment timestamp_ntz")
    fitted = Slices.fit(df, ["moment"])
    assert (
        fitted.assign(df).select(SLICE_COLUMN).distinct().count()
        == len(fitted.bounds) + 1
    )


def test_positions_are_correct_at_max_slice_count(spark, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 1)
    df = spark.range(2 * slices.MAX_SLICES)
    assert with_position(df, ["id"]).filter("row_position != id + 1").isEmpty()


def test_running_totals_match_sequential_scan(spark):
    rng = random.Random(0)
    groups = ("hot", "hot", "", 'quote"', None, "rare")
    data = [
        (rng.choice(groups), rng.gauss(0, 1), rng.randint(-5, 9)) for _ in range(2000)
    ]
    data += [("hot", math.inf, 1), ("hot", -math.inf, 1), ("single", 0.0, 3)]
    df = spark.createDataFrame(data, "name string, value double, amount int")

    expected = []
    for _, group_rows in groupby(
        sorted(data, key=lambda r: (str(r[0]), r[1])), key=lambda r: r[0]
    ):
        group_rows = list(group_rows)
        totals = accumulate(amount for _, _, amount in group_rows)
        expected += [
            (*row, total) for row, total in zip(group_rows, totals, strict=True)
        ]
    result_df = with_running_totals(
        df, {"total": F.col("amount")}, ["value"], group_by=["name"]
    )
    assert Counter(to_sorted_tuples(result_df)) == Counter(expected)


def test_positions_sort_null_first_and_nan_last(spark):
    df = spark.createDataFrame(
        [(1, math.nan), (2, None), (3, 5.0)], "id int, value double"
    )
    assert to_sorted_tuples(with_position(df, ["value"]), "id", "row_position") == [
        (1, 3),
        (2, 1),
        (3, 2),
    ]
    assert with_position(df.limit(0), ["value"]).isEmpty()


def test_top_k_ranks_all_rows_when_fewer_than_k(spark):
    assert to_sorted_tuples(top_k(spark.range(3), [F.desc("id")], 5)) == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]


def test_latest_per_key_preserves_nulls_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [
            (1, 1, 9, "old"),
            (1, 2, 1, "tied"),
            (1, 2, 2, None),
            (None, None, 1, "untimed"),
        ],
        "key int, time int, id int, value string",
    )
    latest_df = latest_per_key(df, ["key"], ["time", "id"])
    assert to_sorted_tuples(latest_df) == [(None, None, 1, "untimed"), (1, 2, 2, None)]


def test_repeat_rows_distributes_hot_row_across_partitions(spark):
    expected_counts = {"one": 1, "full chunk": 10, "just over": 11, "hot": 1234}
    df = spark.createDataFrame(
        [*expected_counts.items(), ("none", 0)], "name string, copies int"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        repeated_df = repeat_rows(df, F.col("copies"), chunk=10)
        row_partitions = to_sorted_tuples(
            repeated_df.select("name", F.spark_partition_id())
        )
    assert Counter(name for name, _ in row_partitions) == expected_counts
    assert (
        len({partition_id for name, partition_id in row_partitions if name == "hot"})
        > 1
    )
