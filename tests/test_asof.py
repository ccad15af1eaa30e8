"""Test the as-of join against a brute-force scan of all versions."""

import random
from datetime import datetime, timedelta

import pytest

from shoplake.operators import slices
from shoplake.operators.asof import VersionedTable, as_of_join
from tests.support import assert_same_rows, to_sorted_tuples

START = datetime(2024, 3, 9)
REQUESTS_SCHEMA = "id int, key int, time timestamp_ntz"
VERSIONS_SCHEMA = "key int, since timestamp_ntz, number int, value string"


def hours(count: float) -> datetime:
    return START + timedelta(hours=count)


def history(spark, versions, max_age=None) -> VersionedTable:
    versions_df = spark.createDataFrame(versions, VERSIONS_SCHEMA)
    columns = {"number": "number", "found": "value"}
    return VersionedTable(
        versions_df, ["key"], "since", columns, max_age, tie_break="number"
    )


@pytest.mark.parametrize("max_age", [None, timedelta(0), timedelta(hours=9)])
@pytest.mark.parametrize("rows_per_slice", [slices.ROWS_PER_SLICE, 2])
def test_join_matches_brute_force_with_skew_ties_and_nulls(
    spark, monkeypatch, max_age, rows_per_slice
):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", rows_per_slice)
    rng = random.Random(3)
    keys = [0] * 6 + [None, *range(1, 9)]
    times = [None, *[hours(40)] * 30, *map(hours, range(80))]
    requests = [
        (n % 900, rng.choice([*keys, 99]), rng.choice(times)) for n in range(1000)
    ]
    requests += requests[:20]
    versions = [
        (rng.choice(keys), rng.choice(times), n, rng.choice(["a", "b", None]))
        for n in range(60)
    ]

    def get_version_as_of(key, time):
        candidates = [
            (valid_from, version_number, value)
            for version_key, valid_from, version_number, value in versions
            if None not in (key, time, valid_from)
            and version_key == key
            and valid_from <= time
            and (max_age is None or time - valid_from <= max_age)
        ]
        return max(candidates)[1:] if candidates else (None, None)

    joined_df = as_of_join(
        spark.createDataFrame(requests, REQUESTS_SCHEMA),
        "time",
        history(spark, versions, max_age),
    )
    assert_same_rows(
        joined_df.collect(), [(*row, *get_version_as_of(*row[1:])) for row in requests]
    )


def test_max_age_bounds_are_inclusive_at_microsecond_precision(spark):
    microsecond = timedelta(microseconds=1)
    times = [hours(0) - microsecond, hours(0), hours(48), hours(48) + microsecond]
    requests_df = spark.createDataFrame(
        [(n, 1, time) for n, time in enumerate(times)], REQUESTS_SCHEMA
    )
    versions = history(spark, [(1, hours(0), 0, "v")], timedelta(days=2))
    actual = to_sorted_tuples(as_of_join(requests_df, "time", versions), "id", "found")
    assert actual == [(0, None), (1, "v"), (2, "v"), (3, None)]


def test_empty_history_preserves_all_requests(spark):
    requests_df = spark.createDataFrame([(1, 1, START)], REQUESTS_SCHEMA)
    assert to_sorted_tuples(as_of_join(requests_df, "time", history(spark, []))) == [
        (1, 1, START, None, None)
    ]


def test_rejects_column_name_collision(spark):
    requests_df = spark.createDataFrame([], REQUESTS_SCHEMA + ", found string")
    with pytest.raises(ValueError, match="found"):
        as_of_join(requests_df, "time", history(spark, []))
