"""Tests for the dashboard panel queries, using datasets small enough to verify by hand."""

import math
from datetime import timedelta

import pytest

from shoplake.metrics import counters, queries
from tests.support import assert_same_rows, make_data_dir, to_sorted_tuples


def at(seconds: float):
    """Return the dashboard's end time offset by the given number of seconds."""
    return queries.DASHBOARD_END + timedelta(seconds=seconds)


def write_metric_samples(data_dir, series: dict[int, dict[float, float | None]]) -> str:
    """Write samples for the metric "m". Series 9 is labeled with a different database."""
    samples = [
        {
            "series_id": series_id,
            "metric": "m",
            "series_labels": {"datname": "other" if series_id == 9 else "retail_db"},
            "sampled_at": at(seconds),
            "sample_value": value,
        }
        for series_id, values in series.items()
        for seconds, value in values.items()
    ]
    return make_data_dir(data_dir, metric_samples=samples)


def test_latest_gauge_returns_last_valid_sample_up_to_end_time(spark, tmp_path):
    series = {
        1: {-30: 4, -15: 5, 0: math.nan},
        2: {0: 7, 1: 8},
        3: {-5: None},
        9: {0: 1},
    }
    latest_df = queries.latest_gauge(
        spark, write_metric_samples(tmp_path, series), metric="m"
    )
    actual = sorted((row[0], *row[-2:]) for row in latest_df.collect())
    assert actual == [(1, at(-15), 5), (2, at(0), 7)]


def test_series_count_uses_five_minute_lookback(spark, tmp_path):
    series = {1: {-610: 1, -605: 1}, 2: {-400: 0}, 3: {-1300: 1, 10: 1}}
    counts = dict(
        to_sorted_tuples(
            queries.series_count(
                spark, write_metric_samples(tmp_path, series), metric="m"
            )
        )
    )
    step_offsets = (-900, -630, -600, -390, -330, -300, -120, -90, 0)
    assert [counts[at(seconds)] for seconds in step_offsets] == [
        0,
        0,
        1,
        2,
        2,
        1,
        1,
        0,
        0,
    ]


def test_gauge_series_returns_last_valid_sample_per_non_empty_step(spark, tmp_path):
    series = {1: {-1000: 1, -85: 2, -70: 3, -65: math.nan, -10: 4, 5: 5}}
    points = to_sorted_tuples(
        queries.gauge_series(spark, write_metric_samples(tmp_path, series), metric="m")
    )
    assert [point[-1] for point in points] == [3, 4]


@pytest.mark.parametrize("crowded", [[], ["a crowded block"]], ids=["blocks", "slices"])
def test_counter_rate_is_unaffected_by_large_value_outside_window(
    spark, tmp_path, monkeypatch, crowded
):
    monkeypatch.setattr(counters, "hot_keys", lambda *_: crowded)
    series = {
        1: {0: 1.8e19, 15: 5, 400: 100, 415: 2},
        2: {0: 1.8e19, 15: 5, 7200: 100, 7215: 2},
        3: {0: 1, 10: 1.8e19, 200: 5, 290: 9, 400: 12, 500: 3},
    }
    expected = []
    for series_id, values in series.items():
        for window_end in values:
            times = [time for time in values if window_end - 300 <= time <= window_end]
            pairs = [
                (values[t0], values[t1])
                for t0, t1 in zip(times, times[1:], strict=False)
            ]
            increase = sum(curr if curr < prev else curr - prev for prev, curr in pairs)
            rate = increase / (window_end - times[0]) if pairs else None
            expected.append((series_id, at(window_end), len(times), rate))
    rates_df = queries.counter_rate(
        spark, write_metric_samples(tmp_path, series), metric="m"
    )
    assert_same_rows(rates_df.collect(), expected)
