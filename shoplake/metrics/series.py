"""Gauge and liveness queries over samples with ``series_id``, ``sampled_at`` and ``sample_value``.

Samples may be duplicated or out of order. Queries that use the value ignore non-finite samples and
break ties on timestamp by taking the largest value.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.numeric import floor_divide, is_finite
from shoplake.functions.temporal import micros_between, duration_to_micros, timestamp_of
from shoplake.operators.latest import latest_per_key


@dataclass(frozen=True)
class TimeRange:
    """A dashboard time range, divided into fixed-length steps indexed from 0."""

    start: datetime
    end: datetime
    step: timedelta

    def step_of(self, timestamp: Column) -> Column:
        """Return the index of the step containing ``timestamp``."""
        return floor_divide(
            micros_between(timestamp_of(self.start), timestamp),
            duration_to_micros(self.step),
        )

    def start_of(self, step_index: Column) -> Column:
        """Return the start timestamp of the given step."""
        return timestamp_of(self.start) + step_index * F.lit(self.step)


def select_series(
    samples: DataFrame, metric: str, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Filter samples by metric name and exact label values."""
    condition = F.col("metric") == metric
    for label, value in (labels or {}).items():
        condition &= F.col("series_labels")[label] == value
    return samples.filter(condition).select("series_id", "sampled_at", "sample_value")


def get_latest_values(samples: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest finite sample per series at or before ``as_of``, with no lookback limit."""
    eligible_df = filter_finite_samples(samples).filter(
        F.col("sampled_at") <= timestamp_of(as_of)
    )
    return latest_per_key(eligible_df, ["series_id"], ["sampled_at", "sample_value"])


def downsample(samples: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return the latest value per series and step, excluding the range end. Gaps are not filled."""
    sampled_at = F.col("sampled_at")
    bucketed_df = (
        filter_finite_samples(samples)
        .filter(
            (sampled_at >= timestamp_of(time_range.start))
            & (sampled_at < timestamp_of(time_range.end))
        )
        .withColumn("step_start", time_range.start_of(time_range.step_of(sampled_at)))
    )
    latest_df = latest_per_key(
        bucketed_df, ["series_id", "step_start"], ["sampled_at", "sample_value"]
    )
    return latest_df.select("series_id", "step_start", "sample_value")


def count_active_series(
    samples: DataFrame, time_range: TimeRange, lookback: timedelta
) -> DataFrame:
    """Count the series with a sample within ``lookback`` of each step, including the range end.

    Each sample marks its series active for an interval of steps. A series has at most two distinct
    intervals per step. Overlaps are trimmed so that it is counted only once at each step.
    """
    sampled_at = F.col("sampled_at")
    last_step = (time_range.end - time_range.start) // time_range.step
    intervals_df = (
        samples.filter(
            sampled_at.between(
                timestamp_of(time_range.start - lookback), timestamp_of(time_range.end)
            )
        )
        .select(
            "series_id",
            (
                time_range.step_of(sampled_at - F.lit(timedelta(microseconds=1))) + 1
            ).alias("first"),
            F.least(
                time_range.step_of(sampled_at + F.lit(lookback)), F.lit(last_step)
            ).alias("last"),
        )
        .distinct()
    )
    previous_end = F.lag("last").over(
        Window.partitionBy("series_id").orderBy("last", "first")
    )
    active_df = (
        intervals_df.withColumn(
            "first", F.greatest("first", previous_end + 1, F.lit(0))
        )
        .filter(F.col("first") <= F.col("last"))
        .select(F.explode(F.sequence("first", "last")).alias("step"), "series_id")
    )
    steps_df = samples.sparkSession.range(last_step + 1, numPartitions=1).toDF("step")
    return (
        steps_df.unionByName(active_df, allowMissingColumns=True)
        .groupBy("step")
        .agg(F.count("series_id").alias("series_count"))
        .select(
            time_range.start_of(F.col("step")).alias("evaluated_at"), "series_count"
        )
    )


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Keep only samples with a finite value."""
    return samples.filter(is_finite(F.col("sample_value")))
