"""Sliding-window counter rates with reset handling.

Time is bucketed into window-sized periods, so a window spans the end of one period and the start of
the next. Each sample gets a ``reading`` struct holding a prefix sum (the increase since its
period's first sample) and a suffix sum (the increase up to the next period's first sample). A
window's increase is one suffix sum plus one prefix sum. No sample outside the window contributes,
and the cost is linear in the number of samples, regardless of how many fall in a window.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.numeric import floor_divide
from shoplake.functions.temporal import (
    MICROS_PER_SECOND,
    micros_between,
    duration_to_micros,
    timestamp_of,
)
from shoplake.metrics.series import filter_finite_samples
from shoplake.operators.asof import VersionedTable, as_of_join
from shoplake.operators.joins import hot_keys
from shoplake.operators.ordering import with_running_totals
from shoplake.scratch import checkpointed

# Each series is partitioned into time blocks of WINDOWS_PER_BLOCK windows. If any block would reach
# CROWDED_BLOCK_ROWS samples, the skew-tolerant sliced strategy is used instead.
WINDOWS_PER_BLOCK = 2
CROWDED_BLOCK_ROWS = 500_000

_EPOCH = date(1970, 1, 1)


def compute_counter_rates(samples: DataFrame, window: timedelta) -> DataFrame:
    """Compute the per-second counter rate over each sample's trailing window, bounds inclusive.

    A decrease in value is treated as a counter reset to zero. The rate is measured between the
    window's first and last samples, and is null if the window contains only one sample.
    """
    window_micros = duration_to_micros(window)
    block_micros = WINDOWS_PER_BLOCK * duration_to_micros(window)
    ts_micros = micros_between(timestamp_of(_EPOCH), F.col("sampled_at"))
    finite_df = filter_finite_samples(samples)
    deduplicated_df = (
        finite_df.groupBy("series_id", "sampled_at")
        .agg(F.max("sample_value").alias("value"))
        .withColumns(
            {"at": ts_micros, "period": floor_divide(ts_micros, window_micros)}
        )
    )
    block_keys_df = finite_df.select(
        F.xxhash64("series_id", floor_divide(ts_micros, block_micros)).alias("block")
    )
    if hot_keys(block_keys_df, "block", CROWDED_BLOCK_ROWS):
        bounds_df = _window_bounds_by_slices(deduplicated_df, window_micros)
    else:
        bounds_df = _window_bounds_by_blocks(
            deduplicated_df, window_micros, block_micros
        )

    first, last = F.col("first"), F.col("reading")
    previous_period_increase = F.when(
        first["period"] < last["period"], first["onward"]
    ).otherwise(0.0)
    increase = previous_period_increase + last["so_far"]
    return bounds_df.select(
        "series_id",
        "sampled_at",
        (last["number"] - first["number"] + 1).alias("sample_count"),
        F.try_divide(increase, (last["at"] - first["at"]) / MICROS_PER_SECOND).alias(
            "rate"
        ),
    )


def _window_bounds_by_blocks(
    samples: DataFrame, window_micros: int, block_micros: int
) -> DataFrame:
    """Add each sample's ``reading`` and its window's ``first`` reading, using a single shuffle.

    Samples from the window preceding a block are replicated into it. Each sample emits a marker row
    at the time it expires from the window, making its successor the first reading from then on.
    """
    ts_micros, marker = F.col("at"), F.col("marker")
    block_spec = Window.partitionBy("series_id", "block")
    ordered_spec = block_spec.orderBy(ts_micros)
    period_spec = Window.partitionBy("series_id", "block", "period")
    forward_fill_spec = block_spec.orderBy(
        ts_micros + marker * window_micros, marker
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source_block = floor_divide(ts_micros, block_micros)
    last_block = floor_divide(ts_micros + window_micros, block_micros)
    first_reading = F.when(marker == 1, F.col("successor")).when(
        F.col("number") == 1, F.col("reading")
    )
    return (
        samples.withColumn("block", F.explode(F.sequence(source_block, last_block)))
        .withColumns(
            {
                "number": F.row_number().over(ordered_spec).cast("bigint"),
                "previous": F.lag("value").over(ordered_spec),
                "previous_period": F.lag("period").over(ordered_spec),
                "next": F.lead("value").over(ordered_spec),
            }
        )
        .withColumn(
            "so_far",
            F.sum(_increase_within_period()).over(period_spec.orderBy(ts_micros)),
        )
        .withColumn(
            "onward",
            F.sum(_counter_increase("value", "next")).over(
                period_spec.orderBy(ts_micros.desc())
            ),
        )
        .withColumn("reading", _reading_struct())
        .withColumn("successor", F.lead("reading").over(ordered_spec))
        .withColumn("marker", F.explode(F.lit([0, 1]).cast("array<bigint>")))
        .withColumn(
            "first", F.last(first_reading, ignorenulls=True).over(forward_fill_spec)
        )
        .filter((marker == 0) & (F.col("block") == source_block))
    )


def _window_bounds_by_slices(samples: DataFrame, window_micros: int) -> DataFrame:
    """Add each sample's ``reading`` and its window's ``first`` reading, in several sliced passes.

    This costs more than ``_window_bounds_by_blocks`` but distributes a series of any density.
    """
    ts_micros, keys = F.col("at"), ["series_id"]
    samples = checkpointed(samples.withColumn("backwards", -ts_micros))
    lag_columns = {
        "previous": "value",
        "previous_at": "at",
        "previous_period": "period",
    }
    lag_table = VersionedTable(
        samples.withColumn("since", ts_micros + 1), keys, "since", lag_columns
    )
    lead_table = VersionedTable(
        samples.withColumn("since", 1 - ts_micros), keys, "since", {"next": "value"}
    )
    readings = as_of_join(
        checkpointed(as_of_join(samples, "at", lag_table)), "backwards", lead_table
    )
    for amounts, order_col, group_cols in (
        ({"number": F.lit(1)}, "at", keys),
        ({"so_far": _increase_within_period()}, "at", [*keys, "period"]),
        (
            {"onward": _counter_increase("value", "next")},
            "backwards",
            [*keys, "period"],
        ),
    ):
        readings = with_running_totals(
            checkpointed(readings), amounts, [order_col], group_cols
        )
    readings = checkpointed(readings.withColumn("reading", _reading_struct()))
    # A reading is the first in every window whose start falls in (previous_at, at].
    valid_from = F.coalesce(F.col("previous_at") + 1, ts_micros - window_micros)
    first_readings = VersionedTable(
        readings.withColumn("since", valid_from), keys, "since", {"first": "reading"}
    )
    return as_of_join(
        readings.withColumn("start", ts_micros - window_micros), "start", first_readings
    )


def _counter_increase(previous_col: str, current_col: str) -> Column:
    """Return the delta between two values: the current value after a reset, 0 if either is null."""
    previous = F.col(previous_col)
    current = F.col(current_col)
    return F.when(current < previous, current).otherwise(
        F.zeroifnull(current - previous)
    )


def _increase_within_period() -> Column:
    same_period = F.col("previous_period") == F.col("period")
    return F.when(same_period, _counter_increase("previous", "value")).otherwise(0.0)


def _reading_struct() -> Column:
    return F.struct("number", "at", "period", "so_far", "onward")
