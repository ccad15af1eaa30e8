"""Incremental sync using a change timestamp as the cursor (high-water mark)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.temporal import timestamp_of
from shoplake.sources.table import Table


def sync_by_cursor(
    target: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    cursor_column: str,
    tie_break: Sequence[str] = (),
) -> None:
    """Run one sync per ``sync_date`` in ``source_df``, skipping dates with no rows to load.

    Each sync upserts the rows changed at or after the cursor, which is the maximum
    ``cursor_column`` value in the target. Unlike a change feed, a cursor misses deletes and
    late-arriving rows. Because the cursor is derived from the target's data, it stays correct
    after an interruption and resets when the target is reloaded.
    """
    target_df, cursor = target.read(), None
    if cursor_column in target_df.columns:
        (cursor,) = target_df.agg(F.max(cursor_column)).first()

    def filter_by_cursor(df: DataFrame) -> DataFrame:
        return df.filter(F.col(cursor_column) >= timestamp_of(cursor)) if cursor else df

    source_df = source_df.dropna(subset=["sync_date", cursor_column])
    batch_cursors_df = (
        filter_by_cursor(source_df).groupBy("sync_date").agg(F.max(cursor_column))
    )
    for sync_date, batch_cursor in sorted(batch_cursors_df.collect()):
        batch_df = source_df.filter(F.col("sync_date") == sync_date).drop("sync_date")
        target.upsert(
            filter_by_cursor(batch_df), keys, order_by=[cursor_column, *tie_break]
        )
        cursor = max(cursor or batch_cursor, batch_cursor)
