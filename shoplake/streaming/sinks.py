"""Streaming sinks that write to a table without losing or duplicating rows on restart.

A checkpoint is tied to the table load the stream started from, so replacing the table makes the
stream reprocess its input. If ``every`` is set, the stream keeps running and polls at that trigger
interval; otherwise it stops after processing all available input.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplake.operators.rows import create_literal_df
from shoplake.sources.schemas import to_ddl
from shoplake.sources.table import Table


def append_to(
    table: Table, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append using Spark's file sink, whose metadata log commits each micro-batch exactly once."""
    output_dir = table.stream_folder(dict(stream_df.dtypes))
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", output_dir), table, every
    )


def merge_into(
    table: Table,
    stream_df: DataFrame,
    merge: Callable[[DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``merge`` on each micro-batch of new or updated rows.

    ``merge`` must be idempotent because Spark can replay the last micro-batch after a restart.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: merge(df)
    )
    return _start_query(writer, table, every)


def upsert_into(
    table: Table,
    stream_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the table, creating an empty table first if needed."""
    table.create(like=stream_df)
    return merge_into(
        table, stream_df, partial(table.upsert, keys=keys, order_by=order_by), every
    )


def append_deduplicated(
    table: Table,
    stream_df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate each micro-batch on ``key``, then transform and append rows not yet in the table.

    An anti-join against the target table handles both replayed batches and arbitrarily late
    duplicates without unbounded state. The table is range-partitioned by ``key`` and each batch
    reads only the partitions containing its keys, so its cost does not grow with history.
    """
    if not table.exists():
        empty_df = create_literal_df(table.spark, [], to_ddl(dict(stream_df.dtypes)))
        table.create(like=transform(empty_df), ranged_by=key)

    def append_new_rows(batch_df: DataFrame) -> None:
        new_df = batch_df.dropDuplicates([key]).join(
            table.read_near(batch_df), key, "left_anti"
        )
        table.append(transform(new_df))

    return merge_into(table, stream_df, append_new_rows, every)


def _start_query(
    writer: DataStreamWriter, table: Table, every: str | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", table.progress("checkpoint").path)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()
