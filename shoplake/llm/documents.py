"""Helpers for processing documents in Arrow batches and attaching the results to the input rows.

Operators identify a document by the composite ``KEY``: its ID (null maps to the maximum value) and
a hash of its text. This distinguishes rows that share an ID and spreads skewed IDs across tasks.
The caller's other columns are passed through in a single struct to avoid name collisions.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.llm.arrays import (
    bounded_slices,
    changes,
    run_start_indices,
    run_offsets,
    segment_sums,
)

KEY = ["id", "digest"]
NULL_ID = (1 << 63) - 1

# Bytes of text per NumPy call: enough to amortize call overhead while still fitting in CPU cache.
BATCH_BYTES = 1 << 19

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]


def key_columns() -> list[Column]:
    """Return expressions that derive the ``KEY`` columns from ``doc_id`` and ``text``."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("id"),
        F.xxhash64("text").alias("digest"),
    ]


def to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select ``KEY``, ``text`` and a ``rest`` struct containing all other columns."""
    return docs.select(*key_columns(), "text", _pack_other_columns(docs, "text"))


def restore_columns(
    df: DataFrame, original_df: DataFrame, result_names: Iterable[str]
) -> DataFrame:
    """Unpack the original columns from ``rest``, replacing or appending the result columns."""
    result_columns = {name.lower(): F.col(name) for name in result_names}
    restored_columns = [
        result_columns.pop(name.lower(), F.col("rest")[f"c{index}"].alias(name))
        for index, name in enumerate(original_df.columns)
    ]
    return df.select(*restored_columns, *result_columns.values())


def transform(
    df: DataFrame,
    partition_fn: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition using ``mapInArrow``.

    The function yields mappings of column names to NumPy arrays, Arrow arrays or lists.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in partition_fn(batches):
            arrays = [
                _as_arrow(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Workers are reused, so release memory to avoid holding this task's peak usage while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of rows, bounded by the size of their ``text`` column."""
    return transform(df, lambda batches: map(batch_fn, split_batches(batches)), schema)


def append_rest_field(schema: str, df: DataFrame) -> StructType:
    """Parse the DDL ``schema`` and append the ``rest`` field of ``df``."""
    return StructType.fromDDL(schema).add(df.schema["rest"])


def with_computed_column(
    df: DataFrame,
    input_col: str,
    make_batch_fn: Callable[[], Callable[[pa.Array], Any]],
    output_ddl: str,
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the column declared by ``output_ddl``, computing it from ``input_col``.

    ``make_batch_fn`` is called once per task and returns the function to apply to each batch.
    """
    packed_df = df.select(input_col, _pack_other_columns(df, input_col))
    schema = append_rest_field(output_ddl, packed_df).add(packed_df.schema[input_col])
    name = schema.names[0]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        batch_fn = make_batch_fn()
        for batch in split_batches(batches, input_col, batch_size):
            yield {
                name: batch_fn(batch[input_col]),
                input_col: batch[input_col],
                "rest": batch["rest"],
            }

    return restore_columns(
        transform(packed_df, process_partition, schema), df, [input_col, name]
    )


def split_batches(
    batches: Batches, column: str = "text", limit: int = BATCH_BYTES
) -> Batches:
    """Split batches so that each has at most ``limit`` bytes or list items in ``column``.

    A row that exceeds the limit is yielded as its own batch.
    """
    for batch in batches:
        for row_slice in bounded_slices(_sizes(batch[column]), limit):
            yield batch[row_slice]


def map_groups(
    df: DataFrame,
    keys: list[str],
    batch_fn: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
    payload: str,
    order: Iterable[str] = (),
) -> DataFrame:
    """Repartition by integer ``keys`` and apply ``batch_fn`` to batches of complete groups.

    Batching avoids per-group call overhead when there are millions of small groups. The caller
    must bound the size of each group, as measured by its ``payload`` column.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, keys, payload):
            yield from batch_fn(batch)

    return transform(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def group_starts(batch: pa.RecordBatch, keys: Iterable[str]) -> np.ndarray:
    """Return a mask marking the first row of each run of equal ``keys``."""
    return changes(*(batch[key].to_numpy() for key in keys))


def limit_rows_per_key(batches: Batches, max_rows: int) -> Batches:
    """Keep the first ``max_rows`` consecutive rows with the same ``KEY`` in each batch.

    Acts as a map-side combiner for duplicate rows.
    """
    for batch in batches:
        keep_mask = (
            np.arange(len(batch)) - run_start_indices(group_starts(batch, KEY))
            < max_rows
        )
        yield batch if keep_mask.all() else batch.filter(keep_mask)


def collect_per_document(df: DataFrame, output_col: str) -> DataFrame:
    """Group by ``KEY`` and collect each document's distinct rows into an array of structs."""
    fields = [column for column in df.columns if column not in KEY]
    return df.groupBy(*KEY).agg(F.collect_set(F.struct(*fields)).alias(output_col))


def flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and field arrays keyed by name."""
    structs = lists.flatten()
    fields = {
        field.name: np.asarray(structs.field(field.name)) for field in structs.type
    }
    return np.repeat(np.arange(len(lists)), _sizes(lists)), fields


def take_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> dict[str, pa.Array]:
    """Return the ``KEY`` columns of ``batch`` at the given row indices."""
    return {name: batch[name].take(row_indices) for name in KEY}


def _align_batches_to_groups(
    batches: Batches, keys: list[str], payload: str
) -> Batches:
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        offsets = run_offsets(group_starts(batch, keys))
        group_slices = bounded_slices(
            segment_sums(_sizes(batch[payload]) + 1, offsets), BATCH_BYTES
        )
        *complete, pending = [
            batch[offsets[s.start] : offsets[s.stop]] for s in group_slices
        ]
        yield from complete
    if pending is not None:
        yield pending


def _pack_other_columns(df: DataFrame, excluded_col: str) -> Column:
    """Pack all columns except ``excluded_col`` into a struct with positional field names.

    A placeholder field keeps the struct from being empty when there are no other columns.
    """
    fields = [
        F.col("`" + name.replace("`", "``") + "`").alias(f"c{index}")
        for index, name in enumerate(df.columns)
        if name.lower() != excluded_col
    ]
    return F.struct(*fields or [F.lit(True).alias("none")]).alias("rest")


def _sizes(column: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def _as_arrow(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
