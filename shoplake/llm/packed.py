"""Packed tables for large numbers of small records: each row holds one binary array per field.

One Spark row per record would cost many times the storage and processing time of the source text.
Instead, records are partitioned into buckets by key, and Spark groups and joins on ``bucket``.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from shoplake.llm.arrays import changes, run_offsets
from shoplake.llm.documents import Batches, Columns, split_batches
from shoplake.llm.texts import Texts

RECORD_BATCH_SIZE = 1 << 20

Records = dict[str, np.ndarray]

# All other fields are 64-bit integers.
_FIELD_DTYPES = {
    **dict.fromkeys(["probability", "inherited", "gain", "backoff"], np.float64),
    **dict.fromkeys(["lift", "found_counts"], np.float64),
    **dict.fromkeys(["home", "context_home", "n_listed", "n_found"], np.int32),
    "codes": np.uint16,
    "depth": np.int16,
}


def packed_schema(fields: Iterable[str]) -> StructType:
    """Build a schema with ``bucket`` and one binary column per field."""
    binary_fields = (StructField(name, BinaryType()) for name in fields)
    return StructType([StructField("bucket", LongType()), *binary_fields])


def pack_records(records: Records, bucket: int) -> Columns:
    """Pack all records into a single row."""
    arrays = {
        name: _pack_field(name, values, [0, len(values)])
        for name, values in records.items()
    }
    return {"bucket": [bucket], **arrays}


def pack_by_bucket(records: Records, bucket_ids: np.ndarray) -> Columns:
    """Pack records into one row per distinct value in ``bucket_ids``."""
    order, offsets = argsort_by_bucket(bucket_ids)
    arrays = {
        name: _pack_field(name, values[order], offsets)
        for name, values in records.items()
    }
    return {"bucket": bucket_ids[order[offsets[:-1]]], **arrays}


def unpacked(rows: pa.RecordBatch | pa.Table) -> Records:
    """Unpack the records from all rows."""
    return {
        name: unpack_field(rows, name) for name in rows.column_names if name != "bucket"
    }


def unpack_field(rows: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Unpack one field from all rows into a flat array."""
    column = rows[name].combine_chunks() if isinstance(rows, pa.Table) else rows[name]
    return Texts.as_bytes(column).symbols.view(_FIELD_DTYPES.get(name, np.int64))


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to one of ``num_buckets`` equal-width ranges."""
    return ((keys.view(np.uint64) >> 32) * num_buckets >> 32).view(np.int64)


def argsort_by_bucket(bucket_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort records by bucket, and the offsets of the groups."""
    compact_ids = bucket_ids - bucket_ids.min(initial=0)
    compact_ids = compact_ids.astype(np.min_scalar_type(compact_ids.max(initial=0)))
    order = np.argsort(compact_ids, kind="stable")
    return order, run_offsets(changes(compact_ids[order]))


def argsort_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort 64-bit keys, and the offsets of runs of equal keys.

    ``np.sort`` is several times faster than ``np.argsort``, so each key's low bits are replaced
    with its index. Hash keys come out almost fully sorted, leaving little work for a second sort.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_order = np.argsort(sorted_keys, kind="stable")
        order = order[fixup_order]
        sorted_keys = sorted_keys[fixup_order]
    return order, run_offsets(changes(sorted_keys))


def chosen(records: Records, selector: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: values[selector] for name, values in records.items()}


def concat_records(chunks: list[Records]) -> Records:
    """Concatenate chunks of records that have the same fields."""
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def sum_by_key(records: Records, key: str) -> Records:
    """Group by ``key`` and sum all other fields, returning records in ascending key order."""
    order, offsets = argsort_by_key(records[key])
    fields = (name for name in records if name != key)
    totals = {
        name: np.add.reduceat(records[name][order], offsets[:-1]) for name in fields
    }
    return {key: records[key][order[offsets[:-1]]], **totals}


def rebatch_records(chunks: Iterable[Records]) -> Iterator[Records]:
    """Combine chunks into batches of about ``RECORD_BATCH_SIZE`` records."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + len(next(iter(chunk.values())))) >= RECORD_BATCH_SIZE:
            batch = concat_records(buffer)
            buffer = []
            size = 0
            yield batch
    if size:
        yield concat_records(buffer)


def unpack_records(batches: Batches, key: str) -> Iterator[Records]:
    """Unpack and rebatch a partition's records, which must have the field ``key``."""
    return rebatch_records(map(unpacked, split_batches(batches, key)))


class Bundle:
    """Multiple packed tables output by one step, each in a separately readable struct column."""

    def __init__(self, **table_fields: list[str]) -> None:
        tables = [
            StructField(name, packed_schema(fields))
            for name, fields in table_fields.items()
        ]
        self.schema = StructType(tables)
        self._arrow_schema = to_arrow_schema(self.schema)

    def rows(self, **tables: Columns) -> pa.RecordBatch:
        """Build a record batch from the given rows of any subset of the tables."""
        batches = []
        for name, columns in tables.items():
            batch = pa.record_batch(
                columns, pa.schema(self._arrow_schema.field(name).type)
            )
            arrays = {
                field.name: pa.nulls(len(batch), field.type)
                for field in self._arrow_schema
            }
            arrays[name] = batch.to_struct_array()
            batches.append(pa.record_batch(arrays, self._arrow_schema))
        return pa.concat_batches(batches)

    def of_buckets(
        self,
        left: DataFrame,
        right: DataFrame,
        bucket_fn: Callable[[Records, Records], dict],
    ) -> DataFrame:
        """Cogroup both sides by bucket and bundle the tables ``bucket_fn`` returns for each."""

        def process_bucket(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
            return pa.table(
                self.rows(**bucket_fn(unpacked(left_rows), unpacked(right_rows)))
            )

        cogrouped = left.groupBy("bucket").cogroup(right.groupBy("bucket"))
        return cogrouped.applyInArrow(process_bucket, self.schema)


def select_bundle_table(bundle: DataFrame, name: str) -> DataFrame:
    """Select one table from a ``Bundle`` by name."""
    return bundle.select(f"{name}.*").where("bucket IS NOT NULL")


def _pack_field(name: str, values: np.ndarray, offsets: Iterable[int]) -> pa.Array:
    return Texts(
        np.asarray(values, _FIELD_DTYPES.get(name, np.int64)), np.asarray(offsets)
    ).to_binary()
