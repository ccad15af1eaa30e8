"""A catalog table backed by plain Parquet that stays readable during writes.

Spark's overwrite mode deletes a Parquet table before writing the new data, and cannot overwrite a
path it is reading from. Instead, each new version is written to a new directory and then committed
by updating a metadata pointer. Writes never delete files, so long-running readers are unaffected.
The pointer is stored next to the data, so sessions without a metastore can still find the table.

Parquet also has no MERGE, and rewriting a large table for every small batch would not scale, so
upserts use merge-on-read. The first upsert writes a base (``bulk``) bucketed by key. Later upserts
write only a delta (``recent``) of changed rows with the same bucketing, which readers merge with
the base without a shuffle.

Concurrent writes to the same table are not supported.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.errors import MissingTablesError, ShoplakeError
from shoplake.operators.latest import latest_per_key
from shoplake.operators.rows import with_constant_columns, union_all
from shoplake.sources.entries import (
    BUCKET_KEY,
    TablePart,
    create_or_replace_view,
    get_entry_type,
)
from shoplake.sources.files import Location
from shoplake.sources.schemas import Columns, conform, to_ddl, require_types

# Tombstone flag: upserting a row with this column set to true deletes its key. Tombstones are kept
# but hidden from readers, so a late-arriving older version cannot restore the key.
DELETED_COLUMN = "_deleted"

# Each upsert rewrites the whole delta. Compaction runs once the cumulative bytes written exceed
# both this size and this fraction of the base, which balances the two costs for any batch size.
COMPACTION_BYTES = 128 * 2**20
COMPACTION_THRESHOLD = 0.5

BUCKET_BYTES = 64 * 2**20
MIN_BUCKETS = 4

# A table range-partitioned by an integer column has one partition per 2 ** RANGE_BITS values.
RANGE_BITS = 22

_POINTER_FILE = "_current.json"
_DATA_PREFIX = "data-"
_STREAM_FOLDER = "stream"
_RANGE_COLUMN = "id_range"


@dataclass(frozen=True)
class _Pointer:
    """Metadata for a table version: its schema, data directories and originating full ``load``.

    Upserted tables have ``buckets``. Rows in ``recent`` supersede base rows with the same ``keys``.
    """

    columns: Columns
    bulk: str
    load: str = ""
    ranged_by: str | None = None
    recent: str | None = None
    keys: Sequence[str] = ()
    order_by: Sequence[str] = ()
    buckets: int = 0
    upserted_bytes: int = 0

    def folders(self) -> list[str]:
        return [self.bulk, self.recent] if self.recent else [self.bulk]


class Table:
    """A stored table, registered in the catalog as ``name``."""

    def __init__(self, name: str, home: Location) -> None:
        self.name = name
        self.home = home
        self.spark = home.spark

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return (self.home / _POINTER_FILE).exists()

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        pointer = self._pointer()
        if not pointer.buckets:
            return self._scan(pointer, self.home / pointer.bulk)
        return self.spark.sql(_table_view_sql(pointer, self._declared(pointer)))

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the table, listing and scanning only the range partitions that cover ``keys_df``."""
        pointer = self._pointer()
        if not pointer.ranged_by:
            return self.read()
        partitions = (
            keys_df.select(_range_partition(pointer.ranged_by)).distinct().collect()
        )
        paths = [
            self.home / pointer.bulk / f"{_RANGE_COLUMN}={range_id}"
            for (range_id,) in partitions
        ]
        return self._scan(pointer, *filter(Location.exists, paths))

    def replace(self, rows: DataFrame, ranged_by: str | None = None) -> DataFrame:
        """Create or replace the table and return the stored rows. A failure leaves it unchanged."""
        pointer = _Pointer(
            dict(rows.dtypes), _new_folder_name(), f"-{uuid.uuid4().hex}", ranged_by
        )
        self._add_files(rows, pointer)
        self._point_to(pointer)
        return self._scan(pointer, self.home / pointer.bulk)

    def create(self, like: DataFrame, ranged_by: str | None = None) -> None:
        """Create an empty table with the schema of ``like`` if it does not already exist."""
        self._start_empty(
            _Pointer(dict(like.dtypes), _new_folder_name(), ranged_by=ranged_by)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name, without rewriting existing data.

        New columns are added to the schema and are null in older rows. Incompatible types are
        rejected before anything is written. Rows appended to a range-partitioned table become
        visible to SQL only after ``refresh``, which lists all of the table's files.
        """
        if not self.exists():
            self.replace(rows)
            return
        pointer = self._pointer()
        if pointer.buckets or pointer.bulk == _STREAM_FOLDER:
            raise ShoplakeError(
                f"{self.name} is kept by upserts or a stream, not by appends"
            )
        rows, evolved_pointer = self._fitted(rows, pointer)
        self._add_files(rows, pointer)
        if evolved_pointer != pointer or not pointer.ranged_by:
            self._point_to(evolved_pointer)

    def append_run(self, results: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append a run's results with ``run_id`` and ``logged_at``, then read the results back."""
        run_id = run_id or uuid.uuid4().hex
        self.append(
            with_constant_columns(
                results, run_id=run_id, logged_at=F.current_timestamp()
            )
        )
        return self.read().filter(F.col("run_id") == run_id).select(*results.columns)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> None:
        """Merge ``rows`` into the table, keeping the latest row per key according to ``order_by``.

        Incoming rows win ties, so upserts are idempotent. A failed upsert leaves the table
        unchanged. Columns are matched as in ``append``. Row versions are not comparable across
        orderings, so ``keys`` and ``order_by`` must stay the same until the table is replaced.
        """
        current = self._pointer() if self.exists() else _Pointer({}, "")
        rows, pointer = self._fitted(rows, current)
        pointer = replace(pointer, keys=list(keys), order_by=list(order_by))
        updates_df = with_constant_columns(_with_bucket_key(rows, keys), _arrival=2)
        if not current.buckets:
            base_df = self._scan(
                pointer, *(self.home / name for name in current.folders() if name)
            )
            self._fold(
                _newest(
                    [
                        with_constant_columns(
                            _with_bucket_key(base_df, keys), _arrival=1
                        ),
                        updates_df,
                    ],
                    pointer,
                ),
                pointer,
            )
        elif (current.keys, current.order_by) == (pointer.keys, pointer.order_by):
            self._overlay(updates_df, pointer)
        else:
            raise ShoplakeError(
                f"{self.name} is kept by another job, which orders versions of {current.keys} by "
                f"{current.order_by}; load it anew before changing over"
            )

    def compact(self) -> None:
        """Compact the delta into the base, so reads become a plain scan again."""
        pointer = self._pointer()
        if pointer.recent:
            self._fold(
                self.spark.sql(_merge_on_read_sql(self._declared(pointer), "MERGE")),
                pointer,
            )

    def stream_folder(self, columns: Columns) -> str:
        """Return the output path for a streaming file sink, creating an empty table if needed."""
        self._start_empty(_Pointer(columns, _STREAM_FOLDER))
        if self._pointer().bulk != _STREAM_FOLDER:
            raise ShoplakeError(f"{self.name} holds rows that a stream did not write")
        return (self.home / _STREAM_FOLDER).path

    def progress(self, name: str) -> Location:
        """Return a job's checkpoint location for this table. Replacing the table resets it."""
        return self.home / f"_{name}{self._pointer().load}"

    def refresh(self) -> None:
        """Sync the catalog view with storage, e.g. after another session writes to the table."""
        pointer = self._pointer()
        entry_type = get_entry_type(self.spark, self.name)
        create_or_replace_view(
            self.spark,
            self.name,
            entry_type,
            _table_view_sql(pointer, self._declared(pointer)),
        )

    def unused_folders(self) -> list[str]:
        """List directories from old versions and failed writes for a retention policy to expire."""
        unused = sorted(set(self.home.names()).difference(self._pointer().folders()))
        return [
            (self.home / name).path for name in unused if name.startswith(_DATA_PREFIX)
        ]

    def _pointer(self) -> _Pointer:
        metadata = (self.home / _POINTER_FILE).read_json()
        if metadata is None:
            raise MissingTablesError(f"{self.name} has not been built")
        return _Pointer(**metadata)

    def _parts(self, pointer: _Pointer) -> list[TablePart]:
        columns = dict(pointer.columns)
        if pointer.buckets:
            columns[BUCKET_KEY] = (
                f"struct<{','.join(f'{k}:{columns[k]}' for k in pointer.keys)}>"
            )
        return [
            TablePart(self.home / name, columns, pointer.buckets)
            for name in pointer.folders()
        ]

    def _declared(self, pointer: _Pointer) -> list[str]:
        """Register the base and the delta, if any, and return their catalog names."""
        parts = self._parts(pointer)
        for part in parts:
            part.declare(refresh=not pointer.buckets)
        return [part.name for part in parts]

    def _scan(self, pointer: _Pointer, *locations: Location) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(pointer.columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(location.path for location in locations))

    def _fitted(self, rows: DataFrame, pointer: _Pointer) -> tuple[DataFrame, _Pointer]:
        """Align column case and types with the table, and add any new columns to the pointer."""
        canonical_names = {name.lower(): name for name in pointer.columns}
        rows = rows.toDF(
            *(canonical_names.get(name.lower(), name) for name in rows.columns)
        )
        label = f"The batch for {self.name}"
        require_types(rows, pointer.columns, label)
        schema = {name: pointer.columns.get(name, dtype) for name, dtype in rows.dtypes}
        return conform(rows, schema, label), replace(
            pointer, columns={**pointer.columns, **schema}
        )

    def _start_empty(self, pointer: _Pointer) -> None:
        if not self.exists():
            (self.home / pointer.bulk).create_folder()
            self._point_to(pointer)

    def _add_files(self, rows: DataFrame, pointer: _Pointer) -> None:
        writer = rows.write
        if pointer.ranged_by:
            partitioned_df = rows.withColumn(
                _RANGE_COLUMN, _range_partition(pointer.ranged_by)
            )
            writer = partitioned_df.hint("rebalance", _RANGE_COLUMN).write.partitionBy(
                _RANGE_COLUMN
            )
        writer.mode("append").parquet((self.home / pointer.bulk).path)

    def _overlay(self, updates_df: DataFrame, pointer: _Pointer) -> None:
        """Merge updates into a new delta, reading only key and ordering columns from the base."""
        base_df, *delta_dfs = map(self.spark.table, self._declared(pointer))
        versions = [
            updates_df,
            *(with_constant_columns(df, _arrival=1) for df in delta_dfs),
            base_df.limit(0),
        ]
        if pointer.order_by:
            versioned_df = base_df.dropna("all", subset=pointer.order_by)
            matched_df = versioned_df.join(
                updates_df.select(BUCKET_KEY).distinct(), BUCKET_KEY, "left_semi"
            )
            versions.append(
                with_constant_columns(
                    matched_df.select(BUCKET_KEY, *pointer.order_by), _arrival=0
                )
            )
        pointer = replace(pointer, recent=_new_folder_name())
        bytes_written = pointer.upserted_bytes + self._write_part(
            _newest(versions, pointer), pointer
        )
        self._point_to(replace(pointer, upserted_bytes=bytes_written))
        if bytes_written > max(
            COMPACTION_BYTES, COMPACTION_THRESHOLD * (self.home / pointer.bulk).size()
        ):
            self.compact()

    def _fold(self, rows: DataFrame, pointer: _Pointer) -> None:
        """Write ``rows`` as the new base. Rebucket if it needs over twice the estimated buckets."""
        num_buckets = self._buckets_for(
            sum((self.home / f).size() for f in pointer.folders() if f)
        )
        new_pointer = replace(
            pointer,
            bulk=_new_folder_name(),
            recent=None,
            buckets=num_buckets,
            upserted_bytes=0,
        )
        size = self._write_part(rows, new_pointer)
        self._point_to(new_pointer)
        if self._buckets_for(size) > 2 * num_buckets:
            self._fold(self.spark.table(*self._declared(new_pointer)), new_pointer)

    def _buckets_for(self, size: int) -> int:
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return min(max(MIN_BUCKETS, math.ceil(size / BUCKET_BYTES)), max_buckets)

    def _write_part(self, rows: DataFrame, pointer: _Pointer) -> int:
        """Write ``rows`` to the pointer's newest part and return its size in bytes."""
        part = self._parts(pointer)[-1]
        part.write_buckets(rows.select(*part.columns))
        return part.folder.size()

    def _point_to(self, pointer: _Pointer) -> None:
        """Commit ``pointer`` as the current version, rolling back if the catalog update fails.

        If the process crashes between writing the pointer and updating the view, SQL queries see
        the previous version, which is still intact, until the next write or ``refresh``.
        """
        previous = self._pointer() if self.exists() else pointer
        entry_type = get_entry_type(self.spark, self.name)
        part_names = self._declared(pointer)
        (self.home / _POINTER_FILE).write_json(asdict(pointer))
        try:
            create_or_replace_view(
                self.spark, self.name, entry_type, _table_view_sql(pointer, part_names)
            )
        except Exception:
            (self.home / _POINTER_FILE).write_json(asdict(previous))
            raise
        for part in self._parts(previous):
            if part.name not in part_names:
                part.withdraw()


def _new_folder_name() -> str:
    return _DATA_PREFIX + uuid.uuid4().hex


def _range_partition(column: str) -> Column:
    return F.shiftright(F.zeroifnull(column).cast("bigint"), RANGE_BITS)


def _with_bucket_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn(BUCKET_KEY, F.struct(*keys))


def _newest(versions: Sequence[DataFrame], pointer: _Pointer) -> DataFrame:
    """Return the latest row per key, omitting those already in the base (``_arrival`` = 0)."""
    latest_df = latest_per_key(
        union_all(versions), [BUCKET_KEY], [*pointer.order_by, "_arrival"]
    )
    return latest_df.filter("_arrival > 0")


def _merge_on_read_sql(part_names: Sequence[str], join_hint: str) -> str:
    if len(part_names) == 1:
        return f"SELECT * FROM {part_names[0]}"
    base, delta = part_names
    return (
        f"SELECT /*+ {join_hint}(recent) */ * FROM {base} bulk ANTI JOIN {delta} recent "
        f"ON bulk.{BUCKET_KEY} = recent.{BUCKET_KEY} UNION ALL SELECT * FROM {delta}"
    )


def _table_view_sql(pointer: _Pointer, part_names: Sequence[str]) -> str:
    """Build the view query. Compaction keeps each delta bucket small enough for a hash join."""
    select_list = ", ".join(
        f"`{name}`" for name in pointer.columns if name != DELETED_COLUMN
    )
    query = (
        f"SELECT {select_list} FROM ({_merge_on_read_sql(part_names, 'SHUFFLE_HASH')})"
    )
    return (
        f"{query} WHERE {DELETED_COLUMN} IS NOT TRUE"
        if DELETED_COLUMN in pointer.columns
        else query
    )
