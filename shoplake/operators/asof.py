"""As-of join: match each row to the version of another table's row that was current at its time.

A range join would pair every row with its key's entire history. Instead, both sides are unioned and
sorted, and the latest version is forward-filled, which takes one shuffle and linear work. The sort
order is split into range slices, so even a key with a third of all rows is spread over many tasks.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.latest import latest_per_key
from shoplake.operators.rows import row_hash, union_all
from shoplake.operators.slices import MAX_SLICES, SLICE_COLUMN, Slices


@dataclass(frozen=True)
class VersionedTable:
    """The versioned (right) side of an as-of join.

    Attributes:
        rows: One row per version. Scanned several times, so it should be materialized.
        keys: The join keys, which must have the same names on both sides.
        time: The valid-from timestamp column.
        columns: The columns to add, as a mapping from output name to source column in ``rows``.
        max_age: The maximum age (inclusive) at which a version still matches.
        tie_break: Among versions with the same timestamp, the one with the highest value in this
            column is used. Can be omitted if timestamps are unique per key.
    """

    rows: DataFrame
    keys: Sequence[str]
    time: str
    columns: Mapping[str, str]
    max_age: timedelta | None = None
    tie_break: str | None = None


def as_of_join(left_df: DataFrame, time_col: str, *tables: VersionedTable) -> DataFrame:
    """Join each left row to every table's latest version at or before the row's ``time_col``.

    All left rows are kept, including duplicates. Unmatched rows get nulls in the added columns, and
    a null key or timestamp never matches. A table's columns all come from one version, so a null in
    that version is not filled from an older one. Tables with the same keys and tie-breaker share
    one timeline, so the left side is shuffled once for all of them.
    """
    # ``_request`` is null on versions, so they sort before left rows with the same timestamp. On
    # left rows it is a hash salt, so rows with the same key and timestamp can still span slices.
    salted_df = left_df.withColumn("_request", F.pmod(row_hash(left_df), MAX_SLICES))
    name_counts = Counter(
        [*left_df.columns, *(name for table in tables for name in table.columns)]
    )
    if duplicate_cols := sorted(
        name for name, count in name_counts.items() if count > 1
    ):
        raise ValueError(f"The as-of join would replace the columns {duplicate_cols}")
    table_groups: dict[tuple, dict[str, VersionedTable]] = defaultdict(dict)
    for i, table in enumerate(tables):
        table_groups[tuple(table.keys), table.tie_break][f"_version_{i}"] = table

    joined_df = salted_df
    for (keys, _), group in table_groups.items():
        version_dfs = {
            name: _prepare_versions(table, time_col, name)
            for name, table in group.items()
        }
        sort_cols = [*keys, time_col, "_request", "_tie"]
        slices = Slices.fit(union_all([salted_df, *version_dfs.values()]), sort_cols)
        added_cols = [
            column
            for name in group
            for column in _matched_columns(group[name], time_col, name)
        ]
        filled_df = _forward_fill(joined_df, version_dfs, slices, keys, time_col)
        joined_df = filled_df.select(*joined_df.columns, *added_cols)
    return joined_df.drop("_request")


def _prepare_versions(
    table: VersionedTable, time_col: str, version_col: str
) -> DataFrame:
    fields = [F.col(source).alias(name) for name, source in table.columns.items()]
    if table.max_age is not None:
        fields.append((F.col(table.time) + F.lit(table.max_age)).alias("_valid_until"))
    return table.rows.dropna(subset=[*table.keys, table.time]).select(
        *table.keys,
        F.col(table.time).alias(time_col),
        F.lit(None).cast("bigint").alias("_request"),
        (F.col(table.tie_break) if table.tie_break else F.lit(0)).alias("_tie"),
        F.struct(*fields).alias(version_col),
    )


def _matched_columns(
    table: VersionedTable, time_col: str, version_col: str
) -> list[Column]:
    version = F.col(version_col)
    if table.max_age is not None:
        version = F.when(F.col(time_col) <= version["_valid_until"], version)
    return [version[name].alias(name) for name in table.columns]


def _forward_fill(
    left_df: DataFrame,
    version_dfs: Mapping[str, DataFrame],
    slices: Slices,
    keys: Sequence[str],
    time_col: str,
) -> DataFrame:
    timeline_df = union_all(
        [
            slices.assign(union_all([left_df, *version_dfs.values()])),
            _slice_start_versions(version_dfs, slices, keys, time_col),
        ]
    )
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(time_col, "_request", "_tie")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_cols = {
        name: F.last(name, ignorenulls=True).over(running_window)
        for name in version_dfs
    }
    return timeline_df.withColumns(filled_cols).filter(F.col("_request").isNotNull())


def _slice_start_versions(
    version_dfs: Mapping[str, DataFrame],
    slices: Slices,
    keys: Sequence[str],
    time_col: str,
) -> DataFrame:
    """For each slice that starts within a key, return the key's latest version from earlier slices.

    These rows have a null timestamp, so they sort first in their slice. There is at most one per
    slice, which also bounds the broadcast size.
    """
    starts_df = slices.starts(next(iter(version_dfs.values())).sparkSession).select(
        *keys, SLICE_COLUMN
    )

    def get_latest_per_slice(df: DataFrame) -> DataFrame:
        boundary_key_df = slices.assign(
            df.join(F.broadcast(starts_df), list(keys), "left_semi")
        )
        return latest_per_key(
            boundary_key_df, [*keys, SLICE_COLUMN], [time_col, "_tie"]
        )

    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all([starts_df, *map(get_latest_per_slice, version_dfs.values())])
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(prior_window)
                for name in version_dfs
            }
        )
        .filter(F.col(time_col).isNull())
    )
