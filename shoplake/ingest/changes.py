"""Apply a change data capture (CDC) feed of inserts, updates and deletes.

Each change contains the full row, and the highest ``change_seq`` per key takes precedence. Delivery
is at-least-once and may be out of order, so all operations here are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.latest import latest_per_key
from shoplake.sources.table import DELETED_COLUMN, Table

CHANGE_TYPES = ("insert", "update", "delete")
LAST_CHANGE_SEQ_COLUMN = "last_change_seq"


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a complete change feed to ``df`` and return the result without writing it."""
    latest_df = latest_per_key(
        _to_row_versions(changes, df.columns), keys, [LAST_CHANGE_SEQ_COLUMN]
    )
    unchanged_df = df.join(latest_df, list(keys), "left_anti")
    return (
        latest_df.filter(~F.col(DELETED_COLUMN))
        .select(*df.columns)
        .unionByName(unchanged_df)
    )


def merge_changes(
    target: Table, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> None:
    """Atomically merge one batch of changes into the target table.

    The table stores ``last_change_seq`` for every key, including deleted keys, so a late-arriving
    change cannot overwrite a newer row or restore a deleted one.
    """
    target.upsert(
        _to_row_versions(changes, columns), keys, order_by=[LAST_CHANGE_SEQ_COLUMN]
    )


def _to_row_versions(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    return changes.filter(F.col("change_type").isin(*CHANGE_TYPES)).select(
        *columns,
        F.col("change_seq").alias(LAST_CHANGE_SEQ_COLUMN),
        (F.col("change_type") == "delete").alias(DELETED_COLUMN),
    )
