"""Deduplicate versioned rows, keeping the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_by`` with nulls first.

    This uses an aggregate rather than a window, so each task reduces a hot key to one row before
    the shuffle. Nulls in the selected row are preserved.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_newest.*").select(*df.columns)
