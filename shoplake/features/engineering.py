"""Derived features and feature scaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = 7
ACTIVE_DAYS = 30


def with_engineered_features(stats: DataFrame) -> DataFrame:
    """Add log transforms of the two heavy-tailed measures and a three-level recency bucket."""
    recency = F.col("days_since_last_order")
    bucket = F.when(recency <= RECENT_DAYS, "recent").when(
        recency <= ACTIVE_DAYS, "active"
    )
    return stats.withColumns(
        {
            "log_lifetime_value": F.log1p("lifetime_value"),
            "log_total_orders": F.log1p("total_orders"),
            "recency_bucket": bucket.otherwise("lapsed"),
        }
    )


def normalize(
    df: DataFrame, key: str, features: Sequence[str], is_training: Column
) -> DataFrame:
    """Return one row per key and feature with its ``raw_value``, ``z_score`` and ``min_max``.

    Statistics are computed only on rows matching ``is_training`` to prevent data leakage. A feature
    scales to 0 if it is constant in the training rows, and to null if it has no values in them.
    """

    def unpivot_features(wide_df: DataFrame) -> DataFrame:
        feature_columns = [F.col(name).cast("double").alias(name) for name in features]
        return wide_df.select(key, *feature_columns).unpivot(
            key, list(features), "feature_name", "raw_value"
        )

    raw = F.col("raw_value")
    # One row per feature, so this is small enough to broadcast.
    statistics = (
        unpivot_features(df.filter(is_training))
        .groupBy("feature_name")
        .agg(
            F.avg(raw).alias("mean"),
            F.stddev_pop(raw).alias("deviation"),
            F.min(raw).alias("minimum"),
            (F.max(raw) - F.min(raw)).alias("span"),
        )
    )

    def scale(offset_col: str, scale_col: str) -> Column:
        is_constant = raw.isNotNull() & (F.col("span") == 0)
        return F.when(is_constant, 0.0).otherwise(
            F.try_divide(raw - F.col(offset_col), F.col(scale_col))
        )

    return (
        unpivot_features(df)
        .join(F.broadcast(statistics), "feature_name", "left")
        .select(
            key,
            "feature_name",
            raw,
            scale("mean", "deviation").alias("z_score"),
            scale("minimum", "span").alias("min_max"),
        )
    )
