"""Feature health checks: freshness and training-serving skew."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.features.views import TIMESTAMP_COLUMN, FeatureView
from shoplake.functions.temporal import timestamp_of

TOLERANCE = 1e-6


def compute_freshness(
    view: FeatureView, entities: DataFrame, history: DataFrame, as_of: date
) -> DataFrame:
    """Count the entities with fresh features, only expired features, or none at ``as_of``."""
    as_of_ts = timestamp_of(as_of)
    latest_ts = F.col("newest")
    ttl_cutoff = as_of_ts - F.lit(view.time_to_live)
    latest_df = (
        history.filter(F.col(TIMESTAMP_COLUMN) <= as_of_ts)
        .groupBy(view.key)
        .agg(F.max(TIMESTAMP_COLUMN).alias("newest"))
    )
    return entities.join(latest_df, view.key, "left").agg(
        F.lit(view.name).alias("view_name"),
        F.count("*").alias("entities"),
        F.count_if(latest_ts >= ttl_cutoff).alias("fresh"),
        F.count_if(latest_ts < ttl_cutoff).alias("expired"),
        F.count_if(latest_ts.isNull()).alias("absent"),
    )


def compute_serving_skew(
    view: FeatureView,
    training_df: DataFrame,
    online_df: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Count, per feature, the training rows whose online value is missing, equal or different."""
    online_values = online_df.select(view.key, F.struct(*features).alias("_served"))
    is_served = F.col("_served").isNotNull()

    def build_skew_counts(name: str) -> Column:
        training_value = F.col(name)
        online_value = F.col("_served")[name]
        is_match = is_served & (
            training_value.eqNullSafe(online_value)
            | (F.abs(training_value - online_value) <= TOLERANCE)
        )
        return F.struct(
            F.lit(name).alias("feature_name"),
            F.count_if(~is_served).alias("not_served"),
            F.count_if(is_match).alias("agreeing"),
            (F.count_if(is_served) - F.count_if(is_match)).alias("differing"),
        )

    return (
        training_df.join(online_values, view.key, "left")
        .agg(F.array(*map(build_skew_counts, features)).alias("tallies"))
        .select(F.inline("tallies"))
    )
