"""Aggregates by status, country and label. Keys are not normalized, and null is its own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import (
    from_cents,
    mean_amount,
    rounded_mean_amount,
    to_cents,
)
from shoplake.functions.numeric import is_finite
from shoplake.ml.evaluation import DECISION_THRESHOLD
from shoplake.operators.latest import latest_per_key


def orders_by_status(orders_df: DataFrame) -> DataFrame:
    """Return the raw order count and exact total amount per status."""
    return orders_df.groupBy("status").agg(
        F.count("*").alias("order_count"), F.sum("total_amount").alias("total")
    )


def ltv_by_country(mart_df: DataFrame) -> DataFrame:
    """Return the customer count and mean lifetime value per country, highest mean first."""
    total_cents = F.sum(to_cents(F.col("lifetime_value")))
    customer_count = F.count("*")
    return (
        mart_df.groupBy("country")
        .agg(
            customer_count.alias("customers"),
            mean_amount(total_cents, customer_count).alias("avg_ltv"),
            rounded_mean_amount(total_cents, customer_count).alias("avg_ltv_rounded"),
        )
        .orderBy(F.desc("avg_ltv"))
    )


def label_distribution(df: DataFrame, label_column: str) -> DataFrame:
    """Return the row count per class."""
    return df.groupBy(label_column).agg(F.count("*").alias("row_count"))


def value_at_risk_by_country(
    mart_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Count customers whose latest finite score predicts churn and sum their LTV, per country."""
    scores_df = predictions_df.filter(is_finite(F.col("score"))).select(
        "customer_id", "scored_at", "prediction_id", "score"
    )
    latest_scores_df = latest_per_key(
        scores_df, ["customer_id"], ["scored_at", "prediction_id"]
    )
    is_at_risk = F.col("score") > DECISION_THRESHOLD
    cents_at_risk = F.when(is_at_risk, to_cents(F.col("lifetime_value"))).otherwise(0)
    return (
        mart_df.join(latest_scores_df, "customer_id", "left")
        .groupBy("country")
        .agg(
            F.count("*").alias("customers"),
            F.count("score").alias("scored_customers"),
            F.count_if(is_at_risk).alias("at_risk_customers"),
            from_cents(F.sum(cents_at_risk)).alias("value_at_risk"),
        )
    )
