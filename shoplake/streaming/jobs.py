"""Streaming jobs. Each takes a streaming DataFrame and target table and returns the started query.

No job uses a watermark, so late rows are never dropped. Once all input is processed, the result
matches the batch job regardless of arrival order, micro-batch boundaries or restarts.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.features.views import TIMESTAMP_COLUMN
from shoplake.functions.numeric import nan_to_null
from shoplake.ingest.orders import merge_order_changes
from shoplake.marts.behavior import compute_engagement
from shoplake.ml.model import PROBABILITY_COLUMN, ChurnModel
from shoplake.ml.requests import respond
from shoplake.operators.joins import broadcast_if_small, lookup_join
from shoplake.scratch import checkpointed
from shoplake.sources.table import Table
from shoplake.streaming.sinks import append_deduplicated, merge_into, upsert_into


def maintain_orders(
    changes: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Apply a CDC stream of inserts, updates and deletes to the orders table."""
    return merge_into(table, changes, partial(merge_order_changes, table), every)


def maintain_engagement(
    events: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain running event counts for each customer.

    Counts are held in Spark's state store, one row per customer. Each micro-batch upserts totals
    for the changed customers rather than increments, so replaying it is idempotent.
    """
    return upsert_into(table, compute_engagement(events), ["customer_id"], every=every)


def maintain_latest_scores(
    predictions: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert each customer's latest logged churn score. Late rows never overwrite newer ones."""
    scores = predictions.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col("scored_at").alias(TIMESTAMP_COLUMN),
        "prediction_id",
        "run_name",
        nan_to_null(F.col("score")).alias("score"),
    )
    return upsert_into(
        table, scores, ["customer_id"], [TIMESTAMP_COLUMN, "prediction_id"], every
    )


def store_customer_scores(
    features: DataFrame, model: ChurnModel, scores_table: Table
) -> None:
    """Precompute all scores for ``score_checkouts``, range-partitioned by customer ID."""
    scored = model.score(features).select(
        "customer_id", "scored", "prediction", PROBABILITY_COLUMN
    )
    scores_table.replace(scored, ranged_by="customer_id")


def score_checkouts(
    events: DataFrame, scores_table: Table, table: Table, every: str | None = None
) -> StreamingQuery:
    """Append the customer's precomputed churn score for every checkout.

    Each micro-batch reads only the range partitions containing its customers and filters to those
    customers during the scan, which avoids shuffling the scores table.
    """

    def join_scores(new_checkouts: DataFrame) -> DataFrame:
        batch_df = checkpointed(new_checkouts)
        customers = broadcast_if_small(batch_df.select("customer_id").distinct())
        scores = scores_table.read_near(batch_df).join(
            customers, "customer_id", "left_semi"
        )
        return (
            lookup_join(batch_df, scores, "customer_id")
            .select(*batch_df.columns, "scored", "prediction", PROBABILITY_COLUMN)
            .fillna(False, "scored")
        )

    checkouts = events.filter(F.col("event_type") == "checkout")
    return append_deduplicated(
        table,
        checkouts.select("event_id", "customer_id", "event_ts"),
        "event_id",
        join_scores,
        every,
    )


def serve_inference_requests(
    requests: DataFrame, model: ChurnModel, table: Table, every: str | None = None
) -> StreamingQuery:
    """Append exactly one response per request ID, even for duplicate or late requests."""
    return append_deduplicated(
        table, requests, "request_id", partial(respond, model), every
    )
