"""Prepare vector features for similarity search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import is_finite


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that the vector has ``dimensions`` elements, all finite and not all zero."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # Min and max ignore nulls, but ``array_contains`` returns null if there are nulls and no match.
    has_no_missing_values = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    all_finite = has_no_missing_values & is_finite(min_value) & is_finite(max_value)
    return (
        (F.size(vector) == dimensions)
        & all_finite
        & ((min_value != 0) | (max_value != 0))
    )


def filter_valid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Return ``id``, ``vector`` and ``label`` for embeddings with a defined cosine similarity."""
    return embeddings.filter(is_valid_vector(F.col("embedding"), dimensions)).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"
    )


def segment_means(vectors: DataFrame) -> DataFrame:
    """Compute the mean ``vector`` per label, with the label as ``id``, dropping all-zero means."""
    return (
        vectors.filter(F.col("label").isNotNull())
        .select(F.col("label").cast("bigint").alias("id"), F.posexplode("vector"))
        .groupBy("id", "pos")
        .agg(F.avg("col").alias("mean"))
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
                "vector"
            )
        )
        .filter(F.exists("vector", lambda element: element != 0))
    )
