"""Join helpers for skewed keys and for broadcasting small tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.rows import row_hash

MAX_BROADCAST_ROWS = 1_000_000

# A key is hot if it has at least this many rows. Only the most frequent hot keys are salted; if
# another key still causes a skewed partition, adaptive query execution (AQE) splits it.
HOT_KEY_ROWS = 2_000
MAX_HOT_KEYS = 100
_SAMPLE_FRACTION = 0.01


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join rows that cannot be pre-aggregated to a lookup table with one row per key.

    Rows with a hot key are salted with a hash of their content, so they should include an id, and
    the lookup row for that key is replicated for every salt. All other keys join as usual. ``how``
    can be any join type that does not keep unmatched lookup rows.
    """
    hot_values = hot_keys(rows, key)
    if not hot_values:
        return rows.join(lookup_df, key, how)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(key).isin(hot_values)
    salt = F.when(
        is_hot | F.col(key).isNull(), F.pmod(row_hash(rows), num_salts)
    ).otherwise(0)
    salts = F.sequence(
        F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0).cast("bigint")
    )
    replicated_df = lookup_df.withColumn("_salt", F.explode(salts))
    return (
        rows.withColumn("_salt", salt)
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with one row per integer key, so that Spark can split a hot key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and an aggregate
    is already partitioned by its key. Joining on the key's bitwise complement forces that shuffle.
    Unlike ``lookup_join``, this does not need to sample the rows first.
    """
    complement = F.bitwise_not(key)
    rekeyed_df = agg_df.withColumn("_complement", complement).drop(key)
    joined_df = rows.join(rekeyed_df, complement == F.col("_complement"), how)
    return joined_df.drop("_complement")


def hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return a column's most frequent values, including null, that have at least ``min_rows`` rows.

    Counts are estimated from a sample, so use the result only to choose between equivalent plans.
    """
    counts_df = rows.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    frequent_df = counts_df.filter(F.col("count") >= min_rows * _SAMPLE_FRACTION)
    return [
        value for value, _ in frequent_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows``, which should be narrow, if its row count is small enough.

    Spark overestimates filtered and aggregated inputs, and would shuffle the other side of the join
    before learning the actual size. Above the limit, Spark chooses the join strategy.
    """
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows
