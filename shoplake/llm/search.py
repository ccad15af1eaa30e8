"""Exact top-k inner product search with candidate pruning based on segment statistics.

When two vectors are split into the same segments, their squared distance is at least the sum, over
segments, of the segment length times the squared differences of the means and standard deviations
(Hwang et al., "A fast nearest neighbor search algorithm by nonlinear embedding", 2012). Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, a candidate whose lower bound is too large cannot exceed a
query's current k-th best score. Bounds are applied from coarse to fine, and only pairs that pass
every level are scored exactly, using integer arithmetic.

Queries and candidates are both hash-partitioned into blocks, and each task searches one pair of
blocks, so neither input has to fit in memory.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.arrays import changes, run_start_indices
from shoplake.scratch import checkpointed

# Inner products cannot overflow 64 bits when squared norms are below this limit.
MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)

# Within a task, bounds are computed for this many queries and candidates at a time.
QUERY_BATCH_SIZE = 128
CANDIDATE_BATCH_SIZE = 1024
SCORING_BATCH_SIZE = 1 << 19

# Bounds are relaxed by this fraction of the norms to stay valid under floating-point rounding.
ROUNDING_TOLERANCE = 1e-9

_INT64_MIN = np.iinfo(np.int64).min


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component x to ``floor(scale * x)``, or null if null, non-finite or too large."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantise_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    candidate_block: int = 1 << 20,
    query_block: int = 1 << 19,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Block sizes
    are in vector components. Ties go to the smaller id, and a query never matches its own id.

    Rows are dropped if the id, the vector or a component is null, or if inner products could
    overflow 64 bits. Shorter vectors are zero-padded. Duplicate candidates each get their own rank.
    Queries are deduplicated by id and vector, so different vectors that share an id are searched
    separately. The result is empty if there are no queries or no candidates.
    """
    if k < 1:
        raise ValueError("k must be positive")
    copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    vector_counts = _filter_valid_vectors(vectors).groupBy("vec_id", "vector").count()
    candidates, num_candidate_blocks = _assign_blocks(
        vector_counts.select("vec_id", "vector", copies), candidate_block
    )
    unique_queries, num_query_blocks = _assign_blocks(
        _filter_valid_vectors(queries).distinct(), query_block
    )

    def replicate(
        df: DataFrame, block_col: str, other_col: str, num_blocks: int
    ) -> DataFrame:
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        return df.withColumnRenamed("block", block_col).withColumn(other_col, block_ids)

    tile_results = (
        replicate(unique_queries, "row", "column", num_candidate_blocks)
        .groupBy("row", "column")
        .cogroup(
            replicate(candidates, "column", "row", num_query_blocks).groupBy(
                "row", "column"
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id long, identity long, vec_id long, score long",
        )
    )
    window = Window.partitionBy("query_id", "identity").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = tile_results.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class SegmentStatistics:
    """Vectors with their squared norms and per-segment statistics, ordered from coarse to fine.

    Each level holds segment means and standard deviations scaled by ``sqrt(segment length)``. This
    preserves the norm, and distances within a level are lower bounds on the true distances.
    """

    vectors: np.ndarray
    squared_norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray) -> "SegmentStatistics":
        """Compute statistics for segment lengths ..., 32, 8, 2. Width must be a power of two."""
        values = vectors.astype(np.float64)
        levels, segment_length = [], 2
        while segment_length <= values.shape[1]:
            segments = values.reshape(len(values), -1, segment_length)
            moments = np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            levels.insert(0, moments * math.sqrt(segment_length))
            segment_length *= 4
        return cls(vectors, (values**2).sum(axis=1), levels)

    def __getitem__(self, rows: slice) -> "SegmentStatistics":
        levels = [level[rows] for level in self.levels]
        return SegmentStatistics(self.vectors[rows], self.squared_norms[rows], levels)


def prune_candidate_pairs(
    queries: SegmentStatistics, candidates: SegmentStatistics, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that could still reach ``min_scores``."""
    columns = np.arange(len(candidates.vectors))
    norms = queries.squared_norms[:, None] + candidates.squared_norms
    max_sq_distances = norms * (1 + ROUNDING_TOLERANCE) - 2 * min_scores[:, None]
    pair_mask = np.ones(norms.shape, bool)
    for query_level, candidate_level in zip(
        queries.levels, candidates.levels, strict=True
    ):
        lower_bounds = norms - 2 * query_level @ candidate_level[columns].T
        pair_mask &= lower_bounds <= max_sq_distances
        if not (candidate_mask := pair_mask.any(axis=0)).all():
            columns = columns[candidate_mask]
            pair_mask = pair_mask[:, candidate_mask]
            norms = norms[:, candidate_mask]
            max_sq_distances = max_sq_distances[:, candidate_mask]
    rows, positions = np.nonzero(pair_mask)
    return rows, columns[positions]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))


def _assign_blocks(rows: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Hash rows into blocks of about ``block_size`` components; also return the block count."""
    row_hash = F.xxhash64("vec_id", "vector").alias("identity")
    rows = checkpointed(rows.select("vec_id", "vector", row_hash))
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_blocks = max(1, math.ceil(count * (width or 1) / block_size))
    return (
        rows.withColumn("block", F.pmod("identity", F.lit(num_blocks)).cast("int")),
        num_blocks,
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        query_stats, candidate_stats = map(
            SegmentStatistics.of,
            _to_padded_matrices(queries["vector"], candidates["vector"]),
        )
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            hits.append(
                _scan(
                    query_stats[batch],
                    query_ids[batch],
                    candidate_stats,
                    candidate_ids,
                    k,
                )
            )
            hits[-1][0] += start
    query_indices, candidate_indices, scores = np.hstack(hits)
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_indices),
            "identity": queries["identity"].take(query_indices),
            "vec_id": candidates["vec_id"].take(candidate_indices),
            "score": scores,
        }
    )


def _scan(
    queries: SegmentStatistics,
    query_ids: np.ndarray,
    candidates: SegmentStatistics,
    candidate_ids: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return each query's top ``k`` as three rows: query indices, candidate indices and scores.

    Candidates are sorted by id, so a later candidate must strictly exceed the k-th best score.
    """
    top_k = np.zeros((3, 0), np.int64)
    kth_scores = np.full(len(queries.vectors), _INT64_MIN)
    start = 0
    while start < len(candidates.vectors):
        stop = start + min(CANDIDATE_BATCH_SIZE, start + 8 * k)
        rows, columns = prune_candidate_pairs(
            queries, candidates[start:stop], kth_scores + 1.0
        )
        columns += start
        scores = _inner_products(queries.vectors, rows, candidates.vectors, columns)
        is_better = (scores > kth_scores[rows]) & (
            query_ids[rows] != candidate_ids[columns]
        )
        top_k = np.hstack([top_k, np.stack([rows, columns, scores])[:, is_better]])
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - run_start_indices(changes(top_k[0]))
        kth_scores[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k, start = top_k[:, rank < k], stop
    return top_k


def _inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = max(1, SCORING_BATCH_SIZE // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum("ij,ij->i", left[rows[batch]], right[columns[batch]])
    return scores


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to matrices, zero-padded to a common power-of-two width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    max_length = max(2, *(int(row_lengths.max()) for row_lengths in lengths))
    width = 1 << (max_length - 1).bit_length()
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths, strict=True):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    return matrices
