"""Cosine similarity kernels that each task runs on its own vectors during a similarity search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Maximum number of similarities that a task holds in memory at once.
_BLOCK_SIZE = 2**22

PAIRS_SCHEMA = pa.schema(
    {"id": pa.int64(), "neighbor_id": pa.int64(), "similarity": pa.float64()}
)


def to_unit_vectors(rows: pa.Table) -> np.ndarray:
    """Convert the non-empty ``vector`` column to a float64 matrix with L2-normalised rows."""
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(rows.num_rows, -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_most_similar(
    queries: np.ndarray, targets: np.ndarray, k: int, digits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's top ``k`` target indices and similarities, one block of queries at a time.

    Similarities are compared to ``digits`` decimal places, and ties go to the lower target index.
    """
    num_targets = len(targets)
    k = min(k, len(targets))
    step = max(1, _BLOCK_SIZE // num_targets)
    for start in range(0, len(queries), step):
        similarity = queries[start : start + step] @ targets.T
        sort_key = (
            np.arange(num_targets)
            - np.rint(similarity * 10**digits).astype(np.int64) * num_targets
        )
        top_idx = np.argpartition(sort_key, k - 1, axis=1)[:, :k].copy()
        yield top_idx, np.take_along_axis(similarity, top_idx, axis=1)


def find_top_k_pairs(
    queries: pa.Table, targets: pa.Table, k: int, digits: int
) -> pa.Table:
    """Return each query's top ``k`` targets as ``PAIRS_SCHEMA`` rows; ties go to the lower id."""
    if not queries.num_rows or not targets.num_rows:
        return PAIRS_SCHEMA.empty_table()
    queries = queries.sort_by("id")
    targets = targets.sort_by("id")
    blocks = find_most_similar(
        to_unit_vectors(queries), to_unit_vectors(targets), k, digits
    )
    top_idx, similarity = (np.concatenate(parts) for parts in zip(*blocks, strict=True))
    ids = np.repeat(queries["id"].to_numpy(), top_idx.shape[1])
    return pa.table(
        [ids, targets["id"].to_numpy()[top_idx.ravel()], similarity.ravel()],
        schema=PAIRS_SCHEMA,
    )
