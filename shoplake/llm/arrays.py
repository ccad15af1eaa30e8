"""NumPy helpers for ragged arrays, stored as concatenated sequences delimited by ``offsets``."""

from collections.abc import Iterator

import numpy as np

COMPARISON_BATCH_SIZE = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans. Empty sequences sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run that contains each element."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; oversized items get their own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of positions, up to ``max_lengths``.

    Most pairs differ early, so the comparison window starts small and grows with each iteration.
    """
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(max_lengths > 0)
    offset = 0
    while len(active_pairs):
        width = max(1, min(offset + 8, COMPARISON_BATCH_SIZE // len(active_pairs)))
        window = np.arange(offset, offset + width)
        left_symbols = symbols.take(left[active_pairs, None] + window, mode="clip")
        mismatches = left_symbols != symbols.take(
            right[active_pairs, None] + window, mode="clip"
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(first_mismatch)), first_mismatch]
        lengths[active_pairs] = offset + np.where(has_mismatch, first_mismatch, width)
        offset += width
        active_pairs = active_pairs[
            ~has_mismatch & (max_lengths[active_pairs] > offset)
        ]
    return np.minimum(lengths, max_lengths)
