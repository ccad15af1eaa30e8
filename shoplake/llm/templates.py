"""Blocking keys for hot groups of lines that share a template, such as log lines or addresses.

With equal-length segments, such lines all collide on the template's fixed text. But any
``edits + 1`` disjoint segments find every near-duplicate pair, so each hot key can use its own
segment bounds, placed where its lines differ. The bounds come from a sample and only affect the
number of candidate pairs.
"""

from bisect import bisect_left

import numpy as np

from shoplake.llm.hashing import GOLDEN_RATIO_64, SubstringHashes, mix64
from shoplake.llm.texts import Texts


def choose_segment_bounds(sample: Texts, edits: int) -> list[int]:
    """Choose bounds for ``edits + 1`` segments that keep the worst segment's collisions low."""
    hashes = SubstringHashes(sample.symbols)
    max_length = int(sample.lengths.max())

    def count_collisions(segment: int, start: int, end: int) -> int:
        shifts = np.arange(-segment, segment + 1)
        segment_hashes = hashes.between(
            _clipped_positions(sample, start + shifts),
            _clipped_positions(sample, end + shifts),
        )
        counts = np.unique(segment_hashes, return_counts=True)[1]
        return int(counts @ (counts - 1)) // 2

    def find_min_end(segment: int, start: int, max_collisions: int) -> int:
        ends = range(start, max_length)
        return start + bisect_left(
            ends,
            True,
            key=lambda x: count_collisions(segment, start, x) <= max_collisions,
        )

    def build_greedy_bounds(max_collisions: int) -> list[int]:
        bounds = [0]
        for segment in range(edits):
            bounds.append(find_min_end(segment, bounds[-1], max_collisions))
        return [*bounds, max_length]

    def is_feasible(max_collisions: int) -> bool:
        return (
            count_collisions(edits, *build_greedy_bounds(max_collisions)[-2:])
            <= max_collisions
        )

    upper_limit = count_collisions(edits, max_length + edits, max_length + edits)
    return build_greedy_bounds(bisect_left(range(upper_limit), True, key=is_feasible))


def hot_key_blocking_keys(
    lines: Texts, hot_keys: np.ndarray, bounds: np.ndarray
) -> Texts:
    """Return each line's blocking keys within its hot key; the lowest bit marks unshifted segments.

    ``bounds`` has one row per line. Some segment i is unchanged with at most i edits before it, so
    it is probed at shifts of up to i in either direction. Segments are clipped to the line's end.
    """
    n_segments = bounds.shape[1] - 1
    segment, shift = np.array(
        [(i, delta) for i in range(n_segments) for delta in range(-i, i + 1)]
    ).T
    starts, ends = (
        _clipped_positions(lines, bounds[:, idx] + shift)
        for idx in (segment, segment + 1)
    )
    segment_hashes = SubstringHashes(lines.symbols).between(starts, ends)
    keys = mix64(
        segment_hashes
        + (hot_keys[:, None] + segment).astype(np.uint64) * GOLDEN_RATIO_64
    ).view(np.int64)
    flagged_keys = keys << 1 | (shift == 0)
    return Texts(flagged_keys.ravel(), np.arange(len(lines) + 1) * len(segment))


def _clipped_positions(lines: Texts, positions: np.ndarray | int) -> np.ndarray:
    """Convert line-relative positions to indices into ``symbols``, clipped to each line."""
    return lines.offsets[:-1, None] + np.clip(positions, 0, lines.lengths[:, None])
