"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and merging of sorted runs."""

import numpy as np

from shoplake.llm.arrays import changes, common_prefix_lengths, run_start_indices

# Kasai's algorithm is vectorised across lanes of this many consecutive positions.
LANE = 64


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007): sort by the first
    few bytes, then repeatedly double the depth, refining only the groups that are still tied.
    """
    size = len(text)
    byte_ranks = np.cumsum(np.bincount(text, minlength=256) > 0)
    rank_bits = max(1, int(byte_ranks[-1]).bit_length())
    depth = (63 - size.bit_length()) // rank_bits
    padded = np.append(byte_ranks[text], np.zeros(depth, np.int64))
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys = keys << rank_bits | padded[shift : shift + size]

    order, tied = np.arange(size), np.arange(size)
    groups = np.zeros(size + 1, np.int64)
    while len(tied):
        keys, order[tied] = _sort_by_key(keys, order[tied], size.bit_length())
        is_group_start = changes(keys)
        groups[order[tied]] = tied[run_start_indices(is_group_start)] + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        positions = order[tied]
        keys = groups[positions] << size.bit_length() | groups.take(
            positions + depth, mode="clip"
        )
        depth *= 2
    return order


def common_prefix_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each suffix in ``order`` and its predecessor.

    Follows Kasai et al. (2001): in text order, the LCP drops by at most one from one suffix to the
    next, so each comparison resumes from the previous length minus one.
    """
    size = len(text)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    uint64_view = np.ndarray(
        size + 1, "<u8", np.append(text, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = np.zeros(size, np.int64)
    lcp = np.zeros(len(range(0, size, LANE)), np.int64)
    for step in range(min(LANE, size)):
        pos = np.arange(step, size, LANE)
        prev_pos = predecessors[step::LANE]
        max_lcp = size - np.maximum(pos, prev_pos)
        lcp = np.clip(lcp[: len(pos)] - 1, 0, max_lcp)
        diff_bits = uint64_view[pos + lcp] ^ uint64_view[prev_pos + lcp]
        lcp = np.minimum(
            lcp + np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8, max_lcp
        )
        active = np.flatnonzero(diff_bits == 0)
        matched = lcp[active]
        lcp[active] += common_prefix_lengths(
            text,
            pos[active] + matched,
            prev_pos[active] + matched,
            max_lcp[active] - matched,
        )
        lengths[step::LANE] = lcp
    return lengths[order]


def flag_cross_run_duplicates(strings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag strings that occur in more than one run. Each run must be sorted and deduplicated.

    Runs are merged pairwise, using binary search to locate each string of one run in the other.
    """
    is_duplicate = np.zeros(len(strings), bool)
    runs = np.split(np.arange(len(strings)), offsets[1:-1])
    while len(runs) > 1:
        merged = runs[len(runs) // 2 * 2 :]
        for left, right in zip(runs[::2], runs[1::2], strict=False):
            insertion_points = np.searchsorted(strings[left], strings[right])
            candidates = left.take(insertion_points, mode="clip")
            is_match = strings[candidates] == strings[right]
            is_duplicate[candidates[is_match]] = is_duplicate[right[is_match]] = True
            merged.append(
                np.insert(left, insertion_points[~is_match], right[~is_match])
            )
        runs = merged
    return is_duplicate


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Packing each pair into one integer, when it fits, is much faster."""
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return keys[order], positions[order]
    packed = np.sort(keys << position_bits | positions)
    return packed >> position_bits, packed & (1 << position_bits) - 1
