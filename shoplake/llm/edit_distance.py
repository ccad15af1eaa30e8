"""Banded bit-parallel edit distance, vectorized over string pairs."""

import numpy as np

from shoplake.llm.arrays import common_prefix_lengths
from shoplake.llm.texts import Texts

_SKIP_CHECK_INTERVAL = 16


def within_edit_distance(
    texts: Texts, left: np.ndarray, right: np.ndarray, edits: int
) -> np.ndarray:
    """Return a mask of the text index pairs whose Levenshtein distance is at most ``edits``.

    The band of ``2 * edits + 1`` diagonals must fit in one machine word.
    """
    lengths = texts.lengths
    swapped = lengths[left] < lengths[right]
    longer = np.where(swapped, right, left)
    shorter = np.where(swapped, left, right)
    length_diff = lengths[longer] - lengths[shorter]
    starts = texts.offsets[:-1]
    rev_starts = texts.offsets[-1] - texts.offsets[1:]
    prefix_len = common_prefix_lengths(
        texts.symbols, starts[longer], starts[shorter], lengths[shorter]
    )
    num_cols = lengths[shorter] - prefix_len
    rev_symbols = np.ascontiguousarray(texts.symbols[::-1])
    num_cols -= common_prefix_lengths(
        rev_symbols, rev_starts[longer], rev_starts[shorter], num_cols
    )
    pairs = np.stack(
        [
            starts[longer] + prefix_len,
            starts[shorter] + prefix_len,
            num_cols,
            length_diff,
        ]
    )
    return _within_banded_distance(texts.symbols, pairs, edits)


def _within_banded_distance(
    symbols: np.ndarray, pairs: np.ndarray, edits: int
) -> np.ndarray:
    """Check the edit threshold by computing a diagonal band of the distance matrix by column.

    Based on Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances"
    (2003). The bit vectors ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and
    horizontal deltas, and ``d0`` marks zero diagonal deltas. The distance never decreases along
    the diagonal that ends in the last cell, so most pairs terminate early.

    ``pairs`` has four rows: the start offsets of the longer and shorter strings, the length of the
    shorter string, and the difference in length.
    """
    band = np.arange(2 * edits + 1)
    band_mask = (1 << len(band)) - 1
    padding_mask = (1 << edits) - 1
    is_within = np.zeros(pairs.shape[1], bool)
    pair_indices, distances = np.arange(len(is_within)), pairs[3]
    vp, vn = np.full(len(is_within), band_mask ^ padding_mask), np.full(
        len(is_within), padding_mask
    )
    col = 0
    while len(pair_indices):
        finished = pairs[2] == col
        is_within[pair_indices[finished]] = distances[finished] <= edits
        active = ~finished & (distances <= edits)
        pair_indices, distances, vp, vn = (
            x[active] for x in (pair_indices, distances, vp, vn)
        )
        long_pos, short_pos, _, length_diff = pairs = pairs[:, active]

        band_symbols = symbols.take(
            long_pos[:, None] + (col - edits + band), mode="clip"
        )
        is_match = (band_symbols == symbols[short_pos + col, None]) & (
            col - edits + band >= 0
        )
        match_bits = is_match @ (1 << band)
        d0 = (((match_bits & vp) + vp) ^ vp | match_bits | vn) & band_mask
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
        distances = distances + 1 - (d0 >> (edits + length_diff) & 1)
        col += 1
        if col % _SKIP_CHECK_INTERVAL == 0:
            stable_matches = is_match & (d0 == band_mask)[:, None]
            skips = _count_skippable_columns(symbols, pairs, stable_matches, col, edits)
            pairs[:3] += [skips, skips, -skips]
    return is_within


def _count_skippable_columns(
    symbols: np.ndarray,
    pairs: np.ndarray,
    stable_matches: np.ndarray,
    col: int,
    edits: int,
) -> np.ndarray:
    """Count the columns each pair can skip, which speeds up matching runs between edits.

    If a step changes no distance in the band, the band stays unchanged for as long as the same
    diagonals keep matching.
    """
    rows, diagonals = np.nonzero(stable_matches)
    long_pos, short_pos, num_cols, _ = pairs[:, rows]
    long_pos += col - edits + diagonals
    skips = pairs[2] * stable_matches.any(axis=1)
    np.minimum.at(
        skips,
        rows,
        common_prefix_lengths(symbols, long_pos, short_pos + col, num_cols - col),
    )
    return skips
