"""Word shingling, MinHash signatures and similar-pair detection between two blocks of texts."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from shoplake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from shoplake.llm.hashing import GOLDEN_RATIO_64, SubstringHashes, mix64
from shoplake.llm.texts import Texts

# Number of MinHash values compared in each pruning round before the posterior is checked.
VALUES_PER_LOOK = 32

_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words, represented by a 64-bit hash.
    A text with fewer words is a single shingle. With the defaults, LSH banding misses a pair exactly
    at the threshold 3 times in a million, and pruning has a similar false negative rate. Pairs below
    the threshold never match.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or min(self.shingle_words, self.bands, self.band_values) < 1
        ):
            raise ValueError(
                "The threshold must be between 0 and 1, and all sizes positive"
            )

    def shingles(self, column: pa.Array) -> Texts:
        """Return each text's shingle hashes in text order, including duplicates."""
        words = Texts.as_bytes(column).lower().words().hashed()
        widths = np.minimum(words.lengths, self.shingle_words)
        counts = np.where(widths > 0, words.lengths - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = SubstringHashes(words.symbols).between(
            starts, starts + np.repeat(widths, counts)
        )
        return Texts(hashes, lengths_to_offsets(counts))

    def signatures(self, shingles: Texts) -> np.ndarray:
        """Return one MinHash signature row per text, with zeros for texts that have no shingles."""
        multipliers = (
            mix64(np.arange(1, self.bands * self.band_values + 1)).astype(np.uint32) | 1
        )
        hashes = shingles.symbols.astype(np.uint32) | 1
        has_shingles = shingles.lengths > 0
        starts = shingles.offsets[:-1][has_shingles]
        signatures = np.zeros((len(shingles), len(multipliers)), np.uint32)
        min_hashes = [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[has_shingles] = np.transpose(min_hashes)
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's LSH keys, hashing each band's values together with its index."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for offset in range(self.band_values):
            keys = mix64(
                keys * GOLDEN_RATIO_64 + signatures[:, offset :: self.band_values]
            )
        return keys.view(np.int64)

    def posterior(self, num_matches: int, num_compared: int) -> float:
        """Return the probability that a pair meets the threshold, given its matches and a uniform prior.

        The tail of the beta posterior is computed as a binomial sum (Satuluri and Parthasarathy,
        "Bayesian locality sensitive hashing for fast similarity search", 2012).
        """
        n, p = num_compared + 1, self.threshold
        return sum(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(num_matches + 1)
        )

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning round."""
        num_hashes = self.bands * self.band_values
        rounds = []
        for start in range(0, num_hashes, VALUES_PER_LOOK):
            num_compared = min(start + VALUES_PER_LOOK, num_hashes)
            passing_counts = (
                n
                for n in range(num_compared)
                if self.posterior(n, num_compared) >= self.tolerance
            )
            rounds.append(
                (slice(start, num_compared), next(passing_counts, num_compared))
            )
        return rounds

    def links(
        self, signatures: np.ndarray, shingle_sets: Texts, split: int
    ) -> np.ndarray:
        """Return matching text pairs as a 2 x N index array, given each text's distinct shingles.

        Each pair has one text before ``split`` and one at or after it. If ``split`` is 0, all
        pairs are considered.
        """
        pairs = self.plausible(signatures, self._sharing_a_band(signatures, split))
        if not pairs.size:
            return pairs
        overlap = _intersection_sizes(shingle_sets, pairs)
        return pairs[
            :,
            overlap / (shingle_sets.lengths[pairs].sum(axis=0) - overlap)
            >= self.threshold,
        ]

    def in_core(self, shingle_sets: Texts, centroid: np.ndarray) -> np.ndarray:
        """Flag shingle sets close enough to ``centroid`` that any two are guaranteed to match.

        The intersection of two sets is at least the centroid minus the shingles either lacks, and
        their union is at most the centroid plus the shingles either adds. Each set may use up to
        half of the margin that the threshold allows.
        """
        overlap = segment_sums(
            np.isin(shingle_sets.symbols, centroid).astype(np.int64),
            shingle_sets.offsets,
        )
        deviation = (
            len(centroid) - overlap + self.threshold * (shingle_sets.lengths - overlap)
        )
        return 2 * deviation < (1 - self.threshold) * len(centroid)

    def plausible(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the candidate pairs whose posterior meets the tolerance in every pruning round."""
        matches = np.zeros(pairs.shape[1], np.int64)
        for columns, min_matches in self.looks:
            chunk = np.ascontiguousarray(signatures[:, columns])
            matches += (chunk[pairs[0]] == chunk[pairs[1]]).sum(axis=1, dtype=np.uint8)
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def _sharing_a_band(self, signatures: np.ndarray, split: int) -> np.ndarray:
        shares_band = np.zeros(
            (split or len(signatures), len(signatures) - split), bool
        )
        for band in np.ascontiguousarray(self.band_keys(signatures).T):
            shares_band |= band[: len(shares_band), None] == band[split:]
        left, right = np.nonzero(shares_band if split else np.triu(shares_band, 1))
        return np.stack([left, right + split])


def majority_shingles(shingle_sets: Texts) -> np.ndarray:
    """Return the shingles that appear in more than half of the sets."""
    shingles, counts = np.unique(shingle_sets.symbols, return_counts=True)
    return shingles[2 * counts > len(shingle_sets)]


def _intersection_sizes(shingle_sets: Texts, pairs: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair by multiplying the texts' incidence matrices.

    Only shingles found in at least two of the paired texts become columns, and the columns are
    processed in bounded chunks.
    """
    text_indices = np.flatnonzero(np.bincount(pairs.ravel()))
    paired_sets = shingle_sets.cut(
        shingle_sets.offsets[text_indices], shingle_sets.lengths[text_indices]
    )
    _, shingle_ids, counts = np.unique(
        paired_sets.symbols, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    rows = parent_indices(paired_sets.offsets)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    overlap = np.zeros((len(text_indices), len(text_indices)))
    num_columns = int((counts > 1).sum())
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(text_indices))
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(text_indices), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += incidence @ incidence.T
    left, right = np.searchsorted(text_indices, pairs)
    return overlap[left, right]
