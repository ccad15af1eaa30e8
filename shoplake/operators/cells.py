"""Partition any number of vectors into cells of roughly equal size using a few small codebooks.

The first codebook holds centroids of the vectors, and each later one holds centroids of the
residuals (residual quantisation). A cell is one centroid from each codebook, centred on their sum.
The cell count grows exponentially with the number of codebooks: eight would cover 2 ** 64 cells.
"""

import math
from dataclasses import dataclass

import numpy as np

MAX_CENTROIDS = 256
TRAINING_ROWS_PER_CENTROID = 64
TRAINING_PASSES = 10

# The beam search for a vector's nearest cells keeps at least this many candidates between levels.
MIN_BEAM_WIDTH = 4

_DISTANCES_PER_BLOCK = 2**21
_ROUNDING_DIGITS = 9


@dataclass(frozen=True)
class Cells:
    """A residual quantiser whose codebooks are ordered from coarse to fine."""

    codebooks: list[np.ndarray]

    @staticmethod
    def layout(count: int) -> tuple[int, int]:
        """Return the number of codebooks and centroids per codebook for at least ``count`` cells."""
        num_levels = max(1, math.ceil(math.log(count, MAX_CENTROIDS)))
        return num_levels, math.ceil(count ** (1 / num_levels))

    @classmethod
    def train(cls, sample: np.ndarray, count: int) -> "Cells":
        """Fit about ``count`` cells with k-means. The sample must be in random order."""
        num_levels, num_centroids = cls.layout(count)
        codebooks = []
        for _ in range(num_levels):
            centroids = sample[:num_centroids].copy()
            for _ in range(TRAINING_PASSES):
                assignments = _squared_distances(sample, centroids).argmin(axis=1)
                for centroid_id in np.unique(assignments):
                    centroids[centroid_id] = sample[assignments == centroid_id].mean(
                        axis=0
                    )
            codebooks.append(centroids)
            sample = np.roll(sample - centroids[assignments], -num_centroids, axis=0)
        return cls(codebooks)

    def __len__(self) -> int:
        return math.prod(map(len, self.codebooks))

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ids of each vector's ``count`` nearest cells, approximated by beam search."""
        count = min(count, len(self))
        step = max(
            1,
            _DISTANCES_PER_BLOCK
            // (max(count, MIN_BEAM_WIDTH) * max(self.codebooks[0].shape)),
        )
        starts = range(0, len(vectors), step)
        return np.concatenate(
            [self._search(vectors[start : start + step], count) for start in starts]
        )

    def _search(self, vectors: np.ndarray, count: int) -> np.ndarray:
        row_idx = np.arange(len(vectors))[:, None]
        cell_ids = np.zeros_like(row_idx)
        residuals = vectors[:, None, :]
        for centroids in self.codebooks:
            distances = _squared_distances(
                residuals.reshape(-1, vectors.shape[1]), centroids
            )
            distances = distances.reshape(len(vectors), -1).round(_ROUNDING_DIGITS)
            beam_width = (
                count if centroids is self.codebooks[-1] else max(count, MIN_BEAM_WIDTH)
            )
            top_idx = np.argpartition(
                distances, min(beam_width, distances.shape[1]) - 1
            )[:, :beam_width]
            beam_idx, centroid_idx = np.divmod(top_idx, len(centroids))
            cell_ids = cell_ids[row_idx, beam_idx] * len(centroids) + centroid_idx
            residuals = residuals[row_idx, beam_idx] - centroids[centroid_idx]
        return cell_ids


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (vectors**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1)
    return squared_norms - 2 * vectors @ centroids.T
