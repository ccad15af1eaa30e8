"""Order MinHash fingerprints, whose similarity decreases as the edit distance between texts grows.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is
tagged with its occurrence number to account for repeats. Each fingerprint slot selects the
smallest tagged k-mers under its own permutation, sorts them by text position and hashes the
tuple. Two texts match in a slot only if they contain those k-mers in the same order.

The permutations are rotations of a single hash ring, so all slots can share one sort.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import bounded_slices, changes, run_start_indices
from shoplake.llm.documents import BATCH_BYTES
from shoplake.llm.hashing import GOLDEN_RATIO_64, SubstringHashes, mix64
from shoplake.llm.texts import Texts

SLOT_BYTES = 4

# Each k-mer is packed into one sort key: hash in the high 32 bits, position in the low 32 bits.
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_HASH_MASK = ~_POSITION_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of ``slots`` tuples, each with ``tuple_size`` k-mers of ``k`` UTF-8 bytes.

    A fingerprint is a deterministic function of the full text, so equal texts get equal fingerprints.
    Null text is treated as empty, and a text shorter than ``k`` is treated as a single k-mer.
    """

    k: int = 8
    tuple_size: int = 2
    slots: int = 128

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.slots) < 1:
            raise ValueError("k, tuple_size and slots must be positive")

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``fingerprint`` column without a shuffle."""
        return docs.withColumn("fingerprint", self.fingerprint("text"))

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of a text column as ``slots * SLOT_BYTES`` bytes."""

        def compute(column: pa.Array) -> pa.Array:
            signatures = np.empty((len(column), self.slots), "<u4")
            for chunk in bounded_slices(
                Texts.as_bytes(column).lengths + self.slots, BATCH_BYTES
            ):
                signatures[chunk] = self._signatures(Texts.as_bytes(column[chunk]))
            return Texts(
                signatures.ravel(), np.arange(len(column) + 1) * self.slots
            ).to_binary()

        return F.arrow_udf(compute, "binary")(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of slots in which two fingerprints match, from 0 to 1."""
        slot_starts = F.sequence(
            F.lit(1), F.lit(self.slots * SLOT_BYTES), F.lit(SLOT_BYTES)
        )
        matching_slots = F.filter(
            slot_starts,
            lambda pos: F.substring(left, pos, SLOT_BYTES)
            == F.substring(right, pos, SLOT_BYTES),
        )
        return F.size(matching_slots) / self.slots

    def _signatures(self, texts: Texts) -> np.ndarray:
        kmers = SubstringHashes(texts.symbols).windows(self.k)
        ring_offsets = (
            np.arange(self.slots, dtype=np.uint64) * ((1 << 32) // self.slots) << 32
        )
        selected_kmers = np.empty((len(texts), self.slots, self.tuple_size), np.uint64)
        for row, (start, end) in enumerate(
            zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
        ):
            if end - start < self.k:
                selected_kmers[row] = xxhash.xxh3_64_intdigest(
                    texts.symbols[start:end].tobytes()
                )
            else:
                row_kmers = kmers[start : end - self.k + 1]
                selected_kmers[row] = row_kmers[
                    self._minimal_positions(row_kmers, ring_offsets)
                ]
        tuple_hashes = ring_offsets
        for i in range(self.tuple_size):
            tuple_hashes = mix64(tuple_hashes + selected_kmers[:, :, i])
        return tuple_hashes >> 32

    def _minimal_positions(
        self, kmers: np.ndarray, ring_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the sorted text positions of the tagged k-mers that follow each hash ring offset."""
        positions = np.arange(len(kmers))
        entries = kmers & _HASH_MASK | positions.view(np.uint64)
        entries.sort()
        hashes = entries & _HASH_MASK
        occurrences = (positions - run_start_indices(changes(hashes))).view(np.uint64)
        entries = (
            mix64(hashes + occurrences * GOLDEN_RATIO_64) & _HASH_MASK
            | entries & _POSITION_MASK
        )
        entries.sort()
        successors = entries.searchsorted(ring_offsets)[:, None] + np.arange(
            self.tuple_size
        )
        return np.sort(
            entries.take(successors, mode="wrap") & _POSITION_MASK,
            axis=1,
            kind="stable",
        )
