"""Vectorised 64-bit hashing. Arithmetic wraps on overflow, and results are stable across processes."""

import numpy as np

# Odd multipliers: 2^64 divided by the golden ratio, and the two SplitMix64 finaliser constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB

_MODULUS = 1 << 64
_POWERS_PER_ROW = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


class SubstringHashes:
    """Polynomial rolling hash that uses prefix sums to hash any array slice in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        terms = _powers(GOLDEN_RATIO_64, len(symbols))
        terms *= symbols
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._inverses = _powers(pow(GOLDEN_RATIO_64, -1, _MODULUS), len(symbols) + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``symbols[start:end]``."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix64(hashes * GOLDEN_RATIO_64 + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` symbols. Only the high bits are well mixed."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._inverses[: len(hashes)]
        hashes *= MIX_MULTIPLIER_1
        return hashes


class HashIndex:
    """Maps distinct non-negative integer keys to their positions using vectorised linear probing."""

    def __init__(self, keys: np.ndarray) -> None:
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys = np.append(keys.astype(np.int64), -1)
        self._table = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(self._keys[:-1])
        while len(pending):
            is_free = self._table[slots] < 0
            self._table[slots[is_free]] = pending[is_free]
            collided = self._table[slots] != pending
            pending = pending[collided]
            slots = self._next(slots[collided])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each 64-bit key among the indexed keys, or -1 if it is missing."""
        slots = self._home(keys)
        positions = self._table[slots]
        pending = np.flatnonzero((positions >= 0) & (self._keys[positions] != keys))
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            positions[pending] = entries = self._table[slots]
            collided = (entries >= 0) & (self._keys[entries] != keys[pending])
            pending = pending[collided]
            slots = slots[collided]
        return positions

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_RATIO_64) >> (64 - self._bits)).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._table) - 1)


def _powers(base: int, count: int) -> np.ndarray:
    """Return powers 0 to ``count - 1`` of ``base``, using an outer product to avoid a long cumprod."""

    def geometric_sequence(ratio: int, length: int) -> np.ndarray:
        factors = np.full(length, ratio, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    row_factors = geometric_sequence(
        pow(base, _POWERS_PER_ROW, _MODULUS), count // _POWERS_PER_ROW + 1
    )
    return np.outer(row_factors, geometric_sequence(base, _POWERS_PER_ROW)).ravel()[
        :count
    ]
