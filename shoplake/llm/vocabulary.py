"""Locate tokenizer files and cache word encodings."""

import os
from collections.abc import Callable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa

from shoplake.llm.arrays import lengths_to_offsets, concat_ranges
from shoplake.llm.hashing import GOLDEN_RATIO_64
from shoplake.llm.texts import Texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Larger batches have a higher proportion of duplicate words.
ENCODING_BATCH_BYTES = 1 << 22

_SLOT_BITS = 20
_LOOKUP_BATCH_SIZE = 1 << 14

# Key layout: the word's zero-padded bytes followed by a length byte, read as 64-bit parts.
_KEY_PARTS = 3
_KEY_BYTES = 8 * _KEY_PARTS
_IS_CONTENT_BYTE = (
    np.arange(_KEY_BYTES)
    < np.minimum(np.arange(_KEY_BYTES + 1), _KEY_BYTES - 1)[:, None]
)
_KEY_MASKS = (_IS_CONTENT_BYTE * np.uint8(0xFF)).view("<i8").T.copy()


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class CachedEncoder:
    """Caches a function from byte strings to token id lists, calling it only on cache misses.

    Short strings are stored as keys in a hash table that persists across calls, so lookups take
    constant time. Entries are never evicted, which favours common words. Uncached strings are
    deduplicated and encoded once per call.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode
        # Slot layout: the key, then the offset of its ids, with their count in the lowest byte.
        self._slots = np.zeros((1 << _SLOT_BITS, _KEY_PARTS + 1), np.int64)
        self._ids = np.empty(0, np.int32)

    def __call__(self, words: pa.Array, offsets: np.ndarray) -> Texts:
        """Return each text's token ids; text ``i`` is ``words[offsets[i]:offsets[i + 1]]``."""
        word_bytes = Texts.as_bytes(words)
        entries = np.empty(len(words), np.int64)
        for batch_start in range(0, len(words), _LOOKUP_BATCH_SIZE):
            bounds = word_bytes.offsets[
                batch_start : batch_start + _LOOKUP_BATCH_SIZE + 1
            ]
            batch = Texts(
                word_bytes.symbols[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            entries[batch_start : batch_start + len(batch)] = self._find(batch)
        ids = self._ids
        starts = entries >> 8
        counts = entries & 0xFF
        if len(misses := np.flatnonzero(entries < 0)):
            distinct = words.take(misses).dictionary_encode()
            id_lists = self._encode(distinct.dictionary)
            dict_idx = distinct.indices.to_numpy()
            lengths = id_lists.value_lengths().to_numpy()
            encoded = Texts(id_lists.flatten().to_numpy(), lengths_to_offsets(lengths))
            starts[misses], counts[misses] = (
                len(ids) + encoded.offsets[dict_idx],
                lengths[dict_idx],
            )
            ids = np.concatenate([ids, encoded.symbols])
            self._remember(Texts.as_bytes(distinct.dictionary), encoded)
        return Texts(
            ids[concat_ranges(starts, counts)], lengths_to_offsets(counts)[offsets]
        )

    def _find(self, words: Texts) -> np.ndarray:
        keys, slot_idx = _keys(words)
        *stored_keys, entries = self._slots.take(slot_idx, axis=0).T
        return np.where(
            reduce(np.logical_and, map(np.equal, stored_keys, keys)), entries, -1
        )

    def _remember(self, words: Texts, encoded: Texts) -> None:
        keys, slot_idx = _keys(words)
        counts = encoded.lengths
        is_cacheable = (words.lengths < _KEY_BYTES) & (counts <= _KEY_BYTES)
        insert_idx = np.flatnonzero(
            is_cacheable & (self._slots[slot_idx, _KEY_PARTS - 1] == 0)
        )
        insert_idx = insert_idx[np.unique(slot_idx[insert_idx], return_index=True)[1]]
        ids = encoded.cut(encoded.offsets[insert_idx], counts[insert_idx])
        entries = (len(self._ids) + ids.offsets[:-1]) << 8 | counts[insert_idx]
        self._slots[slot_idx[insert_idx]] = np.column_stack(
            [*(key[insert_idx] for key in keys), entries]
        )
        self._ids = np.concatenate([self._ids, ids.symbols])


def _keys(words: Texts) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each word's cache key and slot index. Overlong words never match a cached key."""
    padded = np.concatenate([words.symbols, np.zeros(_KEY_BYTES, np.uint8)])
    int64_windows = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    starts = words.offsets[:-1]
    lengths = np.minimum(words.lengths, _KEY_BYTES)
    keys = [
        int64_windows[starts + 8 * part] & masks[lengths]
        for part, masks in enumerate(_KEY_MASKS)
    ]
    keys[-1] |= (lengths + 1) << 56
    hashes = np.zeros(len(words), np.uint64)
    for key in keys:
        hashes ^= key.view(np.uint64)
        hashes ^= hashes >> 32
        hashes *= GOLDEN_RATIO_64
    return keys, (hashes >> (64 - _SLOT_BITS)).view(np.int64)
