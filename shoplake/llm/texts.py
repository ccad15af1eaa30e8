"""Flat-array representations of a batch of texts and their words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoplake.llm.arrays import lengths_to_offsets, concat_ranges
from shoplake.llm.hashing import SubstringHashes

# Polynomial hashes collide on some very regular long strings, so longer words use xxHash.
LONG_WORD_LENGTH = 128


@dataclass(frozen=True)
class Texts:
    """Text ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``. Null texts are treated as empty."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def as_bytes(cls, column: pa.Array) -> "Texts":
        """Return a zero-copy view of the UTF-8 bytes of a string or binary column."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        symbols = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(symbols, offsets - offsets[0])

    @classmethod
    def as_code_points(cls, column: pa.Array) -> "Texts":
        """Decode a string column into Unicode code points."""
        utf32 = str(cls.as_bytes(column).symbols.data, "utf-8").encode("utf-32-le")
        lengths = pc.utf8_length(column).fill_null(0).to_numpy()
        return cls(np.frombuffer(utf32, "<u4"), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of symbols in each text."""
        return np.diff(self.offsets)

    def to_binary(self) -> pa.Array:
        """Convert the texts to an Arrow binary column of their symbols' raw bytes."""
        offsets = (self.offsets * self.symbols.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.symbols)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_strings(self, original: pa.Array) -> pa.Array:
        """Convert UTF-8 texts to an Arrow string column, preserving the nulls in ``original``."""
        return pc.if_else(original.is_valid(), self.to_binary().view(pa.string()), None)

    def to_lists(self) -> pa.Array:
        """Convert the texts to an Arrow column of symbol lists."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.symbols)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Extract the given ranges of ``symbols`` as separate texts."""
        return Texts(
            self.symbols[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Remove ranges of ``symbols``, which must be sorted, disjoint and each within one text."""
        bounds = np.column_stack([starts, ends]).ravel()
        lengths = np.diff(bounds, prepend=0, append=self.offsets[-1])
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        n_removed = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.symbols[keep_mask], self.offsets - n_removed)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only."""
        is_upper = self.symbols - ord("A") < 26
        return Texts(
            self.symbols + is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )

    def words(self) -> "Words":
        """Split the texts into words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
        in_word = (self.symbols != ord(" ")) & (self.symbols - ord("\t") > 4)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self.symbols, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``symbols[starts[j]:ends[j]]``; ``offsets`` groups the words by text."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashed(self) -> Texts:
        """Return the texts as sequences of 64-bit word hashes."""
        hashes = SubstringHashes(self.symbols).between(self.starts, self.ends)
        for word_idx in np.flatnonzero(self.ends - self.starts > LONG_WORD_LENGTH):
            word = self.symbols[self.starts[word_idx] : self.ends[word_idx]]
            hashes[word_idx] = xxhash.xxh3_64_intdigest(word.tobytes())
        return Texts(hashes, self.offsets)

    def spelled(self) -> pa.Array:
        """Return the bytes of each word as an Arrow binary column."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.symbols))
        words_and_gaps = Texts(self.symbols, bounds).to_binary()
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def joined(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words in each given range with single spaces."""
        selected_words = self.spelled().take(concat_ranges(start_indices, counts))
        word_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), selected_words
        )
        return pc.binary_join(word_lists, b" ")
