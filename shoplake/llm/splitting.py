"""Vectorised pre-tokenization: split texts into the pieces that BPE merges independently.

Pre-tokens are the matches of ``bpe.SPLIT_PATTERN``: contractions and runs of letters, digits, other
symbols or whitespace. Each boundary depends only on a few surrounding characters.
"""

import sys
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from shoplake.llm.texts import Texts

_SIGN, _SPACE, _LETTER, _DIGIT = range(4)
_CONTRACTIONS = [b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"]


class Splitter:
    """Pre-tokenizer that uses the same Unicode character classes as tokenizer libraries.

    Python's built-in tables and the ``regex`` package use different Unicode versions, and would
    split text containing recently added letters at different positions.
    """

    def __init__(self) -> None:
        characters = "".join(
            map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
        )
        self._classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
        for char_class, pattern in {
            _SPACE: r"\s",
            _LETTER: r"\p{L}",
            _DIGIT: r"\p{N}",
        }.items():
            members = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                characters
            )
            self._classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = (
                char_class
            )

    def pieces(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of UTF-8 texts and the offsets that group them by text."""
        symbols = texts.symbols
        classes = self._byte_classes(texts.symbols)
        is_text_boundary = np.zeros(len(symbols) + 1, bool)
        is_text_boundary[texts.offsets] = True
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before non-whitespace. If it is an ASCII space,
        # attach it to the next pre-token.
        is_whitespace = classes == _SPACE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        is_prefix_space = is_last_whitespace & (symbols[:-1] == ord(" "))
        is_split[:-2] |= is_prefix_space
        is_split[1:-1] &= ~is_prefix_space
        whitespace_starts = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
        while (is_continuation := symbols[whitespace_starts] >> 6 == 0b10).any():
            whitespace_starts -= is_continuation
        is_split[whitespace_starts] = True

        apostrophes = np.flatnonzero((symbols == ord("'")) & is_split[:-1])
        for contraction in _CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                starts = starts[~is_text_boundary[starts + offset]]
                starts = starts[symbols[starts + offset] == letter]
            is_split[starts + 1], is_split[starts + len(contraction)] = False, True

        boundaries = np.flatnonzero(is_split)
        return Texts(symbols, boundaries).to_binary(), np.searchsorted(
            boundaries, texts.offsets
        )

    def _byte_classes(self, symbols: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the UTF-8 character it belongs to."""
        ascii_classes = bytearray(symbols).translate(self._classes[:256].tobytes())
        classes = np.frombuffer(ascii_classes, np.uint8)
        lead_positions = np.flatnonzero(symbols >= 0xC0)
        lead_bytes = symbols[lead_positions]
        for size, min_lead, max_lead in [
            (2, 0xC0, 0xDF),
            (3, 0xE0, 0xEF),
            (4, 0xF0, 0xF7),
        ]:
            starts = lead_positions[(lead_bytes >= min_lead) & (lead_bytes <= max_lead)]
            starts = starts[starts + size <= len(symbols)]
            code_points = (symbols[starts] - min_lead).astype(np.int32)
            for offset in range(1, size):
                code_points = code_points << 6 | symbols[starts + offset] & 0x3F
            char_classes = self._classes.take(code_points, mode="clip")
            for offset in range(size):
                classes[starts + offset] = char_classes
        return classes
