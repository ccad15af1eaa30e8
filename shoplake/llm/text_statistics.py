"""Language-agnostic text quality statistics, transformed to be roughly normally distributed."""

import unicodedata

import numpy as np
import pyarrow as pa

from shoplake.llm.arrays import changes, parent_indices, segment_sums
from shoplake.llm.hashing import GOLDEN_RATIO_64, mix64
from shoplake.llm.texts import Texts

STATISTICS = (
    "capitals",
    "digits",
    "sentence_marks",
    "other_signs",
    "line_breaks",
    "words",
    "word_length",
    "short_words",
    "letterless_words",
    "capitalised_words",
    "repeated_words",
    "repeated_triples",
    "stuttered_words",
)

# Punctuation used in ordinary prose. Any other punctuation counts as a symbol.
SENTENCE_MARKS = ".,;:?'\"()-"
SHORT_WORD_LENGTH = 3

# Ratios are smoothed as if each text had this much extra neutral text, so that a single e-mail
# address or capital letter does not dominate the statistics of a very short text.
SMOOTHING_WORDS = 10
SMOOTHING_CHARACTERS = 60
PRIOR_WORD_LENGTH = 5
PRIOR_SHORT_WORD_RATIO = 1 / 3

_SMALL, _CAPITAL, _DIGIT, _MARK, _SIGN, _BREAK, _SPACE = range(7)


def text_statistics(column: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, over the full text.

    Ratios get the variance-stabilizing arcsine square root transform, and sizes are
    log-transformed. All values are finite, even for null and empty texts.
    """
    texts = Texts.as_code_points(column)
    char_classes = _classify_characters(texts.symbols)
    words = texts.words()
    hashes = words.hashed()
    lengths = words.ends - words.starts
    initial_classes = char_classes[words.starts]
    has_letter = (initial_classes <= _CAPITAL) | (
        char_classes[(words.starts + words.ends) // 2] <= _CAPITAL
    )
    prev_hashes = _lag_within_text(hashes.symbols, hashes)
    trigrams = (
        mix64(_lag_within_text(prev_hashes, hashes) * GOLDEN_RATIO_64 + prev_hashes)
        + hashes.symbols
    )

    def char_ratio(char_class: int) -> np.ndarray:
        counts = np.diff(
            np.searchsorted(np.flatnonzero(char_classes == char_class), texts.offsets)
        )
        return counts / (texts.lengths + SMOOTHING_CHARACTERS)

    def mean_per_word(values: np.ndarray, prior: float = 0.0) -> np.ndarray:
        total = segment_sums(values, words.offsets) + prior * SMOOTHING_WORDS
        return total / (hashes.lengths + SMOOTHING_WORDS)

    ratios = {
        "capitals": char_ratio(_CAPITAL),
        "digits": char_ratio(_DIGIT),
        "sentence_marks": char_ratio(_MARK),
        "other_signs": char_ratio(_SIGN),
        "line_breaks": char_ratio(_BREAK),
        "short_words": mean_per_word(
            has_letter & (lengths <= SHORT_WORD_LENGTH), PRIOR_SHORT_WORD_RATIO
        ),
        "letterless_words": mean_per_word(~has_letter),
        "capitalised_words": mean_per_word(initial_classes == _CAPITAL),
        "repeated_words": mean_per_word(
            _flag_repeated_hashes(hashes.symbols, words.offsets)
        ),
        "repeated_triples": mean_per_word(
            _flag_repeated_hashes(trigrams, words.offsets)
        ),
        "stuttered_words": mean_per_word(hashes.symbols == prev_hashes),
    }
    stats = {name: np.arcsin(np.sqrt(ratio)) for name, ratio in ratios.items()}
    stats["words"] = np.log(hashes.lengths + SMOOTHING_WORDS)
    stats["word_length"] = mean_per_word(
        lengths.clip(max=4 * PRIOR_WORD_LENGTH), PRIOR_WORD_LENGTH
    )
    stats["word_length"] = np.log(stats["word_length"])
    return np.column_stack([stats[name] for name in STATISTICS])


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    alphabet = np.union1d(np.arange(128), code_points[code_points >= 128])
    lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    lookup[alphabet] = [_classify_character(chr(code_point)) for code_point in alphabet]
    return lookup.take(code_points)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _BREAK if character == "\n" else _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _SMALL
    if character.isnumeric():
        return _DIGIT
    return _MARK if character in SENTENCE_MARKS else _SIGN


def _lag_within_text(values: np.ndarray, texts: Texts) -> np.ndarray:
    """Return the previous value within each text, or 0 at the start of a text."""
    shifted = np.roll(values, 1)
    shifted[texts.offsets[:-1][texts.lengths > 0]] = 0
    return shifted


def _flag_repeated_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag duplicate hashes within each text. A text's flags are in hash order, not word order."""
    index_bits = len(offsets).bit_length()
    sort_keys = (
        parent_indices(offsets).view(np.uint64) << (64 - index_bits)
        | hashes >> index_bits
    )
    return ~changes(np.sort(sort_keys))
