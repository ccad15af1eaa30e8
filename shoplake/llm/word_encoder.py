"""Batch-encode individual words into the token ids of a ``tokenizers`` model.

The library spends most of its time on offsets and alignments that are not needed here. For
byte-level BPE models with an end-of-word suffix, plain words therefore take a vectorized fast path
that applies the model's own merges. All other words and models fall back to the library.
"""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from shoplake.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges
from shoplake.llm.bpe import MAX_ROW_WIDTH, MergeTable
from shoplake.llm.texts import Texts

# A plain word is Latin-1 or basic Cyrillic letters, which Unicode normalization never combines,
# followed by optional trailing punctuation.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿА-яЁё"
TRAILING_PUNCTUATION = ".,;:!?"

_PROBE_WORDS = ["a", "Unbelievable.", "ÜBERMÄßIG", "déjàvu?!", "Ёлочка,", "zzzzzzq;:"]

# The tokenizer uses over a hundred bytes of memory per input byte in a call.
_TOKENIZER_BATCH_SIZE = 1 << 15


class WordEncoder:
    """Encodes words using a tokenizer's JSON definition, which must drop inter-word whitespace."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        encode = partial(tokenizer.encode, add_special_tokens=False)
        if (
            encode("to be\n or").ids
            != encode(["to", "be", "or"], is_pretokenized=True).ids
        ):
            raise ValueError("The tokenizer does not encode each word on its own")
        fast_encoder = PlainWords.of(json.loads(definition)["model"])
        words = pa.array(_PROBE_WORDS)
        ids_match = fast_encoder is not None and fast_encoder.encode(words).equals(
            encode_with_tokenizer(tokenizer, words)
        )
        self.plain = fast_encoder if ids_match else None
        self._definition = definition

    def start(self) -> Callable[[pa.Array], pa.Array]:
        """Create a per-task function that maps words to lists of token ids."""
        return partial(self._encode, Tokenizer.from_str(self._definition))

    def _encode(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        if self.plain is None:
            return encode_with_tokenizer(tokenizer, words)
        matches_pattern = pc.match_substring_regex(
            words, f"^[{LETTERS}]+[{TRAILING_PUNCTUATION}]*$"
        )
        is_plain = np.asarray(matches_pattern) & (
            Texts.as_bytes(words).lengths <= MAX_ROW_WIDTH
        )
        ids = [
            self.plain.encode(words.filter(is_plain)),
            encode_with_tokenizer(tokenizer, words.filter(~is_plain)),
        ]
        result_idx = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(ids).take(result_idx)


class PlainWords:
    """Applies BPE to a word's lowercased letters and trailing punctuation as separate words."""

    def __init__(
        self, merge_table: MergeTable, inner_ids: list[int], final_ids: list[int]
    ) -> None:
        self._table = merge_table
        self._inner_ids, self._final_ids = np.array([inner_ids, final_ids], np.int32)

    @classmethod
    def of(cls, model: dict) -> "PlainWords | None":
        """Build an encoder for the model, or return None if it is unsupported.

        The model must have an end-of-word suffix, cover all bytes and number its merges by rank.
        """
        if not (end_suffix := model.get("end_of_word_suffix")) or model.get(
            "continuing_subword_prefix"
        ):
            return None
        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = {
            vocab[left] << 32 | vocab[right]: vocab[left + right]
            for left, right in pairs
        }
        inner_ids, final_ids = (
            [vocab.get(byte + suffix) for byte in _byte_level_alphabet()]
            for suffix in ("", end_suffix)
        )
        in_rank_order = (np.diff(list(merges.values())) > 0).all()
        if (
            None in inner_ids + final_ids
            or model.get("ignore_merges")
            or not in_rank_order
        ):
            return None
        return cls(MergeTable(merges), inner_ids, final_ids)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each plain word."""
        lowercased = pc.utf8_lower(words)
        texts = Texts.as_bytes(lowercased)
        n_letter_bytes = pc.binary_length(
            pc.utf8_rtrim(lowercased, TRAILING_PUNCTUATION)
        ).to_numpy()
        lengths = np.column_stack(
            [n_letter_bytes, texts.lengths - n_letter_bytes]
        ).ravel()
        starts = lengths_to_offsets(lengths)[:-1]
        non_empty = lengths > 0
        ids = self._inner_ids[texts.symbols]
        last_idx = (starts + lengths - 1)[non_empty]
        ids[last_idx] = self._final_ids[texts.symbols[last_idx]]
        lengths[non_empty] = self._table.merge(
            ids, starts[non_empty], lengths[non_empty]
        )
        return Texts(
            ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)[::2]
        ).to_lists()


def encode_with_tokenizer(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids of each word by calling the tokenizer directly."""
    ids, counts = [], np.zeros(len(words), np.int64)
    for batch in bounded_slices(Texts.as_bytes(words).lengths, _TOKENIZER_BATCH_SIZE):
        strings = words[batch].to_numpy(zero_copy_only=False).tolist()
        encoding = tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        counts[batch] = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(strings)
        )
    return Texts(np.array(ids, np.int32), lengths_to_offsets(counts)).to_lists()


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself, or the next placeholder above U+00FF."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    placeholders = (character for character in alphabet if ord(character) > 255)
    return [
        chr(byte) if chr(byte) in alphabet else next(placeholders)
        for byte in range(256)
    ]
