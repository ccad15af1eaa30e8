"""Test that WordEncoder matches the tokenizer's IDs, with or without vectorized merges."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from shoplake.llm import queries
from shoplake.llm.vocabulary import tokenizer_file
from shoplake.llm.word_encoder import WordEncoder


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_file(queries.PACKING_TOKENIZER)))


@pytest.fixture(scope="module")
def encode(tokenizer):
    encoder = WordEncoder(tokenizer.to_str())
    assert encoder.plain is not None
    return encoder.start()


def assert_encoding_matches_tokenizer(encode, tokenizer, words):
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert encode(pa.array(words, pa.binary())).to_pylist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("aetshÉßÿЖё.,!?'1İΣ", min_size=1) | st.text("aeth.", min_size=1))
)
def test_encoding_matches_tokenizer_for_arbitrary_words(encode, tokenizer, words):
    assert_encoding_matches_tokenizer(encode, tokenizer, words)


def test_encoding_matches_tokenizer_for_unicode_and_long_words(encode, tokenizer):
    words = [
        template.format(chr(n))
        for n in range(33, 0x500)
        for template in ("{0}", "a{0}{0}n.")
    ]
    assert_encoding_matches_tokenizer(
        encode, tokenizer, [*words, "a" * 2048, "ab" * 3000, "no" + "!" * 99]
    )


def test_cased_tokenizer_falls_back_to_library_encoding(tokenizer):
    cased_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    cased_tokenizer.normalizer = normalizers.NFC()
    encoder = WordEncoder(cased_tokenizer.to_str())
    assert encoder.plain is None
    assert_encoding_matches_tokenizer(
        encoder.start(), cased_tokenizer, ["Word", "word."]
    )
