"""Test that byte-pair encoding matches tiktoken and round-trips through decoding."""

import hashlib
import timeit

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.llm import bpe, queries
from shoplake.llm.texts import Texts
from shoplake.llm.vocabulary import CachedEncoder, tokenizer_file
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_corpus,
    edge_case_documents,
    words,
)
from tests.support import get_physical_plan, to_sorted_tuples


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(tokenizer_file(queries.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def library(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encode_texts(tokens):
    return bpe.text_encoder(bpe.PairMerges(tokens), bpe.splitter())


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(" \n\t\xa0\x1c\x85'stdlé1٣.!漢🙂") | st.text(), min_size=1, max_size=20
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encode_texts, library, texts):
    assert encode_texts(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_unicode_character_classes_match_tiktoken(encode_texts, library):
    texts = [
        f"{chr(code_point)}'s"
        for code_point in [*range(0xD800), *range(0xE000, 0x40000)]
    ]
    encoded = zip(texts, encode_texts(pa.array(texts)).to_pylist(), strict=True)
    assert not [text for text, ids in encoded if ids != library.encode_ordinary(text)]


def test_pieces_exceeding_max_row_width_match_tiktoken(encode_texts, library):
    texts = [
        "a" * 30_001,
        "".join(words(1, 3000)),
        " " * 5000 + "x",
        "=" * (bpe.MAX_ROW_WIDTH + 1),
    ]
    assert encode_texts(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_pieces_do_not_cross_text_boundaries(encode_texts, library):
    texts = [
        "it'",
        "s",
        "we'l",
        "l ",
        "x",
        "a\u3000\u3000b",
        "  ",
        "'re'd!'t 'm\n've",
        "",
        "'",
    ]
    assert encode_texts(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def bytes_as_ids(pieces):
    texts = Texts.as_bytes(pieces)
    return Texts(texts.symbols.astype(np.int32), texts.offsets).to_lists()


def test_cache_distinguishes_words_differing_only_in_length_or_last_byte():
    pieces = [
        fill * n + end
        for n in range(40)
        for fill in (b"\0", b"a")
        for end in (b"", b"\xff")
    ]
    encode = CachedEncoder(bytes_as_ids)
    for batch in (pieces[::2], pieces, pieces[::-1]):
        ids = encode(pa.array(batch), np.arange(len(batch) + 1)).to_lists()
        assert ids.to_pylist() == list(map(list, batch))


def test_lookups_stay_fast_when_cache_is_full():
    encode = CachedEncoder(bytes_as_ids)
    pieces = pa.array([b"the", b"of"] * 500)

    def time_lookups():
        return min(
            timeit.repeat(
                lambda: encode(pieces, np.array([0, 1000])), number=1, repeat=9
            )
        )

    baseline_seconds = time_lookups()
    encode(
        pa.array(np.arange(500_000)).cast(pa.string()).cast(pa.binary()), np.array([0])
    )
    assert time_lookups() < 20 * baseline_seconds


def test_leftmost_pair_merges_first_on_ties():
    merges = bpe.PairMerges(
        [*(bytes([byte]) for byte in range(256)), b"aa", b"ab", b"aaab"]
    )
    encoded = merges.encode(pa.array([b"aaa", b"aaab", b"b"]))
    assert encoded.to_pylist() == [[256, 97], [258], [98]]


def test_edge_case_documents_round_trip_without_shuffle(spark, tokens, library):
    documents = [*edge_case_documents(), (1, "<|endoftext|>")]
    result = bpe.decode(bpe.encode(create_corpus(spark, documents), tokens), tokens)
    rows = result.collect()
    assert len(rows) == len(documents) and "Exchange" not in get_physical_plan(result)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert_extra_columns_preserved(result)


def test_decode_skips_unknown_ids_and_overwrites_existing_column(spark, tokens):
    rows = [(None, 1), ([None, -1, 10**6, tokens.index(b"a")], 2)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>, decoded int"), tokens
    )
    assert to_sorted_tuples(decoded, "decoded") == [(b"",), (b"a",)]


def test_empty_corpus_returns_no_rows(spark, tokens):
    assert bpe.decode(bpe.encode(create_corpus(spark, []), tokens), tokens).count() == 0


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(spark, small_dir, library):
    expected = []
    for doc_id, text in to_sorted_tuples(queries.read_texts(spark, small_dir)):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_sorted_tuples(queries.bpe_round_trip(spark, small_dir)) == expected
