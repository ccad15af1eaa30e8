"""Test suffix arrays and byte-level substring deduplication against brute force."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.llm import queries
from shoplake.llm.arrays import lengths_to_offsets
from shoplake.llm.repeats import remove_repeated_bytes
from shoplake.llm.suffix_array import (
    common_prefix_array,
    flag_cross_run_duplicates,
    suffix_array,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_corpus,
    edge_case_documents,
    overlapping_documents,
)
from tests.support import assert_same_rows, to_sorted_tuples

SMALL_BYTE_ALPHABET = st.sampled_from([0, 32, 255])


def remove_repeats_brute_force(documents, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]

    def iter_ngrams(text):
        return (text[start : start + length] for start in range(len(text) - length + 1))

    counts = Counter(ngram for _, text in encoded for ngram in iter_ngrams(text))
    for doc_id, text in encoded:
        duplicate_mask = np.zeros(len(text), np.int8)
        for start, ngram in enumerate(iter_ngrams(text)):
            if counts[ngram] > 1:
                duplicate_mask[start : start + length] = 1
        deduped = np.frombuffer(text, np.uint8)[duplicate_mask == 0].tobytes()
        yield doc_id, len(text), len(text) - len(deduped), sum(
            np.diff(duplicate_mask, prepend=0) > 0
        ), deduped


@settings(deadline=None)
@given(st.binary() | st.lists(SMALL_BYTE_ALPHABET).map(bytes), st.integers(1, 20))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats):
    text = pattern * repeats
    suffix_starts = suffix_array(np.frombuffer(text, np.uint8))
    suffixes = [text[start:] for start in suffix_starts]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        common_prefix_array(np.frombuffer(text, np.uint8), suffix_starts).tolist()
        == expected_lcp
    )


@given(
    st.lists(
        st.sets(
            st.lists(SMALL_BYTE_ALPHABET, min_size=3, max_size=3).map(bytes), min_size=1
        )
    )
)
def test_flags_duplicates_across_sorted_runs(runs):
    strings = [string for run in runs for string in sorted(run)]
    offsets = lengths_to_offsets(np.array([len(run) for run in runs], np.int64))
    duplicate_mask = flag_cross_run_duplicates(np.array(strings, "S3"), offsets)
    assert duplicate_mask.tolist() == [strings.count(string) > 1 for string in strings]


@pytest.mark.parametrize("shard_bytes", [150, 1_000_000])
def test_edge_case_and_overlapping_documents_match_brute_force(spark, shard_bytes):
    documents = [
        *overlapping_documents(),
        *edge_case_documents(),
        (400, "b" * 61),
        (401, "c" * 60),
    ]
    rows = assert_extra_columns_preserved(
        remove_repeated_bytes(create_corpus(spark, documents), 60, shard_bytes)
    )
    actual = [
        (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), row.kept)
        for row in rows
    ]
    assert_same_rows(actual, remove_repeats_brute_force(documents, 60))
    assert {(row.doc_id, row.text) for row in rows if not row.n_removed} <= set(
        documents
    )


def test_partially_removed_utf8_character_is_dropped_from_text(spark):
    result_df = remove_repeated_bytes(
        create_corpus(spark, [(1, "1abcé2"), (2, "3abcè4")]), 4
    )
    assert to_sorted_tuples(result_df, "text", "kept") == [
        ("12", b"1\xa92"),
        ("34", b"3\xa84"),
    ]


def test_suffix_array_dedup_matches_brute_force(spark, small_dir):
    expected = remove_repeats_brute_force(
        queries.read_texts(spark, small_dir).collect(), 400
    )
    digests = [
        (*counts, hashlib.sha256(deduped).hexdigest()) for *counts, deduped in expected
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, small_dir).collect(), digests)
