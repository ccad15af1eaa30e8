"""Test word-level substring deduplication against brute force, across bucket sizes."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoplake.llm import queries
from shoplake.llm.substrings import remove_repeated_passages, window_ranks
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_corpus,
    id_order,
    edge_case_documents,
    overlapping_documents,
)
from tests.support import assert_same_rows, to_sorted_tuples


def deduplicate_substrings_brute_force(documents, window):
    tokenized_docs = [
        (doc_id, (text or "").encode().split()) for doc_id, text in documents
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(
        tokenized_docs, key=lambda document: id_order(document[0])
    ):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    b" ".join(words[start : start + window]), doc_id
                )
                != doc_id
            ):
                removed_indices.update(range(start, start + window))
        deduped = b" ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), deduped


@given(st.lists(st.sampled_from([0, 1, 2**20]), min_size=12), st.integers(1, 12))
def test_ranks_are_equal_iff_windows_are_equal(symbols, window):
    ranks = window_ranks(np.array(symbols), window)
    windows = [tuple(symbols[start : start + window]) for start in range(len(ranks))]
    assert len(ranks) == len(symbols) - window + 1
    assert (
        len(set(ranks))
        == len(set(windows))
        == len(set(zip(ranks, windows, strict=True)))
    )


@pytest.mark.parametrize("bucket_words", [60, 100_000])
def test_edge_case_and_overlapping_documents_match_brute_force(spark, bucket_words):
    documents = overlapping_documents() + edge_case_documents()
    result_df = remove_repeated_passages(
        create_corpus(spark, documents), 13, bucket_words
    )
    rows = assert_extra_columns_preserved(result_df)
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            b" ".join((row.text or "").encode().split()),
        )
        for row in rows
    ]
    assert_same_rows(actual, deduplicate_substrings_brute_force(documents, 13))
    assert {(row.doc_id, row.text) for row in rows if not row.n_removed} <= set(
        documents
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_corpus(spark, [(1, "a b c"), (2, "x\n\na  b\tc y\nz a b c")])
    actual = to_sorted_tuples(
        remove_repeated_passages(docs_df, 3), "doc_id", "text", "spans"
    )
    assert actual == [(1, "a b c", []), (2, "x\n\ny\nz ", [(1, 4), (6, 9)])]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(create_corpus(spark, [])).count() == 0


def test_substring_dedup_matches_brute_force(spark, sample_dir):
    expected = deduplicate_substrings_brute_force(
        queries.read_texts(spark, sample_dir).collect(), 50
    )
    digests = [
        (*counts, hashlib.sha256(deduped).hexdigest()) for *counts, deduped in expected
    ]
    assert_same_rows(queries.substring_dedup(spark, sample_dir).collect(), digests)
