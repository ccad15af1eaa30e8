"""Packing preserves all tokens, respects capacity and is as compact as single-node best fit."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import queries
from shoplake.llm.packing import pack, packed_sequences, token_pieces
from shoplake.llm.vocabulary import tokenizer_file
from tests.llm.corpora import create_corpus, edge_case_documents
from tests.support import assert_same_rows, configured

PIECES_SCHEMA = "doc_id long, length long, offset string, id string"


def count_best_fit_decreasing_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def expected_pieces(documents, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.PACKING_TOKENIZER)))
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


def assert_tightly_packed(rows, capacity):
    seq_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    assert len(seq_lengths) <= count_best_fit_decreasing_bins(
        [row.length for row in rows], capacity
    )


@pytest.mark.parametrize(
    "lengths",
    [
        random.Random(1).choices(range(1, 101), k=3000),
        [1] * 5000 + [34] * 500 + [*range(1, 30)],
    ],
    ids=["uniform", "ties"],
)
def test_pack_uses_no_more_bins_than_best_fit_decreasing(spark, lengths):
    invalid_lengths = [None, 0, -1, 101]
    pieces_df = spark.createDataFrame(
        [(7, n, "old", "own") for n in lengths + invalid_lengths], PIECES_SCHEMA
    )
    rows = pack(pieces_df, 100).collect()
    assert {row.id for row in rows} == {"own"}
    assert Counter(row.length for row in rows if row.sequence_id is None) == Counter(
        invalid_lengths
    )
    packed_rows = [row for row in rows if row.sequence_id is not None]
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert_tightly_packed(packed_rows, 100)


def test_pieces_do_not_overlap_across_range_partitions(spark):
    lengths = random.Random(2).choices(range(1, 101), k=3000) + [17] * 1500
    pieces_df = spark.createDataFrame(enumerate(lengths), "doc_id long, length long")
    settings = {
        "spark.sql.shuffle.partitions": 13,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with configured(spark, settings):
        rows = pack(pieces_df, 100).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(lengths)))
    assert_tightly_packed(rows, 100)


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    documents = [
        *edge_case_documents(),
        (1, "a " * 63),
        (2, "a " * 64),
        (3, "ΟΔΟΣ e ́ <|endoftext|>"),
    ]
    tokenizer_path = tokenizer_file(queries.PACKING_TOKENIZER)
    packed_df = pack(
        token_pieces(create_corpus(spark, documents), tokenizer_path, 64), 64
    )
    rows = packed_df.collect()
    assert_same_rows([row[:5] for row in rows], expected_pieces(documents, 64))
    sequences = {
        row.sequence_id: row.token_ids for row in packed_sequences(packed_df).collect()
    }
    for row in rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="each word on its own"):
        token_pieces(create_corpus(spark, []), tokenizer_file("byte_bpe_50k.json"))


def test_best_fit_packing_packs_every_document(spark, sample_dir):
    rows = queries.best_fit_packing(spark, sample_dir).collect()
    expected = expected_pieces(queries.read_texts(spark, sample_dir).collect(), 2048)
    assert_same_rows(
        [row[:5] for row in rows], [(*x[:4], zlib.crc32(x[4])) for x in expected]
    )
    assert_tightly_packed(rows, 2048)
