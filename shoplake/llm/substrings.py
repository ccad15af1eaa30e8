"""Deduplicate word passages against earlier documents using super-k-mer partitioning.

Consecutive windows that share a minimiser are shuffled to its bucket as one packed string (see
``minimisers``). Each bucket sorts windows by their actual words, so matching is exact and hash
collisions cannot cause a removal. When a minimiser spans several buckets, each keeps only its
earliest occurrence of a window, and those are compared across buckets in a second pass.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.arrays import concat_ranges
from shoplake.llm.documents import Columns, to_keyed_documents, take_keys, map_groups
from shoplake.llm.minimisers import SHARD_KEY, super_kmers
from shoplake.llm.spans import Spans, windows_to_spans, remove_spans
from shoplake.llm.texts import Texts


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_words: int = 1 << 18
) -> DataFrame:
    """Remove every passage of ``window`` words that also occurs under a smaller ``doc_id``.

    Matching runs on the original input and compares words exactly, ignoring whitespace. Every row
    is returned with the deduplicated ``text``, the original ``n_words``, ``n_removed`` and the
    removed word ``spans``. Existing columns with those names are replaced; others are preserved.

    A null text stays null and has zero words. Null ids sort last. Rows that share an id, including
    identical rows, are not deduplicated against each other.
    """
    keyed_docs = to_keyed_documents(docs)
    bucket_results = map_groups(
        super_kmers(keyed_docs, window, bucket_words, _parse_words),
        SHARD_KEY,
        partial(_find_duplicates_in_bucket, window=window),
        "id long, digest long, start int, end int, undecided binary",
        payload="piece",
    )
    is_confirmed = F.col("undecided").isNull()
    window_spec = Window.partitionBy(
        "undecided", F.when(is_confirmed, F.xxhash64("id", "digest"))
    )
    spans = bucket_results.withColumn("first", F.min("id").over(window_spec))
    spans = spans.filter(is_confirmed | (F.col("id") > F.col("first")))
    return remove_spans(
        docs, keyed_docs, spans, _remove_word_spans, "text string, n_words long"
    )


def window_ranks(symbols: np.ndarray, window: int) -> np.ndarray:
    """Rank sliding windows of small integers so that only identical windows share a rank.

    Each pass packs the ranks of as many shorter windows as fit into one integer sort key.
    """
    ranks, width = symbols.astype(np.int64), 1
    while width < window:
        rank_bits = max(1, int(ranks.max()).bit_length())
        next_width = min(window, width * (63 // rank_bits))
        keys = ranks[next_width - width :]
        for shift in range(0, next_width - width, width):
            keys = keys << rank_bits | ranks[shift : shift + len(keys)]
        ranks = np.unique(keys, return_inverse=True)[1]
        width = next_width
    return ranks


def _parse_words(column: pa.Array) -> tuple[Texts, Callable]:
    words = Texts.as_bytes(column).words()
    return words.hashed(), words.joined


def _find_duplicates_in_bucket(
    pieces: pa.RecordBatch, window: int
) -> Iterator[Columns]:
    """Yield spans also found under a smaller id, then the windows to compare across buckets."""
    encoded = pieces["piece"].dictionary_encode()
    words = Texts.as_bytes(encoded.dictionary).words()
    ranks = window_ranks(words.spelled().dictionary_encode().indices.to_numpy(), window)

    dict_indices = encoded.indices.to_numpy()
    counts = np.diff(words.offsets)[dict_indices] - window + 1
    rows = np.repeat(np.arange(len(pieces)), counts)
    window_offsets = concat_ranges(0, counts)
    positions = words.offsets[dict_indices][rows] + window_offsets
    ids = pieces["id"].to_numpy()[rows]
    min_id_by_rank = np.full(ranks.max() + 1, ids.max())
    np.minimum.at(min_id_by_rank, ranks[positions], ids)
    is_duplicate = min_id_by_rank[ranks[positions]] < ids
    spans = windows_to_spans(
        pieces, rows[is_duplicate], window_offsets[is_duplicate], window
    )
    yield spans | {"undecided": pa.nulls(len(spans["start"]))}

    is_candidate = ~is_duplicate & (pieces["shards"].to_numpy() > 1)[rows]
    starts = (
        pieces["start"].to_numpy()[rows[is_candidate]] + window_offsets[is_candidate]
    )
    passages = words.joined(positions[is_candidate], np.full(len(starts), window))
    windows = {"start": starts, "end": starts + window, "undecided": passages}
    yield take_keys(pieces, rows[is_candidate]) | windows


def _remove_word_spans(column: pa.Array, spans: Spans) -> Columns:
    """Remove each span's words and trailing whitespace, preserving all other formatting."""
    texts = Texts.as_bytes(column)
    words = texts.words()
    starts = np.append(words.starts, len(texts.symbols))
    doc_offsets = words.offsets[spans.rows]
    ends = np.minimum(starts[doc_offsets + spans.ends], texts.offsets[spans.rows + 1])
    remaining = texts.without(starts[doc_offsets + spans.starts], ends)
    return {"text": remaining.to_strings(column), "n_words": np.diff(words.offsets)}
