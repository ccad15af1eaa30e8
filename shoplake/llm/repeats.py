"""Corpus-wide deduplication of long byte substrings using suffix arrays.

The corpus is sharded by content rather than by document (see ``minimisers``), so all occurrences of
a substring land in one shard or a small known set, avoiding all-pairs shard comparisons. Each shard
sorts its suffixes; adjacent suffixes with a long enough common prefix are duplicates. When a
minimiser spans several shards, each emits its distinct substrings in suffix order, and those sorted
runs are merged by binary search. All comparisons use the raw bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import concat_ranges, run_offsets
from shoplake.llm.documents import (
    BATCH_BYTES,
    Columns,
    group_starts,
    to_keyed_documents,
    take_keys,
    map_groups,
)
from shoplake.llm.minimisers import SHARD_KEY, super_kmers
from shoplake.llm.spans import Spans, windows_to_spans, remove_spans
from shoplake.llm.suffix_array import (
    common_prefix_array,
    flag_cross_run_duplicates,
    suffix_array,
)
from shoplake.llm.texts import Texts

# Materialised substrings are much larger than their shard, so the merge uses more partitions.
MERGE_PARTS_PER_SHARD = 16

_SPANS_SCHEMA = "id long, digest long, start int, end int"
_RUN_COLUMNS = {"minimiser": "long", "shard": "int", "shards": "int", "rank": "int"}


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    Occurrences may be in the same document and may overlap. All are removed, and a match never
    crosses a document boundary. Every row is returned with ``kept`` (the remaining bytes), ``text``
    (the same without partially removed characters), the original ``n_bytes``, ``n_removed`` and the
    removed byte ``spans``. Existing columns with those names are replaced; others are preserved.

    A null text stays null and has zero bytes. Ids are ignored, so repeated rows are duplicates too.
    """
    keyed_docs = to_keyed_documents(docs)
    run_columns_ddl = "".join(
        f", {name} {dtype}" for name, dtype in _RUN_COLUMNS.items()
    )
    shard_results = map_groups(
        super_kmers(keyed_docs, length, shard_bytes, _parse_bytes),
        SHARD_KEY,
        partial(_search_shard, length=length),
        f"{_SPANS_SCHEMA}{run_columns_ddl}, string binary",
        payload="piece",
    )
    partition = F.pmod(
        F.xxhash64("string"), F.col("shards").cast("long") * MERGE_PARTS_PER_SHARD
    )
    merge_key = F.when(F.col("string").isNull(), F.xxhash64("id", "digest"))
    spans = map_groups(
        shard_results.withColumn(
            "merge", merge_key.otherwise(F.xxhash64("minimiser", partition))
        ),
        ["merge"],
        partial(_merge_shards, length=length),
        _SPANS_SCHEMA,
        payload="string",
        order=[*SHARD_KEY, "rank"],
    )
    return remove_spans(
        docs,
        keyed_docs,
        spans,
        _remove_byte_spans,
        "text string, kept binary, n_bytes long",
    )


def _parse_bytes(column: pa.Array) -> tuple[Texts, Callable]:
    texts = Texts.as_bytes(column)
    return texts, lambda starts, lengths: texts.cut(starts, lengths).to_binary()


def _search_shard(pieces: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Yield the shard's duplicate spans, then the sorted substrings to compare across shards."""
    encoded = pieces["piece"].dictionary_encode()
    shard = Texts.as_bytes(encoded.dictionary)
    order = suffix_array(shard.symbols)
    rank_by_position = np.empty(len(order), np.int64)
    rank_by_position[order] = np.cumsum(
        common_prefix_array(shard.symbols, order) < length
    )

    dict_indices = encoded.indices.to_numpy()
    counts = shard.lengths[dict_indices] - length + 1
    rows = np.repeat(np.arange(len(pieces)), counts)
    window_offsets = concat_ranges(0, counts)
    positions = shard.offsets[dict_indices][rows] + window_offsets
    ranks = rank_by_position[positions]
    is_duplicate = np.bincount(ranks)[ranks] > 1
    spans = windows_to_spans(
        pieces, rows[is_duplicate], window_offsets[is_duplicate], length
    )
    yield spans | dict.fromkeys(
        [*_RUN_COLUMNS, "string"], pa.nulls(len(spans["start"]))
    )

    multi_shard = np.flatnonzero((pieces["shards"].to_numpy() > 1)[rows])
    unique_windows = multi_shard[np.unique(ranks[multi_shard], return_index=True)[1]]
    for chunk in np.array_split(
        unique_windows, len(unique_windows) * length // BATCH_BYTES + 1
    ):
        substrings = sliding_window_view(shard.symbols, length)[positions[chunk]]
        starts = pieces["start"].to_numpy()[rows[chunk]] + window_offsets[chunk]
        yield {
            **take_keys(pieces, rows[chunk]),
            **{name: pieces[name].take(rows[chunk]) for name in [*SHARD_KEY, "shards"]},
            "start": starts,
            "end": starts + length,
            "rank": ranks[chunk],
            "string": Texts(
                substrings.ravel(), np.arange(len(chunk) + 1) * length
            ).to_binary(),
        }


def _merge_shards(batch: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Yield the duplicate spans already found, then those duplicated across shards."""
    yield batch.filter(batch["string"].is_null())
    runs = batch.filter(batch["string"].is_valid())
    substrings = Texts.as_bytes(runs["string"]).symbols.view(f"S{length}")
    offsets = run_offsets(group_starts(runs, ["merge", *SHARD_KEY]))
    yield runs.filter(flag_cross_run_duplicates(substrings, offsets))


def _remove_byte_spans(column: pa.Array, spans: Spans) -> Columns:
    texts = Texts.as_bytes(column)
    starts, ends = (
        texts.offsets[spans.rows] + bound for bound in (spans.starts, spans.ends)
    )
    remaining = texts.without(starts, ends)
    is_continuation = np.append(texts.symbols >> 6 == 0b10, False)
    is_continuation[texts.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return {
        "text": texts.without(starts, ends).to_strings(column),
        "kept": remaining.to_binary(),
        "n_bytes": texts.lengths,
    }
