"""Co-locate identical text windows without shuffling each window individually.

A window's minimiser is its fixed-length substring with the smallest hash, so identical windows
have the same minimiser. Consecutive windows usually share one, and such a run (a super-k-mer) is
shuffled as a single string. Minimisers are counted first, using only their hashes; a run whose
minimiser occurs once cannot contain a duplicate window, so it is filtered out before that shuffle.

To handle skew, windows whose minimiser is too frequent for one shard are regrouped by a much longer
minimiser, which separates the different contexts of a common phrase. Remaining hot keys are salted
across several shards, and the operators compare those shards' remaining windows in a second pass.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import bounded_slices, changes, run_offsets, segment_sums
from shoplake.llm.documents import (
    BATCH_BYTES,
    KEY,
    Batches,
    Columns,
    limit_rows_per_key,
    take_keys,
    map_texts,
    collect_per_document,
    split_batches,
    transform,
    flatten_struct_lists,
)
from shoplake.llm.hashing import SubstringHashes
from shoplake.llm.texts import Texts
from shoplake.llm.workspace import scratch_tables
from shoplake.operators.joins import join_aggregate
from shoplake.scratch import checkpointed

SHARD_KEY = ["minimiser", "shard"]

# Periodic text can keep the same minimiser indefinitely, so split runs at roughly this length.
MAX_RUN_LENGTH = 1024

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_RUNS_SCHEMA = (
    "id long, digest long, minimiser long, start int, length int, occurrences int"
)
_PIECES_SCHEMA = "id long, digest long, minimiser long, shard int, shards int, start int, piece binary"

# Parses a text column. Returns its symbols and a function that serialises slices of those symbols,
# given their starts and lengths, to strings.
Parser = Callable[
    [pa.Array], tuple[Texts, Callable[[np.ndarray, np.ndarray], pa.Array]]
]


def minimiser_runs(texts: Texts, window: int, span: int) -> tuple[np.ndarray, dict]:
    """Split each text's windows into runs that share a minimiser.

    Returns each run's text index and a dict of arrays: its ``minimiser``, its ``start`` in the
    text, the ``length`` its windows cover, and the number of ``occurrences`` of that minimiser.
    """
    num_windows = len(texts.symbols) - window + 1
    chunks = [(np.zeros(0, np.int64),) * 3]
    boundaries = np.concatenate([texts.offsets, texts.offsets - window + 1])
    for offset in range(0, num_windows, _WINDOW_BATCH_SIZE):
        symbols = texts.symbols[offset : offset + _WINDOW_BATCH_SIZE + window - 1]
        hashes = SubstringHashes(symbols).windows(span)
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _sliding_minima(indexed_hashes, window - span + 1)
        is_start = changes(minima)
        is_start[
            boundaries[(boundaries >= offset) & (boundaries < offset + len(is_start))]
            - offset
        ] = True
        positions = (minima[is_start] & _POSITION_MASK).view(np.int64)
        chunks.append(
            (
                np.flatnonzero(is_start) + offset,
                positions + offset,
                hashes[positions].view(np.int64),
            )
        )

    starts, positions, minimisers = map(np.concatenate, zip(*chunks, strict=True))
    counts = np.diff(starts, append=num_windows)
    row_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    in_bounds = starts + window <= texts.offsets[row_idx + 1]
    row_idx = row_idx[in_bounds]
    counts = counts[in_bounds]
    minimisers = minimisers[in_bounds]
    starts = starts[in_bounds] - texts.offsets[row_idx]
    positions = positions[in_bounds] - texts.offsets[row_idx]
    merged_offsets = run_offsets(
        changes(row_idx, minimisers, positions // MAX_RUN_LENGTH)
    )
    return row_idx[merged_offsets[:-1]], {
        "minimiser": minimisers[merged_offsets[:-1]],
        "start": starts[merged_offsets[:-1]],
        "length": segment_sums(counts, merged_offsets) + window - 1,
        "occurrences": segment_sums(changes(row_idx, positions), merged_offsets),
    }


def super_kmers(
    docs: DataFrame, window: int, shard_size: int, parse: Parser
) -> DataFrame:
    """Extract every run that may contain a duplicate window from keyed documents.

    Each run is serialised as a ``piece``. Identical windows are in pieces with the same
    ``minimiser``, which are salted across enough ``shards`` for about ``shard_size`` symbols each.
    """
    if window < 1:
        raise ValueError("The window must be positive")
    extractor = _RunExtractor(window, parse)
    with scratch_tables(docs.sparkSession) as materialise:
        all_runs = materialise(
            map_texts(docs.drop("rest"), extractor.find_runs, _RUNS_SCHEMA)
        )
        runs = checkpointed(_shard_candidate_runs(all_runs, shard_size))
    skewed_runs = runs.filter(F.col("shards") > 1)
    if not skewed_runs.isEmpty():
        regrouped = _shard_candidate_runs(
            _map_documents_with_runs(
                docs, skewed_runs, extractor.regroup, _RUNS_SCHEMA
            ),
            shard_size,
        )
        runs = runs.filter(F.col("shards") == 1).unionByName(regrouped)
    return _map_documents_with_runs(docs, runs, extractor.pack, _PIECES_SCHEMA)


def _shard_candidate_runs(runs: DataFrame, shard_size: int) -> DataFrame:
    num_shards = F.ceil(F.sum("length") / shard_size).cast("int").alias("shards")
    counts = runs.groupBy("minimiser").agg(
        F.sum("occurrences").alias("total"), num_shards
    )
    shard = F.pmod(F.xxhash64(*KEY, "start"), "shards").cast("int").alias("shard")
    return join_aggregate(runs, counts.filter(F.col("total") > 1), "minimiser").select(
        *KEY, "minimiser", "start", "length", "shards", shard
    )


@dataclass(frozen=True)
class _RunExtractor:
    """Executor-side batch functions for each pass over the documents."""

    window: int
    parse: Parser

    def find_runs(self, batch: pa.RecordBatch) -> Columns:
        texts, _ = self.parse(batch["text"])
        row_idx, runs = minimiser_runs(texts, self.window, span=(self.window + 2) // 3)
        return take_keys(batch, row_idx) | runs

    def regroup(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        texts, _ = self.parse(batch["text"])
        for row_idx, runs in _iter_run_batches(batch):
            run_texts = texts.cut(
                texts.offsets[row_idx] + runs["start"], runs["length"]
            )
            parent_idx, subruns = minimiser_runs(
                run_texts, self.window, self.window - self.window // 12
            )
            subruns["start"] += runs["start"][parent_idx]
            yield take_keys(batch, row_idx[parent_idx]) | subruns

    def pack(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        texts, serialise = self.parse(batch["text"])
        for row_idx, runs in _iter_run_batches(batch):
            pieces = serialise(texts.offsets[row_idx] + runs["start"], runs["length"])
            yield take_keys(batch, row_idx) | runs | {"piece": pieces}


def _map_documents_with_runs(
    docs: DataFrame,
    runs: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Map over documents that have runs. All passes and the final removal share one text shuffle."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(limit_rows_per_key(batches, 2)):
            yield from batch_fn(batch)

    return transform(
        docs.join(collect_per_document(runs, "runs"), KEY), process_partition, schema
    )


def _iter_run_batches(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, dict]]:
    row_idx, runs = flatten_struct_lists(batch["runs"])
    for chunk in bounded_slices(runs["length"], 2 * BATCH_BYTES):
        yield row_idx[chunk], {name: values[chunk] for name, values in runs.items()}


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
