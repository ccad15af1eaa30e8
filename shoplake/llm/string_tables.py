"""Distributed n-gram counting and joins between texts and an n-gram table.

Each token is shuffled once, in a window with its preceding tokens that covers all n-grams ending at
that token. The window is bucketed by the shortest of those n-grams that is not a hot key. This
co-locates all occurrences of that n-gram and the longer ones, and avoids skew from frequent keys.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import changes, run_offsets
from shoplake.llm.documents import (
    Batches,
    Columns,
    group_starts,
    split_batches,
    transform,
)
from shoplake.llm.hashing import HashIndex
from shoplake.llm.packed import (
    Records,
    sum_by_key,
    argsort_by_bucket,
    argsort_by_key,
    concat_records,
    pack_by_bucket,
    unpack_field,
    rebatch_records,
    assign_buckets,
    packed_schema,
    unpack_records,
    unpacked,
)
from shoplake.llm.suffix_tree import (
    NO_STRING,
    PSEUDOCOUNT,
    START,
    NgramMatcher,
    extended,
)
from shoplake.llm.texts import Texts

PARTIAL_COUNT_FIELDS = ["key", "count", "depth"]
WINDOW_FIELDS = ["codes", "uncoded"]
COUNT_FIELDS = ["key", "count", "context", "suffix"]

# Sample one in this many tokens to detect hot n-grams. This affects partitioning, not results.
_PROBE_SPACING = 1024

# Lookup results are aggregated in buckets of this many consecutive rows.
_ROWS_PER_BUCKET = 1 << 12

_UNCODED = (1 << 16) - 1


class Codebook:
    """Dictionary-encodes the most frequent tokens in 2 bytes; others also store their 8-byte id."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        top_tokens = tokens[np.argsort(-counts, kind="stable")[:_UNCODED]]
        self._index = HashIndex(top_tokens)
        self._tokens = np.append(top_tokens, 0)

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        """Return the 2-byte code of each token."""
        return self._index.find(tokens).astype(np.uint16)

    def pack(self, texts: Texts) -> Columns:
        """Encode texts as the ``codes`` and ``uncoded`` columns, with one row per text."""
        positions = np.arange(len(texts.symbols))
        return _pack_tokens(
            texts.symbols, self.codes(texts.symbols), positions, texts.offsets
        )

    def unpack(self, batch: pa.RecordBatch) -> Texts:
        """Decode a batch of packed rows back into texts."""
        codes = unpack_field(batch, "codes")
        tokens = self._tokens.take(codes, mode="clip")
        tokens[np.flatnonzero(codes == _UNCODED)] = unpack_field(batch, "uncoded")
        return Texts(tokens, Texts.as_bytes(batch["codes"]).offsets // codes.itemsize)


def compute_partial_counts(
    tokens: np.ndarray, longest: int, num_buckets: int
) -> Columns:
    """Compute ``PARTIAL_COUNT_FIELDS``: exact for unigrams (depth 0), sampled for other n-grams."""
    keys, counts = np.unique(tokens, return_counts=True)
    partial_counts = [
        {"key": keys, "count": counts, "depth": np.zeros(len(keys), np.int16)}
    ]
    positions = np.random.default_rng(0).integers(
        len(tokens), size=len(tokens) // _PROBE_SPACING
    )
    keys = tokens[positions]
    for depth in range(1, longest):
        can_extend = tokens[positions] != START
        positions = positions[can_extend] - 1
        keys = extended(keys[can_extend], tokens[positions])
        counts = np.full(len(keys), _PROBE_SPACING)
        depths = np.full(len(keys), depth, np.int16)
        partial_counts.append({"key": keys, "count": counts, "depth": depths})
    partial_counts = total_tallies(concat_records(partial_counts))
    return pack_by_bucket(
        partial_counts, assign_buckets(partial_counts["key"], num_buckets)
    )


def total_tallies(tallies: Records) -> Records:
    """Sum partial counts into one ``PARTIAL_COUNT_FIELDS`` record per key."""
    order, runs = argsort_by_key(tallies["key"])
    first_idx = order[runs[:-1]]
    counts = np.add.reduceat(tallies["count"][order], runs[:-1])
    return {
        "key": tallies["key"][first_idx],
        "count": counts,
        "depth": tallies["depth"][first_idx],
    }


def windows_to_count(
    tokens: np.ndarray,
    hot_ngrams: NgramMatcher,
    codebook: Codebook,
    num_buckets: int,
    part: int,
    num_parts: int,
) -> Columns:
    """Build ``WINDOW_FIELDS`` for one of ``num_parts`` hash partitions of a token stream.

    Windows containing only hot n-grams are distributed round-robin across buckets.
    """
    keys = hot_ngrams.shortest_misses(tokens)
    ends = np.flatnonzero(
        (assign_buckets(keys << 32, num_parts) == part) & (tokens != START)
    )
    keys = keys[ends]
    bucket_ids = assign_buckets(keys, num_buckets)
    hot_windows = np.flatnonzero(keys == NO_STRING)
    bucket_ids[hot_windows] = np.arange(len(hot_windows)) % num_buckets
    stream = {"token": tokens, "codes": codebook.codes(tokens)}
    return _pack_windows(stream, ends, bucket_ids, len(hot_ngrams.levels))


def windows_to_score(
    stream: Records, hot_ngrams: NgramMatcher, num_buckets: int, bucket_range: range
) -> Columns:
    """Build ``WINDOW_FIELDS`` and ``row`` for windows that may have weights in ``bucket_range``."""
    keys = hot_ngrams.shortest_misses(stream["token"])
    bucket_ids = assign_buckets(keys, num_buckets)
    ends = np.flatnonzero(
        (bucket_ids >= bucket_range.start)
        & (bucket_ids < bucket_range.stop)
        & (keys != NO_STRING)
    )
    return _pack_windows(stream, ends, bucket_ids[ends], len(hot_ngrams.levels))


def count_frequent_ngrams(
    batch: pa.RecordBatch, hot_ngrams: NgramMatcher, codebook: Codebook, min_count: int
) -> Iterator[Records]:
    """Yield ``COUNT_FIELDS`` for n-grams that occur at least ``min_count`` times.

    ``batch`` must hold complete buckets of ``WINDOW_FIELDS``. Results are yielded by length, from
    bigrams up. Hot n-grams also occur in other buckets, so they are emitted regardless of count.
    """
    windows = codebook.unpack(batch).symbols.reshape(-1, len(hot_ngrams.levels))
    rows = np.arange(len(windows))
    suffixes = windows[:, 0]
    for depth in range(1, len(hot_ngrams.levels)):
        leading_tokens = windows[rows, depth]
        keys = extended(suffixes, leading_tokens)
        order, runs = argsort_by_key(keys)
        first_idx = order[runs[:-1]]
        counts = np.diff(runs)
        should_emit = (counts >= min_count) | (
            hot_ngrams.levels[depth].find(keys[first_idx]) >= 0
        )
        first_idx = first_idx[should_emit]
        yield {
            "key": keys[first_idx],
            "count": counts[should_emit],
            "context": reduce(extended, windows[rows[first_idx], 1 : depth + 1].T),
            "suffix": suffixes[first_idx],
        }
        is_frequent = np.empty(len(keys), bool)
        is_frequent[order] = np.repeat(should_emit, counts)
        extendable = np.flatnonzero(is_frequent & (leading_tokens != START))
        rows = rows[extendable]
        suffixes = keys[extendable]


def sum_weights_by_row(
    weights: DataFrame, windows: DataFrame, codebook: Codebook, longest: int
) -> DataFrame:
    """Join the output of ``windows_to_score`` to n-gram weights and sum them by ``row``.

    Returns ``lift``, the number of matched tokens (``n_found``) and their summed log counts
    (``found_counts``). Each task holds one bucket of weights in memory and streams the windows. As
    the model grows, a text's matches spread over more buckets, so they stay packed until after the
    shuffle. Only a row with very many matches may be returned as several partial sums.
    """
    combined = weights.drop("depth").withColumn("asks", F.lit(0))
    combined = combined.unionByName(
        windows.withColumn("asks", F.lit(1)), allowMissingColumns=True
    )
    combined = combined.repartition("bucket").sortWithinPartitions("bucket", "asks")
    look_up = partial(_look_up_weights, codebook=codebook, longest=longest)
    matches_df = transform(
        combined, look_up, packed_schema(["row", "lift", "n_found", "found_counts"])
    )
    return transform(
        matches_df.repartition("bucket").sortWithinPartitions("bucket"),
        lambda batches: (
            sum_by_key(matches, "row") for matches in unpack_records(batches, "row")
        ),
        "row long, lift double, n_found long, found_counts double",
    )


def _pack_tokens(
    tokens: np.ndarray, codes: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> Columns:
    """Pack the tokens at ``positions``, grouped into rows by ``offsets``."""
    codes = codes.take(positions, mode="clip")
    uncoded = np.flatnonzero(codes == _UNCODED)
    raw_ids = Texts(
        tokens.take(positions[uncoded], mode="clip"), np.searchsorted(uncoded, offsets)
    )
    return {"codes": Texts(codes, offsets).to_binary(), "uncoded": raw_ids.to_binary()}


def _pack_windows(
    stream: Records, ends: np.ndarray, bucket_ids: np.ndarray, longest: int
) -> Columns:
    """Pack windows by bucket, last token first. Values after a ``START`` are undefined."""
    order, offsets = argsort_by_bucket(bucket_ids)
    ends = ends[order]
    positions = np.column_stack([ends - lag for lag in range(longest)]).ravel()
    columns = {
        "bucket": bucket_ids[order[offsets[:-1]]],
        **_pack_tokens(stream["token"], stream["codes"], positions, offsets * longest),
    }
    if "row" in stream:
        columns["row"] = Texts(stream["row"][ends], offsets).to_binary()
    return columns


def _look_up_weights(
    batches: Batches, codebook: Codebook, longest: int
) -> Iterator[Columns]:
    for matches in rebatch_records(_iter_weight_matches(batches, codebook, longest)):
        matches = sum_by_key(matches, "row")
        yield pack_by_bucket(matches, matches["row"] // _ROWS_PER_BUCKET)


def _iter_weight_matches(
    batches: Batches, codebook: Codebook, longest: int
) -> Iterator[Records]:
    bucket = None
    for batch in split_batches(batches, "codes"):
        for start, stop in pairwise(
            run_offsets(group_starts(batch, ["bucket", "asks"]))
        ):
            run = batch[start:stop]
            if run["bucket"][0].as_py() != bucket:
                bucket = run["bucket"][0].as_py()
                weight_buffer = []
                weights = None
            if not run["asks"][0].as_py():
                weight_buffer.append(
                    unpacked(run.select(["key", "count", "gain", "backoff"]))
                )
            elif weight_buffer:
                weights = weights or _BucketWeights(
                    sum_by_key(concat_records(weight_buffer), "key")
                )
                windows = codebook.unpack(run).symbols.reshape(-1, longest)
                yield weights.of(windows, unpack_field(run, "row"))


class _BucketWeights:
    def __init__(self, weights: Records) -> None:
        self._index = HashIndex(weights["key"])
        self._counts = np.append(weights["count"] * (weights["key"] != START), 0)
        # Every context is followed by a token, so each n-gram occurrence adds gain and backoff.
        self._weights = np.append(weights["gain"] + weights["backoff"], 0)

    def of(self, windows: np.ndarray, rows: np.ndarray) -> Records:
        """Sum the windows' n-gram weights per run of equal row ids, omitting unmatched rows."""
        keys = windows[:, 0].copy()
        unigram_idx = self._index.find(keys)
        lifts = self._weights[unigram_idx]
        counts = self._counts[unigram_idx]
        for preceding_tokens in windows.T[1:]:
            keys = extended(keys, preceding_tokens)
            lifts += self._weights[self._index.find(keys)]
        matched = np.flatnonzero((lifts != 0) | (counts > 0))
        rows = rows[matched]
        lifts = lifts[matched]
        counts = counts[matched]
        is_known = counts > 0
        run_starts = np.flatnonzero(changes(rows))
        log_counts = np.zeros(len(rows))
        log_counts[is_known] = np.log10(counts[is_known] + PSEUDOCOUNT)
        return {
            "row": rows[run_starts],
            "lift": np.add.reduceat(lifts, run_starts),
            "n_found": np.add.reduceat(is_known, run_starts, dtype=np.int32),
            "found_counts": np.add.reduceat(log_counts, run_starts),
        }
