"""Line-level fuzzy deduplication by edit distance, using a partition-based similarity join.

Based on Li et al., "Pass-Join" (2011). If a line is split into ``edits + 1`` segments, any line
within that edit distance contains one of them unchanged, near its original position. Each distinct
line therefore indexes its segments by line length, and probes with the few substrings that could
be another line's segment. Only lines that share such a blocking key are fetched and compared.

Exact duplicates are reduced to their first occurrence before the join. Lines that share a hot key
are re-segmented at the positions where they differ (see ``templates``). Keys that are still large
are split into blocks, and each pair of blocks (a tile) is a separate task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_indices,
    run_offsets,
)
from shoplake.llm.documents import (
    KEY,
    Batches,
    Columns,
    limit_rows_per_key,
    group_starts,
    to_keyed_documents,
    take_keys,
    map_groups,
    map_texts,
    collect_per_document,
    restore_columns,
    split_batches,
    transform,
    flatten_struct_lists,
    append_rest_field,
)
from shoplake.llm.edit_distance import within_edit_distance
from shoplake.llm.hashing import GOLDEN_RATIO_64, SubstringHashes, mix64
from shoplake.llm.templates import hot_key_blocking_keys, choose_segment_bounds
from shoplake.llm.texts import Texts
from shoplake.llm.workspace import scratch_tables
from shoplake.operators.joins import join_aggregate
from shoplake.scratch import checkpointed

# Number of consecutive line lengths that share a segmentation, so most lines probe only one index.
LENGTHS_PER_INDEX = 16

# Blocks are sized in units of this many characters, so long lines count for more than short ones.
CHARACTERS_PER_SIZE_UNIT = 1000

# A key that spans more than this many blocks is hot, and its lines are re-segmented.
CROWDED_BLOCKS = 4

_PAIR_BATCH_SIZE = 1 << 17
_LETTER_BINS = 32
_LINE_KEY = [*KEY, "number"]
_TILE_KEY = ["key", "low", "high"]


def remove_repeated_lines(
    docs: DataFrame, edits: int = 2, min_length: int = 24, block_lines: int = 1000
) -> DataFrame:
    """Remove each line that is within ``edits`` code point edits of an earlier line in the input.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in the text. Lines
    shorter than ``min_length`` must match exactly, and blank lines are always kept. Every row is
    returned with its deduplicated ``text``, its original line count in ``n_lines`` and zero-based
    ``removed_lines``. Existing columns with those names are replaced; all others are preserved.

    Null text stays null and, like empty text, has no lines. Null ids sort last, different texts
    with the same id are ordered by hash, and duplicate rows produce identical output.
    """
    if not 0 <= edits <= min(LENGTHS_PER_INDEX, min_length - 1):
        raise ValueError(
            f"edits must be from 0 to {LENGTHS_PER_INDEX} and below min_length"
        )
    keyed_docs = to_keyed_documents(docs)
    occurrences = map_texts(
        keyed_docs.drop("rest"),
        partial(_compute_line_signatures, edits=edits, min_length=min_length),
        "id long, digest long, number int, line long, places int, entries array<long>",
    )
    with scratch_tables(docs.sparkSession) as materialize:
        distinct_lines = materialize(
            occurrences.groupBy("line", "places", "entries")
            .agg(F.min(F.struct(*_LINE_KEY)).alias("first"))
            .select("first.*", "places", "entries")
        )
        first_occurrences = checkpointed(
            distinct_lines.groupBy(*KEY).agg(F.collect_list("number").alias("firsts"))
        )
        candidates = materialize(_find_candidate_probes(distinct_lines))
        is_hot = F.col("size") > CROWDED_BLOCKS * block_lines
        if not candidates.filter(is_hot).isEmpty():
            hot_lines = materialize(
                _attach_line_text(
                    keyed_docs,
                    collect_per_document(candidates.filter(is_hot), "probes"),
                )
            )
            resegmented = materialize(_split_hot_keys(hot_lines, edits, block_lines))
            candidates = candidates.filter(~is_hot).unionByName(
                _find_candidate_probes(resegmented)
            )
        probes = checkpointed(collect_per_document(candidates, "probes"))

    near_duplicates = map_groups(
        _replicate_to_tiles(_attach_line_text(keyed_docs, probes), block_lines),
        _TILE_KEY,
        partial(_find_duplicate_lines, edits=edits),
        "id long, digest long, number int",
        payload="line",
        order=_LINE_KEY,
    )
    flagged_docs = keyed_docs.join(first_occurrences, KEY, "left").join(
        near_duplicates.groupBy(*KEY).agg(F.collect_set("number").alias("near_copies")),
        KEY,
        "left",
    )
    schema = append_rest_field(
        "text string, n_lines long, removed_lines array<int>", keyed_docs
    )
    return restore_columns(
        map_texts(flagged_docs, _remove_flagged_lines, schema), docs, schema.names[:-1]
    )


def segment_blocking_keys(lines: Texts, edits: int, min_length: int) -> Texts:
    """Return each line's blocking keys. The lowest bit is 1 if indexed and 0 if probe-only.

    In a matching line, some segment i is unchanged, with at most i edits before it and at most
    ``edits - i`` after it. Earlier segments are therefore anchored to the start of the line and
    later ones to the end, and each is probed only within that many positions on either side.
    """
    num_segments = edits + 1
    segment, shift = np.array(
        [
            (i, delta)
            for i in range(num_segments)
            for delta in range(-min(i, edits - i), min(i, edits - i) + 1)
        ]
    ).T
    own_bucket = (lines.lengths - min_length) // LENGTHS_PER_INDEX
    min_bucket = np.maximum(lines.lengths - edits - min_length, 0) // LENGTHS_PER_INDEX
    counts = np.maximum(own_bucket - min_bucket + 1, 0)
    line = np.repeat(np.arange(len(lines)), counts)[:, None]
    bucket = concat_ranges(min_bucket, counts)[:, None]

    segment_length = (min_length + bucket * LENGTHS_PER_INDEX) // num_segments
    from_start = lines.offsets[line] + segment * segment_length
    from_end = lines.offsets[line + 1] - (num_segments - segment) * segment_length
    starts = np.where(2 * segment <= edits, from_start, from_end) + shift
    hashes = SubstringHashes(lines.symbols).between(starts, starts + segment_length)
    keys = mix64(
        hashes + (bucket * num_segments + segment).astype(np.uint64) * GOLDEN_RATIO_64
    ).view(np.int64)
    entries = keys << 1 | (bucket == own_bucket[line]) & (shift == 0)
    return Texts(entries.ravel(), lengths_to_offsets(counts * len(segment)))


def _split_lines(text: str | None) -> list[str]:
    return text.split("\n") if text else []


def _line_size_units(lines: Texts) -> np.ndarray:
    return lines.lengths // CHARACTERS_PER_SIZE_UNIT + 1


def _compute_line_signatures(
    batch: pa.RecordBatch, edits: int, min_length: int
) -> Columns:
    non_blank = [
        (row, line_number, line)
        for row, text in enumerate(batch["text"].to_pylist())
        for line_number, line in enumerate(_split_lines(text))
        if line.strip()
    ]
    row_indices, line_numbers, strings = (
        zip(*non_blank, strict=True) if non_blank else ((), (), ())
    )
    lines = Texts.as_code_points(pa.array(strings, pa.string()))
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(line.encode()) for line in strings], np.uint64
    )
    return take_keys(batch, np.array(row_indices, np.int64)) | {
        "number": line_numbers,
        "line": hashes.view(np.int64),
        "places": _line_size_units(lines),
        "entries": segment_blocking_keys(lines, edits, min_length).to_lists(),
    }


def _find_candidate_probes(distinct_lines: DataFrame) -> DataFrame:
    """Return entries whose key is indexed and occurs more than once, with the key's total ``size``."""
    entries = distinct_lines.select(
        *_LINE_KEY, "places", F.explode("entries").alias("entry")
    ).select(
        *_LINE_KEY,
        "places",
        F.shiftright("entry", 1).alias("key"),
        (F.col("entry").bitwiseAND(1) == 1).alias("indexed"),
    )
    has_candidates = ((F.count("*") > 1) & F.max("indexed")).alias("meets")
    key_stats = entries.groupBy("key").agg(
        has_candidates, F.sum("places").alias("size")
    )
    return join_aggregate(
        entries.drop("places"), key_stats.filter("meets").drop("meets"), "key"
    )


def _split_hot_keys(hot_lines: DataFrame, edits: int, block_lines: int) -> DataFrame:
    """Compute new ``entries`` for hot-key lines, choosing segment bounds from one block per key."""

    def choose_bounds(batch: pa.RecordBatch) -> Iterator[Columns]:
        group_offsets = run_offsets(group_starts(batch, ["key"]))
        samples = (
            Texts.as_code_points(batch["line"][start:end])
            for start, end in pairwise(group_offsets)
        )
        bounds = [choose_segment_bounds(sample, edits) for sample in samples]
        yield {"key": batch["key"].take(group_offsets[:-1]), "cuts": bounds}

    def resegment(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "line"):
            lines = Texts.as_code_points(batch["line"])
            bounds = batch["cuts"].flatten().to_numpy().reshape(len(batch), -1)
            yield {name: batch[name] for name in _LINE_KEY} | {
                "places": _line_size_units(lines),
                "entries": hot_key_blocking_keys(
                    lines, batch["key"].to_numpy(), bounds
                ).to_lists(),
            }

    blocks = hot_lines.select("key", _block_id(block_lines).alias("block"), "line")
    first_blocks = blocks.groupBy("key").agg(F.min("block").alias("block"))
    samples = blocks.join(first_blocks, ["key", "block"], "left_semi")
    bounds_by_key = map_groups(
        samples, ["key"], choose_bounds, "key long, cuts array<long>", payload="line"
    )
    schema = "id long, digest long, number int, places int, entries array<long>"
    return transform(join_aggregate(hot_lines, bounds_by_key, "key"), resegment, schema)


def _attach_line_text(keyed_docs: DataFrame, probes: DataFrame) -> DataFrame:
    """Explode each document's ``probes`` into one row per probe, with its ``line`` text."""
    schema = "id long, digest long, number int, key long, indexed boolean, size long, line string"
    return transform(keyed_docs.join(probes, KEY), _fetch_lines, schema)


def _fetch_lines(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(limit_rows_per_key(batches, 1)):
        row_indices, probes = flatten_struct_lists(batch["probes"])
        lines = pa.array(
            map(_split_lines, batch["text"].to_pylist()), pa.list_(pa.string())
        )
        line_indices = lines.offsets.to_numpy()[row_indices] + probes["number"]
        yield take_keys(batch, row_indices) | probes | {
            "line": lines.values.take(line_indices)
        }


def _blocks(block_lines: int) -> Column:
    return F.ceil(F.col("size") / block_lines)


def _block_id(block_lines: int) -> Column:
    return F.pmod(F.xxhash64(*_LINE_KEY), _blocks(block_lines))


def _replicate_to_tiles(candidates: DataFrame, block_lines: int) -> DataFrame:
    """Replicate each line to every block pair that includes its block. Most keys have one block."""
    num_blocks = _blocks(block_lines)
    block_id = _block_id(block_lines)
    replicated = candidates.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    low = F.least(block_id, "other").alias("low")
    high = F.greatest(block_id, "other").alias("high")
    return replicated.select("key", low, high, *_LINE_KEY, "indexed", "line")


def _find_duplicate_lines(batch: pa.RecordBatch, edits: int) -> Iterator[Columns]:
    """Find near-duplicates of earlier lines in the same tile, stopping at each line's first match."""
    lines = Texts.as_code_points(batch["line"])
    lengths = lines.lengths
    indexed = np.asarray(batch["indexed"])
    bins = parent_indices(lines.offsets) * _LETTER_BINS + lines.symbols % _LETTER_BINS
    histograms = np.bincount(bins, minlength=len(lines) * _LETTER_BINS).astype(np.int32)
    histograms = histograms.reshape(len(lines), _LETTER_BINS)
    tile_start = run_start_indices(group_starts(batch, _TILE_KEY))
    num_earlier = (
        run_start_indices(group_starts(batch, _TILE_KEY + _LINE_KEY)) - tile_start
    )

    is_duplicate = np.zeros(len(batch), bool)
    num_compared = 0
    while len(pending := np.flatnonzero(~is_duplicate & (num_earlier > num_compared))):
        width = max(1, min(num_compared + 4, _PAIR_BATCH_SIZE // len(pending)))
        counts = np.minimum(num_earlier[pending] - num_compared, width)
        left = concat_ranges(tile_start[pending] + num_compared, counts)
        right = np.repeat(pending, counts)
        is_candidate = (indexed[left] | indexed[right]) & (
            abs(lengths[left] - lengths[right]) <= edits
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_candidate = (
            abs(histograms[left] - histograms[right]).sum(axis=1) <= 2 * edits
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_duplicate[right[within_edit_distance(lines, left, right, edits)]] = True
        num_compared += width
    yield batch.select(_LINE_KEY).filter(is_duplicate)


def _remove_flagged_lines(batch: pa.RecordBatch) -> Columns:
    texts, line_counts, removed_lines = [], [], []
    columns = (batch[name].to_pylist() for name in ("text", "firsts", "near_copies"))
    for text, first_occurrences, near_duplicates in zip(*columns, strict=True):
        lines, originals = _split_lines(text), set(first_occurrences or ()).difference(
            near_duplicates or ()
        )
        keep_mask = [
            line_number in originals or not line.strip()
            for line_number, line in enumerate(lines)
        ]
        texts.append(text and "\n".join(compress(lines, keep_mask)))
        line_counts.append(len(lines))
        removed_lines.append(
            [line_number for line_number, keep in enumerate(keep_mask) if not keep]
        )
    return {
        "text": texts,
        "n_lines": line_counts,
        "removed_lines": removed_lines,
        "rest": batch["rest"],
    }
