"""Vectorized byte-level byte-pair encoding (BPE) and decoding.

Pre-tokenized pieces are bucketed by length and padded into a matrix. Each iteration merges the
leftmost lowest-ranked pair in every row and compacts the row; only the two pairs adjacent to the
merge need a new hash table lookup. Rows with no remaining merges are removed from the matrix.
Neither encoding nor decoding requires a shuffle.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplake.llm.arrays import lengths_to_offsets, concat_ranges
from shoplake.llm.documents import with_computed_column
from shoplake.llm.hashing import HashIndex
from shoplake.llm.splitting import Splitter
from shoplake.llm.texts import Texts
from shoplake.llm.vocabulary import ENCODING_BATCH_BYTES, CachedEncoder

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Row padding value, also used as the sentinel rank for pairs that cannot be merged.
PAD = np.iinfo(np.int32).max

# Matrix merging is quadratic in row width, so longer pieces use an equivalent heap-based merge.
MAX_ROW_WIDTH = 2048


def read_ranks(path: str | Path) -> list[bytes]:
    """Read tokens in rank order from a file with one Base64 token and its rank per line."""
    entries = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    return [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]


def encode(docs: DataFrame, vocab: Sequence[bytes]) -> DataFrame:
    """Add or replace ``token_ids`` by encoding the full ``text`` with the rank-ordered ``vocab``.

    Returns one row per input row. Null or empty text produces an empty list, and special tokens
    are treated as ordinary text. Letter and digit classes follow the Unicode version used by the
    ``tokenizers`` package.
    """
    make_encoder = partial(text_encoder, PairMerges(vocab), splitter())
    return with_computed_column(
        docs, "text", make_encoder, "token_ids array<int>", ENCODING_BATCH_BYTES
    )


def decode(df: DataFrame, vocab: Sequence[bytes]) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids`` to bytes.

    Null lists, null IDs and out-of-vocabulary IDs decode to empty bytes.
    """
    unknown_id = len(vocab)
    token_bytes = pa.array([*vocab, b""], pa.large_binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        decoded = Texts.as_bytes(token_bytes.take(ids))
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return Texts(decoded.symbols, decoded.offsets[offsets]).to_binary()

    return with_computed_column(df, "token_ids", lambda: decode_batch, "decoded binary")


class MergeTable:
    """Maps packed pairs (``left << 32 | right``) to merged token IDs. Lower IDs merge first."""

    def __init__(self, pair_to_id: Mapping[int, int]) -> None:
        self._pairs = HashIndex(np.array(list(pair_to_id), np.int64))
        self._merged = np.array([*pair_to_id.values(), PAD], np.int32)

    def merge(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply merges in place to non-empty segments of ``ids`` and return their new lengths."""
        buckets = np.ceil(2 * np.log2(lengths))
        new_lengths = np.empty_like(lengths)
        for bucket in np.unique(buckets):
            indices = np.flatnonzero(buckets == bucket)
            input_mask = np.arange(lengths[indices].max() + 1) < lengths[indices, None]
            matrix = np.full(input_mask.shape, PAD, np.int32)
            matrix[input_mask] = ids[concat_ranges(starts[indices], lengths[indices])]
            for rows, merged_ids in self._merge(matrix):
                finished = indices[rows]
                output_mask = merged_ids != PAD
                new_lengths[finished] = output_mask.sum(axis=1)
                ids[concat_ranges(starts[finished], new_lengths[finished])] = (
                    merged_ids[output_mask]
                )
        return new_lengths

    def _merge(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and token IDs as rows finish merging. Each row must end in padding."""
        row_indices = np.arange(len(ids))
        ranks = self._rank(ids.ravel(), np.roll(ids.ravel(), -1)).reshape(ids.shape)
        while len(ids):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), merge_pos]
            if not (can_merge := min_ranks != PAD).all():
                yield row_indices[~can_merge], ids[~can_merge]
                row_indices = row_indices[can_merge]
                ids = ids[can_merge]
                ranks = ranks[can_merge]
                merge_pos = merge_pos[can_merge]
                min_ranks = min_ranks[can_merge]
            rows = np.arange(len(ids))
            keep_mask = np.ones(ids.shape, bool)
            keep_mask[rows, merge_pos + 1] = False
            shape = (len(ids), ids.shape[1] - 1)
            ids = ids[keep_mask].reshape(shape)
            ranks = ranks[keep_mask].reshape(shape)
            ids[rows, merge_pos] = min_ranks
            ranks[rows, merge_pos] = self._rank(min_ranks, ids[rows, merge_pos + 1])
            # At position 0, index -1 wraps around to the trailing padding, which never merges.
            ranks[rows, merge_pos - 1] = self._rank(ids[rows, merge_pos - 1], min_ranks)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.find(left.astype(np.int64) << 32 | right)]


class PairMerges:
    """BPE merge rules for a vocabulary in which each token's ID is its rank."""

    def __init__(self, vocab: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(vocab)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        pair_to_id = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._table = MergeTable(pair_to_id)

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode each non-empty byte string as a list of token IDs."""
        texts = Texts.as_bytes(pieces)
        ids = self._byte_ids[texts.symbols]
        starts = texts.offsets[:-1]
        lengths = texts.lengths
        oversized = lengths > MAX_ROW_WIDTH
        for index in np.flatnonzero(oversized):
            merged_ids = self._merge_from_heap(pieces[index].as_py())
            lengths[index] = len(merged_ids)
            ids[starts[index] : starts[index] + len(merged_ids)] = merged_ids
        lengths[~oversized] = self._table.merge(
            ids, starts[~oversized], lengths[~oversized]
        )
        return Texts(
            ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).to_lists()

    def _merge_from_heap(self, piece: bytes) -> list[int]:
        """Encode one piece using a min-heap of candidate merges.

        ``ends[start]`` is the end offset of the token at ``start``, or 0 once that token has been
        merged into the preceding one.
        """
        size, heap = len(piece), []
        ends = [*range(1, size + 1), 0]
        starts = list(range(-1, size))

        def push_candidate(boundary: int) -> None:
            start, end = starts[boundary], ends[boundary]
            if 0 < boundary < size and piece[start:end] in self._ranks:
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for boundary in range(size):
            push_candidate(boundary)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (boundary := ends[start]) and ends[boundary] == end:
                ends[start], ends[boundary], starts[end] = end, 0, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


@cache
def splitter() -> Splitter:
    """Return the cached pre-tokenizer that splits text into ``SPLIT_PATTERN`` matches."""
    return Splitter()


def text_encoder(merges: PairMerges, split: Splitter) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as token IDs, caching results for common pieces."""
    encode_pieces = CachedEncoder(merges.encode)
    return lambda texts: encode_pieces(*split.pieces(Texts.as_bytes(texts))).to_lists()
