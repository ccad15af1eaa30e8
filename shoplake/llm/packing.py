"""Split documents into token pieces and pack them into sequences with best-fit bin packing.

Packing runs in bulk-synchronous steps over one small row per pending piece and per open gap (the
remaining capacity of a sequence):

1. Range-partition and sort pieces and gaps by size, and assign each row a rank.
2. Each task sweeps its partition from the longest piece to the shortest, matching each piece to its
   successor, the smallest gap it fits. Equal sizes have the same successor, so partitions exchange
   only runs of equal size, and a task replays the preceding runs to find the gaps still available.
3. Resolve conflicts by rank: the n-th piece of a run goes to the n-th gap of the matched run.
   This is computed independently per piece, so even a size shared by a third of all pieces does
   not become a hot key.
4. Update the gaps, and repeat for the pieces whose best-fit gap was only created in this step.

A gap is deferred to the next step only once it has shrunk to less than half its size, so a few
steps pack any number of pieces, about as tightly as single-machine best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import lengths_to_offsets, concat_ranges
from shoplake.llm.documents import Batches, Columns, split_batches, transform
from shoplake.llm.texts import Texts
from shoplake.llm.vocabulary import ENCODING_BATCH_BYTES, CachedEncoder
from shoplake.llm.word_encoder import WordEncoder
from shoplake.scratch import checkpointed

SEQUENCE_LENGTH = 2048

# Unopened sequences also count as gaps. The rank of sequence n is this value plus n.
_UNOPENED_GAP = 1 << 62


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split the ids every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` as little-endian 32-bit integers. A null text is treated as empty and yields
    only ``eos_id``. Rows with a null or duplicate id are processed normally; other columns are
    dropped.

    The tokenizer must drop whitespace between words, since each distinct word is encoded once.
    """
    encoder = WordEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        encode = CachedEncoder(encoder.start())
        for batch in split_batches(batches, limit=ENCODING_BATCH_BYTES):
            words = Texts.as_bytes(batch["text"]).words()
            encoded = encode(words.spelled(), words.offsets)
            token_ids = np.insert(
                encoded.symbols.astype("<u4"), encoded.offsets[1:], eos_id
            )
            counts = encoded.lengths // capacity + 1
            row_idx = np.repeat(np.arange(len(batch)), counts)
            piece_idx = concat_ranges(0, counts)
            lengths = np.minimum(
                encoded.lengths[row_idx] + 1 - piece_idx * capacity, capacity
            )
            yield {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx,
                "start": piece_idx * capacity,
                "length": lengths,
                "token_ids": Texts(token_ids, lengths_to_offsets(lengths)).to_binary(),
            }

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return transform(docs.select("doc_id", "text"), tokenize_partition, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack rows by ``length``, adding or replacing their ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and filled contiguously. Duplicate rows are separate pieces, and
    ties are broken by a hash of ``doc_id``. A row whose length is null or outside 1 to
    ``capacity`` gets nulls. Empty input gives empty output.
    """
    with_ids = checkpointed(
        pieces.select(
            F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
        )
    )
    state = with_ids.select(
        F.lit(False).alias("is_gap"),
        F.col("row.length").cast("long").alias("size"),
        F.xxhash64("row.doc_id").alias("tie"),
        "id",
    ).filter(F.col("size").between(1, capacity))

    placed, gaps, num_opened = [], [], 0
    while True:
        ranked = _assign_ranks(state)
        step = F.lit(len(placed)).alias("step")
        matched = _match_pieces_to_gaps(
            ranked, partial(Sweep, *_collect_runs(ranked), capacity, num_opened)
        )
        is_pending = F.col("gap").isNull()
        placed.append(matched.filter(~is_pending).select("*", step))
        open_gaps = ranked.filter("is_gap").select("*", step)
        gaps.append(open_gaps.withColumnsRenamed({"rank": "gap", "id": "sequence"}))
        progress = matched.agg(F.min(F.when(is_pending, F.col("size"))), F.max("gap"))
        min_pending_size, max_gap_rank = progress.first()
        if min_pending_size is None:
            break
        updated_gaps = _update_gaps(gaps[-1], placed[-1], capacity)
        pending = (
            matched.filter(is_pending)
            .withColumn("is_gap", F.lit(False))
            .select(*state.columns)
        )
        state = pending.unionByName(
            updated_gaps.filter(F.col("size") >= min_pending_size)
        )
        num_opened = max(num_opened, max_gap_rank + 1 - _UNOPENED_GAP)

    sequences = reduce(DataFrame.union, gaps).select("step", "gap", "sequence")
    placements = reduce(DataFrame.union, placed).join(
        sequences, ["step", "gap"], "left"
    )
    sequence_id = F.coalesce("sequence", F.col("gap") - _UNOPENED_GAP).alias(
        "sequence_id"
    )
    return (
        with_ids.join(placements.select("id", sequence_id, "offset"), "id", "left")
        .withColumn("row", F.col("row").dropFields("sequence_id", "offset"))
        .select("row.*", "sequence_id", "offset")
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            F.aggregate(
                "members.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


class Run(NamedTuple):
    """A run of ``rows`` equal-sized pieces or gaps with consecutive ranks starting at ``rank``."""

    size: int
    rank: int
    rows: int


class GapAssignment(NamedTuple):
    """An assignment of a rank range of pieces to a rank range of gaps, ``per_gap`` pieces each."""

    first_piece: int
    last_piece: int
    first_gap: int
    per_gap: int
    first_offset: int


class Sweep:
    """A per-task best-fit sweep over runs, which stay few regardless of the row count."""

    def __init__(
        self, pieces: Iterable[Run], gaps: Iterable[Run], capacity: int, num_opened: int
    ) -> None:
        self._capacity = capacity
        self._ahead = deque(sorted(pieces, key=lambda run: run.rank))
        self._claims: list[GapAssignment] = []
        self._sizes: list[int] = []
        self._free: dict[int, list[Run]] = defaultdict(list)
        self._coming: Counter[int] = Counter()
        for run in [
            *sorted(gaps, reverse=True),
            Run(capacity, _UNOPENED_GAP + num_opened, _UNOPENED_GAP),
        ]:
            self._offer(run)

    def match(self, ranks: np.ndarray, lengths: np.ndarray) -> Columns:
        """Advance to these pieces and return their ``gap`` and ``offset``, or nulls if pending."""
        self._advance(int(ranks.max()))
        assignments = np.array(self._claims, np.int64)
        matched = GapAssignment(
            *assignments[np.searchsorted(assignments[:, 0], ranks, "right") - 1].T
        )
        gap_idx, piece_idx = np.divmod(ranks - matched.first_piece, matched.per_gap)
        is_pending = ranks > matched.last_piece
        return {
            "gap": pa.array(matched.first_gap + gap_idx, mask=is_pending),
            "offset": pa.array(
                matched.first_offset + piece_idx * lengths, mask=is_pending
            ),
        }

    def _advance(self, last_rank: int) -> None:
        while self._ahead and self._ahead[0].rank <= last_rank:
            run = self._ahead.popleft()
            while run.rows:
                num_matched = self._serve(run)
                run = Run(run.size, run.rank + num_matched, run.rows - num_matched)

    def _serve(self, pieces: Run) -> int:
        """Match a prefix of ``pieces`` to one run of gaps and return the number matched."""
        length = pieces.size
        gap_size = self._successor(length)
        per_gap = min(gap_size // length, pieces.rows)
        remaining = gap_size - per_gap * length
        if self._free[gap_size]:
            gaps = self._free[gap_size].pop()
            gaps_used = min(gaps.rows, pieces.rows // per_gap)
            last_rank = pieces.rank + gaps_used * per_gap - 1
            self._claims.append(
                GapAssignment(
                    pieces.rank,
                    last_rank,
                    gaps.rank,
                    per_gap,
                    self._capacity - gap_size,
                )
            )
            self._offer(Run(gap_size, gaps.rank + gaps_used, gaps.rows - gaps_used))
            self._offer(Run(remaining, gaps.rank, gaps_used), now=remaining >= length)
        else:
            gaps_used = min(self._coming[gap_size], pieces.rows // per_gap)
            self._coming[gap_size] -= gaps_used
            self._offer(Run(remaining, 0, gaps_used), now=False)
        return gaps_used * per_gap

    def _offer(self, gaps: Run, now: bool = True) -> None:
        if not gaps.size or not gaps.rows:
            return
        insort(self._sizes, gaps.size)
        if now:
            self._free[gaps.size].append(gaps)
        else:
            self._coming[gaps.size] += gaps.rows

    def _successor(self, length: int) -> int:
        idx = bisect_left(self._sizes, length)
        while not (self._free[self._sizes[idx]] or self._coming[self._sizes[idx]]):
            del self._sizes[idx]
        return self._sizes[idx]


def _assign_ranks(state: DataFrame) -> DataFrame:
    """Assign consecutive ranks per partition, checkpointed so all consumers see the same values."""
    sorted_state = state.orderBy(F.desc("size"), "is_gap", "tie", "id")
    return checkpointed(
        sorted_state.withColumn("rank", F.monotonically_increasing_id())
    )


def _collect_runs(ranked: DataFrame) -> tuple[list[Run], list[Run]]:
    """Collect the piece and gap runs: at most twice the capacity, plus one per partition."""
    partition_id = F.shiftright("rank", 33)
    run_stats = ranked.groupBy("is_gap", partition_id, "size").agg(
        F.min("rank"), F.count("*")
    )
    runs: tuple[list[Run], list[Run]] = ([], [])
    for is_gap, _, *run in run_stats.collect():
        runs[is_gap].append(Run(*run))
    return runs


def _match_pieces_to_gaps(
    ranked: DataFrame, sweep_factory: Callable[[], Sweep]
) -> DataFrame:
    """Return each piece with its ``gap`` rank and ``offset``, both null for pending pieces."""

    def match_partition(batches: Batches) -> Iterator[Columns]:
        sweep = sweep_factory()
        for batch in batches:
            placements = sweep.match(batch["rank"].to_numpy(), batch["size"].to_numpy())
            yield {
                **placements,
                **{name: batch[name] for name in ("size", "tie", "id")},
            }

    schema = "size long, tie long, id long, gap long, offset long"
    return checkpointed(
        transform(ranked.filter(~F.col("is_gap")), match_partition, schema)
    )


def _update_gaps(gaps: DataFrame, placed: DataFrame, capacity: int) -> DataFrame:
    """Compute the remaining size of existing and newly opened gaps after this step's placements."""
    remaining = placed.select(
        "gap", (capacity - F.col("offset") - F.col("size")).alias("size")
    )
    sequence_id = F.coalesce(F.max("sequence"), F.col("gap") - _UNOPENED_GAP)
    return (
        gaps.select("gap", "size", "sequence")
        .unionByName(remaining, allowMissingColumns=True)
        .groupBy("gap")
        .agg(F.min("size").alias("size"), sequence_id.alias("id"))
        .select(F.lit(True).alias("is_gap"), "size", F.col("id").alias("tie"), "id")
    )
