"""Convert flagged windows to spans and remove those spans from documents."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shoplake.llm.arrays import changes, lengths_to_offsets, run_offsets, segment_sums
from shoplake.llm.documents import (
    KEY,
    Columns,
    take_keys,
    map_texts,
    collect_per_document,
    restore_columns,
    flatten_struct_lists,
    append_rest_field,
)


class Spans:
    """Sorted half-open spans for a batch of documents, with overlapping or adjacent ones merged."""

    def __init__(self, span_lists: pa.Array) -> None:
        rows, spans = flatten_struct_lists(span_lists)
        starts, ends = (np.sort(rows << 32 | spans[name]) for name in ("start", "end"))
        is_new_span = np.ones(len(rows), bool)
        is_new_span[1:] = starts[1:] > ends[:-1]
        merged_offsets = run_offsets(is_new_span)
        self.rows, self.starts = np.divmod(starts[merged_offsets[:-1]], 1 << 32)
        self.ends = ends[merged_offsets[1:] - 1] % (1 << 32)
        self.offsets = lengths_to_offsets(
            np.bincount(self.rows, minlength=len(span_lists))
        )

    def columns(self) -> dict:
        """Return each document's ``spans`` and their total length as ``n_removed``."""
        structs = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return {
            "spans": pa.ListArray.from_arrays(self.offsets.astype(np.int32), structs),
            "n_removed": segment_sums(self.ends - self.starts, self.offsets),
        }


def windows_to_spans(
    pieces: pa.RecordBatch, rows: np.ndarray, positions: np.ndarray, window: int
) -> dict:
    """Merge consecutive windows, sorted by row in ``pieces`` and then position, into spans."""
    runs = run_offsets(changes(rows, positions - np.arange(len(positions))))
    rows = rows[runs[:-1]]
    first_pos = positions[runs[:-1]]
    last_pos = positions[runs[1:] - 1]
    piece_starts = pieces["start"].to_numpy()[rows]
    return take_keys(pieces, rows) | {
        "start": piece_starts + first_pos,
        "end": piece_starts + last_pos + window,
    }


def remove_spans(
    docs: DataFrame,
    keyed_docs: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[pa.Array, Spans], Columns],
    result_schema: str,
) -> DataFrame:
    """Apply ``remove_fn`` to each text and its merged spans, and add the results to ``docs``.

    ``keyed_docs`` is ``docs`` with the key columns used to join ``spans``.
    """
    result_schema += ", n_removed long, spans array<struct<start long, end long>>"

    def process_batch(batch: pa.RecordBatch) -> Columns:
        merged = Spans(batch["spans"])
        return {
            **remove_fn(batch["text"], merged),
            **merged.columns(),
            "rest": batch["rest"],
        }

    docs_with_spans = keyed_docs.join(
        collect_per_document(spans.select(*KEY, "start", "end"), "spans"), KEY, "left"
    )
    cleaned = map_texts(
        docs_with_spans, process_batch, append_rest_field(result_schema, keyed_docs)
    )
    return restore_columns(cleaned, docs, StructType.fromDDL(result_schema).names)
