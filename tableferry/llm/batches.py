"""Executor-side helpers to resize Arrow batches of documents and access them as flat byte and word arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

from tableferry.llm.arrays import (
    coverage_mask,
    lengths_to_offsets,
    hash_spans,
    find_true_runs,
    merge_ranges,
)

BATCH_BYTES = 2 * 2**20
# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
ROW_BYTES = 64
# By default Spark sends Arrow batches of up to 64 MB, and the JVM and Python worker each keep several such buffers.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, ending each batch once its ``text`` size plus row overhead reaches or exceeds ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    """Return a new schema with the fields in ``fields_ddl`` appended."""
    return StructType(schema.fields + StructType.fromDDL(fields_ddl).fields)


def with_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return a new batch with the given columns replaced or appended."""
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of string or binary values, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array at ``offsets``, which count elements rather than bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


class Spans:
    """Merged ranges within concatenated rows delimited by ``offsets``. Spans are never merged across rows."""

    def __init__(self, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray):
        self._offsets = offsets
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        starts, stops = merge_ranges(starts + row_indices, stops + row_indices)
        self.rows = (
            np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
        )
        self.starts, self.stops = starts - self.rows, stops - self.rows

    def by_row(self) -> pa.Array:
        """Return each row's spans, relative to the start of the row, as :data:`SPANS_TYPE`."""
        row_starts = self._offsets[self.rows]
        spans = pa.StructArray.from_arrays(
            [self.starts - row_starts, self.stops - row_starts], ["start", "stop"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, np.arange(len(self._offsets))), spans
        )


class TextBuffer:
    """A text column stored as a flat UTF-8 ``data`` buffer with row ``offsets``."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_bytes(texts)

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return each row's bytes with the ranges removed. Ranges must be sorted, disjoint and not cross rows."""
        removed_before = lengths_to_offsets(stops - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return to_binary_array(
            self.data[~coverage_mask(starts, stops, len(self.data))],
            self.offsets - removed_before,
        )


class WordSpans:
    """Byte ``starts`` and ``stops`` of the words in a text column. ``offsets`` gives each row's first word index."""

    def __init__(self, texts: pa.Array):
        self.texts = TextBuffer(texts)
        data = self.texts.data
        row_boundaries = np.unique(self.texts.offsets)[1:-1]
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, stops = find_true_runs(in_word)
        split_points = row_boundaries[
            in_word[row_boundaries - 1] & in_word[row_boundaries]
        ]
        self.starts = np.insert(
            starts, np.searchsorted(starts, split_points), split_points
        )
        self.stops = np.insert(
            stops, np.searchsorted(stops, split_points), split_points
        )
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.texts.data, self.starts, self.stops - self.starts)

    def rows(self) -> np.ndarray:
        """Return the row index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
