"""Corpus-wide lookups for every word or byte position, without creating a Spark row for each.

Documents are materialized once in compressed blocks. Each block requests only its *distinct* keys, so
even a hot key that makes up a third of the corpus is sent only once per block. Keys are shuffled as one
row of packed arrays per block and hash partition. Responses preserve request order, so neither
positions nor document IDs are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.functions.columns import sum_or_zero
from tableferry.llm.arrays import lengths_to_offsets, run_start_mask
from tableferry.llm.batches import (
    SMALL_ARROW_BATCH_CONF,
    TextBuffer,
    to_binary_array,
    flatten_bytes,
    rebatch,
)
from tableferry.scratch import materialize_with_metric
from tableferry.session import (
    estimate_size_bytes,
    get_shuffle_partitions,
    session_defaults,
)

# Small blocks fit the CPU cache, but the shuffle has one row per block and partition. Above
# SMALL_CORPUS_BYTES, block size grows with the square root of corpus size to avoid many tiny rows.
BLOCK_BYTES = 2 * 2**20
LARGEST_BLOCK_BYTES = 32 * 2**20
SMALL_CORPUS_BYTES = 32 * 2**30
# Each hash partition receives about this many blocks' worth of keys, which bounds task memory.
BLOCKS_PER_PARTITION = 4
GOLDEN_RATIO = (1 + 5**0.5) / 2


class Block(NamedTuple):
    """The ID and rows of one stored block."""

    number: int
    rows: pa.RecordBatch


class BlockStore:
    """A table with a ``text`` column, materialized as numbered blocks that are stable across task retries."""

    def __init__(self, rows: DataFrame):
        scale_factor = isqrt(estimate_size_bytes(rows) // SMALL_CORPUS_BYTES)
        block_bytes = min(BLOCK_BYTES * max(scale_factor, 1), LARGEST_BLOCK_BYTES)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_packed, rebatch(batches, block_bytes))

        serialized_df = rows.mapInArrow(
            serialize_blocks, "content binary, text_bytes bigint"
        )
        blocks_df = serialized_df.withColumn("block", F.monotonically_increasing_id())
        with session_defaults(rows.sparkSession, SMALL_ARROW_BATCH_CONF):
            self._stored, text_bytes = materialize_with_metric(
                blocks_df, sum_or_zero("text_bytes")
            )
        self.partitions = max(
            get_shuffle_partitions(rows.sparkSession),
            ceil(text_bytes / (BLOCKS_PER_PARTITION * block_bytes)),
        )

    def map(
        self, func: Callable[[Block], pa.RecordBatch], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                func(_deserialize_block(batch, row))
                for batch in batches
                for row in range(len(batch))
            )

        return self._stored.mapInArrow(map_blocks, schema)

    def join(
        self,
        other: DataFrame,
        func: Callable[[Block, pa.Table], pa.RecordBatch],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with ``other`` on ``block`` and apply ``func`` to each block and its matching rows, if any."""

        def process_cogroup(
            serialized_block: pa.Table, matched_rows: pa.Table
        ) -> pa.Table:
            return pa.Table.from_batches(
                [func(_deserialize_block(serialized_block, 0), matched_rows)]
            )

        return (
            group_round_robin(self._stored, "block")
            .cogroup(group_round_robin(other, "block"))
            .applyInArrow(process_cogroup, schema)
        )


class PackedRecordLayout:
    """The layout of fixed-width records, packed into one Spark row per block and hash partition."""

    def __init__(self, **dtypes: type):
        self._types = dtypes
        self.schema = ", ".join(
            [
                "block bigint, partition bigint, records bigint",
                *[f"{name} binary" for name in dtypes],
            ]
        )

    def scatter(
        self, block: int, partitions: int, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Range-partition and pack records. They must be sorted by their first column, a 64-bit hash."""
        partition_ids = ((columns[0] >> 32) * np.uint64(partitions) >> 32).astype(
            np.int64
        )
        starts = np.flatnonzero(run_start_mask(partition_ids))
        return self._packed(
            np.full(len(starts), block),
            partition_ids[starts],
            np.diff(starts, append=len(partition_ids)),
            columns,
        )

    def reply(self, requests: pa.Table, *columns: np.ndarray) -> pa.Table:
        """Pack one response record per request record, keyed by the requesting block."""
        metadata = (
            requests[name].to_numpy() for name in ("block", "partition", "records")
        )
        return pa.Table.from_batches([self._packed(*metadata, columns)])

    def unpack(self, packed_rows: pa.Table) -> list[np.ndarray]:
        """Unpack all records into one NumPy array per column."""
        return [
            flatten_bytes(packed_rows[name])[0].view(dtype)
            for name, dtype in self._types.items()
        ]

    def answers(self, responses: pa.Table) -> list[np.ndarray]:
        """Unpack one block's responses in the order its keys were passed to :meth:`scatter`."""
        return self.unpack(responses.sort_by("partition"))

    def _packed(
        self,
        block_ids: np.ndarray,
        partitions: np.ndarray,
        record_counts: np.ndarray,
        columns: tuple,
    ) -> pa.RecordBatch:
        offsets = lengths_to_offsets(record_counts)
        fields = {
            name: to_binary_array(values.astype(dtype, copy=False), offsets)
            for (name, dtype), values in zip(self._types.items(), columns, strict=True)
        }
        return pa.record_batch(
            {"block": block_ids, "partition": partitions, "records": record_counts}
            | fields
        )


def group_round_robin(
    rows: DataFrame, id_col: str, order: str | None = None
) -> GroupedData:
    """Group by a block, partition or shard ID, assigning groups to shuffle partitions round-robin.

    Groups are few and large, so hash partitioning would cause skew. The upper bits of a block ID identify
    the task that wrote it; the golden ratio spreads those tasks' starting partitions evenly.
    If ``order`` is given, rows within each group are sorted by that column.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    writer_id = F.shiftright(id_col, 33)
    local_index = F.col(id_col).bitwiseAND(2**33 - 1)
    partition_id = (
        F.floor(writer_id * (GOLDEN_RATIO * num_partitions)) + local_index
    ) % num_partitions
    partitioned_df = rows.withColumn("lane", partition_id.cast("int")).repartitionById(
        num_partitions, "lane"
    )
    return (
        partitioned_df.sortWithinPartitions("lane", id_col, order)
        if order
        else partitioned_df
    ).groupBy("lane", id_col)


def _packed(rows: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return pa.record_batch(
        {
            "content": [sink.getvalue().to_pybytes()],
            "text_bytes": [len(TextBuffer(rows["text"]).data)],
        }
    )


def _deserialize_block(serialized: pa.RecordBatch | pa.Table, row: int) -> Block:
    reader = pa.ipc.open_stream(
        serialized["content"][row].as_buffer(),
        options=pa.ipc.IpcReadOptions(use_threads=False),
    )
    return Block(serialized["block"][row].as_py(), reader.read_next_batch())
