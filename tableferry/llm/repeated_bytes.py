"""Deduplicate exact substrings across documents using suffix arrays (Lee et al., 2022).

A suffix array over the whole corpus would run as a single task, so the corpus is sharded such that
identical windows are colocated. Each window has an *anchor*, a substring selected by content alone. An
anchor shared by several documents gets a shard key (``home``) derived from one of its occurrences, and
its windows are shuffled by that key. A long duplicate has the same key throughout and is shuffled as
one segment; text with no shared anchor is not shuffled.

Duplicates are found in each shard's suffix array, built by :mod:`tableferry.llm.induced_sorting`. Skewed
keys are salted across several shards, and their unmatched windows are compared in another pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import sum_or_zero
from tableferry.llm.arrays import (
    GOLDEN,
    KeyGroups,
    sliding_uint64,
    expand_ranges,
    lengths_to_offsets,
    combine_hashes,
    run_start_mask,
    hash_spans,
    find_true_runs,
    window_start_mask,
)
from tableferry.llm.batches import (
    SPANS_TYPE,
    Spans,
    TextBuffer,
    to_binary_array,
    extend_schema,
    rebatch,
    with_columns,
)
from tableferry.llm.blocks import (
    Block,
    BlockStore,
    PackedRecordLayout,
    group_round_robin,
)
from tableferry.llm.documents import PassthroughColumns
from tableferry.llm.induced_sorting import Chunk, MemoryLimits, descending_suffixes
from tableferry.llm.spilling import Spool, scratch_array
from tableferry.operators.skew import lookup_join_with_size, measured
from tableferry.scratch import materialize_with_metric
from tableferry.session import get_shuffle_partitions

WINDOW_BYTES = 50
SHARD_BYTES = 2 * 2**20
# Splitting a key that holds less than this fraction of a full shard isn't worth the extra pass.
MIN_SPLIT_FRACTION = 1 / 16
# A shard key covers at most this many bytes of a document, and a segment has at most twice this many windows.
SHARD_KEY_BYTES = 2**13
# Select anchors for this many windows at a time, so the working set fits in the CPU cache.
SLICE_WINDOWS = 2**15
# Size of the tag appended to each segment in a shard, so that identical segments don't form a periodic string.
TAG_BYTES = 4

_ANCHOR_LAYOUT = PackedRecordLayout(anchor=np.uint64, home=np.uint32, shared=np.bool_)
_SHARD_KEY_LAYOUT = PackedRecordLayout(home=np.uint32)
_SEGMENTS_SCHEMA = "doc_id bigint, block bigint, start bigint, text binary, home bigint"
# A run of windows from ``start`` to ``stop``. Null text marks a duplicate; other runs need another pass.
_RUNS_SCHEMA = "doc_id bigint, block bigint, start bigint, stop bigint, text binary"
_NO_SHARD_KEY = 0
_INT64_MAX = np.iinfo(np.int64).max


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, limits: MemoryLimits = MemoryLimits()
) -> DataFrame:
    """Remove every span of ``window`` UTF-8 bytes in ``text`` that also occurs under a smaller ``doc_id``.

    ``text`` is replaced by ``n_bytes``, ``removed_spans`` (zero-based byte offsets) and ``kept``, which is
    binary because a removal may split a character. Null text is treated as empty. Rows with the same id,
    such as duplicate rows, are not deduplicated against each other, and null ids sort last.
    """
    if window < 8:
        raise ValueError("A window has at least eight bytes")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    blocks = BlockStore(passthrough.rows)

    duplicate_dfs = []
    pending = blocks
    anchor = max(8, window // 2)
    skew_factor = 1
    while pending:
        runs_df, num_unresolved = _find_repeats_by_shard(
            _extract_candidate_segments(pending, window, anchor),
            window,
            skew_factor,
            limits,
        )
        duplicate_dfs.append(
            runs_df.filter(F.isnull("text")).select("block", "start", "stop")
        )
        pending = (
            BlockStore(runs_df.filter(F.isnotnull("text"))) if num_unresolved else None
        )
        # Full-window anchors separate windows that only shared an anchor. Doubling the skew factor bounds the pass count.
        anchor, skew_factor = window, 2 * skew_factor

    def remove_spans(block: Block, duplicates: pa.Table) -> pa.RecordBatch:
        texts = TextBuffer(block.rows["text"])
        spans = Spans(
            texts.offsets,
            duplicates["start"].to_numpy(),
            duplicates["stop"].to_numpy() + (window - 1),
        )
        deduplicated = texts.without(spans.starts, spans.stops)
        other_columns = block.rows.drop_columns("text")
        return with_columns(
            other_columns,
            n_bytes=np.diff(texts.offsets),
            removed_spans=spans.by_row(),
            kept=deduplicated,
        )

    schema = extend_schema(
        passthrough.rows.drop("text").schema,
        f"n_bytes bigint, removed_spans {SPANS_TYPE}, kept binary",
    )
    result_df = blocks.join(
        reduce(DataFrame.unionByName, duplicate_dfs), remove_spans, schema
    )
    return passthrough.restored(result_df, "n_bytes", "removed_spans", "kept")


def find_anchored_runs(
    texts: TextBuffer, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows by anchor and return each run's start, stop and anchor hash.

    A window's anchor is its ``anchor``-byte substring with the lowest prefix hash, the leftmost on ties.
    """
    valid_mask = window_start_mask(texts.offsets, window)
    num_candidates = window - anchor + 1
    index_bits = (SLICE_WINDOWS + window).bit_length()
    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for offset in range(0, len(texts.data) - window + 1, SLICE_WINDOWS):
        data = texts.data[offset : offset + SLICE_WINDOWS + window - 1]
        count = len(data) - anchor + 1
        minimizers = sliding_uint64(data)[
            :count
        ] * GOLDEN >> index_bits << index_bits | np.arange(count, dtype=np.uint64)
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        is_valid = valid_mask[offset : offset + len(minimizers)]
        starts = np.flatnonzero(run_start_mask(minimizers, is_valid))
        hashes = hash_spans(
            data,
            (minimizers[starts] & (2**index_bits - 1)).astype(np.intp),
            np.full(len(starts), anchor),
        )
        is_run_start = run_start_mask(
            hashes, is_valid[starts], starts // SHARD_KEY_BYTES
        )
        starts = starts[is_run_start]
        hashes = hashes[is_run_start]
        run_mask = is_valid[starts]
        runs.append(
            (
                offset + starts[run_mask],
                offset + np.append(starts[1:], len(minimizers))[run_mask],
                hashes[run_mask],
            )
        )
    return tuple(map(np.concatenate, zip(*runs)))


def _extract_candidate_segments(
    blocks: BlockStore, window: int, anchor: int
) -> DataFrame:
    """Return the text of all windows whose anchor occurs in another row, as segments with one shard key each."""
    partitions = blocks.partitions

    def emit_anchors(block: Block) -> pa.RecordBatch:
        texts = TextBuffer(block.rows["text"])
        starts, _, hashes = find_anchored_runs(texts, window, anchor)
        anchors = KeyGroups(hashes)
        row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        chunk_starts = starts - (starts - texts.offsets[row_indices]) % SHARD_KEY_BYTES
        shard_keys = (
            combine_hashes(
                chunk_starts.astype(np.uint64), np.uint64(block.number)
            ).astype(np.uint32)
            | 1
        )
        is_shared = anchors.reduce(np.minimum, row_indices) < anchors.reduce(
            np.maximum, row_indices
        )
        return _ANCHOR_LAYOUT.scatter(
            block.number,
            partitions,
            *anchors.keys,
            anchors.reduce(np.minimum, shard_keys),
            is_shared,
        )

    def assign_shard_keys(requests: pa.Table) -> pa.Table:
        hashes, shard_keys, is_shared = _ANCHOR_LAYOUT.unpack(requests)
        anchors = KeyGroups(hashes)
        is_shared = is_shared | anchors.spread(anchors.sizes > 1)
        return _SHARD_KEY_LAYOUT.reply(
            requests,
            np.where(
                is_shared,
                anchors.spread(anchors.reduce(np.minimum, shard_keys)),
                _NO_SHARD_KEY,
            ),
        )

    def extract_segments(block: Block, responses: pa.Table) -> pa.RecordBatch:
        texts = TextBuffer(block.rows["text"])
        starts, stops, hashes = find_anchored_runs(texts, window, anchor)
        shard_keys = KeyGroups(hashes).spread(*_SHARD_KEY_LAYOUT.answers(responses))
        # Split long texts at row-relative offsets, so that duplicates produce identical segments.
        offset_in_row = (
            starts - texts.offsets[np.searchsorted(texts.offsets, starts, "right") - 1]
        )
        is_start = run_start_mask(shard_keys, offset_in_row // SHARD_KEY_BYTES) | (
            starts != np.roll(stops, 1)
        )
        starts = starts[is_start]
        stops = stops[np.roll(is_start, -1)]
        shard_keys = shard_keys[is_start]
        is_candidate = shard_keys != _NO_SHARD_KEY
        rows = block.rows
        if "block" not in rows.schema.names:
            rows = with_columns(
                rows, block=np.full(len(rows), block.number), start=texts.offsets[:-1]
            )
        segments = _build_runs_batch(
            rows, texts, starts[is_candidate], stops[is_candidate], window
        )
        return with_columns(
            segments.drop_columns("stop"),
            home=shard_keys[is_candidate].astype(np.int64),
        )

    responses_df = group_round_robin(
        blocks.map(emit_anchors, _ANCHOR_LAYOUT.schema), "partition"
    ).applyInArrow(assign_shard_keys, _SHARD_KEY_LAYOUT.schema)
    return blocks.join(responses_df, extract_segments, _SEGMENTS_SCHEMA)


def _find_repeats_by_shard(
    segments_df: DataFrame, window: int, skew_factor: int, limits: MemoryLimits
) -> tuple[DataFrame, int]:
    """Return the materialized runs of all shards and the number still unresolved.

    A shard key is salted if it holds more than ``skew_factor`` times the average shard size.
    """
    segments_df, total_bytes = materialize_with_metric(
        segments_df.withColumn("size", F.length("text")), sum_or_zero("size")
    )
    num_shards = max(
        get_shuffle_partitions(segments_df.sparkSession),
        ceil(total_bytes / SHARD_BYTES),
    )
    max_key_bytes = skew_factor * max(
        total_bytes / num_shards, MIN_SPLIT_FRACTION * SHARD_BYTES
    )
    salt_counts_df = segments_df.groupBy("home").agg(
        F.ceil(F.sum("size") / max_key_bytes).alias("parts")
    )
    joined_df = lookup_join_with_size(
        segments_df, *measured(salt_counts_df.filter("parts > 1")), ["home"], "left"
    )
    shard = F.pmod(
        F.xxhash64("home", F.pmod(F.xxhash64("block", "start"), "parts")), num_shards
    )
    sharded_df = joined_df.select(
        shard.alias("shard"),
        "doc_id",
        "block",
        "start",
        "text",
        F.isnotnull("parts").alias("split"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_shard(batches, window, limits)

    return materialize_with_metric(
        group_round_robin(sharded_df, "shard", order="home").applyInArrow(
            search, _RUNS_SCHEMA
        ),
        F.count("text"),
    )


def _search_shard(
    batches: Iterable[pa.RecordBatch], window: int, limits: MemoryLimits
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate and unresolved runs of one shard, loading one batch of segments at a time.

    Identical segments in a batch are stored once in the shard's text, under their smallest ``doc_id``.
    """
    spool, handles, size = Spool(limits.memory_bytes), [], 0
    for segments in rebatch(batches, limits.memory_bytes // 32):
        handles.append(spool.put(np.frombuffer(segments.serialize(), np.uint8)))
        distinct = segments["text"].unique()
        size, schema = (
            size + len(TextBuffer(distinct).data) + TAG_BYTES * len(distinct),
            segments.schema,
        )
    text = scratch_array(size + window, np.uint8, limits.memory_bytes)
    doc_ids, duplicate_mask = (
        scratch_array(size, dtype, limits.memory_bytes) for dtype in (np.int64, bool)
    )

    def iter_encoded_batches() -> (
        Iterator[tuple[pa.RecordBatch, np.ndarray, TextBuffer, np.ndarray]]
    ):
        """Yield each batch with its dictionary indices, its distinct texts and their offsets in the shard's text."""
        base_offset = 0
        for i, handle in enumerate(handles):
            serialized = spool.take(handle)
            handles[i] = spool.put(serialized)
            segments = pa.ipc.read_record_batch(pa.py_buffer(serialized), schema)
            encoded = segments["text"].dictionary_encode()
            distinct = TextBuffer(encoded.dictionary)
            offsets = base_offset + lengths_to_offsets(
                np.diff(distinct.offsets) + TAG_BYTES
            )
            yield segments, encoded.indices.to_numpy(), distinct, offsets[:-1]
            base_offset = offsets[-1]

    rng = np.random.default_rng(0)
    for segments, indices, distinct, starts in iter_encoded_batches():
        lengths = np.diff(distinct.offsets)
        text_positions = expand_ranges(starts, lengths)
        tag_positions = expand_ranges(starts + lengths, np.full(len(starts), TAG_BYTES))
        text[text_positions], text[tag_positions], doc_ids[tag_positions] = (
            distinct.data,
            rng.integers(256, size=len(tag_positions)),
            _INT64_MAX,
        )
        min_doc_ids = KeyGroups(indices).reduce(
            np.minimum, segments["doc_id"].to_numpy()
        )
        doc_ids[text_positions] = np.where(
            window_start_mask(distinct.offsets, window),
            np.repeat(min_doc_ids, lengths),
            _INT64_MAX,
        )

    for positions in _find_duplicate_positions(
        descending_suffixes(text, window, limits), doc_ids, window
    ):
        duplicate_mask[positions] = True

    for segments, indices, _, starts in iter_encoded_batches():
        texts = TextBuffer(segments["text"])
        lengths = np.diff(texts.offsets)
        is_valid = window_start_mask(texts.offsets, window)
        text_positions = expand_ranges(starts[indices], lengths)
        is_duplicate = duplicate_mask[text_positions] | (
            np.repeat(segments["doc_id"].to_numpy(), lengths) > doc_ids[text_positions]
        )
        is_split = np.repeat(segments["split"].to_numpy(zero_copy_only=False), lengths)
        yield _build_runs_batch(
            segments, texts, *find_true_runs(is_valid & is_duplicate), None
        )
        yield _build_runs_batch(
            segments,
            texts,
            *find_true_runs(is_valid & ~is_duplicate & is_split),
            window,
        )


def _find_duplicate_positions(
    suffixes: Iterable[Chunk], doc_ids: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield the positions of windows that also occur under a smaller ``doc_id``.

    Relies on identical windows being adjacent in the suffix array.
    """
    carryover = np.empty(0, np.intp)
    for positions, lcp in suffixes:
        is_group_start = np.append(np.zeros(len(carryover), bool), lcp < window)
        is_group_start[0] = True
        positions = np.append(carryover, positions)
        starts = np.flatnonzero(is_group_start)
        chunk_doc_ids = doc_ids[positions]
        is_duplicate = chunk_doc_ids > np.repeat(
            np.minimum.reduceat(chunk_doc_ids, starts),
            np.diff(starts, append=len(is_group_start)),
        )
        carryover = positions[starts[-1] :][~is_duplicate[starts[-1] :]]
        yield positions[is_duplicate]


def _build_runs_batch(
    rows: pa.RecordBatch,
    texts: TextBuffer,
    starts: np.ndarray,
    stops: np.ndarray,
    window: int | None,
) -> pa.RecordBatch:
    """Build a batch of runs with offsets into their original blocks. ``text`` is null unless ``window`` is given."""
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    shift = rows["start"].to_numpy()[row_indices] - texts.offsets[row_indices]
    text = pa.nulls(len(starts), pa.binary())
    if window:
        lengths = stops - starts + (window - 1)
        text = to_binary_array(
            texts.data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
    doc_ids = rows["doc_id"].cast(pa.int64()).fill_null(_INT64_MAX).take(row_indices)
    location_columns = {
        "block": rows["block"].take(row_indices),
        "start": starts + shift,
        "stop": stops + shift,
    }
    return pa.record_batch({"doc_id": doc_ids} | location_columns | {"text": text})
