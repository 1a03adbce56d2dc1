"""Remove passages that occur more than once in a corpus, using recompression (Jez, 2016).

Each round replaces runs of one symbol, then pairs of a "left" and a "right" symbol, with new symbols.
Symbol ids and sides are content hashes, so all tasks agree on them without a shared dictionary, and the
rounds need no shuffle. Identical passages therefore get the same parse, except near their boundaries.

Each symbol tracks its context, the range of words that determine it. A window's *anchor* is the longest
symbol whose context lies inside the window, so identical windows have identical anchors. The first
shuffle finds shared anchors. The second compares 128-bit fingerprints of only the candidate windows:
those with a shared anchor or no anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tableferry.llm.arrays import (
    GOLDEN,
    SCRAMBLE_A,
    SCRAMBLE_B,
    KeyGroups,
    expand_ranges,
    combine_hashes,
    run_start_mask,
    mix64,
    window_start_mask,
)
from tableferry.llm.batches import (
    SPANS_TYPE,
    Spans,
    WordSpans,
    extend_schema,
    with_columns,
)
from tableferry.llm.blocks import (
    Block,
    BlockStore,
    PackedRecordLayout,
    group_round_robin,
)
from tableferry.llm.documents import PassthroughColumns
from tableferry.scratch import materialize

WINDOW_WORDS = 35
# Shorter symbols match by chance too often to be useful as anchors.
MIN_ANCHOR_WORDS = 5
PAIRINGS_PER_ROUND = 4

_ANCHOR_LAYOUT = PackedRecordLayout(name=np.uint64, repeated=np.bool_)
_WINDOW_LAYOUT = PackedRecordLayout(
    name=np.uint64, second_name=np.uint64, repeated=np.bool_
)
_SHARED_FLAG_LAYOUT = PackedRecordLayout(shared=np.bool_)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs at another position in the corpus.

    All occurrences are removed, including those within one document, so duplicate rows lose their text
    unless it is shorter than a window. Adds ``n_words`` (the count before removal) and ``removed_spans``
    (zero-based word offsets). A span is removed with its trailing whitespace, or its leading whitespace
    at the end of a text; everything else is preserved. Null text stays null and has zero words.
    Document ids are ignored.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    passthrough = PassthroughColumns(docs, "text")
    blocks = BlockStore(passthrough.rows)
    partitions = blocks.partitions

    def emit_anchors(block: Block) -> pa.RecordBatch:
        anchors = _BlockWindows(block, window).anchors
        return _ANCHOR_LAYOUT.scatter(
            block.number, partitions, *anchors.keys, anchors.sizes > 1
        )

    def emit_fingerprints(block: Block, anchor_flags: pa.Table) -> pa.RecordBatch:
        _, fingerprints = _BlockWindows(block, window).suspects(anchor_flags)
        return _WINDOW_LAYOUT.scatter(
            block.number, partitions, *fingerprints.keys, fingerprints.sizes > 1
        )

    def remove_duplicates(block: Block, responses: pa.Table) -> pa.RecordBatch:
        windows = _BlockWindows(block, window)
        is_window_flag = responses["is_verdict"].to_numpy()
        starts, fingerprints = windows.suspects(responses.filter(~is_window_flag))
        is_duplicate = fingerprints.spread(
            *_SHARED_FLAG_LAYOUT.answers(responses.filter(is_window_flag))
        )
        return _remove_windows(block.rows, windows.words, starts[is_duplicate], window)

    anchor_flags_df = _flag_shared_hashes(
        blocks.map(emit_anchors, _ANCHOR_LAYOUT.schema), _ANCHOR_LAYOUT
    )
    window_flags_df = _flag_shared_hashes(
        blocks.join(anchor_flags_df, emit_fingerprints, _WINDOW_LAYOUT.schema),
        _WINDOW_LAYOUT,
    )
    responses_df = anchor_flags_df.selectExpr("*", "false AS is_verdict").union(
        window_flags_df.selectExpr("*", "true AS is_verdict")
    )
    result_df = blocks.join(
        responses_df,
        remove_duplicates,
        extend_schema(
            passthrough.rows.schema, f"n_words bigint, removed_spans {SPANS_TYPE}"
        ),
    )
    return passthrough.restored(result_df, "n_words", "removed_spans")


class Symbols(NamedTuple):
    """A sequence of words parsed into symbols, each identified by its hash in ``names``.

    A symbol's context is the word range ``[since, until)``. Wherever those words recur, so does the symbol.
    """

    names: np.ndarray
    lengths: np.ndarray
    since: np.ndarray
    until: np.ndarray

    def with_runs_named(self) -> tuple[Symbols, np.ndarray]:
        """Collapse each maximal run into one symbol, and return the result with the indices of the new symbols.

        A run's context includes both neighbours, because they determine its boundaries.
        """
        starts = np.flatnonzero(run_start_mask(self.names))
        run_lengths = np.diff(starts, append=len(self.names))
        hashes = self.names[starts]
        new_indices = np.flatnonzero(run_lengths > 1)
        hashes[new_indices] = combine_hashes(
            hashes[new_indices], run_lengths[new_indices].astype(np.uint64)
        )
        return (
            self._merged(
                hashes,
                self.lengths[starts] * run_lengths,
                starts - 1,
                starts + run_lengths,
            ),
            new_indices,
        )

    def with_pairs_named(self, seed: int) -> tuple[Symbols, np.ndarray]:
        """Merge each left-right pair into one symbol, and return the result with the indices of the new symbols.

        An unpaired symbol's context includes the neighbour it could not be paired with.
        """
        is_left = (self.names * np.uint64(pow(int(GOLDEN), seed, 2**64))).view(
            np.int64
        ) < 0
        is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
        starts = np.flatnonzero(~np.roll(is_pair_start, 1))
        hashes = self.names[starts]
        lengths = self.lengths[starts]
        new_indices = np.flatnonzero(is_pair_start[starts])
        right_indices = starts[new_indices] + 1
        hashes[new_indices] = combine_hashes(
            hashes[new_indices], self.names[right_indices]
        )
        lengths[new_indices] += self.lengths[right_indices]
        context_last = starts + is_left[starts]
        return (
            self._merged(hashes, lengths, context_last - 1, context_last),
            new_indices,
        )

    def _merged(
        self,
        names: np.ndarray,
        lengths: np.ndarray,
        context_first: np.ndarray,
        context_last: np.ndarray,
    ) -> Symbols:
        """Build the merged symbols. A context that extends past either end of the input fits in no window."""
        since = self.since.take(context_first, mode="clip")
        until = self.until.take(context_last, mode="clip")
        since[0] -= context_first[0] < 0
        until[-1] += context_last[-1] >= len(self.names)
        return Symbols(names, lengths, since, until)


def recompress(hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the new symbols of each step, until a typical symbol's context no longer fits in a window."""
    positions = np.arange(len(hashes), dtype=np.int32)
    symbols, step = (
        Symbols(hashes, np.ones_like(positions), positions, positions + 1),
        0,
    )
    # A pairing step merges a quarter of adjacent pairs, and a symbol's context is about four times its length.
    typical_length = 1.0
    while len(hashes) and 4 * typical_length < window:
        if step % (PAIRINGS_PER_ROUND + 1):
            (symbols, new_indices), typical_length = (
                symbols.with_pairs_named(step),
                typical_length * 4 / 3,
            )
        else:
            symbols, new_indices = symbols.with_runs_named()
        yield Symbols(*[values[new_indices] for values in symbols])
        step += 1


def find_window_anchors(
    hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate anchor hashes and, for the window starting at each word, its anchor's index (0 if none)."""
    anchor_hashes = [np.zeros(1, np.uint64)]
    best_ranks = np.zeros(len(hashes), np.uint64)
    for symbols in recompress(hashes, window):
        candidates = Symbols(
            *[values[symbols.lengths >= MIN_ANCHOR_WORDS] for values in symbols]
        )
        first_windows = np.maximum(candidates.until - window, 0)
        window_counts = np.maximum(candidates.since + 1 - first_windows, 0)
        # Pack length, hash prefix and index into one integer, so that a single maximum compares all three.
        indices = np.arange(len(window_counts), dtype=np.uint64) + sum(
            map(len, anchor_hashes)
        )
        ranks = (
            np.minimum(candidates.lengths, 255).astype(np.uint64) << 56
            | candidates.names >> 40 << 32
            | indices
        )
        np.maximum.at(
            best_ranks,
            expand_ranges(first_windows, window_counts),
            np.repeat(ranks, window_counts),
        )
        anchor_hashes.append(candidates.names)
    return np.concatenate(anchor_hashes), best_ranks.astype(np.uint32)


class _BlockWindows:
    """The word windows of one block and their ``anchors``, grouped by hash."""

    def __init__(self, block: Block, window: int):
        self.words = WordSpans(block.rows["text"])
        self._window = window
        self._hashes = self.words.hashes()
        self._valid = window_start_mask(self.words.offsets, window)
        anchor_hashes, self._anchor_of = find_window_anchors(self._hashes, window)
        self._is_anchor = np.zeros(len(anchor_hashes), bool)
        self._is_anchor[self._anchor_of[self._valid]] = True
        self._is_anchor[0] = False
        self.anchors = KeyGroups(anchor_hashes[self._is_anchor])

    def suspects(self, anchor_flags: pa.Table) -> tuple[np.ndarray, KeyGroups]:
        """Return the starts of windows with a shared or missing anchor, and those windows grouped by fingerprint."""
        is_candidate = np.ones(len(self._is_anchor), bool)
        is_candidate[self._is_anchor] = self.anchors.spread(
            *_SHARED_FLAG_LAYOUT.answers(anchor_flags)
        )
        starts = np.flatnonzero(is_candidate[self._anchor_of] & self._valid)
        hash_inputs = ((self._hashes, SCRAMBLE_A), (mix64(self._hashes), SCRAMBLE_B))
        return starts, KeyGroups(*[self._names(starts, *args) for args in hash_inputs])

    def _names(
        self, starts: np.ndarray, hashes: np.ndarray, base: np.uint64
    ) -> np.ndarray:
        """Compute the polynomial rolling hash of each window's words using prefix sums."""
        inverse = np.uint64(pow(int(base), -1, 2**64))
        powers, inverse_powers = (
            np.cumprod(np.full(len(hashes), factor)) for factor in (base, inverse)
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
        return (
            prefix_sums[starts + self._window] - prefix_sums[starts]
        ) * inverse_powers[starts]


def _flag_shared_hashes(
    requests_df: DataFrame, layout: PackedRecordLayout
) -> DataFrame:
    """Flag each block's hashes that are duplicated within or across blocks, and materialize the result."""

    def flag_duplicates(partition: pa.Table) -> pa.Table:
        *hashes, is_duplicate = layout.unpack(partition)
        groups = KeyGroups(*hashes)
        return _SHARED_FLAG_LAYOUT.reply(
            partition, is_duplicate | groups.spread(groups.sizes > 1)
        )

    return materialize(
        group_round_robin(requests_df, "partition").applyInArrow(
            flag_duplicates, _SHARED_FLAG_LAYOUT.schema
        )
    )


def _remove_windows(
    rows: pa.RecordBatch, words: WordSpans, starts: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return the rows with the windows at ``starts`` removed from their text."""
    spans = Spans(words.offsets, starts, starts + window)
    at_text_start = spans.starts == words.offsets[spans.rows]
    at_text_end = spans.stops == words.offsets[spans.rows + 1]
    byte_starts = np.where(
        at_text_end, words.stops[spans.starts - 1], words.starts[spans.starts]
    )
    byte_starts = np.where(at_text_start, words.texts.offsets[spans.rows], byte_starts)
    byte_stops = np.where(
        at_text_end,
        words.texts.offsets[spans.rows + 1],
        words.starts.take(spans.stops, mode="clip"),
    )
    deduplicated = (
        words.texts.without(byte_starts, byte_stops)
        .view(pa.string())
        .cast(rows["text"].type)
    )
    text = pc.if_else(rows["text"].is_valid(), deduplicated, rows["text"])
    return with_columns(
        rows, text=text, n_words=words.counts, removed_spans=spans.by_row()
    )
