"""Suffix array and longest common prefix (LCP) array of one shard, built by induced sorting in bounded memory.

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in
External Memory" (2013). An *LMS* (leftmost S-type) position is one where the symbols have just decreased
and will next increase. Given the sorted LMS suffixes, an ascending sweep induces the order of all L-type
suffixes, and a descending sweep that of the S-type suffixes. The LMS suffixes themselves are sorted by
recursing on a reduced text with one symbol per LMS substring.

Tuples of (key, position, LCP) are held in priority queues that spill to disk, and results are streamed
in chunks. Each level's text and position maps use memory-mapped files once they exceed the memory limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tableferry.llm.arrays import run_start_mask, stable_argsort
from tableferry.llm.spilling import BucketQueue, Spool, scratch_array

MAX_TEXT_LENGTH = 2**31 - 1
_UNKNOWN = -1
_NO_TUPLES = np.empty((3, 0), np.int32)

# Positions in suffix order, and the LCP of each suffix with the preceding one.
Chunk = tuple[np.ndarray, np.ndarray]


class MemoryLimits(NamedTuple):
    """Batch size in tuples, and the memory budget in bytes for each queue or array."""

    batch: int = 2**15
    memory_bytes: int = 32 * 2**20


def descending_suffixes(
    padded_text: np.ndarray, max_lcp: int, limits: MemoryLimits = MemoryLimits()
) -> Iterator[Chunk]:
    """Yield all suffixes of a text in descending order, with LCP values capped at ``max_lcp`` bytes.

    ``padded_text`` is the text followed by ``max_lcp`` arbitrary padding bytes.
    """
    text = padded_text[: len(padded_text) - max_lcp]
    if len(text) > MAX_TEXT_LENGTH:
        raise ValueError(f"A shard may have {MAX_TEXT_LENGTH} bytes at most")
    if not len(text):
        return
    counts = sum(
        np.bincount(text[i : i + limits.batch], minlength=256)
        for i in range(0, len(text), limits.batch)
    )
    pivots = np.searchsorted(
        np.cumsum(counts), np.arange(0, len(text), limits.batch), "right"
    )
    yield from _RecursionLevel(
        text, pivots, None, sliding_window_view(padded_text, max_lcp), limits
    ).suffixes()


class _RecursionLevel:
    """Sorts the suffixes of the text at one recursion level.

    ``pivots`` holds every ``batch``-th symbol of the sorted text. Each pivot gets its own bucket, so that
    any bucket with several distinct symbols fits in memory. ``origins`` holds the symbols' byte offsets in
    the original text, and ``prefixes`` the window of bytes starting at each offset.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        pivots: np.ndarray,
        origins: np.ndarray | None,
        prefixes: np.ndarray,
        limits: MemoryLimits,
    ):
        self._symbols = symbols
        self._origins = origins
        self._prefixes = prefixes
        self._limits = limits
        self._marks = np.unique(pivots).astype(np.int32)

    def suffixes(self) -> Iterator[Chunk]:
        """Return chunks of all suffixes in descending order."""
        lms_positions = self._valleys()
        reduced_suffixes = (
            self._reduced(lms_positions).suffixes() if len(lms_positions) else ()
        )
        seeds = (
            (lms_positions[indices], lcp)
            for indices, lcp in self._reversed(reduced_suffixes)
        )
        return (
            (positions, lcp)
            for positions, lcp, _ in self._both_sweeps(seeds, measure=True)
        )

    def _valleys(self) -> np.ndarray:
        lms_positions = self._array(len(self._symbols) // 2)
        count = 0
        change_positions = np.empty(0, np.int64)
        is_decrease = np.empty(0, bool)
        for start in range(0, len(self._symbols), self._limits.batch):
            chunk = self._symbols[start : start + self._limits.batch + 1]
            chunk_changes = np.flatnonzero(chunk[1:] != chunk[:-1])
            change_positions = np.append(
                change_positions[-1:], start + chunk_changes + 1
            )
            is_decrease = np.append(
                is_decrease[-1:], (chunk[1:] < chunk[:-1])[chunk_changes]
            )
            chunk_lms = change_positions[:-1][is_decrease[:-1] & ~is_decrease[1:]]
            lms_positions[count : count + len(chunk_lms)] = chunk_lms
            count += len(chunk_lms)
        return lms_positions[:count]

    def _reduced(self, lms_positions: np.ndarray) -> _RecursionLevel:
        """Build the reduced text: induce the LMS substring order from unsorted seeds, then name each by its rank."""
        origins = self._array(len(lms_positions))
        names = self._array(len(lms_positions))
        # LMS positions are never adjacent, so position // 2 is a unique key for looking up the LMS index.
        lms_lookup = self._array(len(self._symbols) // 2)
        batch_size = self._limits.batch

        def iter_unsorted_seeds() -> Iterator[Chunk]:
            for start in range(0, len(lms_positions), batch_size):
                chunk = lms_positions[start : start + batch_size]
                lms_lookup[chunk // 2], origins[start : start + batch_size] = (
                    start + np.arange(len(chunk)),
                    self._bytes_at(chunk),
                )
                yield chunk, np.zeros_like(chunk)

        remaining = len(lms_positions)
        last_idx = np.array([len(lms_positions) - 1])
        pivots = []
        for positions, _, is_s_type in self._both_sweeps(
            iter_unsorted_seeds(), measure=False
        ):
            positions = positions[is_s_type & (positions > 0)]
            lms_idx = lms_lookup[
                positions[self._symbols[positions - 1] > self._symbols[positions]] // 2
            ]
            if len(lms_idx):
                ranks = remaining - 1 - np.arange(len(lms_idx))
                equal = self._equal_stretches(
                    lms_positions, lms_idx, np.append(last_idx, lms_idx[:-1])
                )
                names[lms_idx] = new_names = np.minimum.accumulate(
                    np.where(equal, names[last_idx] if equal[0] else remaining, ranks)
                )
                pivots.append(new_names[ranks % batch_size == 0])
                remaining = remaining - len(lms_idx)
                last_idx = lms_idx[-1:]
        return _RecursionLevel(
            names, np.concatenate(pivots), origins, self._prefixes, self._limits
        )

    def _equal_stretches(
        self, lms_positions: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Compare LMS substrings, including the next LMS symbol. The last substring runs to the end and is unique."""
        equal = np.maximum(left_idx, right_idx) < len(lms_positions) - 1
        left_pos = lms_positions[left_idx].astype(np.intp)
        right_pos = lms_positions[right_idx].astype(np.intp)
        lengths = lms_positions.take(left_idx + 1, mode="clip") - left_pos
        equal &= lengths == lms_positions.take(right_idx + 1, mode="clip") - right_pos
        pending, offset = np.flatnonzero(equal), 0
        while len(pending):
            equal[pending] = matches = (
                self._symbols[left_pos[pending] + offset]
                == self._symbols[right_pos[pending] + offset]
            )
            pending = pending[matches & (lengths[pending] > offset)]
            offset = offset + 1
        return equal

    def _both_sweeps(
        self, lms_chunks: Iterable[Chunk], measure: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        l_type_chunks = _drop_seeds(self._sweep(lms_chunks, 1, measure))
        return self._sweep(self._reversed(l_type_chunks), -1, measure)

    def _sweep(
        self, seed_chunks: Iterable[Chunk], sign: int, measure: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (positions, lcp, is_induced) chunks of seed and induced suffixes, keyed by symbol times ``sign``."""
        batch_size, memory_bytes = self._limits
        bounds = np.union1d(sign * self._marks, sign * self._marks + 1)
        seed_queue = BucketQueue(bounds, memory_bytes)
        induced_queue = BucketQueue(bounds, memory_bytes)
        for positions, lcp in seed_chunks:
            tuples = np.stack(
                [self._keys(positions, sign), positions, lcp],
                dtype=np.int32,
                casting="unsafe",
            )
            seed_queue.push(
                tuples
                if measure or sign < 0
                else tuples.take(stable_argsort(tuples[0]), axis=1)
            )
        if sign > 0:
            induced_queue.push(
                np.array(
                    [[self._symbols[-1]], [len(self._symbols) - 1], [_UNKNOWN]],
                    np.int32,
                )
            )

        previous = None
        for bucket, (lower, upper) in enumerate(
            zip(
                [-MAX_TEXT_LENGTH, *bounds.tolist()],
                [*bounds.tolist(), MAX_TEXT_LENGTH],
            )
        ):
            for queued, seeds in _iter_bucket_chunks(
                induced_queue.drain(bucket, batch_size),
                seed_queue.drain(bucket, batch_size),
                upper - lower == 1,
            ):
                inner_bound = lower if upper - lower == 1 else upper
                keys, positions, lcp, is_induced = self._merged(
                    queued, seeds, sign, inner_bound
                )
                if measure:
                    previous = self._complete(
                        lcp, 2 * keys.astype(np.int64) - is_induced, positions, previous
                    )
                parents, prev_keys = self._inducing(positions, keys, is_induced, sign)
                deferred = np.flatnonzero(prev_keys >= inner_bound)
                deferred = deferred[stable_argsort(prev_keys[deferred])]
                induced_queue.push(
                    self._successors(
                        parents[deferred],
                        prev_keys[deferred],
                        positions,
                        lcp if measure else None,
                    )
                )
                yield positions, lcp, is_induced

    def _inducing(
        self,
        positions: np.ndarray,
        keys: np.ndarray,
        is_induced: np.ndarray | bool,
        sign: int,
    ) -> Chunk:
        """Return the indices of suffixes that induce the suffix one symbol earlier, and the induced suffixes' keys."""
        prev_keys = self._keys(positions - 1, sign)
        parents = np.flatnonzero((prev_keys + is_induced > keys) & (positions > 0))
        return parents, prev_keys[parents]

    def _merged(
        self, queued: np.ndarray, seeds: np.ndarray, sign: int, upper_bound: int
    ) -> tuple[np.ndarray, ...]:
        """Sort the tuples together with all tuples they induce with keys below ``upper_bound``.

        For equal keys, queued tuples come first, then newly induced tuples, then seeds.
        """
        keys, positions, lcp = np.concatenate([queued, seeds], axis=1)
        positions = positions.astype(np.intp)
        is_induced = np.arange(len(keys)) < queued.shape[1]
        if keys[0] >= upper_bound:
            return keys, positions, lcp, is_induced
        generations = [(keys, positions, np.arange(len(keys)))]
        count = 0
        frontier_is_induced = is_induced
        while len(generations[-1][0]):
            frontier_keys, frontier_positions, _ = generations[-1]
            parents, prev_keys = self._inducing(
                frontier_positions, frontier_keys, frontier_is_induced, sign
            )
            parents = parents[prev_keys < upper_bound]
            prev_keys = prev_keys[prev_keys < upper_bound]
            generations.append(
                (prev_keys, frontier_positions[parents] - 1, count + parents)
            )
            count = count + len(frontier_keys)
            frontier_is_induced = True
        keys, positions, parents = map(np.concatenate, zip(*generations))
        priorities = np.append(2 - 2 * is_induced, np.ones(count - len(lcp), np.int64))
        order = _argsort_by_ancestry(
            4 * keys.astype(np.int64) + priorities, parents, len(lcp)
        )
        lcp = np.append(lcp, np.full(count - len(lcp), _UNKNOWN, np.int32))
        return keys[order], positions[order], lcp[order], priorities[order] < 2

    def _successors(
        self,
        parents: np.ndarray,
        keys: np.ndarray,
        positions: np.ndarray,
        lcp: np.ndarray | None,
    ) -> np.ndarray:
        """Build the induced tuples to enqueue.

        The LCP of adjacent tuples with the same key is that symbol's byte width plus their parents' LCP.
        """
        tuples = np.full((3, len(keys)), _UNKNOWN, np.int32)
        tuples[0], tuples[1] = keys, positions[parents] - 1
        if lcp is not None:
            same_key_idx = np.flatnonzero(keys[1:] == keys[:-1]) + 1
            parent_lcp = _range_minima(
                lcp, parents[same_key_idx - 1] + 1, parents[same_key_idx] + 1
            )
            widths = self._bytes_at(tuples[1][same_key_idx] + 1) - self._bytes_at(
                tuples[1][same_key_idx]
            )
            tuples[2][same_key_idx] = np.minimum(
                widths + parent_lcp, self._prefixes.shape[1]
            )
        return tuples

    def _complete(
        self,
        lcp: np.ndarray,
        classes: np.ndarray,
        positions: np.ndarray,
        previous: tuple | None,
    ) -> tuple:
        """Fill missing LCP values in place by comparing the text directly. Return the last class and position."""
        last_class, last_position = previous or (None, positions[0])
        is_class_start = run_start_mask(classes)
        is_class_start[0] = classes[0] != last_class
        missing = np.flatnonzero(is_class_start | (lcp == _UNKNOWN))
        offsets = self._bytes_at(positions[missing])
        prev_offsets = self._bytes_at(np.append(last_position, positions)[missing])
        mismatches = self._prefixes[offsets] != self._prefixes[prev_offsets]
        first_mismatch = mismatches.argmax(axis=1)
        first_mismatch[~mismatches[:, 0] & (first_mismatch == 0)] = mismatches.shape[1]
        lcp[missing] = np.minimum(
            first_mismatch, len(self._prefixes) - 1 - np.maximum(offsets, prev_offsets)
        )
        lcp[0] *= previous is not None
        return classes[-1], positions[-1]

    def _reversed(self, chunks: Iterable[Chunk]) -> Iterator[Chunk]:
        spool = Spool(self._limits.memory_bytes)
        carry_lcp = np.int32(0)
        handles = [
            spool.put(np.stack(chunk, dtype=np.int32, casting="unsafe"))
            for chunk in chunks
        ]
        while handles:
            positions, lcp = spool.take(handles.pop())
            yield positions[::-1], np.append(carry_lcp, lcp[:0:-1])
            carry_lcp = lcp[0]

    def _keys(self, positions: np.ndarray, sign: int) -> np.ndarray:
        return np.multiply(self._symbols.take(positions), sign, dtype=np.int32)

    def _bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return positions if self._origins is None else self._origins.take(positions)

    def _array(self, length: int) -> np.ndarray:
        return scratch_array(length, np.int32, self._limits.memory_bytes)


def _iter_bucket_chunks(
    queued: Iterator[np.ndarray], seeds: Iterator[np.ndarray], single_key: bool
) -> Iterator[Chunk]:
    """Stream a single-key bucket in chunks, as its size is unbounded. A multi-key bucket is small and yielded whole."""
    if single_key:
        yield from ((tuples, _NO_TUPLES) for tuples in queued)
        yield from ((_NO_TUPLES, tuples) for tuples in seeds)
    else:
        chunk = next(queued, _NO_TUPLES), next(seeds, _NO_TUPLES)
        if any(tuples.size for tuples in chunk):
            yield chunk


def _drop_seeds(chunks: Iterable[tuple[np.ndarray, ...]]) -> Iterator[Chunk]:
    """Filter out the seed suffixes. The LCP across a dropped range is the minimum over that range."""
    carry_lcp = MAX_TEXT_LENGTH
    for positions, lcp, is_induced in chunks:
        induced_idx = np.flatnonzero(is_induced)
        lcp[0] = min(lcp[0], carry_lcp)
        minima = np.minimum.reduceat(
            np.append(lcp, np.int32(MAX_TEXT_LENGTH)), np.append(0, induced_idx + 1)
        )
        carry_lcp = minima[-1]
        if len(induced_idx):
            yield positions[induced_idx], minima[:-1]


def _argsort_by_ancestry(
    classes: np.ndarray, parents: np.ndarray, num_roots: int
) -> np.ndarray:
    """Argsort by class, breaking ties by parent order using pointer doubling.

    The first ``num_roots`` entries keep their relative order within a class.
    """
    order = stable_argsort(classes)
    positions = np.arange(len(order))
    is_group_start = run_start_mask(classes[order]) | (order < num_roots)
    ranks, active = np.empty_like(order), order
    while True:
        ranks[active] = np.maximum.accumulate(positions * is_group_start)
        tied = ~(is_group_start & np.append(is_group_start[1:], True))
        if not tied.any():
            return order
        positions, active = positions[tied], active[tied]
        refined_keys = ranks[active] * len(order) + ranks[parents[active]]
        parents[active] = parents[parents[active]]
        refined_order = stable_argsort(refined_keys)
        order[positions] = active = active[refined_order]
        is_group_start = run_start_mask(refined_keys[refined_order])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. ``values`` must be non-negative."""
    levels = np.frexp((stops - starts).astype(np.float32))[1].astype(np.intp) - 1
    table = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )
