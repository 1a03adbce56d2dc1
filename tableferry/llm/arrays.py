"""Executor-side NumPy helpers for ranges, runs, grouping and hashing."""

from __future__ import annotations

import numpy as np
import xxhash

# Constants from the SplitMix64 generator.
GOLDEN, SCRAMBLE_A, SCRAMBLE_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# Spans longer than this are hashed individually with xxHash.
LONG_SPAN_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its integers and concatenate the results."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and every position where any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges into sorted, disjoint ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(stops[gaps], stops[-1:])


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by the sorted, disjoint ranges."""
    lengths = np.diff(np.column_stack([starts, stops]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def window_start_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of positions where a window can start without crossing a segment boundary in ``offsets``."""
    return coverage_mask(
        offsets[:-1],
        np.maximum(offsets[:-1], offsets[1:] - window_size + 1),
        offsets[-1],
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of integer keys.

    Each key is packed with its index, because sorting values is much faster. Together they must fit in 63 bits.
    """
    index_bits = len(keys).bit_length()
    return np.sort(
        keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    ) & ((1 << index_bits) - 1)


class KeyGroups:
    """Array positions grouped by a single or composite key, with the groups sorted by key."""

    def __init__(self, *columns: np.ndarray):
        self._order = np.argsort(columns[0])
        sorted_columns = [values[self._order] for values in columns]
        is_group_start = run_start_mask(*sorted_columns)
        if (
            len(columns) > 1
            and (is_group_start != run_start_mask(sorted_columns[0])).any()
        ):
            self._order = np.lexsort(columns[::-1])
            sorted_columns = [values[self._order] for values in columns]
            is_group_start = run_start_mask(*sorted_columns)
        self._starts = np.flatnonzero(is_group_start)
        self.keys = [values[self._starts] for values in sorted_columns]
        self.sizes = np.diff(self._starts, append=len(is_group_start))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate the values in each group with ``ufunc``."""
        return ufunc.reduceat(values[self._order], self._starts)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value back to its original positions."""
        result = np.empty(len(self._order), group_values.dtype)
        result[self._order] = np.repeat(group_values, self.sizes)
        return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * SCRAMBLE_A
    values ^= values >> 27
    values *= SCRAMBLE_B
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each pair of hashes into one order-sensitive hash."""
    return mix64(left * GOLDEN + right)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset up to and including ``len(data)``, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, deterministic across processes."""
    chunks = sliding_uint64(data)
    masks = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
    hashes = combine_hashes(
        lengths.astype(np.uint64), chunks[starts] & masks[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = combine_hashes(
            hashes[pending],
            chunks[starts[pending] + offset] & masks[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
