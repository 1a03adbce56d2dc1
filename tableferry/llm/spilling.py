"""Containers that use a bounded amount of task memory and spill the rest to disk, like Spark's own sorter.

Spill files are anonymous and are deleted with their container. Only the task that wrote them reads
them, so an executor failure only loses work that Spark recomputes anyway.
"""

from __future__ import annotations

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from tableferry.llm.arrays import run_start_mask


def scratch_array(length: int, dtype: type, memory_bytes: int) -> np.ndarray:
    """Allocate a zero-filled array, backed by a memory-mapped file if it exceeds ``memory_bytes``."""
    if length * np.dtype(dtype).itemsize <= memory_bytes:
        return np.zeros(length, dtype)
    with _open_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class Spool:
    """A temporary array store that spills to disk. Each array can be retrieved once, in any order."""

    def __init__(self, memory_bytes: int):
        self._room, self._file = memory_bytes, None

    def __del__(self) -> None:
        if self._file:
            self._file.close()

    def put(self, values: np.ndarray) -> object:
        """Store a copy of the array and return a handle to it."""
        if values.nbytes <= self._room:
            self._room -= values.nbytes
            return values.copy()
        self._file = self._file or _open_spill_file()
        offset = self._file.seek(0, os.SEEK_END)
        self._file.write(values.tobytes())
        return offset, values.shape, values.dtype

    def take(self, handle: object) -> np.ndarray:
        """Retrieve the array for a handle returned by :meth:`put`."""
        if isinstance(handle, np.ndarray):
            self._room += handle.nbytes
            return handle
        offset, shape, dtype = handle
        values = np.empty(shape, dtype)
        self._file.seek(offset)
        self._file.readinto(values.reshape(-1).view(np.uint8))
        return values


class BucketQueue:
    """A disk-backed monotone priority queue. Tuples are columns of integer arrays, with the key in the first row.

    ``boundaries`` holds the minimum key of each bucket after the first. Tuples with equal keys are
    dequeued in FIFO order; the caller must sort buckets that span several keys.
    """

    def __init__(self, boundaries: np.ndarray, memory_bytes: int):
        self._cuts = boundaries
        self._spool = Spool(memory_bytes)
        self._buckets = [deque() for _ in range(len(boundaries) + 1)]

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue tuples, which must already be sorted by key."""
        offsets = np.concatenate(
            [[0], np.searchsorted(tuples[0], self._cuts), [tuples.shape[1]]]
        )
        nonempty = np.flatnonzero(run_start_mask(offsets)[1:])
        for bucket, start, stop in zip(
            nonempty.tolist(),
            offsets[nonempty].tolist(),
            offsets[nonempty + 1].tolist(),
        ):
            self._buckets[bucket].append(self._spool.put(tuples[:, start:stop]))

    def drain(self, bucket: int, batch_size: int) -> Iterator[np.ndarray]:
        """Yield about ``batch_size`` tuples at a time until the bucket is empty, including any pushed while draining."""
        handles = self._buckets[bucket]
        while handles:
            chunks, remaining = [], batch_size
            while handles and remaining > 0:
                chunks.append(self._spool.take(handles.popleft()))
                remaining -= chunks[-1].shape[1]
            yield np.concatenate(chunks, axis=1)


def _open_spill_file() -> BinaryIO:
    """Open an anonymous temporary file in the executor's Spark local directory."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )
