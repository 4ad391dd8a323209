"""Task-local arrays and a priority queue that spill to disk when they do not fit in memory.

Data is stored in anonymous temporary files in the executor's Spark spill directories, so no cleanup is needed and no
other task depends on it. If the executor is lost, the task is simply retried.
"""

import heapq
import mmap
import os
import tempfile
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

# Capacity ratio between consecutive buffers of a queue.
_BUFFER_GROWTH = 8
_PAGES_PER_BUFFER = 64
_ITEM_BYTES = 16


def zeros_on_disk(count: int, dtype: DTypeLike) -> np.ndarray:
    """Return a writable, memory-mapped array of zeros that the operating system pages in and out as needed."""
    with _create_spill_file() as file:
        file.truncate(count * np.dtype(dtype).itemsize)
        return _mmap_array(file, dtype)


class DiskArrayWriter:
    """Writes an array to disk incrementally."""

    def __init__(self, dtype: DTypeLike):
        self._dtype = dtype
        self._file = _create_spill_file()

    def append(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._file.write(np.ascontiguousarray(values, self._dtype).data)

    def finish(self) -> np.ndarray:
        """Close the writer and return all values as a memory-mapped array, as in :func:`zeros_on_disk`."""
        with self._file:
            return _mmap_array(self._file, self._dtype)


class PriorityQueue:
    """A min-priority queue whose items are rows of two 64-bit integers: a non-negative key and a value.

    Keeps roughly the ``size`` smallest items sorted in memory and spills the rest to a larger backing queue.
    """

    def __init__(self, size: int, backing_queue: "PriorityQueue | _SortedRuns"):
        self._size, self._behind = size, backing_queue
        self._sorted = np.zeros((0, 2), np.int64)
        # All items with keys up to the bound are in ``_sorted`` or ``_arrived``; keys in ``_leaving`` exceed it.
        self._bound = -1
        self._arrived: list[np.ndarray] = []
        self._leaving: list[np.ndarray] = []
        self._unsorted = 0

    @classmethod
    def backed_by_disk(cls, memory_items: int, buffers: int = 3) -> "PriorityQueue":
        """Create a disk-backed queue with ``buffers`` in-memory levels of increasing size.

        The number of items held in memory is bounded by a small multiple of ``memory_items``.
        """
        queue = _SortedRuns(max(memory_items // _PAGES_PER_BUFFER, 1))
        for level in range(buffers):
            queue = cls(max(memory_items // _BUFFER_GROWTH**level, 1), queue)
        return queue

    def __bool__(self) -> bool:
        return any(map(len, (self._sorted, *self._arrived, *self._leaving))) or bool(
            self._behind
        )

    def push(self, items: np.ndarray) -> None:
        """Add items in any order."""
        within_bound = items[:, 0] <= self._bound
        if within_bound.any():
            self._arrived.append(items.compress(within_bound, axis=0))
            items = items.compress(~within_bound, axis=0)
        self._leaving.append(items)
        self._unsorted += len(within_bound)
        if self._unsorted > self._size:
            self._take_in()
            self._pass_on()

    def front(self, count: int) -> np.ndarray:
        """Peek at up to ``count`` of the smallest items in sorted order. The result is empty only if the queue is."""
        self._take_in()
        if not len(self._sorted):
            if self._behind:
                self._pass_on()
                self._sorted = self._behind.pop(self._size)
            else:
                self._arrived, self._leaving, self._unsorted = self._leaving, [], 0
                self._take_in()
            self._bound = self._sorted[-1, 0] if len(self._sorted) else -1
        return self._sorted[:count]

    def pop(self, count: int) -> np.ndarray:
        """Remove and return the items that :meth:`front` would return."""
        items = self.front(count)
        self._sorted = self._sorted[len(items) :]
        return items

    def _take_in(self) -> None:
        if self._arrived:
            self._sorted, self._arrived = (
                _merge_runs([self._sorted, *self._arrived]),
                [],
            )
            if len(self._sorted) > 2 * self._size:
                self._sorted, overflow = np.split(self._sorted, [self._size])
                self._bound = self._sorted[-1, 0]
                self._behind.push(overflow)

    def _pass_on(self) -> None:
        if any(map(len, self._leaving)):
            self._behind.push(np.concatenate(self._leaving))
        self._leaving, self._unsorted = [], 0


class _SortedRuns:
    """The on-disk level of a queue: sorted runs in one file, with pages read in order of their first key."""

    def __init__(self, items_per_page: int):
        self._page_items = items_per_page
        self._file: BinaryIO | None = None
        self._pages: list[tuple[int, int, int]] = []

    def __bool__(self) -> bool:
        return bool(self._pages)

    def push(self, items: np.ndarray) -> None:
        self._file = self._file or _create_spill_file()
        run = _merge_runs([items])
        run_offset = self._file.seek(0, os.SEEK_END) // _ITEM_BYTES
        self._file.write(run.tobytes())
        for start in range(0, len(run), self._page_items):
            self._list(run[start : start + self._page_items], run_offset + start)

    def pop(self, count: int) -> np.ndarray:
        loaded_pages = []
        while self._pages and count > 0:
            _, start, size = heapq.heappop(self._pages)
            self._file.seek(start * _ITEM_BYTES)
            loaded_pages.append(
                (
                    start,
                    np.frombuffer(
                        self._file.read(size * _ITEM_BYTES), np.int64
                    ).reshape(-1, 2),
                )
            )
            count -= size
        min_unread_key = self._pages[0][0] if self._pages else np.iinfo(np.int64).max
        output_runs = []
        for start, page in loaded_pages:
            split_index = int(page[:, 0].searchsorted(min_unread_key, "right"))
            output_runs.append(page[:split_index])
            self._list(page[split_index:], start + split_index)
        if not self._pages:
            self._file.close()
            self._file = None
        return _merge_runs(output_runs)

    def _list(self, page: np.ndarray, start: int) -> None:
        if len(page):
            heapq.heappush(self._pages, (int(page[0, 0]), start, len(page)))


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Concatenate the runs and sort by key. For already sorted runs, the stable sort only needs to merge."""
    items = np.concatenate(runs)
    return items.take(items[:, 0].argsort(kind="stable"), axis=0)


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


def _mmap_array(file: BinaryIO, dtype: DTypeLike) -> np.ndarray:
    file.flush()
    return np.frombuffer(
        mmap.mmap(file.fileno(), 0) if file.seek(0, os.SEEK_END) else bytearray(), dtype
    )
