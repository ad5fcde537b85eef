"""Arrays and priority queues that spill to disk when they exceed a task's memory budget.

Both are backed by pages. The most recently used pages stay in memory up to the budget, and the rest are spilled to
a task-specific directory in shared scratch storage. Each task attempt uses a new directory.
"""

import heapq
from collections import OrderedDict
from collections.abc import Iterator
from itertools import count
from typing import Self
from uuid import uuid4

import numpy as np

from cotejo.llm.arrays import runs
from cotejo.sources.workers import open_folder

# Approximate peak size, in bytes, of the temporary arrays needed to process one queued record.
WORKING_BYTES = 2048
PAGES_PER_BATCH = 8
ARRAY_PAGES_IN_MEMORY = 6


class PageStore:
    """LRU cache of arrays, keyed by handle, that spills to disk. Exiting the context deletes the spill files."""

    def __init__(self, scratch_dir: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.batch_size = max(memory_bytes // WORKING_BYTES, 2 * PAGES_PER_BATCH)
        self.spilled_bytes = 0
        self._files, parent = open_folder(scratch_dir)
        self._folder = f"{parent}/{uuid4().hex}"
        self._held: OrderedDict[int, np.ndarray] = OrderedDict()
        self._held_bytes = 0
        self._written: dict[int, np.dtype] = {}
        self._handles = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self.spilled_bytes:
            self._files.delete_dir(self._folder)

    def add(self, page: np.ndarray) -> int:
        handle = next(self._handles)
        self._hold(handle, _concat_records([page]))
        return handle

    def read(self, handle: int) -> np.ndarray:
        if handle in self._held:
            self._held.move_to_end(handle)
        else:
            with self._files.open_input_file(f"{self._folder}/{handle}") as source:
                self._hold(handle, np.frombuffer(source.read(), self._written[handle]))
        return self._held[handle]

    def release(self, handle: int) -> None:
        if handle in self._held:
            self._held_bytes -= self._held.pop(handle).nbytes
        if self._written.pop(handle, None) is not None:
            self._files.delete_file(f"{self._folder}/{handle}")

    def _hold(self, handle: int, page: np.ndarray) -> None:
        while self._held and self._held_bytes + page.nbytes > self.memory_bytes:
            self._evict(*self._held.popitem(last=False))
        self._held[handle] = page
        self._held_bytes += page.nbytes

    def _evict(self, handle: int, page: np.ndarray) -> None:
        self._held_bytes -= page.nbytes
        if handle in self._written:
            return
        if not self.spilled_bytes:
            self._files.create_dir(self._folder)
        with self._files.open_output_stream(f"{self._folder}/{handle}") as sink:
            sink.write(page.view(np.uint8))
        self._written[handle] = page.dtype
        self.spilled_bytes += page.nbytes


class PagedArray:
    """Spillable array, read sequentially or by batches of indices. All appends must precede the first read."""

    def __init__(self, pages: PageStore, dtype: np.dtype | type):
        self._pages = pages
        self._dtype = np.dtype(dtype)
        self._page_size = max(
            pages.memory_bytes // ARRAY_PAGES_IN_MEMORY // self._dtype.itemsize, 1
        )
        self._handles: list[int] = []
        self._pending: list[np.ndarray] = []
        self._length = 0

    def __len__(self) -> int:
        return self._length

    def append(self, values: np.ndarray) -> None:
        self._pending.append(values.astype(self._dtype, copy=False))
        self._length += len(values)
        if self._length >= (len(self._handles) + 1) * self._page_size:
            self._store_pending(keep=self._length % self._page_size)

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`, reading each page at most once."""
        self._store_pending(keep=0)
        if len(self._handles) == 1:
            return self._pages.read(self._handles[0]).take(indices)
        page_ids = (indices // self._page_size).astype(
            np.min_scalar_type(len(self._handles))
        )
        order = np.argsort(page_ids, kind="stable")
        values = np.empty(len(indices), self._dtype)
        for start, length in zip(*runs(page_ids[order])):
            pos = order[start : start + length]
            page_id = int(page_ids[order[start]])
            values[pos] = self._pages.read(self._handles[page_id]).take(
                indices[pos] - page_id * self._page_size
            )
        return values

    def batches(self) -> Iterator[np.ndarray]:
        self._store_pending(keep=0)
        for handle in self._handles:
            page = self._pages.read(handle)
            for start in range(0, len(page), self._pages.batch_size):
                yield page[start : start + self._pages.batch_size]

    def release(self) -> None:
        while self._handles:
            self._pages.release(self._handles.pop())

    def _store_pending(self, keep: int) -> None:
        if self._pending:
            values = np.concatenate(self._pending)
            flush_count = len(values) - keep
            self._pending = [values[flush_count:].copy()] if keep else []
            for start in range(0, flush_count, self._page_size):
                self._handles.append(
                    self._pages.add(values[start : start + self._page_size])
                )


class PriorityQueue:
    """Spillable min-priority queue of records with a unique `key` field, pushed and popped in batches.

    Pushed records are sorted and split into pages, and a heap tracks only the first key of each page. Popping merges
    the few lowest pages, returns the records that sort before all remaining pages and requeues the rest as one
    sorted run.
    """

    def __init__(self, pages: PageStore):
        self._pages = pages
        self._heap: list[tuple[int, int]] = []

    def __bool__(self) -> bool:
        return bool(self._heap)

    def lowest_key(self) -> int:
        """Return the next key to be popped, or the maximum uint64 value if the queue is empty."""
        return self._heap[0][0] if self._heap else 2**64 - 1

    def push(self, records: np.ndarray) -> None:
        self.push_sorted(records.take(np.argsort(records["key"])))

    def push_sorted(self, records: np.ndarray) -> None:
        page_size = self._pages.batch_size // PAGES_PER_BATCH
        for start in range(0, len(records), page_size):
            page = records[start : start + page_size]
            heapq.heappush(self._heap, (int(page["key"][0]), self._pages.add(page)))

    def pop(self) -> np.ndarray:
        """Remove and return roughly one batch of the records with the lowest keys, in key order."""
        output_parts = []
        while self._heap and 2 * sum(map(len, output_parts)) < self._pages.batch_size:
            merged = self._merge_lowest_pages()
            split_index = np.searchsorted(merged["key"], np.uint64(self.lowest_key()))
            output_parts.append(merged[:split_index])
            self.push_sorted(merged[split_index:])
        return _concat_records(output_parts)

    def drain(self) -> Iterator[np.ndarray]:
        while self._heap:
            yield self.pop()

    def _merge_lowest_pages(self) -> np.ndarray:
        loaded_pages, n_records = [], 0
        while self._heap and n_records < self._pages.batch_size:
            _, handle = heapq.heappop(self._heap)
            loaded_pages.append(self._pages.read(handle))
            n_records += len(loaded_pages[-1])
            self._pages.release(handle)
        records = _concat_records(loaded_pages)
        return records.take(np.argsort(records["key"], kind="stable"))


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate `parts` into a new array. Copies raw bytes to avoid NumPy's slow field-by-field record copy."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)
