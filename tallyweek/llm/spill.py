"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

import itertools
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from uuid import uuid4

import numpy as np

from tallyweek.llm.arrays import run_start_mask, radix_argsort
from tallyweek.llm.tasks import open_store


class Spill:
    """Stores arrays by handle, spilling them to a new subdirectory of ``folder`` once they exceed ``memory_bytes``.

    The subdirectory is unique to one task attempt and is deleted when the ``with`` block exits.
    """

    def __init__(self, folder: str, memory_bytes: int) -> None:
        self.spilled_bytes = 0
        self._url = f"{folder}/spill-{uuid4().hex}"
        self._allowance = memory_bytes
        self._held_bytes = 0
        self._tickets = itertools.count()
        self._held: dict[int, np.ndarray] = {}
        self._filed: dict[int, tuple[str, int, int, np.dtype, tuple[int, ...]]] = {}
        self._arrays_in_file: Counter[str] = Counter()
        self._store = None

    def __enter__(self) -> "Spill":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._store:
            self._store.delete_dir(self._folder)

    def put(self, array: np.ndarray) -> int:
        handle = next(self._tickets)
        self._held[handle] = array.copy()
        self._held_bytes += array.nbytes
        if self._held_bytes > self._allowance:
            self._write_out(f"run-{handle}")
        return handle

    def read(self, handle: int) -> np.ndarray:
        if handle in self._held:
            return self._held[handle]
        path, offset, size, dtype, shape = self._filed[handle]
        with self._store.open_input_file(path) as file:
            return np.frombuffer(bytearray(file.read_at(size, offset)), dtype).reshape(
                shape
            )

    def take(self, handle: int) -> np.ndarray:
        """Remove and return an array, invalidating its handle."""
        array = self.read(handle)
        if handle in self._held:
            self._held_bytes -= self._held.pop(handle).nbytes
            return array
        path = self._filed.pop(handle)[0]
        self._arrays_in_file[path] -= 1
        if not self._arrays_in_file[path]:
            self._store.delete_file(path)
        return array

    def _write_out(self, filename: str) -> None:
        if not self._store:
            self._store, self._folder = open_store(self._url)
            self._store.create_dir(self._folder)
        path = f"{self._folder}/{filename}"
        with self._store.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as file:
            for handle, array in self._held.items():
                self._filed[handle] = (
                    path,
                    file.tell(),
                    array.nbytes,
                    array.dtype,
                    array.shape,
                )
                file.write(array.tobytes())
        self._arrays_in_file[path] = len(self._held)
        self.spilled_bytes += self._held_bytes
        self._held, self._held_bytes = {}, 0


class SpillQueue:
    """A monotone priority queue of integer rows, keyed by their first column, with FIFO order for equal keys.

    ``bounds`` range-partitions the keys into half-open buckets. A bucket spanning multiple keys must fit in
    memory. A single-key bucket may be any size.
    """

    def __init__(self, spill: Spill, bounds: np.ndarray, batch_rows: int) -> None:
        self._spill = spill
        self._bounds = np.asarray(bounds)
        self._batch_rows = batch_rows
        self._buckets: defaultdict[int, deque[int]] = defaultdict(deque)

    def push(self, rows: np.ndarray) -> None:
        self.push_sorted(rows.take(radix_argsort(rows[:, 0]), axis=0))

    def push_sorted(self, rows: np.ndarray) -> None:
        offsets = np.searchsorted(rows[:, 0], self._bounds)
        for bucket in np.flatnonzero(run_start_mask(offsets)[1:]).tolist():
            self._buckets[bucket].append(
                self._spill.put(rows[offsets[bucket] : offsets[bucket + 1]])
            )

    def batches(self) -> Iterator[tuple[np.ndarray, int]]:
        """Pop batches of rows from the lowest bucket, in insertion order, until the queue is empty.

        Each batch is yielded with the minimum key that may still be pushed.
        """
        for bucket, (start, end) in enumerate(
            itertools.pairwise(self._bounds.tolist())
        ):
            handles = self._buckets[bucket]
            is_single_key = end - start == 1
            while handles:
                chunks, num_rows = [], 0
                while handles and not (is_single_key and num_rows >= self._batch_rows):
                    chunks.append(self._spill.take(handles.popleft()))
                    num_rows += len(chunks[-1])
                yield np.concatenate(chunks), start if is_single_key else end

    def drain(self) -> Iterator[np.ndarray]:
        """Pop all rows, yielding batches in key order."""
        for rows, _ in self.batches():
            yield rows.take(radix_argsort(rows[:, 0]), axis=0)
