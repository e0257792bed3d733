"""NumPy building blocks for the work inside a task: ragged arrays, key lookup and sparse matrices."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# A multiplication in a dense matrix product costs about this many times less than one in a sparse product.
_DENSE_SPEEDUP = 200
_MAX_WORKING_CELLS = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of stretches starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of a row of stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value, and for each that differs from the one before."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.diff(starts, append=len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of small non-negative integers, by a plain sort, which is several times faster."""
    bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def radix_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of non-negative integers in linear time, with a pass for every 16 bits of their spread."""
    digits = keys - keys.min() if len(keys) else keys
    order = np.argsort(digits.astype(np.uint16), kind="stable")
    for shift in range(16, int(digits.max(initial=0)).bit_length(), 16):
        order = order.take(
            np.argsort((digits >> shift).astype(np.uint16).take(order), kind="stable")
        )
    return order


def slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``budget``, or hold a single element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The lengths and the concatenated values of Arrow lists; a null list is empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lengths, lists.flatten().to_numpy(zero_copy_only=False)


class HashIndex:
    """Sorted, distinct 64-bit hashes, with a directory of their top bits that makes a probe take about one step."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = min(max(len(keys).bit_length() + 3, 12), 24)
        self._shift = 64 - bits
        self._keys = np.append(keys, np.uint64(2**64 - 1))
        slots = np.append((keys >> self._shift).view(np.int64), (1 << bits) - 1)
        self._directory = np.repeat(
            np.arange(len(slots), dtype=np.int32), np.diff(slots, prepend=-1)
        )

    def __len__(self) -> int:
        return len(self._keys) - 1

    def find(self, probes: np.ndarray) -> np.ndarray:
        """The position of each probe among the keys, or -1."""
        at = self._directory.take((probes >> self._shift).view(np.int64))
        seen = self._keys.take(at)
        behind = np.flatnonzero(seen < probes)
        while len(behind):
            at[behind] += 1
            seen[behind] = self._keys.take(at[behind])
            behind = behind[seen[behind] < probes[behind]]
        return (at + 1) * ((seen == probes) & (at < len(self))) - 1


@dataclass
class Sparse:
    """A matrix in compressed rows."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int
    ) -> "Sparse":
        """How often each cell is named, with ascending columns in each row."""
        bits = width.bit_length()
        kind = np.uint32 if height << bits < 2**32 else np.uint64
        cells, counts = unique_counts(
            rows.astype(kind, copy=False) << bits | columns.astype(kind, copy=False)
        )
        lengths = np.diff(
            np.searchsorted(cells, np.arange(height + 1, dtype=kind) << bits)
        )
        return cls(lengths, (cells & ((1 << bits) - 1)).astype(np.int64), counts, width)

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    @cached_property
    def rows(self) -> np.ndarray:
        return lengths_to_segment_ids(self.lengths)

    def with_values(self, values: np.ndarray) -> "Sparse":
        return Sparse(self.lengths, self.columns, values, self.width)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Add up, for each row, the given values of its entries."""
        sums = np.zeros(len(self), values.dtype)
        filled = self.lengths > 0
        sums[filled] = np.add.reduceat(values, self.offsets[:-1][filled])
        return sums

    def take(self, rows: np.ndarray | slice) -> "Sparse":
        entries = concat_ranges(self.offsets[:-1][rows], self.lengths[rows])
        return Sparse(
            self.lengths[rows], self.columns[entries], self.values[entries], self.width
        )

    def transposed(self) -> "Sparse":
        order = stable_argsort(self.columns)
        return Sparse(
            np.bincount(self.columns, minlength=self.width),
            self.rows[order],
            self.values[order],
            len(self),
        )

    def block_maxima(self, block: int) -> "Sparse":
        """Each row's largest value in every ``block`` consecutive columns. Columns must ascend within rows."""
        blocks = self.columns // block
        starts = np.flatnonzero(run_start_mask(blocks) | run_start_mask(self.rows))
        lengths = np.bincount(self.rows[starts], minlength=len(self))
        return Sparse(
            lengths,
            blocks[starts],
            np.maximum.reduceat(self.values, starts),
            -(-self.width // block),
        )

    def dense(self) -> np.ndarray:
        matrix = np.zeros((len(self), self.width))
        matrix[self.rows, self.columns] = self.values
        return matrix

    def times(self, other: "Sparse") -> np.ndarray:
        """The dense product, accumulated in blocks of bounded size.

        Inner indices that much of both sides use are multiplied as dense panels, and the rest entry by entry.
        """
        product = np.zeros((len(self), other.width))
        if not product.size:
            return product
        crowded = (
            np.bincount(self.columns, minlength=self.width)
            * other.lengths
            * _DENSE_SPEEDUP
            >= product.size
        )
        shared = np.flatnonzero(crowded)
        step = max(1, _MAX_WORKING_CELLS // max(product.shape))
        slots = np.where(crowded, np.cumsum(crowded) - 1, -1)[self.columns]
        for first in range(0, len(shared), step):
            inner = shared[first : first + step]
            entries = np.flatnonzero((slots >= first) & (slots < first + step))
            panel = np.zeros((len(self), len(inner)))
            panel[self.rows[entries], slots[entries] - first] = self.values[entries]
            product += panel @ other.take(inner).dense()

        scattered = np.flatnonzero(slots < 0)
        for part in slices(other.lengths[self.columns[scattered]], _MAX_WORKING_CELLS):
            entries = scattered[part]
            met = other.take(self.columns[entries])
            cells = (
                np.repeat(self.rows[entries] * other.width, met.lengths) + met.columns
            )
            np.add.at(
                product.reshape(-1),
                cells,
                np.repeat(self.values[entries] * 1.0, met.lengths) * met.values,
            )
        return product
