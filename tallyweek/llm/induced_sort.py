"""Suffix array and longest common prefix (LCP) construction for multiple strings, using external-memory induced sorting.

Implements Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory" (2013),
with each step vectorized over a batch of suffixes.

An *LMS* (leftmost S-type) position is the start of a run of one symbol with greater symbols on both sides.
Given the sorted LMS suffixes, one ascending pass over a priority queue sorts all L-type suffixes, since popping a
suffix pushes the one that starts a symbol earlier. A descending pass does the same for the S-type suffixes.
The LMS suffixes are sorted by recursing on a reduced text at most half as long, in which each LMS substring is
replaced by an integer name. Names are assigned by running the same two passes on each block's distinct LMS substrings.

Each suffix is represented by a tuple that holds its LCP and caches the preceding symbols, so passes rarely read the
text. The text, queues and sorted sequences are stored in a ``Spill``. Only one batch and a few values per distinct
symbol are held in memory.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyweek.llm.arrays import (
    run_start_mask,
    mix,
    lengths_to_offsets,
    radix_argsort,
    concat_ranges,
    slices,
)
from tallyweek.llm.spill import Spill, SpillQueue
from tallyweek.llm.text import Texts

# Suffix tuple columns. KEY is twice the rank of the first symbol in the direction of the pass, plus one if the tuple
# is a seed rather than induced by that pass. LCP is relative to the previous tuple. RUN is the run length of the first
# symbol, and LENGTH is the symbol count through the next LMS run. Columns from BEFORE on cache the preceding symbols.
KEY, POSITION, LCP, RUN, LENGTH, BEFORE = range(6)
_CARRIED_SYMBOLS = 7
_END, _NOT_CARRIED = 0, -1
BATCH_ROWS = 1 << 15

type Suffixes = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


class BlockedText:
    """Zero-terminated strings of symbols in ``[1, alphabet)``, stored in blocks that never split a string."""

    def __init__(
        self,
        spill: Spill,
        blocks: Iterable[np.ndarray],
        alphabet: int,
        batch_rows: int = BATCH_ROWS,
    ) -> None:
        self.spill = spill
        self.alphabet = alphabet
        self.batch_rows = batch_rows
        self.counts = np.zeros(alphabet, np.int64)
        self._tickets, lengths, self.longest = [], [], 0
        for block in _coalesce_blocks(blocks, batch_rows):
            np.add.at(self.counts, block, 1)
            self.longest = max(
                self.longest,
                int(np.diff(np.flatnonzero(block == _END), prepend=-1).max()),
            )
            self._tickets.append(spill.put(block))
            lengths.append(len(block))
        self.offsets = lengths_to_offsets(lengths)
        self.kind = np.int32 if max(self.offsets[-1], alphabet) < 1 << 30 else np.int64
        self.lcp_kind = np.int16 if self.longest < 1 << 14 else self.kind

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        for offset, handle in zip(self.offsets.tolist(), self._tickets):
            yield offset, self.spill.read(handle)

    def symbols_before(self, positions: np.ndarray) -> np.ndarray:
        """Read the symbols preceding each position, to refill tuples that have exhausted their cached symbols."""
        symbols = np.empty((len(positions), _CARRIED_SYMBOLS), self.kind)
        block_ids = np.searchsorted(self.offsets, positions, "right") - 1
        for block_id in np.unique(block_ids).tolist():
            # Indexing before the start of a block wraps around to its last symbol, which is also a terminator.
            indices = (
                positions[block_ids == block_id, None]
                - self.offsets[block_id]
                - np.arange(1, _CARRIED_SYMBOLS + 1)
            )
            symbols[block_ids == block_id] = self.spill.read(
                self._tickets[block_id]
            ).take(indices, mode="wrap")
        return symbols

    def queue(self, bounds: Iterable[int]) -> SpillQueue:
        return SpillQueue(self.spill, np.fromiter(bounds, np.int64), self.batch_rows)

    def sweep_queue(self, descending: bool) -> SpillQueue:
        """Create a suffix tuple queue in which symbols share a bucket only if their combined rows fit in one batch."""
        bounds = []
        for symbols in slices(
            self.counts[::-1] if descending else self.counts, self.batch_rows
        ):
            bounds += [2 * symbols.start, 2 * symbols.start + 1][
                : 2 if symbols.stop == symbols.start + 1 else 1
            ]
        return self.queue([*bounds, 2 * self.alphabet])

    def release(self) -> None:
        while self._tickets:
            self.spill.take(self._tickets.pop())


def sort_suffixes(text: BlockedText) -> Suffixes:
    """Yield batches of positions in descending suffix order, with each suffix's LCP with the previous and next one.

    A suffix stops at the end of its string. The order of equal suffixes is unspecified.
    """
    names, name_lcps = _name_lms_substrings(text)
    seeds = text.sweep_queue(descending=False)
    for offset, block in text.blocks():
        ends = np.flatnonzero(block == _END)
        seeds.push_sorted(
            _build_seed_tuples(text, offset, block, ends, np.ones_like(ends))
        )
    if len(name_lcps) > 1:
        for lms_tuples in _sort_lms_suffixes(text, names, name_lcps):
            seeds.push_sorted(lms_tuples)
    for suffixes, next_lcps in _with_next_lcp(_induce(text, seeds)):
        yield suffixes[:, POSITION], suffixes[:, LCP], next_lcps
    text.release()


def _name_lms_substrings(text: BlockedText) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Sort the LMS substrings and assign an integer name to each distinct one.

    Returns the names at each block's LMS positions, numbered in ascending substring order, and each name's LCP with
    the previous name. Name 0 is reserved for the string terminator.
    """
    by_run_length_desc, handles = _queue_lms_substring_ends(text)
    seeds = text.sweep_queue(descending=False)
    for rows, _ in by_run_length_desc.batches():
        lms_tuples = rows[:, 1:]
        lms_tuples[:, LCP] = lms_tuples[:, RUN]
        seeds.push(lms_tuples)

    names = text.queue(text.offsets)
    lcps = [np.zeros(0, text.lcp_kind)]
    name_count, trailing_min_lcp, last_length = 0, 0, 0
    for suffixes in _induce(text, seeds):
        symbols = text.alphabet - 1 - (suffixes[:, KEY] >> 1)
        lms_rows = np.flatnonzero(
            (suffixes[:, KEY] & 1 == 0) & (suffixes[:, BEFORE] > symbols)
        )
        min_lcps = np.minimum.reduceat(
            np.append(suffixes[:, LCP], text.longest), np.append(0, lms_rows + 1)
        )
        min_lcps[0] = min(min_lcps[0], trailing_min_lcp)
        min_lcps, trailing_min_lcp = min_lcps[:-1], min_lcps[-1]
        lengths = np.append(last_length, suffixes[lms_rows, LENGTH])
        distinct = min_lcps < np.maximum(lengths[:-1], lengths[1:])
        names.push(
            np.column_stack(
                [suffixes[lms_rows, POSITION], name_count + np.cumsum(distinct)]
            ).astype(text.kind)
        )
        lcps.append(min_lcps[distinct].astype(text.lcp_kind))
        name_count, last_length = name_count + int(distinct.sum()), lengths[-1]

    def iter_reduced_blocks() -> Iterator[np.ndarray]:
        name_batches = names.drain()
        for local_ids in map(text.spill.take, handles):
            yield (
                np.pad(name_count + 1 - next(name_batches)[:, 1], (1, 0)).take(
                    local_ids
                )
                if local_ids.any()
                else local_ids
            )

    return iter_reduced_blocks(), np.concatenate(
        [np.zeros(min(name_count + 1, 2), text.lcp_kind), np.concatenate(lcps)[:0:-1]]
    )


def _queue_lms_substring_ends(text: BlockedText) -> tuple[SpillQueue, list[int]]:
    """Queue the LMS suffixes that end each block's distinct LMS substrings.

    Longer runs are ordered first because they make smaller suffixes. Also returns one spill handle per block, for an
    array that maps each LMS position to the 1-based block-local ID of the substring starting there, or 0 if none does.
    """
    run_keys = np.zeros(0, np.int64)
    for _, block in text.blocks():
        run_keys = np.union1d(
            run_keys, -np.flatnonzero(np.bincount(_find_lms_positions(block)[1]))
        )
    queue = text.queue(range(len(run_keys) + 1))
    handles = []
    for offset, block in text.blocks():
        positions, runs = _find_lms_positions(block)
        non_terminal = np.flatnonzero(block[positions] != _END)
        local_ids = np.zeros(len(positions), text.kind)
        representatives = _find_representative_spans(
            block, positions[non_terminal], (positions + runs)[non_terminal + 1]
        )
        distinct = representatives == np.arange(len(non_terminal))
        local_ids[non_terminal], ends = (
            np.cumsum(distinct)[representatives],
            non_terminal[distinct] + 1,
        )
        handles.append(text.spill.put(local_ids))
        lms_tuples = _build_seed_tuples(
            text, offset, block, positions[ends], runs[ends]
        )
        queue.push(
            np.column_stack(
                [np.searchsorted(run_keys, -runs[ends]).astype(text.kind), lms_tuples]
            )
        )
    return queue, handles


def _find_representative_spans(
    block: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Map each span to the index of an equal representative span. Representatives map to themselves.

    Candidates are found by hash and verified symbol by symbol, so a collision can only leave a duplicate unmerged.
    """
    span_ids = np.arange(len(starts))
    lengths = ends - starts
    bits = len(starts).bit_length() + 1
    hashes = mix(
        Texts(block.astype(np.uint64), np.array([len(block)])).polynomials(starts, ends)
    )
    slots = (hashes >> (64 - bits)).view(np.int64)
    table = np.empty(1 << bits, np.int64)
    table[slots] = span_ids
    candidates = table[slots]
    candidates = np.where(lengths[candidates] == lengths, candidates, span_ids)
    differs = block.take(concat_ranges(starts, lengths)) != block.take(
        concat_ranges(starts[candidates], lengths)
    )
    collisions = np.searchsorted(np.cumsum(lengths), np.flatnonzero(differs), "right")
    candidates[collisions] = collisions
    return candidates


def _sort_lms_suffixes(
    text: BlockedText, names: Iterable[np.ndarray], name_lcps: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the LMS suffix tuples in ascending order with their LCPs, by recursively sorting the reduced text."""
    handles, lengths, lms_count = [], [], 0
    for reduced_block in names:
        handles.append(text.spill.put(reduced_block))
        lengths.append(len(reduced_block))
        lms_count += int(np.count_nonzero(reduced_block))

    starts = lengths_to_offsets(lengths)
    unranked_count = lms_count
    by_position = text.queue(starts)
    reduced_text = BlockedText(
        text.spill, map(text.spill.read, handles), len(name_lcps), text.batch_rows
    )
    for positions, lcp_with_greater, lcp_with_lesser in sort_suffixes(reduced_text):
        ranks = unranked_count - 1 - np.arange(len(positions), dtype=text.kind)
        by_position.push(
            np.column_stack([positions, ranks, lcp_with_greater, lcp_with_lesser])
        )
        unranked_count -= len(positions)

    by_rank = text.queue(range(0, lms_count + text.batch_rows, text.batch_rows))
    rank_batches = by_position.drain()
    for (offset, block), start, handle in zip(text.blocks(), starts.tolist(), handles):
        reduced_block = text.spill.take(handle)
        if reduced_block.any():
            positions, ranks, lcp_with_greater, lcp_with_lesser = next(rank_batches).T
            (lms_positions, runs), idx = _find_lms_positions(block), positions - start
            lms_tuples = _build_seed_tuples(
                text, offset, block, lms_positions[idx], runs[idx]
            )
            lms_tuples[:, LCP] = (
                lms_positions[idx + lcp_with_lesser] - lms_positions[idx]
            )
            by_rank.push(
                np.column_stack(
                    [
                        ranks,
                        reduced_block[idx + lcp_with_greater],
                        reduced_block[idx + lcp_with_lesser],
                        lms_tuples,
                    ]
                )
            )

    # The LCP of adjacent suffixes is the length of their shared names plus the LCP of the first mismatched names.
    last_name = 0
    for rows in by_rank.drain():
        lesser_names = np.append(last_name, rows[:-1, 1])
        greater_names = rows[:, 2]
        lms_tuples = rows[:, 3:]
        lms_tuples[:, LCP] += _range_minima(
            name_lcps, np.minimum(lesser_names + 1, greater_names), greater_names
        )
        last_name = rows[-1, 1]
        yield lms_tuples


def _induce(text: BlockedText, seeds: SpillQueue) -> Iterator[np.ndarray]:
    """Yield all suffix tuples in descending order, induced from a queue of LMS seeds."""
    l_type_handles = []
    for suffixes, next_lcps in _with_next_lcp(
        _InductionPass(text, seeds, descending=False)
    ):
        induced_rows = np.flatnonzero(suffixes[:, KEY] & 1 == 0)[::-1]
        l_type_seeds = suffixes.take(induced_rows, axis=0)
        l_type_seeds[:, KEY], l_type_seeds[:, LCP] = (
            2 * text.alphabet - 1 - l_type_seeds[:, KEY],
            next_lcps[induced_rows],
        )
        l_type_handles.append(text.spill.put(l_type_seeds))
    queue = text.sweep_queue(descending=True)
    while l_type_handles:
        queue.push_sorted(text.spill.take(l_type_handles.pop()))
    yield from _InductionPass(text, queue, descending=True)


class _InductionPass:
    """A single pass over a queue that yields both seed and induced tuples in sorted order."""

    def __init__(self, text: BlockedText, queue: SpillQueue, descending: bool) -> None:
        self._text = text
        self._queue = queue
        self._descending = descending
        # Per symbol, the minimum LCP since a suffix starting with it was last induced, or -1 if none has been yet.
        self._least_since = np.full(text.alphabet, -1, text.lcp_kind)
        self._last_key, self._last_run = -1, 0

    def __iter__(self) -> Iterator[np.ndarray]:
        for popped, lowest_open_key in self._queue.batches():
            yield self._advance(popped, lowest_open_key)

    def _advance(self, popped: np.ndarray, lowest_open_key: int) -> np.ndarray:
        """Sort a batch together with the tuples it induces within its own key range, and enqueue the rest."""
        if lowest_open_key == popped[0, KEY]:
            # A single-key batch is already sorted, and every tuple it induces sorts after it.
            sources, keys = self._parents(popped)
            order = radix_argsort(keys)
            sources = sources.take(order)
            induced = self._children(popped, sources, keys.take(order))
            self._carry_lcps(popped, induced, sources, slots=sources[:0])
            self._queue.push_sorted(induced)
            return popped

        induced, sources = self._descendants(popped, lowest_open_key)
        in_batch = np.flatnonzero(induced[:, KEY] < lowest_open_key)
        batch = (
            np.concatenate([popped, induced.take(in_batch, axis=0)])
            if len(in_batch)
            else popped
        )
        order, ranks = _rank_induced_batch(batch[:, KEY], sources[in_batch])
        batch = batch.take(order, axis=0)

        sources = ranks[sources]
        slots = np.flatnonzero(order >= len(popped))
        by_source = radix_argsort(sources)
        order = by_source[radix_argsort(induced[:, KEY][by_source])]
        induced = induced.take(order, axis=0)
        sources = sources[order]
        self._carry_lcps(batch, induced, sources, slots)
        self._queue.push_sorted(induced[len(in_batch) :])
        return batch

    def _descendants(
        self, suffixes: np.ndarray, lowest_open_key: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce from the input tuples, then repeat on any results that fall within the batch's key range.

        Source indices refer to the input tuples followed by the in-batch induced tuples.
        """
        generations, sources, row_offset = [], [], 0
        while len(suffixes):
            parents, keys = self._parents(suffixes)
            induced = self._children(suffixes, parents, keys)
            generations.append(induced)
            sources.append(parents + row_offset)
            row_offset = row_offset + len(suffixes)
            suffixes = induced.take(np.flatnonzero(keys < lowest_open_key), axis=0)
        return np.concatenate(generations), np.concatenate(sources)

    def _parents(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the tuples that induce a suffix in this pass, and the induced suffixes' keys."""
        prev_symbols = suffixes[:, BEFORE].copy()
        keys = 2 * (
            self._text.alphabet - 1 - prev_symbols if self._descending else prev_symbols
        )
        parents = np.flatnonzero((prev_symbols != _END) & (keys >= suffixes[:, KEY]))
        return parents, keys.take(parents)

    def _children(
        self, suffixes: np.ndarray, parents: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Build the tuples that start one symbol before those at ``parents``. Their LCPs are computed later."""
        induced = suffixes.take(parents, axis=0)
        runs = induced[:, RUN] * (keys == induced[:, KEY]) + 1
        positions = induced[:, POSITION] - 1
        lengths = induced[:, LENGTH] + 1
        # Shifting the whole flattened array by one is the fastest way to advance the cached symbols.
        flat = induced.reshape(-1)
        flat[:-1] = flat[1:]
        induced[:, KEY], induced[:, POSITION], induced[:, RUN], induced[:, LENGTH] = (
            keys,
            positions,
            runs,
            lengths,
        )
        induced[:, -1] = _NOT_CARRIED
        cache_misses = np.flatnonzero(induced[:, BEFORE] == _NOT_CARRIED)
        if len(cache_misses):
            induced[cache_misses, BEFORE:] = self._text.symbols_before(
                positions[cache_misses]
            )
        return induced

    def _carry_lcps(
        self,
        batch: np.ndarray,
        induced: np.ndarray,
        sources: np.ndarray,
        slots: np.ndarray,
    ) -> None:
        """Propagate LCPs from source tuples to induced tuples, in place.

        For adjacent suffixes with the same first symbol, the LCP is one plus the minimum LCP between their sources.

        The leading rows of ``induced`` are the in-batch tuples, located at ``slots``. Their LCPs depend on each
        other, so they are lowered iteratively to a fixed point. An LCP is final once it covers only the shared
        symbol, or once all LCPs between its sources are final.
        """
        max_length = self._text.longest
        lcps = np.append(batch[:, LCP], max_length).astype(self._text.lcp_kind)
        keys = np.append(self._last_key, batch[:, KEY])
        runs = np.append(self._last_run, batch[:, RUN])
        boundaries = np.flatnonzero(keys[1:] != keys[:-1])
        lcps[boundaries] = np.minimum(runs[boundaries], runs[boundaries + 1]) * (
            keys[boundaries] >> 1 == keys[boundaries + 1] >> 1
        )
        self._last_key, self._last_run = keys[-1], runs[-1]

        symbols = induced[:, KEY] >> 1
        group_starts = np.flatnonzero(run_start_mask(symbols))
        range_starts = np.roll(sources, 1) + 1
        prior_minima = np.full(len(induced), max_length, lcps.dtype)
        range_starts[group_starts], prior_minima[group_starts] = (
            0,
            self._least_since[symbols[group_starts]],
        )

        def compute_lcps(rows: np.ndarray | slice) -> np.ndarray:
            return (
                np.minimum(
                    _range_minima(lcps, range_starts[rows], sources[rows]),
                    prior_minima[rows],
                )
                + 1
            )

        lcps[slots] = max_length + 1
        pending = np.arange(len(slots))
        pending_slots = slots
        while len(pending) and not np.array_equal(
            new_lcps := compute_lcps(pending), lcps[pending_slots]
        ):
            lcps[pending_slots] = new_lcps
            pending = pending[new_lcps > 1]
            pending = pending[
                pending_slots[np.searchsorted(pending_slots, range_starts[pending])]
                <= sources[pending]
            ]
            pending_slots = slots[pending]
        batch[:, LCP], induced[len(slots) :, LCP] = lcps[:-1], compute_lcps(
            slice(len(slots), None)
        )

        tail_minima = np.minimum.accumulate(lcps[::-1])[::-1]
        np.minimum(self._least_since, tail_minima[0], out=self._least_since)
        self._least_since[symbols[group_starts - 1]] = tail_minima[
            sources[group_starts - 1] + 1
        ]


def _rank_induced_batch(
    keys: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and ranks of a batch whose trailing tuples were induced by those at ``sources``.

    Within each key, the induced tuples sort last, in the order of their sources.
    """
    order = radix_argsort(keys)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(keys))
    first_induced = len(keys) - len(sources)
    slots = np.flatnonzero(order >= first_induced)
    induced_order = order[slots]
    major_keys = keys[induced_order].astype(np.int64) * len(keys)
    # Each iteration starts from the previous order, so the merge sort runs on nearly sorted input.
    while (
        np.diff(sort_keys := major_keys + ranks[sources[induced_order - first_induced]])
        < 0
    ).any():
        induced_order = induced_order[np.argsort(sort_keys, kind="stable")]
        ranks[induced_order] = slots
    order[slots] = induced_order
    return order, ranks


def _range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each inclusive range ``[left, right]``, using a sparse table."""
    minima = values.take(right)
    wide_ranges = np.flatnonzero(left < right)
    if not len(wide_ranges):
        return minima
    left = left.take(wide_ranges)
    right = right.take(wide_ranges)
    start = left.min()
    levels = np.frexp(right - left + 1)[1].astype(np.int64) - 1
    values = values[start : right.max() + 1]
    table = np.empty((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values) - start
    minima[wide_ranges] = np.minimum(
        table.take(row_offsets + left),
        table.take(row_offsets + right + 1 - (1 << levels)),
    )
    return minima


def _find_lms_positions(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the LMS positions and their run lengths. Every string terminator counts as an LMS position."""
    starts = np.flatnonzero(run_start_mask(block) | (block == _END))
    symbols = block[starts]
    lms_indices = np.flatnonzero(
        (symbols == _END)
        | (symbols < np.roll(symbols, 1)) & (symbols < np.roll(symbols, -1))
    )
    return (
        starts[lms_indices],
        np.append(starts, len(block))[lms_indices + 1] - starts[lms_indices],
    )


def _build_seed_tuples(
    text: BlockedText,
    offset: int,
    block: np.ndarray,
    positions: np.ndarray,
    runs: np.ndarray,
) -> np.ndarray:
    tuples = np.empty((len(positions), BEFORE + _CARRIED_SYMBOLS), text.kind)
    tuples[:, KEY] = 2 * block[positions].astype(text.kind) + 1
    tuples[:, POSITION], tuples[:, LCP], tuples[:, RUN], tuples[:, LENGTH] = (
        offset + positions,
        0,
        runs,
        runs,
    )
    tuples[:, BEFORE:] = sliding_window_view(
        np.pad(block, (_CARRIED_SYMBOLS, 0)), _CARRIED_SYMBOLS
    )[positions, ::-1]
    return tuples


def _with_next_lcp(
    batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    prev_batch = None
    for batch in batches:
        if prev_batch is not None:
            yield prev_batch, np.append(prev_batch[1:, LCP], batch[:1, LCP])
        prev_batch = batch
    if prev_batch is not None:
        yield prev_batch, np.pad(prev_batch[1:, LCP], (0, 1))


def _coalesce_blocks(
    blocks: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    buffer, buffered_size = [], 0
    for block in blocks:
        buffer.append(block)
        buffered_size += len(block)
        if buffered_size >= target_size:
            yield np.concatenate(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield np.concatenate(buffer)
