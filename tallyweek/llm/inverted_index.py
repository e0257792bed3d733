"""Block-max inverted index (Ding and Suel, SIGIR 2011), with search vectorized over batches of queries.

A score is the inner product of a query and an entry, both with non-negative weights. Threshold and top-k searches
are both exact: they prune only the candidates that an upper bound rules out.
"""

import numpy as np

from tallyweek.llm.arrays import Sparse, concat_ranges, slices, stable_argsort

# Tolerance for floating-point rounding when comparing score bounds.
_SCORE_TOLERANCE = 1e-9
_BOUNDS_PER_BATCH = 1 << 21


class BlockMaxIndex:
    """Inverted index storing each term's sorted posting list and its maximum weight per ``block`` entries."""

    def __init__(self, entries: Sparse, block: int) -> None:
        self._size, self._block = len(entries), block
        postings = entries.transposed()
        self._block_maxima = postings.block_maxima(block)
        self._term_maxima = np.zeros(entries.width)
        np.maximum.at(self._term_maxima, entries.columns, entries.values)
        self._cells = np.append(
            postings.rows * self._size + postings.columns, entries.width * self._size
        )
        self._weights = np.append(postings.values, 0)

    def above(self, queries: Sparse, threshold: float) -> list[tuple[int, int, float]]:
        """Return every ``(query, entry, score)`` at or above a positive threshold, using block-max WAND."""
        hits = []
        for batch in self._batches(queries):
            hits += [
                (batch.start + query, *hit)
                for query, *hit in self._wand(
                    queries.take(batch), threshold - _SCORE_TOLERANCE
                )
            ]
        return hits

    def best(self, queries: Sparse, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` entries and their scores for each query.

        Ties are broken by lowest entry index. Queries with fewer matches are padded with entry -1 and score 0.
        """
        entries = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        for batch in self._batches(queries):
            self._best_blocks_first(queries.take(batch), entries[batch], scores[batch])
        return entries, scores

    def _batches(self, queries: Sparse) -> list[slice]:
        return (
            list(
                slices(
                    np.full(len(queries), self._block_maxima.width), _BOUNDS_PER_BATCH
                )
            )
            if self._size
            else []
        )

    def _seek(self, terms: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the offset of each term's first posting at or after its target entry, or the end of its list."""
        return np.searchsorted(
            self._cells, terms * self._size + np.minimum(targets, self._size)
        )

    def _wand(self, queries: Sparse, threshold: float) -> list[tuple[int, int, float]]:
        """Run block-max WAND, keeping one cursor per query term at or after the query's target entry.

        With the cursors sorted, the *pivot* is the first entry where their cumulative term upper bounds reach the
        threshold; no earlier entry can qualify. If the pivot equals the target, it is scored. Otherwise the target
        advances to the pivot, then skips any blocks whose upper bound is below the threshold.
        """
        candidate_mask = queries.times(self._block_maxima) >= threshold
        query_ids = np.flatnonzero(candidate_mask.any(axis=1))
        num_blocks = candidate_mask.shape[1]
        starts = (
            np.where(
                np.pad(candidate_mask[query_ids], [(0, 0), (0, 1)]),
                np.arange(num_blocks + 1),
                num_blocks,
            )
            * self._block
        )
        next_candidate_start = np.minimum.accumulate(starts[:, ::-1], axis=1)[:, ::-1]

        hits = []
        active = np.arange(len(query_ids))
        targets = next_candidate_start[:, 0]
        while len(active):
            cursors = queries.take(query_ids[active])
            terms, query_rows = cursors.columns, cursors.rows
            posting_offsets = self._seek(terms, targets[query_rows])
            entries = np.minimum(
                self._cells[posting_offsets] - terms * self._size, self._size
            )
            order = stable_argsort(query_rows * (self._size + 1) + entries)
            cumulative_bounds = np.cumsum(
                np.append(0, (cursors.values * self._term_maxima[terms])[order])
            )
            pivot_indices = (
                np.searchsorted(
                    cumulative_bounds,
                    cumulative_bounds[cursors.offsets[:-1]] + threshold,
                )
                - 1
            )
            pivots = np.where(
                pivot_indices < cursors.offsets[1:],
                entries[order.take(pivot_indices, mode="clip")],
                self._size,
            )

            at_pivot = pivots == targets
            scores = cursors.row_sums(
                cursors.values
                * self._weights[posting_offsets]
                * (entries == targets[query_rows])
            )
            is_hit = at_pivot & (scores >= threshold)
            hits += zip(
                query_ids[active[is_hit]].tolist(),
                targets[is_hit].tolist(),
                scores[is_hit].tolist(),
            )
            targets = pivots + at_pivot
            targets = np.maximum(
                targets, next_candidate_start[active, targets // self._block]
            )
            active = active[targets < self._size]
            targets = targets[targets < self._size]
        return hits

    def _best_blocks_first(
        self, queries: Sparse, entries: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update each query's top-k in place, scoring blocks by descending upper bound until none can improve it."""
        bounds = queries.times(self._block_maxima)
        active = np.arange(len(queries))
        while True:
            blocks = bounds[active].argmax(axis=1)
            max_bounds = bounds[active, blocks]
            can_improve = (max_bounds > 0) & (
                max_bounds + _SCORE_TOLERANCE >= scores[active, -1]
            )
            active = active[can_improve]
            blocks = blocks[can_improve]
            if not len(active):
                return
            bounds[active, blocks] = 0
            block_starts = blocks * self._block
            candidates = np.hstack(
                [entries[active], block_starts[:, None] + np.arange(self._block)]
            )
            candidate_scores = np.hstack(
                [scores[active], self._score_blocks(queries.take(active), block_starts)]
            )
            order = np.lexsort((candidates, -candidate_scores))[:, : entries.shape[1]]
            entries[active], scores[active] = np.take_along_axis(
                candidates, order, 1
            ), np.take_along_axis(candidate_scores, order, 1)

    def _score_blocks(self, queries: Sparse, block_starts: np.ndarray) -> np.ndarray:
        starts = self._seek(queries.columns, block_starts[queries.rows])
        lengths = (
            self._seek(queries.columns, block_starts[queries.rows] + self._block)
            - starts
        )
        posting_offsets = concat_ranges(starts, lengths)
        query_rows = np.repeat(queries.rows, lengths)
        flat_indices = (
            query_rows * self._block
            + self._cells[posting_offsets] % self._size
            - block_starts[query_rows]
        )
        products = np.repeat(queries.values, lengths) * self._weights[posting_offsets]
        return np.bincount(flat_indices, products, len(queries) * self._block).reshape(
            -1, self._block
        )
