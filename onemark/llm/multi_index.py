"""An inverted multi-index (Babenko and Lempitsky, 2012), extended with radii for exact search.

Each half of the dimensions has a codebook, and a row's cell is the pair of its nearest codewords. A
codeword's radius covers all rows assigned to it, so their partial scores differ from the codeword's
by at most the radius times the norm of the query subvector. A cell's score bounds are the sums of
the bounds of its two codewords.
"""

from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import islice, takewhile
from math import inf, isqrt

import numpy as np

from onemark.llm.arrays import lengths_to_offsets

CELL_ROWS = 32
_LLOYD_ROUNDS = 5
# Relative margin added to the bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9

# Inclusive (min, max) score range to search.
ScoreWindow = tuple[float, float]
# Takes row indices and returns the ids and exact scores of the eligible rows.
Scorer = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class MultiIndex:
    """Index of one shard's rows by cell. The codebooks affect search cost but never the result."""

    def __init__(self, vectors: np.ndarray, cell_rows: int = CELL_ROWS):
        size = isqrt(len(vectors) // cell_rows) + 1
        subvectors = np.array_split(vectors.astype(float), 2, axis=1)
        self._books = codebook_a, codebook_b = [
            _Codebook(half, size) for half in subvectors
        ]
        cell_ids = codebook_a.codes * size + codebook_b.codes
        cell_ends = lengths_to_offsets(np.bincount(cell_ids, minlength=size * size))[
            1:-1
        ]
        self._size = size
        self._rows = np.split(np.argsort(cell_ids, kind="stable"), cell_ends)
        self.rows_scored = 0

    def search(
        self, query: np.ndarray, scorer: Scorer, windows: Sequence[ScoreWindow], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and scores of the top `k` rows per window, breaking ties by smaller id.

        Once a window has `k` results, its minimum score is raised to the kth score. The window is
        complete when the next cell's upper bound is below that minimum, and the search stops when
        all windows are complete. Cells entirely above the remaining windows are skipped, and the
        rest are scored in batches of doubling size.
        """
        min_scores, max_scores = map(list, zip(*windows))
        results = [(np.zeros(0, np.int64),) * 2 for _ in windows]
        remaining_cells = takewhile(
            lambda cell: cell[0] >= min(min_scores), self._cells(query)
        )
        candidate_cells = (
            rows
            for upper, lower, rows in remaining_cells
            if any(
                min_score <= upper and lower <= max_score
                for min_score, max_score in zip(min_scores, max_scores)
            )
        )
        batch_size = 1
        while cells := list(islice(candidate_cells, batch_size)):
            scored = scorer(np.concatenate(cells))
            for i, max_score in enumerate(max_scores):
                in_window = (scored[1] >= min_scores[i]) & (scored[1] <= max_score)
                if in_window.any():
                    ids, scores = (
                        np.append(a, b[in_window]) for a, b in zip(results[i], scored)
                    )
                    top_k = np.lexsort((ids, -scores))[:k]
                    results[i] = ids[top_k], scores[top_k]
                    if len(top_k) == k:
                        min_scores[i] = int(scores[top_k[-1]])
            self.rows_scored += sum(map(len, cells))
            batch_size *= 2
        return results

    def _cells(self, query: np.ndarray) -> Iterator[tuple[float, float, np.ndarray]]:
        """Yield (upper bound, lower bound, rows) per non-empty cell, by descending upper bound.

        Uses the multi-sequence algorithm: both codebooks are sorted and a heap holds the frontier
        of codeword pairs, so the remaining cells are never visited if the search stops early.
        """
        subvectors = np.array_split(query.astype(float), 2)
        (codes_a, upper_a, lower_a), (codes_b, upper_b, lower_b) = (
            codebook.by_upper_bound(half)
            for codebook, half in zip(self._books, subvectors)
        )
        frontier = [(-upper_a[0] - upper_b[0], 0, 0)]
        while frontier:
            negated_upper, a, b = heappop(frontier)
            if len(rows := self._rows[codes_a[a] * self._size + codes_b[b]]):
                yield -negated_upper, lower_a[a] + lower_b[b], rows
            if b + 1 < self._size:
                heappush(frontier, (-upper_a[a] - upper_b[b + 1], a, b + 1))
            if b == 0 and a + 1 < self._size:
                heappush(frontier, (-upper_a[a + 1] - upper_b[0], a + 1, 0))


class _Codebook:
    """K-means codebook for one subspace. Farthest-point initialization keeps the radii small."""

    def __init__(self, rows: np.ndarray, size: int):
        self._words = np.zeros((size, rows.shape[1]))
        distances = np.full(len(rows), inf)
        for codeword in self._words:
            codeword[:] = rows[distances.argmax()]
            distances = np.minimum(distances, np.square(rows - codeword).sum(axis=1))
        for _ in range(_LLOYD_ROUNDS):
            self.codes = (
                np.square(self._words).sum(axis=1) - 2 * rows @ self._words.T
            ).argmin(1)
            for code in np.unique(self.codes):
                self._words[code] = rows[self.codes == code].mean(axis=0)
        radii = np.zeros(size)
        np.maximum.at(
            radii, self.codes, np.linalg.norm(rows - self._words[self.codes], axis=1)
        )
        self._radii = radii + _TOLERANCE * (radii + np.linalg.norm(self._words, axis=1))

    def by_upper_bound(
        self, query: np.ndarray
    ) -> tuple[list[int], list[float], list[float]]:
        """Return codes and their upper and lower partial score bounds, by descending upper bound."""
        scores = self._words @ query
        margins = self._radii * np.linalg.norm(query)
        is_finite = np.isfinite(scores + margins)
        upper = np.where(is_finite, scores + margins, inf)
        lower = np.where(is_finite, scores - margins, -inf)
        order = np.argsort(-upper)
        return order.tolist(), upper[order].tolist(), lower[order].tolist()
