"""Orchard's nearest-neighbour codebook search (1991), vectorised over a batch of points.

Each entry has a list of all entries sorted by distance from it. For each point, the search scans
the list of the current best entry and restarts on another entry's list as soon as that entry is
better. Visited entries are marked so their distances are not recomputed. The scan stops at the
first entry whose distance from the best entry is more than twice the point's: by the triangle
inequality, no later entry can be closer or tie.
"""

from itertools import product
from math import isqrt

import numpy as np

from onemark.llm.vectors import LONG_MAX, as_integers

# Initial guesses come from a grid with this many bins along each of the leading dimensions.
_GRID_BINS = 6
_GRID_DIMENSIONS = 4


class OrchardSearch:
    """A codebook with precomputed neighbour lists. All distances are squared and exact."""

    def __init__(self, entries: np.ndarray):
        # Below this limit, four times a squared distance fits in 64 bits.
        self._limit = isqrt(LONG_MAX // (16 * entries.shape[1]))
        self._entries = as_integers(entries, self._limit)
        pairwise_distances = _squared_distances(self._entries[:, None], self._entries)
        self._neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")
        self._between = np.take_along_axis(pairwise_distances, self._neighbours, axis=1)

        leading_coords = entries[:, :_GRID_DIMENSIONS].astype(float)
        quantiles = np.quantile(
            leading_coords, np.arange(1, 2 * _GRID_BINS) / (2 * _GRID_BINS), axis=0
        ).T
        cell_centres = np.array(list(product(*quantiles[:, ::2])))
        self._edges = quantiles[:, 1::2]
        self._starts = _squared_distances(cell_centres[:, None], leading_coords).argmin(
            axis=1
        )
        self.distances_measured = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and its distance, breaking ties by lowest index."""
        points = as_integers(points, self._limit)
        n_entries = len(self._entries)
        best = self._first_guesses(points)
        active = np.arange(len(points))
        best_distance = _squared_distances(points, self._entries[best])
        cursor = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), n_entries), bool)
        visited[active, best] = True
        self.distances_measured += len(points)
        while len(active := active[cursor[active] < n_entries]):
            active = active[
                self._between[best[active], cursor[active]] <= 4 * best_distance[active]
            ]
            candidate = self._neighbours[best[active], cursor[active]]
            cursor[active] += 1

            unvisited = ~visited[active, candidate]
            rows = active[unvisited]
            candidate = candidate[unvisited]
            visited[rows, candidate] = True
            distance = _squared_distances(points[rows], self._entries[candidate])
            self.distances_measured += len(rows)

            is_better = (distance < best_distance[rows]) | (
                distance == best_distance[rows]
            ) & (candidate < best[rows])
            rows = rows[is_better]
            best[rows], best_distance[rows], cursor[rows] = (
                candidate[is_better],
                distance[is_better],
                0,
            )
        return best, best_distance

    def _first_guesses(self, points: np.ndarray) -> np.ndarray:
        """Return the entry nearest each point's grid cell centre. The guess only affects speed."""
        cell_ids = np.zeros(len(points), np.int64)
        for bin_edges, values in zip(self._edges, points.T):
            cell_ids = cell_ids * _GRID_BINS + np.searchsorted(
                bin_edges, values.astype(float)
            )
        return self._starts[cell_ids]


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    differences = a - b
    return (differences * differences).sum(axis=-1)
