"""Similarity metric and per-task comparisons for near-duplicate detection.

Each text is represented as a multiset of lower-cased word shingles. Similarity is the weighted
Jaccard index of two multisets: the sum of the minimum counts over the sum of the maximum counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from onemark.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    expand_counts,
    splitmix64,
    duplicate_mask,
    run_starts,
    iter_sorted_groups,
    make_struct_array,
)
from onemark.llm.darts import dart_signatures
from onemark.llm.words import shingles

COORDINATE_BYTES = 2
# Prune a pair only if its signature similarity is this many standard deviations below threshold.
_SCREEN_DEVIATIONS = 5
_PAIR_BATCH_SIZE = 4096
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Similarity:
    """Weighted Jaccard similarity and its LSH banding parameters.

    A pair with similarity s shares no band with probability (1 - s ** rows) ** bands. With the
    defaults, this false-negative rate is 3 in a million at the threshold and 7 in a billion at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's `weight` (shingle count) and MinHash `signature`."""
        distinct, counts = self._counted_shingles(texts)
        width = self.bands * self.rows
        signatures = dart_signatures(distinct, counts, width)
        return make_struct_array(
            weight=np.add.reduceat(counts, distinct.offsets[:-1]),
            signature=Ragged(
                signatures.ravel(), np.arange(len(texts) + 1) * width
            ).to_binary(),
        )

    def are_similar(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Return whether the exact similarity of each row-wise pair meets the threshold."""
        left = self._numbered_shingles(texts)
        right = self._numbered_shingles(other_texts)
        pair_ids = np.concatenate([left.owners, right.owners])
        in_both = duplicate_mask(
            np.concatenate([left.values, right.values]) + splitmix64(pair_ids)
        )
        n_shared = np.bincount(pair_ids[in_both], minlength=len(texts)) // 2
        return pa.array(
            n_shared / (left.lengths + right.lengths - n_shared) >= self.threshold
        )

    def screen(self, tiles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter each tile to the rows that belong to a candidate pair with similar signatures.

        A pair is considered only in its first matching band, so that it is verified once.
        """
        width = self.bands * self.rows
        threshold = self.threshold
        min_matches = threshold * width - _SCREEN_DEVIATIONS * sqrt(
            threshold * (1 - threshold) * width
        )
        for tile in iter_sorted_groups(tiles, "tile"):
            signatures = (
                to_ragged_bytes(tile["signature"])
                .values.view("<u2")
                .reshape(len(tile), width)
            )
            pairs = np.argwhere(_get_candidate_pairs(tile))
            band = tile["band"][0].as_py()
            is_candidate = np.zeros(len(tile), bool)
            for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
                batch = pairs[start : start + _PAIR_BATCH_SIZE]
                batch = batch[~is_candidate[batch].all(axis=1)]
                equal = signatures[batch[:, 0]] == signatures[batch[:, 1]]
                matched_earlier = (
                    equal.reshape(-1, self.bands, self.rows)[:, :band]
                    .all(axis=2)
                    .any(axis=1)
                )
                is_candidate[
                    batch[~matched_earlier & (equal.sum(axis=1) >= min_matches)]
                ] = True
            if is_candidate.any():
                yield tile.drop_columns(["band", "signature"]).filter(is_candidate)

    def link(self, tiles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify each tile's candidate pairs exactly and yield a spanning forest of `star` ids."""
        for tile in iter_sorted_groups(tiles, "tile"):
            shingle_sets = self._numbered_shingles(tile["text"])
            n_shared = _intersection_sizes(shingle_sets)
            sizes = shingle_sets.lengths
            is_similar = (
                n_shared / (sizes[:, None] + sizes - n_shared) >= self.threshold
            )
            edges = tile["star"].to_numpy()[
                np.argwhere(is_similar & _get_candidate_pairs(tile))
            ]
            if len(edges):
                a, b = zip(*_spanning_forest(edges.tolist()))
                yield pa.record_batch({"a": a, "b": b})

    def _counted_shingles(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        hashes, offsets = shingles(
            to_ragged_bytes(pc.utf8_lower(texts)), self.shingle_words
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.zeros(len(hashes), bool)
        is_first[run_starts(hashes)] = is_first[offsets[:-1]] = True
        first_indices = np.flatnonzero(is_first)
        counts = np.diff(first_indices, append=len(hashes))
        return (
            Ragged(hashes[first_indices], np.searchsorted(first_indices, offsets)),
            counts,
        )

    def _numbered_shingles(self, texts: pa.Array) -> Ragged:
        """Convert shingle multisets to sets by hashing each shingle with its occurrence number."""
        distinct, counts = self._counted_shingles(texts)
        shingle_indices, occurrences = expand_counts(counts)
        hashes = splitmix64(
            distinct.values[shingle_indices] + occurrences.view(np.uint64)
        )
        return Ragged(hashes, np.searchsorted(shingle_indices, distinct.offsets))


def _get_candidate_pairs(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of pairs with different `star` ids, across blocks if the tile has two."""
    stars = tile["star"].to_numpy()
    sides = tile["side"].to_numpy()
    return (stars[:, None] < stars) & (sides[:, None] + sides == 0)


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying incidence matrices."""
    is_shared = duplicate_mask(sets.values)
    order = np.argsort(sets.values[is_shared])
    members = sets.values[is_shared][order]
    set_indices = sets.owners[is_shared][order]
    starts = run_starts(members)
    columns = (
        expand_counts(np.diff(starts, append=len(members)))[0] % _SHINGLE_BATCH_SIZE
    )
    overlaps = np.zeros((len(sets.lengths),) * 2)
    for start, end in pairwise([*starts[::_SHINGLE_BATCH_SIZE], len(members)]):
        incidence = np.zeros((len(overlaps), columns[end - 1] + 1), np.float32)
        incidence[set_indices[start:end], columns[start:end]] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _spanning_forest(edges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for a, b in edges:
        if (root_a := find_root(a)) != (root_b := find_root(b)):
            parents[root_b] = root_a
            yield a, b
