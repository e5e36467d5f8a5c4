"""Exact k-nearest-neighbour search over sparse unit vectors with a block-max index.

Based on Ding and Suel (2011). Examples are split into blocks, each with its own posting lists and
per-term maximum weights. The dot product of a query with those maxima is an upper bound on every
cosine in the block. A query scans blocks in descending order of their bounds, until the bound falls
below its kth best score. Posting lists use single precision, and every example within rounding
error of the top k is rescored in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from onemark.llm.arrays import expand_counts, splitmix64, lengths_to_offsets, run_starts

BLOCK_ROWS = 1024

# Maximum number of frequent terms, and the minimum fraction of examples each must occur in.
_FREQUENT_TERMS, _FREQUENT_SHARE = 1024, 1 / 32
_QUERIES_AT_ONCE = 4096
_ENTRIES_AT_ONCE = 1 << 16
# Examples per group within a block. Only each group's maximum score is sorted.
_HEAT = 16
_TIE_DECIMALS = 12


class SparseRows(NamedTuple):
    """A CSR matrix. Row i has sorted `terms` and positive `weights` at `offsets[i]:offsets[i+1]`."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(self.size), self.lengths)

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = _ranges(self.offsets[rows], lengths)
        return SparseRows(
            self.terms[entries], self.weights[entries], lengths_to_offsets(lengths)
        )

    def split(self, columns: np.ndarray) -> tuple[np.ndarray, SparseRows]:
        """Split into dense and sparse float32 parts. Terms mapped to column -1 stay sparse."""
        col_ids = columns[self.terms]
        weights = self.weights.astype(np.float32)
        dense = np.zeros((self.size, columns.max() + 1), np.float32)
        is_rare = col_ids < 0
        dense[self.owners[~is_rare], col_ids[~is_rare]] = weights[~is_rare]
        return dense, SparseRows(
            self.terms[is_rare],
            weights[is_rare],
            lengths_to_offsets(is_rare)[self.offsets],
        )


class Neighbours(NamedTuple):
    """Pairs of query and example indices with their cosine similarities."""

    queries: np.ndarray
    examples: np.ndarray
    cosines: np.ndarray

    def where(self, selector: np.ndarray) -> Neighbours:
        """Select pairs by boolean mask or index array."""
        return Neighbours(*(column[selector] for column in self))

    def nearest(self, k: int) -> Neighbours:
        """Return each query's top `k` pairs, nearest first, breaking ties by lowest example index."""
        order = np.lexsort((self.examples, -self.cosines, self.queries))
        return self.where(order[expand_counts(np.bincount(self.queries))[1] < k])


class TermIndex:
    """A k-nearest-neighbour index. Each task builds the posting lists lazily on its first search."""

    def __init__(
        self, examples: SparseRows, num_terms: int, k: int, block_rows: int = BLOCK_ROWS
    ):
        self.examples = examples
        self._k = k
        self._block_rows = block_rows
        doc_freqs = np.bincount(examples.terms, minlength=num_terms)
        top_terms = np.argsort(-doc_freqs, kind="stable")[:_FREQUENT_TERMS]
        frequent = top_terms[doc_freqs[top_terms] >= _FREQUENT_SHARE * examples.size]
        self._columns = np.full(num_terms, -1)
        self._columns[frequent] = np.arange(len(frequent))
        self._order = _sort_and_prune_examples(examples, k)
        self.blocks_scored = 0

    def search(self, queries: SparseRows) -> Neighbours:
        """Return `Neighbours.nearest` for each query, excluding examples with no term in common."""
        results = []
        for start in range(0, queries.size, _QUERIES_AT_ONCE):
            batch = queries.take(
                np.arange(start, min(start + _QUERIES_AT_ONCE, queries.size))
            )
            top_k = _concat_neighbours([])
            for candidates in self._screen(batch):
                top_k = _concat_neighbours(
                    [top_k, self._rescore(batch, candidates)]
                ).nearest(self._k)
            results.append(top_k._replace(queries=top_k.queries + start))
        return _concat_neighbours(results)

    def _screen(self, queries: SparseRows) -> Iterator[Neighbours]:
        """Yield bounded batches of candidate pairs that together include all nearest neighbours.

        Blocks are scanned in rounds of increasing size, and queries that need the same block are
        scored together. A query's pruning threshold is its kth highest group maximum, which is a
        lower bound on its kth best score.
        """
        blocks, (frequent, rare), k = (
            self._blocks,
            queries.split(self._columns),
            self._k,
        )
        bounds = np.column_stack([block.bounds(frequent, rare) for block in blocks])
        ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        tolerance = (2 * (queries.lengths + 2) * np.finfo(np.float32).eps).astype(
            np.float32
        )
        top_scores = np.zeros((queries.size, k), np.float32)
        thresholds = np.zeros(queries.size, np.float32)
        candidates = []
        next_rank = 0

        def flush_candidates() -> Neighbours:
            pairs = _concat_neighbours(candidates)
            candidates.clear()
            return pairs.where(pairs.cosines > thresholds[pairs.queries])

        while next_rank < len(blocks):
            scheduled = (ranks >= next_rank) & (ranks <= 8 * next_rank)
            next_rank = 8 * next_rank + 1
            for block, is_scheduled, bound in zip(blocks, scheduled.T, bounds.T):
                if not len(
                    query_ids := np.flatnonzero(is_scheduled & (bound > thresholds))
                ):
                    continue
                self.blocks_scored += len(query_ids)
                cosines = block.cosines(frequent[query_ids], rare.take(query_ids))
                group_maxima = cosines.reshape(_HEAT, -1, len(query_ids)).max(axis=0)
                is_improved = group_maxima.max(axis=0) > thresholds[query_ids]
                improved = query_ids[is_improved]
                merged_scores = np.hstack(
                    [top_scores[improved], group_maxima.T[is_improved]]
                )
                top_scores[improved] = np.sort(merged_scores)[:, -k:]
                thresholds[improved] = (
                    top_scores[improved, 0] - tolerance[improved]
                ).clip(min=0)
                rows, cols = _find_above_threshold(
                    cosines, group_maxima, thresholds[query_ids]
                )
                candidates.append(
                    Neighbours(
                        query_ids[cols], block.numbers[rows], cosines[rows, cols]
                    )
                )
                if (
                    sum(len(pairs.queries) for pairs in candidates)
                    > 8 * _ENTRIES_AT_ONCE
                ):
                    yield flush_candidates()
        yield flush_candidates()

    def _rescore(self, queries: SparseRows, pairs: Neighbours) -> Neighbours:
        """Rescore pairs in float64, loading a few queries at a time into a weight lookup table."""
        pairs = pairs.where(np.argsort(pairs.queries))
        num_terms = len(self._columns)
        table_rows = -(-2 * _ENTRIES_AT_ONCE // num_terms)
        table = np.zeros(table_rows * num_terms)
        cosines = np.zeros(len(pairs.queries))
        batch_ids = self.examples.lengths[pairs.examples].cumsum() // _ENTRIES_AT_ONCE
        for start, end in pairwise(
            [*run_starts(batch_ids + pairs.queries // table_rows), len(cosines)]
        ):
            query_ids, rows = np.unique(pairs.queries[start:end], return_inverse=True)
            query_batch = queries.take(query_ids)
            examples = self.examples.take(pairs.examples[start:end])
            cells = query_batch.owners * num_terms + query_batch.terms
            table[cells] = query_batch.weights
            products = (
                table[np.repeat(rows * num_terms, examples.lengths) + examples.terms]
                * examples.weights
            )
            cosines[start:end] = np.bincount(examples.owners, products, examples.size)
            table[cells] = 0
        return pairs._replace(cosines=cosines.round(_TIE_DECIMALS))

    @cached_property
    def _blocks(self) -> list[_IndexBlock]:
        parts = np.split(
            self._order, range(self._block_rows, len(self._order), self._block_rows)
        )
        return [
            _IndexBlock(part, self.examples.take(part), self._columns) for part in parts
        ]


class _IndexBlock:
    """Posting lists and per-term maximum weights for one block of examples.

    Frequent terms use dense lists, so a single matrix product scores them for many queries. Rare
    terms use sparse lists that hold only the examples containing the term.
    """

    def __init__(
        self, example_ids: np.ndarray, examples: SparseRows, columns: np.ndarray
    ):
        self.numbers = example_ids
        frequent, rare = examples.split(columns)
        self._frequent_maxima = frequent.max(axis=0, initial=0)
        self._present = np.flatnonzero(self._frequent_maxima)
        padding = (0, -len(example_ids) % _HEAT), (0, 0)
        self._full_lists = np.pad(frequent.take(self._present, axis=1), padding)

        by_term = np.argsort(rare.terms, kind="stable")
        self._seats = rare.owners[by_term]
        self._weights = rare.weights[by_term]
        self._starts = lengths_to_offsets(
            np.bincount(rare.terms, minlength=len(columns))
        )
        self._rare_maxima = np.zeros(len(columns), np.float32)
        np.maximum.at(self._rare_maxima, rare.terms, rare.weights)

    def bounds(self, frequent: np.ndarray, rare: SparseRows) -> np.ndarray:
        """Return an upper bound on each query's cosine similarity to any example in this block."""
        products = rare.weights * self._rare_maxima[rare.terms]
        return frequent @ self._frequent_maxima + np.bincount(
            rare.owners, products, rare.size
        )

    def cosines(self, frequent: np.ndarray, rare: SparseRows) -> np.ndarray:
        """Return the example-by-query cosine matrix, zero-padded to a multiple of `_HEAT` rows."""
        cosines = self._full_lists @ frequent.take(self._present, axis=1).T
        starts = self._starts[rare.terms]
        query_ids = rare.owners
        lengths = self._starts[rare.terms + 1] - starts
        row_offsets = self._seats * rare.size
        for batch in _batch_slices(lengths):
            postings = _ranges(starts[batch], lengths[batch])
            cells = row_offsets.take(postings)
            products = self._weights.take(postings)
            cells += np.repeat(query_ids[batch], lengths[batch])
            products *= np.repeat(rare.weights[batch], lengths[batch])
            np.add.at(cosines.reshape(-1), cells, products)
        return cosines


def _find_above_threshold(
    cosines: np.ndarray, group_maxima: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, columns) of cosines above their column's threshold, pruning by group maxima."""
    groups = np.flatnonzero(group_maxima > thresholds)
    member, group = np.nonzero(
        cosines.reshape(_HEAT, -1)[:, groups] > thresholds[groups % len(thresholds)]
    )
    return np.divmod(member * group_maxima.size + groups[group], len(thresholds))


def _sort_and_prune_examples(examples: SparseRows, k: int) -> np.ndarray:
    """Order examples by length and top term for tight bounds, keeping at most `k` copies of each."""
    (terms, weights, _), row_ids = examples, examples.owners
    max_weights, top_terms = np.zeros((2, examples.size))
    np.maximum.at(max_weights, row_ids, weights)
    top_terms[row_ids[weights == max_weights[row_ids]]] = terms[
        weights == max_weights[row_ids]
    ]
    hashes = np.zeros(examples.size, np.uint64)
    np.add.at(hashes, row_ids, splitmix64(splitmix64(terms) ^ weights.view(np.uint64)))
    order = np.lexsort(
        (hashes, max_weights, top_terms, np.ceil(2 * np.log1p(examples.lengths)))
    )
    _, duplicate_ranks = expand_counts(
        np.diff(run_starts(hashes[order]), append=len(order))
    )
    return order[duplicate_ranks < k]


def _concat_neighbours(parts: list[Neighbours]) -> Neighbours:
    empty = np.zeros(0, np.int64)
    return Neighbours(*map(np.concatenate, zip((empty, empty, np.zeros(0)), *parts)))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _batch_slices(lengths: np.ndarray) -> Iterator[slice]:
    """Split rows into consecutive slices of about `_ENTRIES_AT_ONCE` entries each."""
    starts = run_starts(lengths.cumsum() // _ENTRIES_AT_ONCE)
    return (slice(*bounds) for bounds in pairwise([*starts, len(lengths)]))
