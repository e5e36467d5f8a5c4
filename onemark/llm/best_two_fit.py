"""Best-two-fit bin packing (Friesen and Langston, 1991) over a histogram of lengths.

Items of equal length are interchangeable, so each bin layout is computed once and reused while
enough items remain. Time and memory depend on the bin capacity, not on the number of items.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A layout shared by `repeats` bins, each holding `contents[length]` items of each length."""

    contents: dict[int, int]
    repeats: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Iterator[Layout]:
    """Yield bin layouts that pack all items, given item counts by length (1 to `capacity`)."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        packed = _fill_greedily(remaining, capacity)
        _swap_smallest_for_pair(packed, remaining, capacity)
        lengths = np.flatnonzero(packed)[::-1]
        repeats = int((remaining[lengths] // packed[lengths]).min())
        remaining -= repeats * packed
        yield Layout(dict(zip(lengths.tolist(), packed[lengths].tolist())), repeats)


def _fill_greedily(remaining: np.ndarray, capacity: int) -> np.ndarray:
    """Fill one bin by repeatedly adding the longest item that fits; return counts by length."""
    packed = np.zeros_like(remaining)
    free_space = capacity
    max_length = capacity
    while len(
        candidates := np.flatnonzero(remaining[: min(free_space, max_length) + 1])
    ):
        length = candidates[-1]
        packed[length] = min(remaining[length], free_space // length)
        free_space = free_space - length * packed[length]
        max_length = length - 1
    return packed


def _swap_smallest_for_pair(
    packed: np.ndarray, remaining: np.ndarray, capacity: int
) -> None:
    """Replace the bin's smallest item with two others if that reduces its free space.

    Only one swap is made. Further swaps would consume short items needed to fill later bins.
    """
    free_space = capacity - packed @ np.arange(capacity + 1)
    smallest = np.flatnonzero(packed)[0]
    pair = _find_best_fit_pair(remaining - packed, free_space + smallest)
    if sum(pair) > smallest:
        packed[smallest] -= 1
        np.add.at(packed, pair, 1)


def _find_best_fit_pair(available: np.ndarray, free_space: int) -> list[int]:
    """Return the two item lengths with the largest sum within `free_space`, or an empty list.

    Ties go to the most balanced pair, which saves small items for small gaps.
    """
    lengths = np.flatnonzero(available[:free_space])
    first_idx = np.arange(len(lengths))
    second_idx = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    is_feasible = (second_idx > first_idx) | (second_idx == first_idx) & (
        available[lengths] > 1
    )
    if not is_feasible.any():
        return []
    shorter = lengths[is_feasible]
    longer = lengths[second_idx[is_feasible]]
    best_idx = np.lexsort((shorter, shorter + longer))[-1]
    return [shorter[best_idx], longer[best_idx]]
