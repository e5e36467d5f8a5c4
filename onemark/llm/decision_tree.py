"""A small classification tree (CART), fitted in memory and evaluated as a Spark expression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """An internal tree node. Leaves are plain boolean predictions."""

    feature: str
    threshold: float
    at_most: Tree
    above: Tree


Tree = Split | bool


def fit_tree(
    features: pd.DataFrame, labels: np.ndarray, max_depth: int, min_gain: float
) -> Tree:
    """Fit a decision tree using minimum-entropy splits and cost-complexity pruning.

    A subtree is kept only if it corrects more than `min_gain` misclassified rows per split.
    """
    return _grow_tree(features, labels, max_depth, min_gain)[0]


def predict(tree: Tree, features: Column) -> Column:
    """Return the tree's prediction for a struct column with one field per feature."""
    if isinstance(tree, bool):
        return F.lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return F.when(is_left, predict(tree.at_most, features)).otherwise(
        predict(tree.above, features)
    )


def _grow_tree(
    features: pd.DataFrame, labels: np.ndarray, max_depth: int, min_gain: float
) -> tuple[Tree, float]:
    """Return the pruned tree and its cost: the misclassification count plus `min_gain` per split."""
    majority = bool(2 * labels.sum() > len(labels))
    errors = (labels != majority).sum()
    if max_depth == 0 or errors <= min_gain:
        return majority, errors
    splits = [
        (*_find_best_split(features[name].to_numpy(), labels), name)
        for name in features
    ]
    impurity, threshold, feature = min(splits, key=lambda split: split[0])
    if impurity == np.inf:
        return majority, errors
    is_left = features[feature].to_numpy() <= threshold
    children, costs = zip(
        *[
            _grow_tree(features[mask], labels[mask], max_depth - 1, min_gain)
            for mask in (is_left, ~is_left)
        ]
    )
    cost = sum(costs) + min_gain
    return (
        (Split(feature, threshold, *children), cost)
        if cost < errors
        else (majority, errors)
    )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the (impurity, threshold) of the best split on a single feature."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    left_counts = np.flatnonzero(values[1:] > values[:-1]) + 1
    if not len(left_counts):
        return np.inf, 0.0
    left_positives = cum_positives[left_counts - 1]
    right_positives = cum_positives[-1] - cum_positives[left_counts - 1]
    impurity = _entropy(left_positives, left_counts) + _entropy(
        right_positives, len(values) - left_counts
    )
    split_idx = left_counts[impurity.argmin()]
    return float(impurity.min()), float(values[split_idx - 1 : split_idx + 1].mean())


def _entropy(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the binary entropy of the labels, weighted by row count."""
    return -sum(
        n * np.log(np.maximum(n, 1) / totals) for n in (positives, totals - positives)
    )
