"""Binary decision tree for small labelled datasets, compact enough to serialise with each task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Internal node. Rows with `feature` <= `threshold` go to `below`. Leaves are plain bools."""

    feature: int
    threshold: float
    below: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree greedily by Gini impurity. Leaves predict the majority class, or True on a tie."""
    majority_class = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_class
    splits = [_find_best_split(column, labels, min_leaf) for column in features.T]
    feature = int(np.argmin([impurity for impurity, _ in splits]))
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority_class
    is_below = features[:, feature] <= threshold
    below, above = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_below, ~is_below)
    )
    return below if below == above else Split(feature, threshold, below, above)


def predict_row(tree: Tree, features: Sequence[float]) -> bool:
    """Predict the label of a single row."""
    while not isinstance(tree, bool):
        tree = tree.below if features[tree.feature] <= tree.threshold else tree.above
    return tree


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    uniques, inverse = np.unique(values, return_inverse=True)
    n_left = np.bincount(inverse).cumsum()[:-1]
    pos_left = np.bincount(inverse, labels).cumsum()[:-1]
    n_right = len(labels) - n_left
    pos_right = labels.sum() - pos_left
    impurity = pos_left * (1 - pos_left / n_left) + pos_right * (
        1 - pos_right / n_right
    )
    impurity[np.minimum(n_left, n_right) < min_leaf] = np.inf
    if not len(impurity):
        return np.inf, 0.0
    best = np.argmin(impurity)
    return impurity[best], float(uniques[best] + uniques[best + 1]) / 2
