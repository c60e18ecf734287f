"""Decision tree for binary classification, grown by Gini impurity and then pruned (Breiman et al., 1984)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A tree node: either a leaf that predicts ``answer``, or a split on ``row[feature] <= limit``."""

    answer: bool
    feature: int | None = None
    limit: float = 0.0
    at_most: "DecisionTree | None" = None
    above: "DecisionTree | None" = None

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
        leaf_cost: float = 1.0,
    ) -> "DecisionTree":
        """Fit a tree, keeping a subtree only if it reduces errors by more than ``leaf_cost`` per added leaf.

        Ties between splits go to the lowest feature index. A tied or empty leaf predicts ``True``.
        """
        return _build_tree(features, labels, max_depth, leaf_cost)[0]

    def decide(self, row: tuple[float, ...]) -> bool:
        """Predict the label for one row of features."""
        node = self
        while node.feature is not None:
            node = node.at_most if row[node.feature] <= node.limit else node.above
        return node.answer


def _build_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, leaf_cost: float
) -> tuple[DecisionTree, float]:
    """Return a pruned tree and its total cost: the number of misclassifications plus ``leaf_cost`` per leaf."""
    leaf = DecisionTree(bool(2 * labels.sum() >= len(labels)))
    errors = int((labels != leaf.answer).sum())
    splits = (
        [_find_best_split(features, labels, i) for i in range(features.shape[1])]
        if errors and depth
        else []
    )
    if any(splits):
        _, feature_idx, threshold = min(filter(None, splits))
        left_mask = features[:, feature_idx] <= threshold
        left, left_cost = _build_tree(
            features[left_mask], labels[left_mask], depth - 1, leaf_cost
        )
        right, right_cost = _build_tree(
            features[~left_mask], labels[~left_mask], depth - 1, leaf_cost
        )
        if left_cost + right_cost < errors + leaf_cost:
            return (
                DecisionTree(leaf.answer, feature_idx, threshold, left, right),
                left_cost + right_cost,
            )
    return leaf, errors + leaf_cost


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, feature_idx: int
) -> tuple | None:
    """Return ``(impurity, feature_idx, threshold)`` for the best split, or ``None`` if the feature is constant."""
    order = np.argsort(features[:, feature_idx])
    values = features[order, feature_idx]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    positives_left = np.cumsum(labels[order])[:-1]
    positives_right = labels.sum() - positives_left
    impurity = positives_left * (1 - positives_left / n_left) + positives_right * (
        1 - positives_right / n_right
    )
    candidates = np.flatnonzero(values[:-1] < values[1:])
    if not len(candidates):
        return None
    best_idx = candidates[impurity[candidates].argmin()]
    return (
        round(float(impurity[best_idx]), 9),
        feature_idx,
        float(values[best_idx] + values[best_idx + 1]) / 2,
    )
