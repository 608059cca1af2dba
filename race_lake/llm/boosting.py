"""Gradient-boosted trees (Friedman, 2001), trained on a bounded sample and evaluated as a SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from race_lake.llm.logistic import prior_log_odds, sigmoid

_THRESHOLDS_PER_FEATURE = 24
_RIDGE = 1.0
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class Split:
    """A split node that routes rows to ``low`` if ``feature`` is at most ``cut``, else ``high``. Leaves are floats."""

    feature: int
    cut: float
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose outputs sum to the predicted log odds."""

    trees: list[Split | float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        rate: float,
    ) -> BoostedTrees:
        """Fit trees sequentially, each taking a Newton step on the logistic loss of the current ensemble."""
        model = cls([prior_log_odds(labels)])
        if not len(labels):
            return model
        quantiles = np.quantile(
            features,
            np.arange(_THRESHOLDS_PER_FEATURE) / _THRESHOLDS_PER_FEATURE,
            axis=0,
            method="lower",
        )
        splits = [
            (feature, float(threshold))
            for feature, column in enumerate(quantiles.T)
            for threshold in np.unique(column)
        ]
        left_mask = np.column_stack(
            [features[:, feature] <= threshold for feature, threshold in splits]
        ).astype(np.float32)

        def build_tree(
            rows: np.ndarray, grad_hess: np.ndarray, remaining_depth: int
        ) -> Split | float:
            node_sums = grad_hess[:, rows].sum(axis=1, keepdims=True)
            if remaining_depth:
                left_sums = grad_hess[:, rows] @ left_mask[rows]
                gains = (
                    _structure_score(left_sums)
                    + _structure_score(node_sums - left_sums)
                    - _structure_score(node_sums)
                )
                if gains[best_idx := int(gains.argmax())] >= _MIN_GAIN:
                    children = [
                        rows[left_mask[rows, best_idx] == is_left] for is_left in (1, 0)
                    ]
                    return Split(
                        *splits[best_idx],
                        *(
                            build_tree(child_rows, grad_hess, remaining_depth - 1)
                            for child_rows in children
                        ),
                    )
            return float(rate * node_sums[0, 0] / (node_sums[1, 0] + _RIDGE))

        log_odds = model.log_odds(features)
        for _ in range(trees):
            probs = sigmoid(log_odds)
            grad_hess = np.array([labels - probs, probs * (1 - probs)], np.float32)
            model.trees.append(build_tree(np.arange(len(labels)), grad_hess, depth))
            log_odds += _predict_tree(model.trees[-1], features)
        return model

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log odds for an in-memory feature matrix."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that predicts log odds from the array named ``features_col``."""

        def to_sql(node: Split | float) -> str:
            if isinstance(node, Split):
                return f"IF({features_col}[{node.feature}] <= {node.cut!r}D, {to_sql(node.low)}, {to_sql(node.high)})"
            return f"{node!r}D"

        return f"aggregate(array({', '.join(map(to_sql, self.trees))}), 0D, (total, tree) -> total + tree)"


def _structure_score(grad_hess_sums: np.ndarray) -> np.ndarray:
    return grad_hess_sums[0] ** 2 / (grad_hess_sums[1] + _RIDGE)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if isinstance(node, Split):
        left_mask = features[:, node.feature] <= node.cut
        return np.where(
            left_mask,
            _predict_tree(node.low, features),
            _predict_tree(node.high, features),
        )
    return node
