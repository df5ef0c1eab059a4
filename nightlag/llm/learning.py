"""Logistic regression and boosted trees for bounded samples. Spark computes the features and applies the models."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# L2 regularization strengths: coefficients shrink toward their prior, and leaf values toward 0.
_PRIOR_STRENGTH = 0.3
_LEAF_PENALTY = 1.0


class Split(NamedTuple):
    """An internal decision tree node. Rows with feature value <= threshold go to ``low``; a float child is a leaf."""

    feature: int
    threshold: int
    low: "Split | float"
    high: "Split | float"


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: Sequence[float],
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit a logistic regression, L2-regularized toward ``prior``, and return the intercept and coefficients."""
    design, prior = np.column_stack([np.ones(len(labels)), features]), np.array(
        prior, float
    )

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        log_loss = weights * (np.logaddexp(0, logits) - labels * logits)
        return (
            log_loss.sum() + _PRIOR_STRENGTH / 2 * ((coefficients - prior) ** 2).sum()
        )

    params = prior
    for _ in range(30):
        probs = sigmoid(design @ params)
        gradient = design.T @ (weights * (probs - labels)) + _PRIOR_STRENGTH * (
            params - prior
        )
        hessian = (
            design.T * weights * probs * (1 - probs)
        ) @ design + _PRIOR_STRENGTH * np.eye(len(prior))
        newton_step = np.linalg.solve(hessian, gradient)
        params = min(
            (params - newton_step / 4**damping for damping in range(5)), key=loss
        )
    return params


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_rounds: int = 24,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> list[Split | float]:
    """Fit gradient-boosted trees with logistic loss. Features must be small non-negative integers."""
    margins, trees = np.zeros(len(labels)), []
    for _ in range(n_rounds):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += predict(trees[-1], features)
    return trees


def predict(tree: Split | float, features: np.ndarray) -> np.ndarray:
    """Return the tree's leaf value for each row."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(is_low, predict(tree.low, features), predict(tree.high, features))


def tree_sql(tree: Split | float, features: str) -> str:
    """Compile the tree to a SQL expression over a feature array."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low_sql = tree_sql(tree.low, features)
    high_sql = tree_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.threshold}, {low_sql}, {high_sql})"


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    """Grow a tree up to ``max_depth`` levels, choosing the highest-gain splits from residual and Hessian histograms."""
    total_residual = residuals.sum()
    total_hessian = hessians.sum() + _LEAF_PENALTY
    best_gain, best_split = 1.0, None
    for feature in range(features.shape[1] if max_depth and len(features) else 0):
        low_residual = np.bincount(features[:, feature], residuals).cumsum()
        low_hessian = np.bincount(features[:, feature], hessians).cumsum()
        gains = (
            low_residual**2 / (low_hessian + _LEAF_PENALTY)
            + (total_residual - low_residual) ** 2 / (total_hessian - low_hessian)
            - total_residual**2 / total_hessian
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return round(float(learning_rate * total_residual / total_hessian), 6)
    is_low = features[:, best_split[0]] <= best_split[1]
    subtrees = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *subtrees)
