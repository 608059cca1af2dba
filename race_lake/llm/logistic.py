"""Logistic regression and calibration on a bounded sample that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-3
_RELATIVE_RESIDUAL_TOLERANCE = 1e-4


@dataclass(frozen=True)
class FeatureMatrix:
    """A matrix of a few ``dense`` columns followed by ``flags`` sparse binary columns.

    ``rows`` and ``columns`` hold the coordinates of the nonzero binary entries (COO format). Memory and time
    scale with the number of nonzeros, so each word of a large vocabulary can have its own column.
    """

    dense: np.ndarray
    flags: int
    rows: np.ndarray
    columns: np.ndarray

    def __getitem__(self, row_mask: np.ndarray) -> FeatureMatrix:
        entry_mask = row_mask[self.rows]
        row_index_map = np.cumsum(row_mask) - 1
        return FeatureMatrix(
            self.dense[row_mask],
            self.flags,
            row_index_map[self.rows[entry_mask]],
            self.columns[entry_mask],
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        n_rows, n_dense = self.dense.shape
        return self.dense @ weights[:n_dense] + np.bincount(
            self.rows, weights[n_dense:][self.columns], n_rows
        )

    def totals(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted column sums, equivalent to ``X.T @ row_weights``."""
        return np.append(
            row_weights @ self.dense,
            np.bincount(self.columns, row_weights[self.rows], self.flags),
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts log odds from features."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: FeatureMatrix | np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed log odds of the positive class: always finite, and zero for empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_logistic(
    features: FeatureMatrix | np.ndarray, targets: np.ndarray, ridge: float
) -> LinearModel:
    """Fit an L2-regularized logistic regression using Newton's method with step halving.

    If all targets are equal, return a model with zero weights and the prior log odds as its bias.
    """
    if isinstance(features, np.ndarray):
        features = FeatureMatrix(features, 0, np.zeros(0, int), np.zeros(0, int))
    n_features = features.dense.shape[1] + features.flags
    if len(np.unique(targets)) < 2:
        return LinearModel(np.zeros(n_features), prior_log_odds(targets))
    design = replace(
        features, dense=np.column_stack([np.ones(len(targets)), features.dense])
    )
    penalty = np.append(1e-6, np.full(n_features, ridge))

    def compute_loss(coefs: np.ndarray) -> float:
        log_odds = design @ coefs
        return (
            np.logaddexp(0, log_odds).sum()
            - targets @ log_odds
            + penalty @ coefs**2 / 2
        )

    coefs = np.append(prior_log_odds(targets), np.zeros(n_features))
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design @ coefs)
        prev_loss = compute_loss(coefs)
        step = _newton_step(
            design,
            probs * (1 - probs),
            penalty,
            design.totals(probs - targets) + penalty * coefs,
        )
        while (new_loss := compute_loss(coefs - step)) > prev_loss:
            step /= 2
        coefs -= step
        if prev_loss - new_loss < _TOLERANCE:
            break
    return LinearModel(coefs[1:], float(coefs[0]))


def _newton_step(
    design: FeatureMatrix,
    variances: np.ndarray,
    penalty: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step by preconditioned conjugate gradients, without materializing the Hessian.

    The preconditioner uses the Hessian block for the dense columns and its diagonal for the sparse columns.
    """
    n_dense = design.dense.shape[1]
    block_inverse = np.linalg.inv(
        (design.dense.T * variances) @ design.dense + np.diag(penalty[:n_dense])
    )
    diagonal = (design.totals(variances) + penalty)[n_dense:]

    def precondition(residual: np.ndarray) -> np.ndarray:
        return np.append(
            block_inverse @ residual[:n_dense], residual[n_dense:] / diagonal
        )

    step, residual, direction = (
        np.zeros(len(gradient)),
        gradient,
        precondition(gradient),
    )
    error = initial_error = residual @ direction
    while error > _RELATIVE_RESIDUAL_TOLERANCE * initial_error:
        hessian_product = (
            design.totals(variances * (design @ direction)) + penalty * direction
        )
        step_size = error / (direction @ hessian_product)
        step, residual = (
            step + step_size * direction,
            residual - step_size * hessian_product,
        )
        prev_error, error = error, residual @ (
            preconditioned_residual := precondition(residual)
        )
        direction = preconditioned_residual + error / prev_error * direction
    return step


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map held-out scores to calibrated log odds (Platt scaling, 1999).

    Fall back to the prior if the fitted slope is not positive.
    """
    n_positive = labels.sum()
    smoothed_labels = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    model = fit_logistic(scores[:, None], smoothed_labels, ridge=1e-3)
    return (
        (float(model.weights[0]), model.bias)
        if model.weights[0] > 0
        else (0.0, prior_log_odds(labels))
    )
