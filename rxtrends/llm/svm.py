"""Linear support vector machines and probability calibration."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# A training example as (feature indices, values). Dense examples use ``slice(None)`` as indices.
Example = tuple[np.ndarray | slice, np.ndarray]

_NEGLIGIBLE_STEP, _MAX_NEWTON_STEPS = 1e-6, 200


def fit_hinge(
    examples: Sequence[Example],
    labels: np.ndarray,
    n_features: int,
    cost: float | np.ndarray = 1.0,
    tolerance: float = 0.05,
    max_sweeps: int = 2000,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise ``(|weights|^2 + bias^2) / 2 + sum(cost * hinge_loss)``.

    Uses dual coordinate descent (Hsieh et al., 2008), where each step solves exactly for one
    example's dual variable. Shrinking removes examples at a bound from the active set; they are
    revisited only to confirm that no projected gradient exceeds ``tolerance``.
    """
    signs = np.where(labels, 1.0, -1.0).tolist()
    costs = np.broadcast_to(cost, len(examples)).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    alphas = [0.0] * len(examples)
    weights, bias = np.zeros(n_features), 0.0
    shuffle = np.random.default_rng(0).permutation
    active = all_indices = range(len(examples))
    for _ in range(max_sweeps):
        updated, max_gradient = [], 0.0
        for i in shuffle(active).tolist():
            columns, values = examples[i]
            gradient = signs[i] * (float(weights[columns] @ values) + bias) - 1
            alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), costs[i])
            if step := (alpha - alphas[i]) * signs[i]:
                weights[columns] += step * values
                bias += step
                alphas[i] = alpha
                updated.append(i)
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= tolerance and active is all_indices:
            return weights, bias
        active = updated if max_gradient > tolerance else all_indices
    logging.getLogger(__name__).warning(
        "The fit has not converged after %d sweeps", max_sweeps
    )
    return weights, bias


def fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise ``(|weights|^2 + bias^2 + sum(cost * hinge_loss^2)) / 2``.

    Uses the finite Newton method (Keerthi and DeCoste, 2005) for dense examples: solve least
    squares on the examples that violate the margin, then run a line search in that direction.
    Unlike coordinate descent, it is not slowed by similar examples with opposite labels.
    """
    signed_features = (
        np.column_stack([features, np.ones(len(features))])
        * np.where(labels, 1, -1)[:, None]
    )
    weights = np.zeros(signed_features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        slacks = 1 - signed_features @ weights
        scales = np.sqrt(costs[slacks > 0])
        active = signed_features[slacks > 0] * scales[:, None]
        step = (
            np.linalg.solve(np.eye(len(weights)) + active.T @ active, scales @ active)
            - weights
        )
        step *= _find_step_size(weights, step, slacks, signed_features @ step, costs)
        weights += step
        if np.abs(step).max() < _NEGLIGIBLE_STEP:
            break
    else:
        logging.getLogger(__name__).warning("The fit has not converged")
    return weights[:-1], float(weights[-1])


def _find_step_size(
    weights: np.ndarray,
    step: np.ndarray,
    slacks: np.ndarray,
    margin_deltas: np.ndarray,
    costs: np.ndarray,
) -> float:
    """Find the fraction of ``step`` that minimises the squared hinge objective, using bisection."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        neg_loss_grad = (costs * margin_deltas) @ np.maximum(
            slacks - mid * margin_deltas, 0
        )
        low, high = (
            (mid, high) if (weights + mid * step) @ step < neg_loss_grad else (low, mid)
        )
    return high


class Sigmoid(NamedTuple):
    """Calibration function that maps a margin to the probability of the positive class."""

    slope: float
    intercept: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * margins + self.intercept)))

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Sigmoid":
        """Fit Platt scaling (1999) using Newton's method.

        Label smoothing keeps the coefficients finite when the classes are separable.
        """
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])

        def log_loss(coefficients: np.ndarray) -> float:
            logits = inputs @ coefficients
            return np.logaddexp(0, logits).sum() - targets @ logits

        coefficients = np.zeros(2)
        for _ in range(100):
            probs = cls(*coefficients)(margins)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
            while log_loss(coefficients + step) > log_loss(coefficients):
                step /= 2
            coefficients += step
            if np.abs(step).max() < 1e-8:
                break
        return cls(*coefficients.tolist())
