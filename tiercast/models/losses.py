"""Loss functions for the linear classifiers. Each packs its loss, gradient and Hessian into one vector for ``newton``.

``points`` is the feature matrix with one row per example, and ``targets`` is a boolean one-hot matrix of tiers.
"""

import numpy as np

from tiercast.runtime import register_modules_by_value

register_modules_by_value(__name__)


def log_loss(
    points: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    coefficients: np.ndarray,
) -> np.ndarray:
    """Return the multinomial log loss, gradient and Hessian, weighted by ``sample_weights``."""
    design_matrix = _with_intercept(points)
    logits = design_matrix @ coefficients.T
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    probs = np.exp(log_probs)
    tier_indices = range(len(coefficients))
    gradient = (probs - targets).T * sample_weights @ design_matrix
    curvature = (
        sample_weights[:, None, None]
        * probs[:, :, None]
        * (np.eye(len(coefficients)) - probs[:, None, :])
    )
    hessian = np.block(
        [
            [design_matrix.T * curvature[:, i, j] @ design_matrix for j in tier_indices]
            for i in tier_indices
        ]
    )
    return np.concatenate(
        [[-sample_weights @ log_probs[targets]], gradient.ravel(), hessian.ravel()]
    )


def squared_hinge_loss(
    points: np.ndarray, targets: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the one-vs-rest squared hinge loss, gradient and Hessian (Keerthi and DeCoste, 2005)."""
    design_matrix = _with_intercept(points)
    signs = np.where(targets, 1, -1)
    slack = np.maximum(1 - signs * (design_matrix @ coefficients.T), 0)
    gradient = -2 * (signs * slack).T @ design_matrix
    hessian = np.zeros(coefficients.shape * 2)
    for tier, tier_slack in enumerate(slack.T):
        support_vectors = design_matrix[tier_slack > 0]
        hessian[tier, :, tier] = 2 * (support_vectors.T @ support_vectors)
    return np.concatenate([[(slack**2).sum()], gradient.ravel(), hessian.ravel()])


def _with_intercept(points: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(points)), points])
