"""Small linear models, fitted on a bounded sample."""

import numpy as np


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM to labels of -1 or +1 and return its weights and bias.

    Minimizes the squared hinge loss using Newton's method in the primal (Chapelle, 2007).
    """
    x, labels = np.column_stack(
        [features, np.ones(len(features), np.float32)]
    ), labels.astype(np.float32)
    l2_penalty = np.append(np.ones(features.shape[1]), 1e-2) / (2 * cost)

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (x @ weights.astype(np.float32)), 0)

    def loss(weights: np.ndarray) -> float:
        return np.sum(hinge_losses(weights) ** 2) + l2_penalty @ weights**2

    weights = np.zeros(len(l2_penalty))
    for _ in range(30):
        is_support = hinge_losses(weights) > 0
        x_support = x[is_support]
        previous_loss = loss(weights)
        step = (
            np.linalg.solve(
                x_support.T @ x_support + np.diag(l2_penalty),
                x_support.T @ labels[is_support],
            )
            - weights
        )
        weights = min((weights + step / 2**halvings for halvings in range(4)), key=loss)
        if loss(weights) > 0.999 * previous_loss:
            break
    return weights[:-1], float(weights[-1])


def fit_platt_scaling(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Fit weights that map feature rows to log odds, using logistic regression on smoothed labels (Platt, 1999)."""
    x = np.vstack([negatives, positives])
    targets = np.repeat(
        [1 / (len(negatives) + 2), 1 - 1 / (len(positives) + 2)],
        [len(negatives), len(positives)],
    )
    weights = np.zeros(x.shape[1])
    l2_penalty = np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        probabilities = logistic(x @ weights)
        hessian = (
            x.T @ (x * (probabilities * (1 - probabilities))[:, None]) + l2_penalty
        )
        weights -= np.linalg.solve(
            hessian, x.T @ (probabilities - targets) + l2_penalty @ weights
        )
    return weights
