"""Probability calibration for raw classifier scores."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_odds(probability: float) -> float:
    return np.log(probability / (1 - probability))


def fit_sigmoid(
    scores: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit Platt scaling with Newton's method. Return one slope per score column, then the intercept.

    Weak L2 regularization towards the ``prior`` keeps the coefficients finite when the classes are
    perfectly separable, and makes the result equal the prior when the input is empty.
    """
    design = np.column_stack([scores, np.ones(len(scores))])
    reg_param = 0.1

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        log_loss = np.sum(weights * (np.logaddexp(0, logits) - labels * logits))
        return log_loss + reg_param / 2 * np.sum((coefficients - prior) ** 2)

    coefficients = prior.astype(float)
    for _ in range(50):
        probs = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (probs - labels)) + reg_param * (
            coefficients - prior
        )
        hessian = (design.T * (weights * probs * (1 - probs))) @ design
        step = np.linalg.solve(hessian + reg_param * np.eye(len(prior)), gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients
