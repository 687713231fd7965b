"""Fit small linear models on a bounded sample. Only inference runs on the full corpus."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 30


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities along the last axis."""
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an L2-regularised logistic regression to soft labels. Return weights (one column per class) and biases."""
    shape = (features.shape[1] + 1, targets.shape[1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params.reshape(shape)
        probs = softmax(features @ weights[1:].astype(features.dtype) + weights[0])
        errors = probs - targets
        gradient = np.vstack(
            [errors.sum(axis=0), (errors.T.astype(features.dtype) @ features).T]
        )
        loss = -(targets * np.log(probs + 1e-300)).sum()
        return (
            loss + l2_penalty / 2 * params @ params,
            gradient.ravel() + l2_penalty * params,
        )

    coefficients = (
        minimise(objective, np.zeros(shape).ravel()).reshape(shape).astype(np.float32)
    )
    return coefficients[1:], coefficients[0]


def minimise(
    objective: Objective,
    params: np.ndarray,
    max_iter: int = 80,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Find the minimiser of a smooth convex function with L-BFGS. ``objective`` returns its value and gradient."""
    value, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * (step @ gradient):
                break
            step /= 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        params = params + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
