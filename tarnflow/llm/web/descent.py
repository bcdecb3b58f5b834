"""Minimize a smooth convex loss with few evaluations, since each one runs a Spark job."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Return the L-BFGS direction by two-loop recursion over past steps and gradient differences."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Run L-BFGS on a positive, strongly convex loss.

    Stop when the predicted decrease from the next step is at most ``tolerance`` times the loss.
    """
    history: deque[tuple[np.ndarray, ...]] = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    while gradient.any():
        step = _compute_search_direction(gradient, history)
        if history and -(step @ gradient) <= tolerance * loss:
            break
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            step @ gradient
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
