"""L-BFGS optimiser for fitting small convex models on bounded samples."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_RELATIVE_TOLERANCE = 1e-7


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run up to ``max_iter`` L-BFGS iterations from ``x0``. ``objective`` must return its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        direction = _descent_direction(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            step = step_size * direction
            new_value, new_gradient = objective(x + step)
            if new_value <= value + _SUFFICIENT_DECREASE * dot(gradient, step):
                break
        else:
            return x
        grad_diff = new_gradient - gradient
        if (curvature := dot(step, grad_diff)) > 0:
            history.append((step, grad_diff, curvature))
        converged = value - new_value <= _RELATIVE_TOLERANCE * max(abs(value), 1.0)
        x = x + step
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return x


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose rounding depends on the thread count."""
    return float(np.einsum("i,i", a, b))


def _descent_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    if not history:
        return -gradient / max(dot(gradient, gradient) ** 0.5, 1.0)
    direction, alphas = -gradient, []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / dot(grad_diff, grad_diff)
    for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - dot(grad_diff, direction) / curvature) * step
    return direction
