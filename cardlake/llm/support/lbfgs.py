"""Limited-memory BFGS (Nocedal, 1980) for fitting small convex models on a sample."""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-6,
    max_steps: int = 500,
) -> np.ndarray:
    """Minimize ``objective`` from ``x0``, stopping when a step reduces the loss by less than ``tolerance``.

    ``objective`` must return the loss and its gradient.
    """
    x = x0
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(x + step)
        while new_loss > loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(x + step)
        if loss - new_loss < tolerance:
            return x + step
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient
    warnings.warn(
        f"the fit has not converged after {max_steps} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply ``gradient`` by the approximate inverse Hessian, using the two-loop recursion over ``history``."""
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        result *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        result += step * (alphas.pop() - grad_delta @ result / (step @ grad_delta))
    return result
