"""Limited-memory BFGS for smooth convex objectives where each evaluation is a Spark job."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np

HISTORY = 20
# Allow tiny loss increases: near the optimum, loss differences are smaller than the summation rounding error.
_LOSS_TOLERANCE = 1e-12


class OptimizationResult(NamedTuple):
    """The final point, number of objective evaluations and convergence status."""

    point: np.ndarray
    n_evaluations: int
    converged: bool


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    hessian_diag: np.ndarray,
    tolerance: float,
    max_evaluations: int,
    change_basis: Callable[[list[np.ndarray]], list[np.ndarray]] = list,
) -> OptimizationResult:
    """Run L-BFGS until the gradient norm is within ``tolerance`` or ``max_evaluations`` is reached.

    ``hessian_diag`` estimates the Hessian's diagonal. Before each step, ``change_basis`` receives all vectors in the
    optimizer state. It may return them in another orthonormal basis, which the objective must then use as well.
    """
    point, history = start, deque(maxlen=HISTORY)
    loss, gradient = loss_and_gradient(point)
    n_evaluations, step_size = 1, 1.0
    while np.linalg.norm(gradient) > tolerance and n_evaluations < max_evaluations:
        point, gradient, *flat_history = change_basis(
            [point, gradient, *chain.from_iterable(history)]
        )
        history = deque(zip(flat_history[::2], flat_history[1::2]), HISTORY)
        step = -step_size * _apply_inverse_hessian(gradient, history, hessian_diag)
        new_loss, new_gradient = loss_and_gradient(point + step)
        n_evaluations += 1
        if new_loss > loss + _LOSS_TOLERANCE:
            step_size /= 2
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    return OptimizationResult(
        point, n_evaluations, bool(np.linalg.norm(gradient) <= tolerance)
    )


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, hessian_diag: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    vector = vector / hessian_diag
    if history:
        step, grad_diff = history[-1]
        vector *= step @ grad_diff / (grad_diff @ (grad_diff / hessian_diag))
    for step, grad_diff in history:
        vector += step * (alphas.pop() - grad_diff @ vector / (step @ grad_diff))
    return vector
