"""Batched L-BFGS for independent convex problems whose objectives are evaluated together."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10

# Takes one point per column and returns each column's objective value and gradient.
Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def minimise_columns(
    objective: Objective,
    point: np.ndarray,
    preconditioner: np.ndarray,
    groups: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the objective from each column of `point`, using a diagonal `preconditioner`.

    A group of columns has converged when the expected relative decrease in its total loss is at
    most `tolerance`. Stops when all `groups` have converged or after `max_steps`, and returns the
    final point and a convergence flag per group. A column whose step is rejected keeps its position
    and halves its next step size, so no evaluation is spent solely on a line search.
    """
    loss, grad = objective(point)
    history: deque[tuple[np.ndarray, ...]] = deque(maxlen=_HISTORY_SIZE)
    step_size = np.ones_like(loss)
    hessian_scale = np.ones_like(loss)
    for iteration in range(max_steps + 1):
        direction, alphas = grad.copy(), []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(_columnwise_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        direction *= preconditioner * hessian_scale
        for step, grad_diff, curvature in history:
            direction += step * (
                alphas.pop() - _columnwise_dot(grad_diff, direction) / curvature
            )

        excess_decrease = _columnwise_dot(grad, direction) / 2 - tolerance * loss
        converged = (np.bincount(groups, excess_decrease) <= 0) & bool(history)
        if converged.all() or iteration == max_steps:
            break

        step = -step_size * direction
        new_loss, new_grad = objective(point + step)
        grad_diff = new_grad - grad
        # A converged column's curvature is only noise, so ignore updates where it is not positive.
        curvature = _columnwise_dot(step, grad_diff)
        history.append((step, grad_diff, np.where(curvature > 0, curvature, np.inf)))
        np.divide(
            curvature,
            _columnwise_dot(grad_diff * preconditioner, grad_diff),
            out=hessian_scale,
            where=curvature > 0,
        )

        accepted = new_loss <= loss
        point = point + accepted * step
        step_size = np.where(accepted, 1.0, step_size / 2)
        loss = np.where(accepted, new_loss, loss)
        grad = np.where(accepted, new_grad, grad)
    return point, converged


def _columnwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", a, b)
