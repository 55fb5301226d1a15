"""L-BFGS (Nocedal, 1980), implemented as a generator so many models can share each data pass."""

from collections import deque
from collections.abc import Generator

import numpy as np

_HISTORY_SIZE = 6

# Armijo condition: halve the step until the loss drops by this fraction of the predicted decrease.
_SUFFICIENT_DECREASE = 1e-4
_MAX_HALVINGS = 10

# Approximate number of model-sized vectors the optimizer holds, including line search candidates.
VECTORS_HELD = 2 * _HISTORY_SIZE + 9

LossAndGradient = tuple[float, np.ndarray]
Search = Generator[list[np.ndarray], list[LossAndGradient], np.ndarray]


def inner(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product on the calling thread, avoiding per-call BLAS thread pool overhead."""
    return np.einsum("i,i", a, b)


def _lbfgs_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction from the curvature history using the two-loop recursion."""
    if not history:
        return -grad / max(inner(grad, grad) ** 0.5, 1)
    direction, alphas = -grad, []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(inner(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / inner(grad_diff, grad_diff)
    for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - inner(grad_diff, direction) / curvature) * step
    return direction


def minimise(
    weights: np.ndarray, max_passes: int, tolerance: float, patience: int, n_trials: int
) -> Search:
    """Yield candidate weights, receive their losses and gradients, and return the best weights.

    The full step is usually accepted, so it is evaluated alone first. If it is rejected, the next
    pass evaluates ``n_trials`` successively halved steps and takes the longest acceptable one,
    matching a sequential backtracking line search. Stops early when the relative improvement over
    ``patience`` steps falls below ``tolerance``, or when no step reduces the loss.
    """
    ((loss, grad),) = yield [weights]
    losses = [loss]
    history = deque(maxlen=_HISTORY_SIZE)
    direction, halvings = _lbfgs_direction(grad, history), range(1)
    for _ in range(max_passes - 1):
        evaluations = yield [
            weights + direction / 2**n_halvings for n_halvings in halvings
        ]
        armijo_term = _SUFFICIENT_DECREASE * inner(grad, direction)
        for n_halvings, (loss, new_grad) in zip(halvings, evaluations):
            if loss <= losses[-1] + armijo_term / 2**n_halvings:
                break
        else:
            if not (halvings := range(_MAX_HALVINGS + 1)[halvings.stop :][:n_trials]):
                break
            continue
        step = direction / 2**n_halvings
        grad_diff = new_grad - grad
        if (curvature := inner(step, grad_diff)) > 0:
            history.append((step, grad_diff, curvature))
        weights, grad, losses = weights + step, new_grad, [*losses[-patience:], loss]
        if len(losses) > patience and loss >= losses[0] * (1 - tolerance):
            break
        direction, halvings = _lbfgs_direction(grad, history), range(1)
    return weights
