"""Full-batch gradient descent with a stopping criterion. Epochs use precomputed moments and never scan the data."""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np

from slopewise.optimizers import Batch
from slopewise.plans.moments import Moments

logger = logging.getLogger(__name__)


class ConvergenceResult(NamedTuple):
    """The final weights, the number of epochs run, and whether the gradient tolerance was met."""

    weights: np.ndarray
    epochs: int
    converged: bool


class Path(NamedTuple):
    """The initial weights followed by the weights after each epoch, and whether the gradient tolerance was met."""

    weights: np.ndarray
    converged: bool


def descend_until_converged(
    moments: Moments, optimizer: Batch, tolerance: float
) -> ConvergenceResult:
    """Run gradient descent from zero weights.

    Stops when the gradient norm falls to ``tolerance`` times its initial value, or after ``optimizer.epochs`` epochs.
    """
    weights = np.zeros(moments.width)
    gradient = moments.gradient(weights)
    with np.errstate(all="ignore"):
        threshold = tolerance * np.linalg.norm(gradient)
        for epoch in range(1, optimizer.epochs + 1):
            weights = weights - optimizer.learning_rate * gradient
            gradient = moments.gradient(weights)
            if np.linalg.norm(gradient) <= threshold:
                return ConvergenceResult(weights, epoch, True)
    return ConvergenceResult(weights, optimizer.epochs, False)


def run_conjugate_gradient(
    moments: Moments, tolerance: float = 1e-9, max_epochs: int = 20_000
) -> Path:
    """Run conjugate gradient with diagonal preconditioning, which needs no learning rate.

    This is equivalent to momentum descent on equally scaled features, with the optimal step size and momentum
    in every epoch. The number of epochs grows only with the square root of the condition number. Stops when the
    gradient norm falls to ``tolerance`` times its initial value, and logs a warning if it does not converge.
    """
    gram = moments.gram
    scale = np.where(np.diag(gram) > 0, np.diag(gram), 1.0)
    iterates = [np.zeros(moments.width)]
    gradient = moments.gradient(iterates[0])
    direction = gradient / scale
    squared_norm = gradient @ direction
    threshold = tolerance**2 * squared_norm
    while squared_norm > threshold and len(iterates) <= max_epochs:
        hessian_product = 2 * gram @ direction
        curvature = direction @ hessian_product
        if not 0 < curvature < np.inf:
            break
        step_size = squared_norm / curvature
        iterates.append(iterates[-1] - step_size * direction)
        gradient = gradient - step_size * hessian_product
        squared_norm, prev_squared_norm = gradient @ (gradient / scale), squared_norm
        direction = gradient / scale + squared_norm / prev_squared_norm * direction
    if not (converged := bool(squared_norm <= threshold < np.inf)):
        logger.warning(
            "the descent stopped after %d epochs without converging", len(iterates) - 1
        )
    return Path(np.array(iterates), converged)
