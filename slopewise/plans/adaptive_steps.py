"""Per-row updates over a bounded batch of examples, for optimizers that do not use precomputed step maps.

Near a zero residual the normalized update amplifies rounding errors. Operations therefore run in a fixed
order, with left-to-right summation, so results are bitwise identical across machines and partitionings.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import sqrt
from operator import mul

import numpy as np

from slopewise.optimizers import Adagrad, Adaptive, SerialSgd

#: Window limits per fixed-point iteration: minimum rows and maximum state values. The minimum takes precedence.
_MIN_WINDOW_ROWS = 32
_WINDOW_CELLS = 4_096


def apply_row_updates(
    optimizer: Adaptive | SerialSgd, state: list[float], examples: np.ndarray
) -> list[float]:
    """Apply one update per ``[x, y]`` row of ``examples`` and return the final state."""
    if isinstance(optimizer, SerialSgd):
        return _apply_sgd_steps(optimizer.learning_rate, state, examples)
    if isinstance(optimizer, Adagrad):
        return _solve_by_fixed_point(
            partial(_adagrad_deltas, optimizer), state, examples
        )
    if len(state) == 2:
        return _apply_normalized_steps_2d(optimizer, state, examples)
    return _solve_by_fixed_point(
        partial(_normalized_deltas, optimizer), state, examples
    )


def _solve_by_fixed_point(
    delta_fn: Callable[..., np.ndarray], state: list[float], examples: np.ndarray
) -> list[float]:
    """Apply the row updates by vectorized fixed-point iteration, matching a sequential loop bit for bit.

    Estimate the states over a window of rows, evaluate each row's delta at its estimated state, and take the
    cumulative sum. The result is exact up to and including its first mismatch with the estimate, and improves
    the estimate after that. Each iteration therefore finalizes at least one row, and typically dozens to hundreds.
    """
    x = np.ascontiguousarray(examples[:, :-1].T)
    y = examples[:, -1]
    states = np.empty((len(state), len(y) + 1))
    states[:, 0] = state
    n_converged = 0
    n_estimated = 0
    window = _MIN_WINDOW_ROWS
    with np.errstate(all="ignore"):
        while n_converged < len(y):
            end = min(len(y), max(n_estimated, n_converged + window))
            states[:, n_estimated + 1 : end + 1] = states[:, n_estimated, None]
            deltas = delta_fn(
                x[:, n_converged:end], y[n_converged:end], states[:, n_converged:end]
            )
            deltas[:, 0] += states[:, n_converged]
            estimate, result = states[:, n_converged + 1 : end + 1], deltas.cumsum(
                axis=1
            )
            mismatches = (estimate.view(np.int64) != result.view(np.int64)).any(axis=0)
            n_newly_converged = (
                int(mismatches.argmax()) + 1 if mismatches.any() else len(mismatches)
            )
            estimate[:] = result
            n_converged, n_estimated = n_converged + n_newly_converged, end
            window = max(
                _MIN_WINDOW_ROWS,
                min(
                    window * 7 // 8 + 2 * n_newly_converged, _WINDOW_CELLS // len(state)
                ),
            )
    return states[:, -1].tolist()


def _sequential_sum(terms: np.ndarray) -> np.ndarray:
    """Sum over the first axis in order. Uses ``cumsum`` because ``sum`` may reassociate the terms."""
    return terms.cumsum(axis=0)[-1]


def _compute_gradients(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x * (2.0 * (_sequential_sum(x * weights) - y))


def _normalized_deltas(
    optimizer: Adaptive, x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    g = _compute_gradients(x, y, weights)
    return g * (
        -optimizer.learning_rate
        * (1.0 / np.sqrt(_sequential_sum(g * g) + optimizer.epsilon))
    )


def _adagrad_deltas(
    optimizer: Adaptive, x: np.ndarray, y: np.ndarray, states: np.ndarray
) -> np.ndarray:
    g = _compute_gradients(x, y, states[: len(x)])
    g_squared = g * g
    weight_deltas = (
        -optimizer.learning_rate
        * g
        / np.sqrt(states[len(x) :] + g_squared + optimizer.epsilon)
    )
    return np.concatenate([weight_deltas, g_squared])


def _apply_normalized_steps_2d(
    optimizer: Adaptive, weights: list[float], examples: np.ndarray
) -> list[float]:
    """Apply normalized updates in a plain loop, which is faster than ``_solve_by_fixed_point`` for two features."""
    (b1, b2), learning_rate, epsilon = (
        weights,
        optimizer.learning_rate,
        optimizer.epsilon,
    )
    for x1, x2, label in zip(*examples.T.tolist()):
        dloss = 2.0 * (x1 * b1 + x2 * b2 - label)
        g1, g2 = x1 * dloss, x2 * dloss
        step_size = learning_rate * (1.0 / sqrt(g1 * g1 + g2 * g2 + epsilon))
        b1, b2 = b1 - g1 * step_size, b2 - g2 * step_size
    return [b1, b2]


def _apply_sgd_steps(
    learning_rate: float, weights: list[float], examples: np.ndarray
) -> list[float]:
    for *x, label in examples.tolist():
        dloss = 2.0 * (sum(map(mul, x, weights)) - label)
        weights = [
            weight - learning_rate * (feature * dloss)
            for weight, feature in zip(weights, x)
        ]
    return weights
