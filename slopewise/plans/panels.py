"""Compute step maps for consecutive per-row updates, vectorized over many short panels of rows.

With momentum ``m`` and learning rate ``lr``, the weights after ``t`` rows of a panel are::

    b[t] = b[0] - m a[t] u[0] - 2 lr sum(a[t - j] r[j] x[j])     over j < t,     a[k] = 1 + m + ... + m^(k-1)

so the residuals ``r[t] = x[t] @ b[t] - y[t]`` satisfy a triangular system whose right-hand side is linear in
the panel's initial state ``[b, u, 1]``. Solving it gives every residual, and from them the final state, as a
function of that unknown initial state. Plain SGD is the case ``m = 0``.
"""

from __future__ import annotations

import numpy as np

MIN_PANEL_ROWS = 16
MAX_PANEL_ROWS = 256
#: Approximate memory budget for the step maps of panels that are solved together.
MAX_SOLVE_BYTES = 8 << 20


def panel_length(width: int) -> int:
    """Return the number of rows in a full panel."""
    return max(MIN_PANEL_ROWS, min(width, MAX_PANEL_ROWS))


def rows_per_solve(width: int, map_size: int) -> int:
    """Return the row count per solve: as many full panels as fit in ``MAX_SOLVE_BYTES``, and at least one."""
    return panel_length(width) * max(1, MAX_SOLVE_BYTES // (8 * map_size**2))


class Panels:
    """Segments of examples, each split into equal-length, zero-padded panels."""

    def __init__(self, examples: np.ndarray, starts: np.ndarray) -> None:
        self.width = examples.shape[1] - 1
        self.stretch_lengths = lengths = np.diff(starts, append=len(examples))
        self.length = min(int(lengths.max()), panel_length(self.width))
        panel_counts = -(-lengths // self.length)
        self.first_panels = np.cumsum(panel_counts) - panel_counts
        padded_indices = np.arange(len(examples)) + np.repeat(
            self.first_panels * self.length - starts, lengths
        )
        padded = np.zeros((panel_counts.sum() * self.length, self.width + 1))
        padded[padded_indices] = examples
        padded = padded.reshape(-1, self.length, self.width + 1)
        self._x = np.ascontiguousarray(padded[..., :-1])
        self._y = padded[..., -1:]
        self._filled = np.bincount(padded_indices // self.length)
        with np.errstate(all="ignore"):
            self._overlaps = self._x @ self._x.mT.copy()

    def solve(
        self, learning_rate: float, momentum: float, velocity: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each panel's step map, and its residuals as rows of coefficients on the initial state.

        The state is ``[b, u, 1]`` if ``velocity`` is set and ``[b, 1]`` otherwise.
        """
        x = self._x
        width = self.width
        row_indices = np.arange(self.length)
        decay = momentum ** np.arange(self.length + 1)
        decay_sums = np.concatenate([[0.0], np.cumsum(decay[:-1])])
        step_scale = 2 * learning_rate
        steps_left = np.maximum(self._filled[:, None] - row_indices, 0)

        with np.errstate(all="ignore"):
            velocity_terms = (
                [x * (-momentum * decay_sums[row_indices, None])] if velocity else []
            )
            residuals = np.concatenate([x, *velocity_terms, -self._y], axis=-1)
            coupling = self._overlaps * (
                step_scale
                * decay_sums[np.maximum(row_indices[:, None] - row_indices, 0)]
            )
            for t in range(1, self.length):
                residuals[:, t : t + 1] -= coupling[:, t : t + 1, :t] @ residuals[:, :t]

            maps = np.tile(np.eye(residuals.shape[-1]), (len(x), 1, 1))
            maps[:, :width] -= (
                x * (step_scale * decay_sums[steps_left, None])
            ).mT @ residuals
            if velocity:
                b = np.arange(width)
                u = np.arange(width, 2 * width)
                maps[:, b, u] -= momentum * decay_sums[self._filled, None]
                maps[:, u, u] = decay[self._filled, None]
                maps[:, width:-1] += (
                    x * (step_scale * decay[steps_left - 1, None])
                ).mT @ residuals
        return maps, residuals
