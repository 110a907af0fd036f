"""Expressions on small square matrices, stored in row-major order as an ``array<double>``.

These functions take column names and are used by jobs that fit one model per key. *Moments* are the sums of
``[x, y] [x, y]^T`` over a set of rows. A *step map* is an affine transform that applies updates to the state ``[b, 1]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_step_map(
    moments: str, n_rows: str, width: int, learning_rate: Column | float
) -> Column:
    """Build the step map for ``b -= learning_rate * mean(g)`` over the rows aggregated in ``moments``."""
    size = width + 1
    identity = F.expr(
        f"transform(`{moments}`, (total, cell) -> IF(cell DIV {size} = cell % {size}, 1D, 0D))"
    )
    gradient = F.expr(f"""transform(`{moments}`, (total, cell) -> CASE
            WHEN cell DIV {size} = {width} THEN 0D
            WHEN cell % {size} = {width} THEN -2 * total / `{n_rows}`
            ELSE 2 * total / `{n_rows}`
        END)""")
    return F.zip_with(identity, gradient, lambda eye, grad: eye - grad * learning_rate)


def apply_step_map(
    step_map: str, state: str, length: int, iterations: int = 1
) -> Column:
    """Apply a step map ``iterations`` times to a state vector of ``length`` elements."""
    size = length + 1
    elements = ", ".join(
        "".join(f"`{step_map}`[{row * size + i}] * z[{i}] + " for i in range(length))
        + f"`{step_map}`[{row * size + length}]"
        for row in range(length)
    )
    initial_state = f"CAST(`{state}` AS ARRAY<DOUBLE>)"
    return F.expr(
        f"aggregate(array_repeat(0, {iterations}), {initial_state}, (z, turn) -> array({elements}))"
    )


def quadratic_form(matrix: str, vector: str, width: int, last: float) -> Column:
    """Compute ``z @ matrix @ z``, where ``z`` is the ``width``-element vector with ``last`` appended."""
    z = [f"`{vector}`[{i}]" for i in range(width)] + [f"{float(last)!r}D"]
    indices = range(width + 1)
    return F.expr(
        " + ".join(
            f"{z[i]} * `{matrix}`[{i * len(z) + j}] * {z[j]}"
            for i in indices
            for j in indices
        )
    )


def mean_squared_error(moments: str, n_rows: str, weights: str, width: int) -> Column:
    """Compute the mean of ``(x @ b - y)^2`` over the rows aggregated in ``moments``."""
    return F.abs(quadratic_form(moments, weights, width, last=-1)) / F.col(n_rows)


def elementwise_sum(vector: str, length: int) -> Column:
    """Aggregate short vectors by element-wise sum, ignoring null vectors."""
    return F.expr(
        "array(" + ", ".join(f"sum(`{vector}`[{i}])" for i in range(length)) + ")"
    )
