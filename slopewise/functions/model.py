"""Per-example expressions for the linear model and its squared-error loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from slopewise.functions import vectors
from slopewise.functions.numbers import ColumnOrName, as_column, vector_literal
from slopewise.optimizers import DEFAULT_EPSILON

#: Dot products with up to this many features are unrolled so they can use Spark code generation.
MAX_UNROLLED_FEATURES = 64


def prediction(features: str, weights: Sequence[float]) -> Column:
    """Compute ``x @ b`` with fixed weights, summing left to right. A length mismatch or null element yields null."""
    if len(weights) > MAX_UNROLLED_FEATURES:
        return vectors.dot(features, vector_literal(weights))
    terms = " + ".join(
        f"`{features}`[{i}] * double('{float(w)!r}')" for i, w in enumerate(weights)
    )
    return F.expr(
        f"CASE WHEN array_size(`{features}`) = {len(weights)} THEN {terms} END"
    )


def predict_with_row_weights(features: str, weights: str, width: int) -> Column:
    """Compute ``x @ b`` with per-row weights. Each array must be null or have ``width`` elements."""
    if width > MAX_UNROLLED_FEATURES:
        return vectors.dot(features, weights)
    return F.expr(
        " + ".join(f"`{features}`[{i}] * `{weights}`[{i}]" for i in range(width))
    )


def gradient(features: ColumnOrName, residual: ColumnOrName) -> Column:
    """Compute the squared-error gradient ``x * (2 * residual)``, where the residual is ``x @ b - y``."""
    return vectors.scale(features, 2 * as_column(residual))


def normalized_rate(
    squared_norm: ColumnOrName, learning_rate: float, epsilon: float = DEFAULT_EPSILON
) -> Column:
    """Compute the normalized optimizer's step size from the squared gradient norm."""
    return learning_rate * (1 / F.sqrt(as_column(squared_norm) + epsilon))
