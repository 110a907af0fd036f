"""Partial pooling: per-key models regularized towards a shared model."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions import vectors
from slopewise.functions.matrices import (
    elementwise_sum,
    mean_squared_error,
    mean_step_map,
)
from slopewise.functions.numbers import vector_literal
from slopewise.operators.convergence import run_conjugate_gradient
from slopewise.operators.per_key import apply_epochs
from slopewise.plans.moments import Moments, collect_moments, aggregate_moments
from slopewise.storage.folders import materialize
from slopewise.training_set import TrainingSet

#: Enough epochs for ill-conditioned keys to converge. Repeated squaring keeps this cheap.
ADAPTATION_EPOCHS = 2**24
#: Bounds on the prior strength: the shared model's weight in per-key training, measured in rows.
MIN_PRIOR_ROWS = 1e-6
MAX_PRIOR_ROWS = 100.0


class PooledModels(NamedTuple):
    """The shared weights and a DataFrame of per-key models with the key, ``n_rows`` and ``weights``."""

    shared: np.ndarray
    models: DataFrame


def fit_pooled(training: TrainingSet, key: str) -> PooledModels | None:
    """Train a shared model and adapt it to each key. Return None if there are no examples.

    Each key runs batch gradient descent from the shared weights on its own rows plus a few *prior rows*,
    pseudo-observations with the table's average moments. Small keys therefore stay close to the shared model, while
    large keys fit their own data. Null keys contribute only to the shared model. All models reuse one aggregation.
    """
    width = training.width
    sums = materialize(aggregate_moments(training.rows, width, [key]))
    total = sums.agg(
        F.sum("n_rows").alias("n_rows"),
        elementwise_sum("moments", (width + 1) ** 2).alias("moments"),
    )
    global_moments = collect_moments(total, width).get(())
    if global_moments is None:
        return None
    shared_weights = run_conjugate_gradient(global_moments).weights[-1]
    key_sums = sums.where(F.isnotnull(key))
    models = _adapt_shared_model(
        key_sums,
        global_moments,
        shared_weights,
        _estimate_prior_rows(key_sums, global_moments, shared_weights),
    )
    return PooledModels(shared_weights, models.select(key, "n_rows", "weights"))


def _adapt_shared_model(
    key_sums: DataFrame,
    global_moments: Moments,
    shared_weights: np.ndarray,
    prior_rows: float,
) -> DataFrame:
    width = global_moments.width
    prior = vector_literal(
        (global_moments.sums * prior_rows / global_moments.n_rows).ravel()
    )
    # The trace bounds the largest eigenvalue, so half its inverse is a stable learning rate for every key.
    trace = " + ".join(f"blend[{i * (width + 2)}]" for i in range(width))
    return (
        key_sums.withColumns(
            {
                "blend": vectors.add("moments", prior),
                "mass": F.col("n_rows") + prior_rows,
            }
        )
        .withColumn("rate", F.expr(f"zeroifnull(try_divide(mass / 2, {trace}))"))
        .withColumn("step_map", mean_step_map("blend", "mass", width, F.col("rate")))
        .withColumn("weights", vector_literal(shared_weights))
        .withColumn(
            "weights", apply_epochs("step_map", "weights", width, ADAPTATION_EPOCHS)
        )
    )


def _estimate_prior_rows(
    key_sums: DataFrame, global_moments: Moments, shared_weights: np.ndarray
) -> float:
    """Estimate the prior strength, in rows, from the ratio of within-key to between-key variance."""
    width = global_moments.width
    unpooled = _adapt_shared_model(
        key_sums.where(f"n_rows > {width}"),
        global_moments,
        shared_weights,
        MIN_PRIOR_ROWS,
    )
    squared_error = mean_squared_error("moments", "n_rows", "weights", width) * F.col(
        "n_rows"
    )
    (within_variance,) = unpooled.agg(
        F.sum(squared_error) / F.sum(F.col("n_rows") - width)
    ).first()
    if within_variance is None:
        return float(width)
    between_variance = float(global_moments.mse(shared_weights)) - within_variance
    prior_rows = (
        width * within_variance / between_variance
        if between_variance > 0
        else MAX_PRIOR_ROWS
    )
    return min(max(prior_rows, MIN_PRIOR_ROWS), MAX_PRIOR_ROWS)
