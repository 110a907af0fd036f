"""Diagnostics for training data and fitted models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.model import predict_with_row_weights
from slopewise.jobs._columns import split_pair
from slopewise.jobs._settings import BATCH, HIGH_RATE_BATCH, SGD
from slopewise.operators import evaluation
from slopewise.operators.fitting import fit_final_weights
from slopewise.operators.sampling import UNSAMPLED, compute_sampled_moments
from slopewise.operators.selection import backtest_daily
from slopewise.plans.execution import run_concurrently, create_small_df
from slopewise.plans.moments import Moments, collect_moments
from slopewise.sources.training_sets import (
    load_flat_set,
    load_flat_set_with_source,
    load_vector_set,
    load_wide_set,
)

#: Relative tolerances below which an error, eigenvalue or determinant is treated as numerical noise.
ERROR_TOLERANCE = 1e-12
EIGENVALUE_TOLERANCE = 1e-9
DETERMINANT_TOLERANCE = 1e-9


def least_squares_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact least-squares weights for the examples with those from full-batch gradient descent."""
    training = load_vector_set(spark, data_dir)
    rows = []
    if moments := training.moments():
        optimal_weights = moments.optimum()
        trained_weights = fit_final_weights(training, BATCH)
        optimal_mse, trained_mse = evaluation.mean_squared_errors(
            training, [optimal_weights, trained_weights]
        )
        optimal_mse = (
            0.0
            if optimal_mse < ERROR_TOLERANCE * moments.label_square
            else min(optimal_mse, trained_mse)
        )
        rows = [
            (i + 1, optimal_weights[i], trained_weights[i], optimal_mse, trained_mse)
            for i in range(training.width)
        ]
    return create_small_df(
        spark,
        rows,
        "feature_no int, optimal_weight double, trained_weight double, optimal_mse double, trained_mse double",
    )


def loss_surface(
    spark: SparkSession, data_dir: str, steps: int = 60, steps_per_unit: int = 20
) -> DataFrame:
    """Evaluate the MSE and mean gradient of the observations over a square grid of weights."""
    training = load_flat_set(spark, data_dir)
    rows = []
    if moments := training.moments():
        grid = list(product(range(steps + 1), repeat=2))
        weights = np.array(grid) / steps_per_unit
        errors = evaluation.mean_squared_errors(training, weights)
        gradients = moments.gradient(weights)
        rows = [
            (*point, mse, *gradient)
            for point, mse, gradient in zip(grid, errors, gradients, strict=True)
        ]
    return create_small_df(
        spark,
        rows,
        "grid_1 int, grid_2 int, mse double, gradient_1 double, gradient_2 double",
    )


def stable_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum stable learning rates and the condition number for the examples.

    Full-batch gradient descent diverges above ``batch_rate_limit``. Above ``row_rate_limit``, the update for the
    example with the largest norm amplifies the error.
    """
    training = load_vector_set(spark, data_dir)
    max_squared_norm_df = training.rows.agg(
        F.max(predict_with_row_weights("features", "features", training.width))
    )
    moments, (max_squared_norm,) = run_concurrently(
        spark, [training.moments, max_squared_norm_df.first]
    )
    rows = []
    if moments:
        eigen_min, eigen_max = moments.eigenvalues()[[0, -1]]
        eigen_min = 0.0 if eigen_min < EIGENVALUE_TOLERANCE * eigen_max else eigen_min
        limits = (_safe_divide(1, eigen_max), _safe_divide(1, max_squared_norm))
        rows.append(
            (
                moments.n_rows,
                eigen_max,
                eigen_min,
                _safe_divide(eigen_max, eigen_min),
                *limits,
            )
        )
    return create_small_df(
        spark,
        rows,
        "n_rows bigint, eigen_max double, eigen_min double, condition_number double, batch_rate_limit double, "
        "row_rate_limit double",
    )


def stable_rate_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning rate above which full-batch gradient descent diverges on the wide examples."""
    rows = []
    if moments := load_wide_set(spark, data_dir).moments():
        eigen_max = moments.eigenvalues()[-1]
        rows.append((moments.n_rows, eigen_max, _safe_divide(1, eigen_max)))
    return create_small_df(
        spark, rows, "n_rows bigint, eigen_max double, batch_rate_limit double"
    )


def bootstrap_weight_errors(
    spark: SparkSession, data_dir: str, replicates: int = 200
) -> DataFrame:
    """Compute the least-squares weights for the observations, with standard errors from a Poisson bootstrap.

    Replicates without a unique solution are dropped. If the full table has no unique solution, the result is empty.
    """
    training = load_flat_set(spark, data_dir)
    replicate_moments = collect_moments(
        compute_sampled_moments(training, replicates, fraction=1.0), training.width
    )
    optima = {
        replicate_id: moments.optimum()
        for (replicate_id,), moments in replicate_moments.items()
        if _is_full_rank(moments)
    }
    rows = []
    if UNSAMPLED in optima:
        weights = optima.pop(UNSAMPLED)
        std_errors = (
            np.std(list(optima.values()), axis=0, ddof=1)
            if len(optima) > 1
            else [None] * training.width
        )
        rows = [(i + 1, weights[i], std_errors[i]) for i in range(training.width)]
    return create_small_df(
        spark, rows, "feature_no int, weight double, std_error double"
    )


def largest_residuals(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Train on the examples with SGD and return those with the largest residuals."""
    training = load_vector_set(spark, data_dir)
    return evaluation.largest_residuals(
        training, fit_final_weights(training, SGD), count
    )


def residual_quantiles(
    spark: SparkSession,
    data_dir: str,
    per_mille: Sequence[int] = (100, 250, 500, 750, 900, 990, 999),
) -> DataFrame:
    """Train on the observations with full-batch gradient descent and estimate quantiles of the absolute error."""
    training = load_flat_set(spark, data_dir)
    return evaluation.error_quantiles(
        training, fit_final_weights(training, HIGH_RATE_BATCH), per_mille
    )


def source_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model on all observations and report error metrics per source."""
    weights = fit_final_weights(load_flat_set(spark, data_dir), HIGH_RATE_BATCH)
    return evaluation.error_report(
        load_flat_set_with_source(spark, data_dir), weights, ["source_id"]
    )


def daily_backtest(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """For each day, train on point-in-time data from the preceding days and compute the test MSE on that day."""
    training = load_flat_set(spark, data_dir, keep=["observed_at", "arrived_at"])
    results_df = backtest_daily(
        training, HIGH_RATE_BATCH, days, "observed_at", "arrived_at"
    )
    return results_df.select("test_day", "n_train", "n_test", *split_pair(), "test_mse")


def _safe_divide(dividend: float, divisor: float) -> float | None:
    return float(dividend / divisor) if divisor else None


def _is_full_rank(moments: Moments) -> bool:
    return (
        np.linalg.det(moments.gram)
        > DETERMINANT_TOLERANCE * np.diag(moments.gram).prod()
    )
