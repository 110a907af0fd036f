"""Hyperparameter tuning jobs. The runs in a sweep share passes over the data, regardless of sweep size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from slopewise.jobs._settings import BATCH, MINIBATCH, LEARNING_RATE
from slopewise.operators.blocks import assign_blocks, compute_block_count
from slopewise.operators.evaluation import mean_squared_errors
from slopewise.operators.fitting import FitResult, fit_final
from slopewise.operators.selection import select_best_candidate, cross_validate
from slopewise.optimizers import Momentum, Optimizer
from slopewise.plans.execution import run_concurrently, create_small_df
from slopewise.plans.moments import Moments, compute_precise_moments
from slopewise.sources.training_sets import load_flat_set, load_vector_set
from slopewise.training_set import TrainingSet


def learning_rate_sweep(
    spark: SparkSession, data_dir: str, n_rates: int = 10
) -> DataFrame:
    """Train on the examples with doubling learning rates, flagging diverged runs and each optimizer's best run.

    A run has diverged if its MSE is non-finite or exceeds the MSE of all-zero weights.
    """
    training = load_vector_set(spark, data_dir)
    moments = Moments.total(
        training.block_moments(MINIBATCH.blocks).values(), training.width
    )
    rows = []
    for optimizer in (BATCH, MINIBATCH):
        runs = [
            optimizer.replace(learning_rate=LEARNING_RATE * 2**rate_no)
            for rate_no in range(n_rates)
        ]
        errors = {
            rate_no: mse
            for rate_no, (_, mse) in enumerate(_fit_and_evaluate_runs(training, runs))
        }
        stable_errors = {
            i: mse
            for i, mse in errors.items()
            if math.isfinite(mse) and mse <= moments.label_square
        }
        best_index = min(stable_errors, key=stable_errors.get, default=None)
        rows += [
            (
                optimizer.name,
                i,
                runs[i].learning_rate,
                stable_errors.get(i),
                i not in stable_errors,
                i == best_index,
            )
            for i in errors
        ]
    return create_small_df(
        spark,
        rows,
        "optimizer string, rate_no int, learning_rate double, mse double, diverged boolean, best boolean",
    )


def momentum_sweep(
    spark: SparkSession,
    data_dir: str,
    rates: Sequence[float] = (2.5e-8, 2.5e-7),
    coefficients: Sequence[float] = (0.0, 0.5, 0.8, 0.9, 0.95),
) -> DataFrame:
    """Run a grid search over learning rates and momentum coefficients on the observations."""
    runs = [
        Momentum(rate, momentum=momentum)
        for rate, momentum in product(rates, coefficients)
    ]
    results = _fit_and_evaluate_runs(load_flat_set(spark, data_dir), runs)
    rows = [
        (i + 1, runs[i].learning_rate, runs[i].momentum, *result.weights, mse)
        for i, (result, mse) in enumerate(results)
    ]
    return create_small_df(
        spark,
        rows,
        "run_no int, learning_rate double, momentum double, weight_1 double, weight_2 double, mse double",
    )


def batch_size_sweep(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (10, 100, 1_000, 10_000)
) -> DataFrame:
    """Train on the observations with mini-batch gradient descent for each approximate batch size in ``sizes``."""
    with load_flat_set(spark, data_dir).stored() as training:
        n_rows = training.rows.count()
        results = _fit_and_evaluate_runs(
            training,
            [
                MINIBATCH.replace(blocks=compute_block_count(n_rows, size))
                for size in sizes
            ],
        )
    rows = [
        (sizes[i], result.n_visits, *result.weights, mse)
        for i, (result, mse) in enumerate(results)
    ]
    return create_small_df(
        spark,
        rows,
        "batch_size int, n_updates bigint, weight_1 double, weight_2 double, mse double",
    )


def cross_validate_rates(
    spark: SparkSession, data_dir: str, n_rates: int = 5
) -> DataFrame:
    """Select a full-batch learning rate for the examples using leave-one-block-out cross-validation."""
    training = load_vector_set(spark, data_dir)
    block_moments = compute_precise_moments(
        assign_blocks(training.rows, BATCH.blocks), training.width, "block_id"
    )
    rates = [LEARNING_RATE * 4**rate_no for rate_no in range(n_rates)]
    results = [
        cross_validate(block_moments, BATCH.replace(learning_rate=rate))
        for rate in rates
    ]
    best_index = select_best_candidate(results)
    rows = [
        {
            "rate_no": rate_no,
            "learning_rate": rates[rate_no],
            "chosen": rate_no == best_index,
            **fold._asdict(),
        }
        for rate_no, folds in enumerate(results)
        for fold in folds
    ]
    return create_small_df(
        spark,
        rows,
        "rate_no int, block_id int, learning_rate double, n_test bigint, train_mse double, test_mse double, "
        "chosen boolean",
    )


def _fit_and_evaluate_runs(
    training: TrainingSet, runs: Sequence[Optimizer]
) -> list[tuple[FitResult, float]]:
    """Return the fit result and final MSE of each run, or an empty list if the training set is empty."""
    runs_by_name = {str(i): run for i, run in enumerate(runs)}
    results_by_name, moments = run_concurrently(
        training.spark, [lambda: fit_final(training, runs_by_name), training.moments]
    )
    if not moments:
        return []
    results = list(results_by_name.values())
    errors = mean_squared_errors(training, [result.weights for result in results])
    return list(zip(results, errors.tolist(), strict=True))
