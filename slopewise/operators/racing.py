"""Benchmark how long each optimizer takes to reach a target error under identical conditions.

Timing runs from the first read of the examples to the end of the epoch that reaches the target, so it includes tuning.
Each optimizer starts at the learning rate at which one update fits a typical example exactly. An epoch that fails to
reduce the error is rolled back and the learning rate is divided by four. All optimizers have the same budget of data
passes and epochs. Linear optimizers need no additional pass per epoch, an advantage the benchmark is meant to capture.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from slopewise.operators.averaging import ShardedExamples, sharded
from slopewise.operators.fitting import plan_epochs
from slopewise.optimizers import DEFAULT_BLOCKS, Normalized, Optimizer
from slopewise.plans.moments import Moments
from slopewise.training_set import TrainingSet


@dataclass(frozen=True)
class TrainingBudget:
    """Limits on data passes and epochs. A run is unsuccessful if it exhausts either before reaching the target."""

    passes: int = 30
    epochs: int = 100_000


class BenchmarkResult(NamedTuple):
    """The outcome and cost of one optimizer's benchmark run."""

    optimizer: str
    reached: bool
    seconds: float
    epochs: int
    passes: int
    learning_rate: float
    mse: float


def benchmark_optimizer(
    training: TrainingSet,
    optimizer_cls: type[Optimizer],
    eval_moments: Moments,
    target_mse: float,
    budget: TrainingBudget,
) -> BenchmarkResult:
    """Benchmark one optimizer on a training set that has not been read yet, computing MSE from ``eval_moments``."""
    start_time = time.perf_counter()
    moments = Moments.total(
        training.block_moments(DEFAULT_BLOCKS).values(), training.width
    )
    run = optimizer_cls(_initial_learning_rate(optimizer_cls, moments))
    weights = np.zeros(training.width)
    mse, epochs, passes = float(eval_moments.mse(weights)), 0, 1

    def should_stop() -> bool:
        return mse <= target_mse or passes >= budget.passes or epochs >= budget.epochs

    with ExitStack() as stack:
        shards = (
            stack.enter_context(sharded(training, moments.n_rows, run.blocks))
            if optimizer_cls is Normalized
            else None
        )
        while not should_stop():
            for new_weights, epoch_passes in _iter_epochs(
                training, run, weights, shards
            ):
                epochs, passes = epochs + 1, passes + epoch_passes
                if not (new_mse := float(eval_moments.mse(new_weights))) < mse:
                    run = run.replace(
                        learning_rate=max(run.learning_rate / 4, math.ulp(0))
                    )
                    break
                weights, mse = new_weights, new_mse
                if should_stop():
                    break
            if np.array_equal(new_weights, weights):
                break
        return BenchmarkResult(
            run.name,
            mse <= target_mse,
            time.perf_counter() - start_time,
            epochs,
            passes,
            run.learning_rate,
            mse,
        )


def _initial_learning_rate(optimizer_cls: type[Optimizer], moments: Moments) -> float:
    """Return the learning rate at which one gradient step exactly fits an example of average squared norm.

    The rate is scaled down for momentum, which reapplies each gradient in later steps.
    """
    mean_squared_norm = float(np.trace(moments.gram)) or 1.0
    if optimizer_cls is Normalized:
        rate = math.sqrt(moments.label_square / mean_squared_norm)
    else:
        rate = (1 - getattr(optimizer_cls, "momentum", 0)) / (2 * mean_squared_norm)
    return rate if 0 < rate < math.inf else 1.0


def _iter_epochs(
    training: TrainingSet,
    run: Optimizer,
    weights: np.ndarray,
    shards: ShardedExamples | None,
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the weights after each epoch and the number of data passes that epoch required."""
    state = run.initial_state(training.width, weights)
    epoch_passes = int(run.per_row)
    while shards:
        state = shards.averaged_pass(run, state)
        yield np.array(state), 1
    (epoch,) = plan_epochs(training, run).values()
    while True:
        state, _ = epoch.finish(state, 1)
        yield state[: training.width], epoch_passes
        epoch_passes = 0
