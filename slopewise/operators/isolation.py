"""Train many unvalidated runs with fault isolation, so that one failure cannot affect the others."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from slopewise.operators.fitting import (
    LinearOptimizer,
    fit,
    last_visits,
    plan_epochs,
    trace_epochs,
)
from slopewise.optimizers import Optimizer
from slopewise.plans.epochs import Epoch, DistributedEpoch
from slopewise.plans.execution import run_concurrently, union_all
from slopewise.training_set import TrainingSet

logger = logging.getLogger(__name__)

#: A run has diverged if any final weight exceeds this magnitude.
MAX_WEIGHT = 1e12
#: Trace step numbers must fit in a signed 32-bit integer.
MAX_TRACE_LENGTH = 2**31 - 1


class RunOutcome(NamedTuple):
    """A run's final status: ``done`` (with weights), ``diverged`` or ``failed``. ``problem`` describes any error."""

    status: str
    weights: list[float] | None = None
    problem: str | None = None


def fit_isolated(
    training: TrainingSet, runs: Mapping[str, Optimizer]
) -> tuple[dict[str, RunOutcome], DataFrame]:
    """Return the outcome of every run and the combined trace of those that completed without a problem.

    Linear runs share their passes over the data, falling back to separate passes on failure. Their final weights are
    computed by repeated squaring before any trace is built, so divergence is cheap to detect even with billions of
    epochs.
    """
    linear = {
        name: run for name, run in runs.items() if isinstance(run, LinearOptimizer)
    }
    plans: dict[str, Epoch | DistributedEpoch] = {}
    traces: dict[str, DataFrame] = {}

    def run_linear(name: str) -> RunOutcome:
        if name not in plans:
            plans.update(plan_epochs(training, {name: runs[name]}))
        state, n_visits = plans[name].finish(
            runs[name].initial_state(training.width), runs[name].epochs
        )
        return _completed_outcome(state[: training.width].tolist(), n_visits)

    def run_all_linear() -> dict[str, RunOutcome]:
        _run_catching_errors(
            "the shared pass", lambda: plans.update(plan_epochs(training, linear))
        )
        return run_isolated(run_linear, list(linear))

    def run_nonlinear(name: str) -> RunOutcome:
        traces[name] = fit(training, {name: runs[name]})
        last = last_visits(traces[name]).first()
        return (
            _completed_outcome(last.weights, last.step)
            if last
            else _completed_outcome([0.0] * training.width, 0)
        )

    def run_isolated(
        run_fn: Callable[[str], RunOutcome], names: list[str]
    ) -> dict[str, RunOutcome]:
        actions = [
            partial(_run_catching_errors, f"run {name}", partial(run_fn, name))
            for name in names
        ]
        return dict(zip(names, run_concurrently(training.spark, actions), strict=True))

    nonlinear = [name for name in runs if name not in linear]
    linear_outcomes, nonlinear_outcomes = run_concurrently(
        training.spark,
        [run_all_linear, partial(run_isolated, run_nonlinear, nonlinear)],
    )
    outcomes = linear_outcomes | nonlinear_outcomes
    linear_trace = trace_epochs(
        training,
        {name: run for name, run in linear.items() if not outcomes[name].problem},
        plans,
    )
    return outcomes, union_all(
        [
            linear_trace,
            *(traces[name] for name in nonlinear if not outcomes[name].problem),
        ]
    )


def _completed_outcome(weights: list[float], n_visits: int) -> RunOutcome:
    if not all(abs(weight) <= MAX_WEIGHT for weight in weights):
        return RunOutcome("diverged", problem=f"the weights ended at {weights}")
    return RunOutcome(
        "done",
        weights,
        (
            f"a trace cannot number {n_visits} steps"
            if n_visits > MAX_TRACE_LENGTH
            else None
        ),
    )


def _run_catching_errors(
    what: str, action: Callable[[], RunOutcome | None]
) -> RunOutcome | None:
    try:
        return action()
    except Exception as error:
        logger.exception("%s failed", what)
        return RunOutcome("failed", problem=f"{type(error).__name__}: {error}")
