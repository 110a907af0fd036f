"""Property tests for the numerical routines that run inside tasks or on collected moments. Spark is not required."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slopewise import Adagrad, Batch, Momentum, Normalized, SampledMiniBatch, Sgd
from slopewise.operators.convergence import (
    run_conjugate_gradient,
    descend_until_converged,
)
from slopewise.optimizers import to_named_runs
from slopewise.plans.adaptive_steps import apply_row_updates
from slopewise.plans.affine import compose
from slopewise.plans.moments import Moments
from slopewise.plans.panels import Panels
from slopewise.plans.summaries import reduce_segments
from tests.support.frames import train_reference
from tests.support.sequential import Example

seeds = st.integers(0, 2**32)
repeatable = settings(deadline=None, database=None, derandomize=True, max_examples=60)


def as_examples(matrix):
    return [
        Example(row_id, row[:-1], row[-1]) for row_id, row in enumerate(matrix.tolist())
    ]


def compute_moments(x, y):
    rows = np.column_stack([x, y])
    return Moments(len(rows), rows.T @ rows)


@repeatable
@given(
    seeds,
    st.integers(1, 20),
    st.lists(st.integers(1, 70), min_size=1, max_size=4),
    st.floats(0, 0.99),
)
def test_step_maps_match_sequential_updates(seed, width, lengths, momentum):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(sum(lengths), width + 1))
    state = rng.normal(size=2 * width).tolist()
    offsets = np.cumsum(lengths) - lengths
    optimizer = Momentum(0.003, 1, 1, momentum)
    panels = Panels(rows, offsets)
    step_maps = reduce_segments(
        panels.solve(0.003, momentum, velocity=True)[0], panels.first_panels, compose
    )
    for step_map, segment in zip(step_maps, np.split(rows, offsets[1:]), strict=True):
        (expected,) = train_reference(
            as_examples(segment), optimizer, weights=state[:width], memory=state[width:]
        )
        assert step_map @ [*state, 1] == pytest.approx(
            [*expected.weights, *expected.memory, 1], rel=1e-9, abs=1e-11
        )


@repeatable
@given(
    seeds,
    st.sampled_from([1, 2, 3, 12, 200]),
    st.integers(1, 400),
    st.sampled_from([0, 1]),
    st.booleans(),
)
def test_adaptive_steps_match_reference_exactly(
    seed, width, n_rows, noise, use_adagrad
):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, width)) * rng.integers(0, 3, size=(n_rows, 1))
    rows = np.column_stack([x, x.sum(axis=1) / 20 + noise * rng.normal(size=n_rows)])
    opt = (Adagrad if use_adagrad else Normalized)(0.01, epochs=1, blocks=1)
    (expected,) = train_reference(as_examples(rows), opt)
    assert (
        apply_row_updates(opt, opt.initial_state(width), rows)
        == expected.weights + expected.memory * use_adagrad
    )


@pytest.mark.parametrize("width", [2, 3])
def test_overflow_returns_nan_without_raising(width):
    assert np.isnan(
        apply_row_updates(
            Normalized(0.1), [0.0] * width, np.full((500, width + 1), 1e200)
        )
    ).all()
    overflowed = Moments(1, np.full((width + 1, width + 1), np.inf))
    assert np.isnan([overflowed.optimum(), overflowed.eigenvalues()]).all()


@repeatable
@given(seeds, st.integers(1, 30), st.integers(1, 6))
def test_optimum_is_minimum_norm_least_squares_solution(seed, n_rows, rank):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, rank)) @ rng.normal(size=(rank, 8))
    y = rng.normal(size=n_rows)
    assert compute_moments(x, y).optimum() == pytest.approx(
        np.linalg.lstsq(x, y, rcond=1e-10)[0], rel=1e-6, abs=1e-8
    )


def test_small_scale_features_are_not_treated_as_collinear():
    x = np.random.default_rng(0).normal(size=(50, 3)) * [1e-9, 1, 1e6]
    moments = compute_moments(x, x @ [2e9, 3, 4e-6])
    assert moments.optimum() == pytest.approx([2e9, 3, 4e-6])
    iterates, converged = run_conjugate_gradient(moments)
    assert converged and iterates[-1] == pytest.approx([2e9, 3, 4e-6])
    assert not run_conjugate_gradient(moments, max_epochs=1).converged


def test_descent_reports_whether_it_converged():
    moments = compute_moments(np.eye(2), [1.0, 2.0])
    assert descend_until_converged(moments, Batch(0.5, epochs=100), tolerance=0.001)[
        1:
    ] == (10, True)
    assert descend_until_converged(moments, Batch(0.5, epochs=9), tolerance=0.001)[
        1:
    ] == (9, False)
    assert descend_until_converged(moments, Batch(50.0, epochs=500), tolerance=0.001)[
        1:
    ] == (500, False)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Sgd(0.0),
        lambda: Sgd(float("nan")),
        lambda: Batch(0.1, epochs=0),
        lambda: Batch(0.1, blocks=-1),
        lambda: Momentum(0.1, momentum=1.0),
        lambda: Normalized(0.1, epsilon=0.0),
        lambda: SampledMiniBatch(0.1, fraction=0.0),
        lambda: Sgd(0.1).initial_state(3, start=[1.0]),
        lambda: to_named_runs([Sgd(0.1), Sgd(0.2)]),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
