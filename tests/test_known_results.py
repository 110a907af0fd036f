"""Tests that final weights match reference values computed independently in NumPy and SQL."""

from __future__ import annotations

import pytest

from slopewise import fit, from_columns, last_visits, with_mse
from slopewise.jobs.training import fit_order_value
from slopewise.optimizers import (
    Adagrad,
    Batch,
    MiniBatch,
    Momentum,
    Normalized,
    SampledMiniBatch,
    Sgd,
)
from slopewise.sources.line import line
from slopewise.sources.training_sets import load_order_value_set
from tests.support import sequential


def make_line_set(spark, n_rows, offset):
    return from_columns(line(spark, n_rows, offset), ["v1", "v2"], "w")


def assert_final_results(training, expected, rel=1e-9):
    rows = {
        row.run: row
        for row in with_mse(
            training, last_visits(fit(training, list(expected)))
        ).collect()
    }
    for run, (*weights, mse) in expected.items():
        assert rows[run.name].weights == pytest.approx(weights, rel=rel)
        assert rows[run.name].mse == pytest.approx(mse, rel=max(rel, 1e-5))


def test_line_with_offset_1(spark):
    expected = {
        Batch(2.5e-7, epochs=20): (2.49702284841, 2.50076619257, 0.774378),
        MiniBatch(2.5e-7): (2.49773979773, 2.50148455813, 0.0629664),
        Sgd(2.5e-7): (2.49432385641, 2.50517046223, 0.0848522),
        Momentum(2.5e-7): (2.48597763187, 2.51350130354, 0.0864872),
        Normalized(0.0025): (2.49410522201, 2.50488778729, 0.0845032),
    }
    assert_final_results(make_line_set(spark, 1000, 1), expected)


def test_line_with_offset_5(spark):
    expected = {
        Batch(1e-6, epochs=10): (2.48286746949, 2.50124059704, 27.5603),
        MiniBatch(1e-6): (2.48329264853, 2.50099747616, 27.5479),
        Momentum(1e-6): (2.47612540948, 2.51167013053, 32.2151),
        Normalized(0.0025): (2.48537151393, 2.50195694022, 30.7502),
    }
    assert_final_results(make_line_set(spark, 1000, 5), expected)


def test_sgd_with_learning_rate_that_amplifies_rounding_error(spark):
    """Updates late in each block overshoot, so even a sequential loop retains only about eight significant digits."""
    training = make_line_set(spark, 1000, 5)
    final_row = with_mse(training, last_visits(fit(training, Sgd(1e-6)))).first()
    assert final_row.weights == pytest.approx([2.4673952, 2.5220637], rel=1e-6)
    examples = [sequential.Example(i, [i, i + 5], 5 * i + 2) for i in range(1, 1001)]
    assert final_row.mse == pytest.approx(
        sequential.mse(examples, final_row.weights), rel=1e-9
    )


def test_large_samples_approximate_unsampled_minibatch_descent(spark):
    expected = {
        SampledMiniBatch(1e-6, fraction=30): (2.48329264853, 2.50099747616, 27.5479)
    }
    assert_final_results(make_line_set(spark, 1000, 5), expected, rel=1e-3)


def test_four_rows_in_two_blocks(spark):
    expected = {
        Batch(0.01, 2, 2): (1.3445, 1.8022, 27.6324),
        MiniBatch(0.01, 2, 2): (1.83245136, 2.42197728, 2.77407),
        Sgd(0.01, 2, 2): (2.05078572094, 2.6989737789, 0.0836589),
        Momentum(0.01, 2, 2): (-0.1129610446, -0.295707076935, 286.757),
        Normalized(0.1, 2, 2): (0.445321767855, 0.661469258955, 141.526),
        Adagrad(0.1, 2, 2): (0.369192447059, 0.378976059271, 172.675),
    }
    assert_final_results(make_line_set(spark, 4, 1), expected)


def test_exact_solution_is_a_fixed_point(spark):
    runs = [
        cls(2.5e-7)
        for cls in (
            Batch,
            MiniBatch,
            SampledMiniBatch,
            Sgd,
            Momentum,
            Normalized,
            Adagrad,
        )
    ]
    for row in fit(make_line_set(spark, 1000, 1), runs, start=[3, 2]).collect():
        assert row.weights == pytest.approx([3, 2], rel=1e-12)


def test_order_values(spark, data_root):
    expected = {
        Batch(0.1, epochs=20): (0.801755633036, 1.34517855897, 0.662643),
        MiniBatch(0.1): (0.745622207529, 1.39459670683, 0.657020),
        Sgd(0.001): (0.560059458652, 1.53545876653, 0.650011),
        Momentum(0.001): (0.513217986421, 1.68261425346, 0.665890),
        Normalized(0.0025): (0.44534799449, 1.54127928832, 0.664396),
        Adagrad(0.0025): (0.733642663424, 0.613628268252, 1.55351),
    }
    assert_final_results(
        load_order_value_set(spark, str(data_root / "sf0.01")), expected
    )
    last_epoch = max(fit_order_value(spark, str(data_root / "sf0.001")).collect())
    assert last_epoch == pytest.approx((20, 0.803075, 1.337843, 0.655312), abs=1e-6)
