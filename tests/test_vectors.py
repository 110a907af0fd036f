"""Tests for vector column expressions."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import SparkRuntimeException

from slopewise import gradient_totals, with_gradients
from slopewise.functions import model, vectors
from slopewise.functions.numbers import is_finite_vector, vector_literal
from slopewise.plans.execution import create_small_df
from tests.support import sequential
from tests.support.frames import create_examples_df, random_examples
from tests.support.sequential import Example


def evaluate(spark, *columns):
    return list(spark.range(1, numPartitions=1).select(*columns).first())


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ([1, 2, 3], [2, 4, 1], [[3, 6, 4], [-1, -2, 2], 13, [10, 20, 30], [0, 0, 0]]),
        (
            [10, 55, 5],
            [5, 5, 1],
            [[15, 60, 6], [5, 50, 4], 330, [100, 550, 50], [0, 0, 0]],
        ),
        ([], [], [[], [], 0, [], []]),
    ],
)
def test_arithmetic(spark, left, right, expected):
    a, b = vector_literal(left), vector_literal(right)
    results = [
        vectors.add(a, b),
        vectors.subtract(a, b),
        vectors.dot(a, b),
        vectors.scale(a, 10),
        vectors.fill_like(a),
    ]
    assert evaluate(spark, *results) == expected


@pytest.mark.parametrize("operation", [vectors.add, vectors.subtract, vectors.dot])
def test_length_mismatch_returns_null_or_raises_in_strict_mode(spark, operation):
    operands = vector_literal([1, 2]), vector_literal([1])
    assert evaluate(spark, operation(*operands)) == [None]
    with pytest.raises(SparkRuntimeException, match="differ in length"):
        evaluate(spark, operation(*operands, strict=True))


def test_vector_literal_preserves_exact_values(spark):
    values = [0.1, -0.0, 5e-324, 1.7976931348623157e308, math.inf, -math.inf, math.nan]
    assert repr(evaluate(spark, vector_literal(values))[0]) == repr(values)


def test_is_finite_vector_requires_expected_length_and_finite_elements(spark):
    invalid = [None, [], [1.0], [1.0, 2.0, 3.0], [None, None]]
    invalid += [
        vector
        for x in (None, math.nan, math.inf, -math.inf)
        for vector in ([1.0, x], [x, 1.0])
    ]
    df = create_small_df(
        spark, [(vector,) for vector in [*invalid, [-0.0, 1e308]]], "v array<double>"
    )
    assert [row[0] for row in df.select(is_finite_vector("v", 2)).collect()] == [
        False
    ] * len(invalid) + [True]


@pytest.mark.parametrize("padding", [0, model.MAX_UNROLLED_FEATURES])
def test_predictions_sum_left_to_right(spark, padding):
    features = [1e16, 1.0, 1.0, -1e16] + [0.0] * padding
    df = create_examples_df(
        spark, [Example(1, features, 0.0), Example(2, features[1:], 0.0)]
    )
    predictions_df = df.select(model.prediction("features", [1.0] * len(features)))
    assert [row[0] for row in predictions_df.collect()] == [0.0, None]


def test_gradient_of_one_example(spark):
    row = with_gradients(
        create_examples_df(spark, [Example(1, [1.0, 2.0, 3.0], 3.0)]), [3, 1, 5]
    ).first()
    assert (row.prediction, row.residual, row.gradient) == (20, 17, [34, 68, 102])


@pytest.mark.parametrize("width", [3, model.MAX_UNROLLED_FEATURES + 1])
def test_mean_gradient_matches_finite_difference_of_mse(spark, width):
    examples = random_examples(40, width)
    weights = [0.5] * width
    epsilon = 1e-4
    totals = gradient_totals(
        create_examples_df(spark, examples).selectExpr("*", "row_id < 0 AS side"),
        weights,
        ["side"],
    )
    for row in totals.collect():
        group = [e for e in examples if (e.row_id < 0) == row.side]
        mse_plus, mse_minus = (
            sequential.mse(group, [*weights[:-1], 0.5 + delta])
            for delta in (epsilon, -epsilon)
        )
        assert row.n_rows == len(group)
        assert row.gradient_mean[-1] == pytest.approx(
            (mse_plus - mse_minus) / (2 * epsilon)
        )
        assert row.gradient_sum == pytest.approx(
            sequential.gradients(group, weights).sum(axis=0)
        )
