"""Tests for data-driven hyperparameter selection."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopewise.operators.pooling import fit_pooled
from slopewise.operators.selection import choose_optimizer, fit_on_blocks
from slopewise.operators.standardization import standardize
from tests.support import sequential
from tests.support.frames import random_examples, make_training_set


def pooled_weights(spark, examples):
    pooled = fit_pooled(
        make_training_set(spark, examples).with_column(
            "shop", F.expr("pmod(row_id, 20)")
        ),
        "shop",
    )
    return pooled.shared, np.array(
        [row.weights for row in sorted(pooled.models.collect())]
    )


def test_pooling_recovers_per_key_weights_from_noiseless_data(spark):
    examples = [
        e._replace(y=e.row_id % 20 * e.x[0] - e.x[1]) for e in random_examples(300, 2)
    ]
    assert pooled_weights(spark, examples)[1] == pytest.approx(
        np.array([[k, -1] for k in range(20)]), abs=1e-4
    )


def test_pooling_shrinks_toward_global_model_when_keys_differ_only_by_noise(spark):
    examples = random_examples(300, 2)
    global_weights, per_key_weights = pooled_weights(spark, examples)
    unpooled = [
        sequential.least_squares(rows)
        for rows in sequential.group_by(examples, lambda e: e.row_id % 20).values()
    ]
    assert global_weights == pytest.approx(sequential.least_squares(examples))
    assert (
        np.abs(per_key_weights - global_weights).mean()
        < np.abs(unpooled - global_weights).mean() / 2
    )


def test_optimizer_selection_is_robust_to_small_blocks(spark):
    examples = [
        e._replace(
            row_id=i if i < 4 else 10 * i, x=[1e9 + e.x[0], e.x[0] + e.x[1] / 100, 7.0]
        )
        for i, e in enumerate(random_examples(400, 2))
    ]
    standardized = standardize(make_training_set(spark, examples), blocks=10)
    x, y = sequential.as_arrays(examples)
    assert standardized.scales == pytest.approx([*1 / x.std(axis=0)[:2], 0])

    scaled_weights = fit_on_blocks(
        standardized.blocks, choose_optimizer(standardized.blocks)
    )
    intercept, *weights = standardized.in_original_units(scaled_weights)
    centered_examples = [e._replace(x=[1.0, e.x[0] - 1e9, e.x[1]]) for e in examples]
    optimal_mse = sequential.mse(
        centered_examples, sequential.least_squares(centered_examples)
    )
    assert np.mean((x @ weights + intercept - y) ** 2) <= 1.01 * optimal_mse
