"""Helpers for building small training sets as Python lists and Spark DataFrames."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

from slopewise import TrainingSet, from_vectors
from slopewise.optimizers import Optimizer
from slopewise.plans.execution import create_small_df
from tests.support.sequential import Example, Visit, train


def random_examples(count: int, n_features: int, seed: int = 0) -> list[Example]:
    """Generate examples with noisy labels and non-contiguous positive and negative row IDs."""
    rng = random.Random(seed)
    features = ([rng.gauss(1, 1) for _ in range(n_features)] for _ in range(count))
    ids = rng.sample(range(-3 * count, 3 * count), count)
    return [
        Example(row_id, x, sum(x) - x[0] / 2 + rng.gauss(0, 1))
        for row_id, x in zip(ids, features)
    ]


def create_examples_df(spark: SparkSession, examples) -> DataFrame:
    return create_small_df(
        spark,
        [e[:3] for e in examples],
        "row_id bigint, features array<double>, label double",
    )


def make_training_set(
    spark: SparkSession, examples, has_duplicates: bool = False
) -> TrainingSet:
    return from_vectors(
        create_examples_df(spark, examples), len(examples[0].x), has_duplicates
    )


def train_reference(examples, opt: Optimizer, **start) -> list[Visit]:
    return train(
        examples,
        opt.name,
        opt.learning_rate,
        opt.epochs,
        opt.blocks,
        getattr(opt, "momentum", 0),
        **start,
    )


def assert_trace(rows, expected: list[Visit], rel: float = 1e-10) -> None:
    rows = sorted(rows, key=lambda row: row.step)
    assert [(row.step, row.epoch, row.block_id, row.n_rows) for row in rows] == [
        visit[:4] for visit in expected
    ]
    for row, visit in zip(rows, expected):
        opt_state = row.velocity or row.squares or [0.0] * len(row.weights)
        assert row.weights + opt_state == pytest.approx(
            visit.weights + visit.memory, rel=rel, abs=rel / 100
        )
