"""Model selection on held-out data. Folds are built by summing moments, so they all share a single data pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import compress, product
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.calendar import utc_day
from slopewise.functions.matrices import (
    elementwise_sum,
    mean_squared_error,
    mean_step_map,
)
from slopewise.functions.model import predict_with_row_weights
from slopewise.functions.numbers import vector_literal
from slopewise.operators.joins import lookup_join
from slopewise.operators.per_key import apply_epochs
from slopewise.optimizers import Batch, MiniBatch
from slopewise.plans.epochs import Epoch
from slopewise.plans.moments import CLOSE_FIT_THRESHOLD, Moments, aggregate_moments
from slopewise.storage.folders import materialize
from slopewise.training_set import TrainingSet

#: Hyperparameter grid for ``choose_optimizer``: epoch counts (cheap thanks to repeated squaring) and fractions
#: of the maximum stable learning rate.
EPOCH_COUNTS = (2**32, 2**16, 2**8)
RATE_FRACTIONS = (0.9, 0.1)
#: A run has converged if its training error is at most this multiple of the lowest across all runs.
CONVERGED_FACTOR = 1.005


class FoldResult(NamedTuple):
    """Cross-validation metrics for one held-out block."""

    block_id: int
    n_test: int
    train_mse: float
    test_mse: float


def fit_on_blocks(
    blocks: Mapping[int, Moments], optimizer: Batch | MiniBatch
) -> np.ndarray:
    """Train from zero weights on the given blocks and return the final weights. Requires at least one block."""
    total = reduce(add, blocks.values())
    batches = {0: total} if isinstance(optimizer, Batch) else blocks
    return Epoch.from_moments(batches, total.width, optimizer.learning_rate).finish(
        (), optimizer.epochs
    )[0]


def cross_validate(
    blocks: Mapping[int, Moments], optimizer: Batch | MiniBatch
) -> list[FoldResult]:
    """Run leave-one-block-out cross-validation. Return no folds if there are fewer than two blocks."""
    folds = []
    for block_id, test in blocks.items():
        if train_blocks := {
            other_id: moments
            for other_id, moments in blocks.items()
            if other_id != block_id
        }:
            weights = fit_on_blocks(train_blocks, optimizer)
            train = reduce(add, train_blocks.values())
            folds.append(
                FoldResult(
                    block_id,
                    test.n_rows,
                    float(train.mse(weights)),
                    float(test.mse(weights)),
                )
            )
    return folds


def select_best_candidate(candidates: Sequence[Sequence[FoldResult]]) -> int:
    """Return the index of the candidate with the lowest mean test MSE. NaN sorts last, and ties go to the first."""
    totals = [sum(fold.test_mse for fold in folds) for folds in candidates]
    return int(np.argsort(totals, kind="stable")[0])


def choose_optimizer(blocks: Mapping[int, Moments]) -> Batch | MiniBatch:
    """Select the optimizer, learning rate and epochs by cross-validation over blocks of standardized features.

    All candidate learning rates are stable on every block. Candidates whose training error is clearly above the
    minimum are excluded, because with only a few tiny blocks they could score best by chance.
    """
    max_stable_rate = float(
        1 / max(moments.eigenvalues()[-1] for moments in blocks.values())
    )
    grid = product(EPOCH_COUNTS, (Batch, MiniBatch), RATE_FRACTIONS)
    candidates = [
        optimizer_cls(fraction * max_stable_rate, epochs)
        for epochs, optimizer_cls, fraction in grid
    ]
    errors = reduce(add, blocks.values()).mse(
        [fit_on_blocks(blocks, candidate) for candidate in candidates]
    )
    converged = list(compress(candidates, ~(errors > CONVERGED_FACTOR * errors.min())))
    return converged[
        select_best_candidate(
            [cross_validate(blocks, candidate) for candidate in converged]
        )
    ]


def backtest_daily(
    training: TrainingSet,
    optimizer: Batch,
    window_days: int,
    observed_at: str,
    arrived_at: str,
) -> DataFrame:
    """Run a rolling backtest: for each UTC day, train on the preceding ``window_days`` and test on that day.

    Training uses only rows that arrived before the test day began. Returns ``test_day``, ``n_train``, ``n_test``,
    ``weights`` and ``test_mse`` for each day with both training and test rows. Rows are aggregated once by day and
    arrival delay, and only those aggregates are replicated across windows. If any day's error is too small to
    compute accurately from the moments, a second scan computes the errors directly from the rows.
    """
    width = training.width
    delay = F.datediff(utc_day(arrived_at), utc_day(observed_at))
    dated = training.rows.where(F.isnotnull(observed_at)).withColumns(
        {
            "day": utc_day(observed_at),
            "delay": F.least(F.greatest(delay, F.lit(0)), F.lit(window_days)),
        }
    )
    exploded = aggregate_moments(dated, width, ["day", "delay"]).selectExpr(
        "*", f"explode(sequence(0, {window_days})) AS lead"
    )
    splits = exploded.where("lead = 0 OR lead > delay").selectExpr(
        "date_add(day, lead) AS test_day",
        "IF(lead > 0, n_rows, 0) AS n_train",
        "IF(lead = 0, n_rows, 0) AS n_test",
        "IF(lead > 0, moments, NULL) AS train",
        "IF(lead = 0, moments, NULL) AS test",
    )
    daily_moments = splits.groupBy("test_day").agg(
        *(F.sum(name).alias(name) for name in ("n_train", "n_test")),
        *(
            elementwise_sum(name, (width + 1) ** 2).alias(name)
            for name in ("train", "test")
        ),
    )
    results = materialize(
        daily_moments.where("n_train > 0 AND n_test > 0")
        .withColumn(
            "step_map",
            mean_step_map("train", "n_train", width, optimizer.learning_rate),
        )
        .withColumn("weights", vector_literal(optimizer.initial_state(width)))
        .withColumn(
            "weights", apply_epochs("step_map", "weights", width, optimizer.epochs)
        )
        .withColumn("test_mse", mean_squared_error("test", "n_test", "weights", width))
        .withColumn(
            "is_close",
            F.col("test_mse") * F.col("n_test")
            < CLOSE_FIT_THRESHOLD * F.element_at("test", -1),
        )
        .drop("train", "test", "step_map")
    )
    if results.where("is_close").isEmpty():
        return results.drop("is_close")
    models = results.drop("test_mse", "is_close")
    residual = predict_with_row_weights("features", "weights", width) - F.col("label")
    test_rows = lookup_join(
        dated.withColumnRenamed("day", "test_day"), models, "test_day"
    ).where("n_train > 0")
    return test_rows.groupBy(*models.columns).agg(
        F.avg(residual * residual).alias("test_mse")
    )
