"""Model averaging: train on shards independently and average the weights after each epoch."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.blocks import assign_blocks, compute_block_count
from slopewise.operators.fitting import plan_epochs
from slopewise.optimizers import Normalized, Sgd
from slopewise.plans.execution import cached, top_n
from slopewise.plans.relay import pack_examples, train_on_packs
from slopewise.training_set import TrainingSet

#: Allowed squared difference between parallel and serial predictions, as a fraction of the serial run's error.
GAP_TOLERANCE = 0.05


@dataclass(frozen=True)
class ShardedExamples:
    """Packed examples partitioned by ``lane``, where each lane is a shard of bounded size."""

    packs: DataFrame
    width: int
    count: int

    def averaged_pass(
        self, optimizer: Normalized, weights: Sequence[float]
    ) -> list[float]:
        """Train each shard for one pass starting from ``weights`` and return the mean of the resulting weights."""
        final_states = train_on_packs(
            self.packs, self.width, optimizer.replace(epochs=1), weights
        )
        return list(
            final_states.agg(
                *(F.avg(F.col("state")[i]) for i in range(self.width))
            ).first()
        )


def fit_block_averaging(training: TrainingSet, optimizer: Sgd) -> np.ndarray:
    """Return the averaged weights, one row per epoch, or no rows if the training set is empty.

    In each epoch, every block runs one SGD pass from the shared weights, and the results are averaged, weighted
    by block size. The mean of linear maps is linear, so a single pass over the data covers all epochs.
    """
    (epoch_plan,) = plan_epochs(training, optimizer).values()
    if (mean_map := epoch_plan.mean_map()) is None:
        return np.empty((0, training.width))
    return np.array(
        [
            np.linalg.matrix_power(mean_map, n)[:-1, -1]
            for n in range(1, optimizer.epochs + 1)
        ]
    )


def fit_normalized_in_parallel(
    training: TrainingSet, optimizer: Normalized, allowed_gap: float = GAP_TOLERANCE
) -> tuple[np.ndarray, int]:
    """Approximate serial normalized SGD in parallel and return the weights and the number of examples.

    The serial weights are a steady drift plus noise from the most recent rows. To reproduce the drift, rows are hashed
    into shards that train in parallel from the shared weights, and the results are averaged. Each shard sees only a
    fraction of the rows, so the learning rate is scaled up until the passes together match the serial run's progress.
    Large steps lose accuracy, so the scale halves from pass to pass. To reproduce the noise, the serial run's last
    ``estimate_burn_in_rows`` rows are then replayed in order. The same algorithm is used at every data size, and the
    number of passes grows logarithmically with it.
    """
    n_rows = training.rows.count()
    width = training.width
    weights = optimizer.initial_state(width)
    if not n_rows:
        return np.array(weights), 0
    n_tail_rows = min(n_rows, estimate_burn_in_rows(width, allowed_gap))
    with sharded(training, n_rows, optimizer.blocks, allowed_gap) as shards:
        for factor in _split_geometrically(
            (optimizer.epochs - n_tail_rows / n_rows) * shards.count
        ):
            weights = shards.averaged_pass(
                optimizer.replace(learning_rate=optimizer.learning_rate * factor),
                weights,
            )

    tail_rows = top_n(
        assign_blocks(training.rows, optimizer.blocks),
        n_tail_rows,
        F.desc("block_id"),
        F.desc("row_id"),
    )
    tail_shard = ShardedExamples(
        _pack_shards(tail_rows.withColumn("lane", F.lit(0)).coalesce(1)), width, count=1
    )
    return np.array(tail_shard.averaged_pass(optimizer, weights)), n_rows


def estimate_burn_in_rows(width: int, allowed_gap: float) -> int:
    """Estimate how many shared rows bring two runs that differ only in SGD noise well within ``allowed_gap``.

    Directions in which noise decays slowly also have little noise. After ``n`` rows, each of the ``width`` directions
    retains at most about ``1 / n`` of the error. The constant factor is a safety margin for heavy-tailed residuals.
    """
    return math.ceil(8 * width / allowed_gap)


@contextmanager
def sharded(
    training: TrainingSet, n_rows: int, blocks: int, allowed_gap: float = GAP_TOLERANCE
) -> Iterator[ShardedExamples]:
    """Yield the ``n_rows`` examples in shards of about ``estimate_burn_in_rows`` rows, cached within the context."""
    n_shards = compute_block_count(
        n_rows, estimate_burn_in_rows(training.width, allowed_gap)
    )
    rows = assign_blocks(training.rows, blocks).withColumn(
        "lane", F.pmod(F.xxhash64("row_id"), F.lit(n_shards))
    )
    with cached(_pack_shards(rows.repartition(training.partitions(), "lane"))) as packs:
        yield ShardedExamples(packs, training.width, n_shards)


def _pack_shards(df: DataFrame) -> DataFrame:
    """Sort and pack each shard. ``block_id`` only sets the order and is then zeroed so each pass is a single visit."""
    return pack_examples(
        df.sortWithinPartitions("lane", "block_id", "row_id").withColumn(
            "block_id", F.lit(0)
        ),
        "lane",
    )


def _split_geometrically(total: float) -> list[float]:
    """Split ``total`` into powers of two (1, 2, 4, ...) plus any remainder, in descending order."""
    powers = [2.0**exponent for exponent in range(math.floor(math.log2(total + 1)))]
    return sorted(
        (part for part in (*powers, total - sum(powers)) if part > 0), reverse=True
    )
