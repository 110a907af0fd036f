"""Train one model per key.

Keys may be high-cardinality and heavily skewed. Only the adaptive optimizers colocate the rows of a key,
and they do so in segments of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.matrices import apply_step_map, mean_step_map, quadratic_form
from slopewise.functions.numbers import vector_literal
from slopewise.operators.blocks import assign_blocks, in_visiting_order
from slopewise.optimizers import (
    Adaptive,
    Batch,
    MiniBatch,
    Momentum,
    Runs,
    Sgd,
    to_named_runs,
)
from slopewise.plans.affine import (
    compose,
    step_map_size,
    build_online_step_maps,
    build_row_step_maps,
)
from slopewise.plans.batches import to_list_array, to_matrix
from slopewise.plans.execution import union_all
from slopewise.plans.moments import MAX_SCALAR_FEATURES, aggregate_moments
from slopewise.plans.relay import pack_examples, relay
from slopewise.plans.summaries import SummaryMerger
from slopewise.training_set import TrainingSet

#: Maximum number of epochs for which a small step map is applied iteratively in the JVM.
MAX_LOOP_EPOCHS = 32


def fit_per_key(
    training: TrainingSet, key: str, runs: Runs, start: Sequence[float] = ()
) -> DataFrame:
    """Train one model per run and key, and return ``run``, the key, ``n_rows`` and ``weights``.

    Each model matches the result of calling ``fit`` on only that key's rows.
    """
    keyed = training.derive(
        training.deliveries.select(
            F.col(key).alias("key"), "row_id", "features", "label"
        )
    )
    models, shared_sort_groups = [], defaultdict(dict)
    for name, run in to_named_runs(runs).items():
        if isinstance(run, Sgd | Momentum):
            shared_sort_groups[run.blocks, run.epochs][name] = run
        elif isinstance(run, Batch | MiniBatch):
            models.append(
                _fit_with_batch_steps(keyed, run, start).withColumn("run", F.lit(name))
            )
        elif isinstance(run, Adaptive):
            models.append(
                _fit_sequentially(keyed, run, start).withColumn("run", F.lit(name))
            )
        else:
            raise TypeError(f"{run.name} cannot be trained per key")
    models += [
        _fit_with_row_steps(keyed, group, start)
        for group in shared_sort_groups.values()
    ]
    weights = F.slice("state", 1, training.width).alias("weights")
    return union_all(
        model.select("run", F.col("key").alias(key), "n_rows", weights)
        for model in models
    )


def warm_start_per_key(
    models: DataFrame, training: TrainingSet, key: str, optimizer: Momentum
) -> DataFrame:
    """Resume training from ``models``, which has at most one row of ``weights`` and ``velocity`` per key.

    Keys without a model are initialized to zero. Returns one row for each key that has examples, with the key,
    ``n_rows``, ``had_model``, and the updated ``weights`` and ``velocity``.
    """
    width = training.width
    ordered = in_visiting_order(
        assign_blocks(training.sortable(), optimizer.blocks), key
    )
    step_maps = build_row_step_maps(
        ordered, width, [(optimizer, key)]
    ).withColumnRenamed("key", key)
    saved_states = models.select(key, F.concat("weights", "velocity").alias("stored"))
    zero_state = vector_literal(optimizer.initial_state(width))
    initialized = step_maps.join(saved_states, key, "left").withColumn(
        "state", F.coalesce("stored", zero_state)
    )
    return initialized.withColumn(
        "state", apply_epochs("matrix", "state", 2 * width, optimizer.epochs)
    ).select(
        key,
        "n_rows",
        F.isnotnull("stored").alias("had_model"),
        F.slice("state", 1, width).alias("weights"),
        F.slice("state", width + 1, width).alias("velocity"),
    )


def fit_online(
    models: DataFrame,
    training: TrainingSet,
    key: str,
    order_cols: Sequence[str],
    learning_rate: float,
) -> DataFrame:
    """Run online SGD per key in ``order_cols`` order, scoring each example before training on it.

    ``models`` and the result contain the key, ``weights``, and the running totals ``n_rows`` and
    ``squared_error``. Keys without a model are initialized to zero. Only keys with examples are returned.
    """
    width = training.width
    step_maps = build_online_step_maps(
        training.rows.orderBy(key, *order_cols), width, key, learning_rate
    )
    saved_states = models.select(
        key, "weights", "squared_error", F.col("n_rows").alias("n_earlier")
    )
    initialized = step_maps.join(saved_states, key, "left")
    initialized = initialized.withColumn(
        "weights", F.coalesce("weights", vector_literal([0.0] * width))
    )
    new_error = F.abs(quadratic_form("error_form", "weights", width, last=1))
    return initialized.select(
        key,
        apply_epochs("step_map", "weights", width, 1).alias("weights"),
        (F.zeroifnull("n_earlier") + F.col("n_rows")).alias("n_rows"),
        (F.zeroifnull("squared_error") + new_error).alias("squared_error"),
    )


def apply_epochs(
    step_map_col: str, state_col: str, state_size: int, epochs: int
) -> Column:
    """Apply each row's step map to its state ``epochs`` times. Long runs use repeated squaring."""
    if state_size <= 2 * MAX_SCALAR_FEATURES and epochs <= MAX_LOOP_EPOCHS:
        return apply_step_map(step_map_col, state_col, state_size, epochs)

    @F.arrow_udf("array<double>")
    def apply_matrix_power(step_maps: pa.Array, states: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            powers = np.linalg.matrix_power(
                to_matrix(step_maps).reshape(-1, state_size + 1, state_size + 1), epochs
            )
            return to_list_array(
                np.vecdot(powers[:, :-1, :-1], to_matrix(states)[:, None])
                + powers[:, :-1, -1]
            )

    return apply_matrix_power(step_map_col, state_col)


def _apply_step_maps(
    step_maps: DataFrame, initial_state: Sequence[float], epochs: int
) -> DataFrame:
    initialized = step_maps.withColumn("state", vector_literal(initial_state))
    return initialized.withColumn(
        "state", apply_epochs("matrix", "state", len(initial_state), epochs)
    )


def _fit_with_batch_steps(
    keyed: TrainingSet, run: Batch | MiniBatch, start: Sequence[float]
) -> DataFrame:
    width = keyed.width
    block_moments = aggregate_moments(
        assign_blocks(keyed.rows, run.visited_blocks), width, ["key", "block_id"]
    )
    step_maps = block_moments.withColumn(
        "matrix", mean_step_map("moments", "n_rows", width, run.learning_rate)
    )
    if run.visited_blocks > 1:
        indexed_maps = step_maps.withColumn(
            "position", F.col("block_id").cast("bigint")
        )
        step_maps = SummaryMerger((width + 1, width + 1), compose).across_tasks(
            indexed_maps, ["key"]
        )
    return _apply_step_maps(step_maps, run.initial_state(width, start), run.epochs)


def _fit_with_row_steps(
    keyed: TrainingSet, runs: Mapping[str, Sgd | Momentum], start: Sequence[float]
) -> DataFrame:
    width = keyed.width
    optimizers = list(runs.values())
    widest_run = max(optimizers, key=lambda run: step_map_size(width, [run]))
    ordered = in_visiting_order(
        assign_blocks(keyed.sortable(), widest_run.blocks), "key"
    )
    step_maps = build_row_step_maps(
        ordered, width, [(run, "key") for run in optimizers]
    )
    named_maps = step_maps.withColumn("run", F.lit(list(runs))[F.col("run_no")])
    return _apply_step_maps(
        named_maps, widest_run.initial_state(width, start), widest_run.epochs
    )


def _fit_sequentially(
    keyed: TrainingSet, run: Adaptive, start: Sequence[float]
) -> DataFrame:
    ordered = in_visiting_order(assign_blocks(keyed.sortable(), run.blocks), "key")
    # Blocks only determine the sort order here. Resetting block_id keeps a small key's rows in a single pack.
    packs = pack_examples(
        ordered.withColumns({"lane": F.col("key"), "block_id": F.lit(0)}), "lane"
    )
    trace = relay(packs, keyed.width, run, start, keyed.origin.count())
    return trace.where("is_last").withColumnRenamed("lane", "key")
