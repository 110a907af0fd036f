"""Fit a model on a full training set, with one optimizer or several concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.blocks import compute_block_id
from slopewise.functions.matrices import mean_step_map
from slopewise.operators.sampling import UNSAMPLED, compute_sampled_moments
from slopewise.optimizers import (
    Adagrad,
    Batch,
    MiniBatch,
    Momentum,
    Normalized,
    Optimizer,
    Runs,
    SampledMiniBatch,
    SerialSgd,
    Sgd,
    to_named_runs,
)
from slopewise.plans.affine import step_map_size, build_row_step_maps
from slopewise.plans.batches import sending_rows_of
from slopewise.plans.epochs import VISIT_SCHEMA, Epoch, DistributedEpoch
from slopewise.plans.execution import (
    cached,
    run_concurrently,
    create_small_df,
    union_all,
)
from slopewise.plans.moments import (
    collect_moments,
    max_collectable_matrices,
    aggregate_moments,
)
from slopewise.plans.relay import pack_examples, relay
from slopewise.plans.shooting import max_partitions, fit_by_multiple_shooting
from slopewise.storage.folders import materialize
from slopewise.training_set import TrainingSet

#: Optimizers that apply the same fixed sequence of step maps in every epoch.
LinearOptimizer = Batch | MiniBatch | Sgd | Momentum


class FitResult(NamedTuple):
    """A run's final weights and number of block visits."""

    weights: np.ndarray
    n_visits: int


def fit(training: TrainingSet, runs: Runs, start: Sequence[float] = ()) -> DataFrame:
    """Train and return the weight trace: one row per run and block visit, or per epoch for ``Batch``.

    ``runs`` is an optimizer, several distinct optimizers, or a mapping from run names to optimizers. ``start``
    holds the initial weights (zero by default), optionally followed by the velocity or sums of squares.

    The trace has ``run``, ``step`` and ``epoch`` (both 1-based), ``block_id``, ``n_rows`` (the block size),
    ``n_drawn``, and the state after the visit as ``weights``, ``velocity`` and ``squares``. Columns that do
    not apply to an optimizer are null. A diverging run produces non-finite weights without affecting the
    others. An empty training set produces an empty trace.

    Batch and mini-batch runs share one aggregation, and SGD and momentum runs share one sort.
    """
    runs = to_named_runs(runs)
    actions: list[Callable[[], DataFrame]] = [
        partial(_VISIT_BUILDERS[type(run)], training, name, run, start)
        for name, run in runs.items()
        if not isinstance(run, LinearOptimizer)
    ]
    linear_runs = {
        name: run for name, run in runs.items() if isinstance(run, LinearOptimizer)
    }
    if linear_runs or not actions:
        actions.append(
            lambda: _linear_visits(
                training, linear_runs, plan_epochs(training, linear_runs), start
            )
        )
    return _as_trace(
        union_all(run_concurrently(training.spark, actions)), runs, training.width
    )


def fit_final(
    training: TrainingSet, runs: Runs, start: Sequence[float] = ()
) -> dict[str, FitResult]:
    """Train ``LinearOptimizer`` runs like ``fit``, but skip the trace, which grows with the number of blocks."""
    runs = to_named_runs(runs)
    epochs = plan_epochs(training, runs)

    def fit_run(name: str) -> FitResult:
        state, n_visits = epochs[name].finish(
            runs[name].initial_state(training.width, start), runs[name].epochs
        )
        return FitResult(state[: training.width], n_visits)

    return dict(
        zip(
            runs,
            run_concurrently(training.spark, [partial(fit_run, name) for name in runs]),
            strict=True,
        )
    )


def fit_final_weights(training: TrainingSet, optimizer: LinearOptimizer) -> np.ndarray:
    """Return the final weights of a single run initialized at zero."""
    return fit_final(training, optimizer)[optimizer.name].weights


def fit_in_stored_order(
    training: TrainingSet, optimizer: Sgd | Momentum, start: Sequence[float] = ()
) -> DataFrame:
    """Train like ``fit``, using physical partitions as blocks and processing rows in storage order.

    This needs no shuffle, sort or row ids, but the result depends on the file layout.
    """
    rows = training.rows.select(
        "features", "label", F.spark_partition_id().alias("block_id")
    )
    step_maps = build_row_step_maps(rows, training.width, [(optimizer, "block_id")])
    (epoch,) = _as_epochs(
        step_maps,
        [rows.rdd.getNumPartitions()],
        step_map_size(training.width, [optimizer]),
    )
    return trace_epochs(
        training, to_named_runs(optimizer), {optimizer.name: epoch}, start
    )


def plan_epochs(
    training: TrainingSet, runs: Runs
) -> dict[str, Epoch | DistributedEpoch]:
    """Reduce the training set to one step map per block for each ``LinearOptimizer`` run."""
    runs = to_named_runs(runs)
    if nonlinear_names := [
        name for name, run in runs.items() if not isinstance(run, LinearOptimizer)
    ]:
        raise TypeError(
            f"these runs have no fixed step maps: {', '.join(nonlinear_names)}"
        )
    # Plan finer blocks first so that their moments can be rolled up into coarser ones.
    unique_runs = sorted(
        dict.fromkeys(runs.values()), key=lambda run: -run.visited_blocks
    )
    per_row = [run for run in unique_runs if run.per_row]
    per_block = [run for run in unique_runs if not run.per_row]
    row_epochs, block_epochs = run_concurrently(
        training.spark,
        [
            lambda: _plan_row_step_epochs(training, per_row) if per_row else [],
            lambda: [_plan_mean_step_epoch(training, run) for run in per_block],
        ],
    )
    plans = dict(zip(per_row + per_block, row_epochs + block_epochs, strict=True))
    return {name: plans[run] for name, run in runs.items()}


def trace_epochs(
    training: TrainingSet,
    runs: Mapping[str, Optimizer],
    epochs: Mapping[str, Epoch | DistributedEpoch],
    start: Sequence[float] = (),
) -> DataFrame:
    """Return the same trace as ``fit`` for runs whose epochs are already planned."""
    return _as_trace(
        _linear_visits(training, runs, epochs, start), runs, training.width
    )


def last_visits(trace: DataFrame) -> DataFrame:
    """Return the last trace row for each run."""
    return (
        trace.groupBy("run")
        .agg(F.max_by(F.struct("*"), "step").alias("last"))
        .select("last.*")
    )


def _plan_mean_step_epoch(
    training: TrainingSet, optimizer: Batch | MiniBatch
) -> Epoch | DistributedEpoch:
    width = training.width
    n_blocks = optimizer.visited_blocks
    if n_blocks <= max_collectable_matrices(width + 1):
        return Epoch.from_moments(
            training.block_moments(n_blocks), width, optimizer.learning_rate
        )
    moments_df = aggregate_moments(
        training.rows.withColumn("key", compute_block_id(n_blocks)), width, ["key"]
    )
    step_maps = moments_df.withColumn(
        "matrix", mean_step_map("moments", "n_rows", width, optimizer.learning_rate)
    )
    return DistributedEpoch(step_maps.drop("moments"), n_blocks, width + 1)


def _plan_row_step_epochs(
    training: TrainingSet, optimizers: Sequence[Sgd | Momentum]
) -> list[Epoch | DistributedEpoch]:
    block_cols = {
        f"block_of_{run.blocks}": compute_block_id(run.blocks).cast("bigint")
        for run in optimizers
    }
    # Rows within a block are always processed in id order, so different block layouts can share one sort.
    sorted_df = training.in_visiting_order(
        optimizers[0].blocks if len(block_cols) == 1 else 1
    ).withColumns(block_cols)
    step_maps = build_row_step_maps(
        sorted_df,
        training.width,
        [(run, f"block_of_{run.blocks}") for run in optimizers],
    )
    return _as_epochs(
        step_maps,
        [run.blocks for run in optimizers],
        step_map_size(training.width, optimizers),
    )


def _as_epochs(
    step_maps: DataFrame, block_counts: Sequence[int], size: int
) -> list[Epoch | DistributedEpoch]:
    if sum(block_counts) <= max_collectable_matrices(size):
        with sending_rows_of(step_maps.sparkSession, size**2):
            table = step_maps.toArrow()
        return [
            Epoch.from_arrow(table.filter(pc.field("run_no") == i), size)
            for i in range(len(block_counts))
        ]
    step_maps = materialize(step_maps) if len(block_counts) > 1 else step_maps
    return [
        DistributedEpoch(step_maps.where(f"run_no = {i}"), count, size)
        for i, count in enumerate(block_counts)
    ]


def _linear_visits(
    training: TrainingSet,
    runs: Mapping[str, Optimizer],
    epochs: Mapping[str, Epoch | DistributedEpoch],
    start: Sequence[float],
) -> DataFrame:
    dfs, batches = [], []
    for name, run in runs.items():
        visits = epochs[name].trace(
            training.spark, run.initial_state(training.width, start), run.epochs
        )
        if isinstance(visits, DataFrame):
            dfs.append(visits.withColumn("run", F.lit(name)))
        else:
            batches.append(visits.append_column("run", pa.repeat(name, len(visits))))
    if batches:
        dfs.append(
            training.spark.createDataFrame(
                pa.Table.from_batches(batches).combine_chunks()
            )
        )
    return (
        union_all(dfs)
        if dfs
        else create_small_df(training.spark, [], f"{VISIT_SCHEMA}, run string")
    )


def _adagrad_visits(
    training: TrainingSet, name: str, optimizer: Adagrad, start: Sequence[float]
) -> DataFrame:
    n_partitions = min(training.partitions(), max_partitions(training.width, optimizer))
    with cached(
        pack_examples(training.in_visiting_order(optimizer.blocks, n_partitions))
    ) as packs:
        visits = fit_by_multiple_shooting(packs, training.width, optimizer, start)
    return training.spark.createDataFrame(pa.Table.from_batches([visits])).withColumn(
        "run", F.lit(name)
    )


def _sequential_visits(
    training: TrainingSet,
    name: str,
    optimizer: Normalized | SerialSgd,
    start: Sequence[float],
) -> DataFrame:
    spark, width = training.spark, training.width
    packs = pack_examples(
        training.in_visiting_order(optimizer.blocks).withColumn("lane", F.lit(0)),
        "lane",
    )
    visits = relay(packs, width, optimizer, start, training.origin.count()).withColumn(
        "run", F.lit(name)
    )
    if optimizer.epochs * optimizer.blocks <= max_collectable_matrices(width + 1):
        return spark.createDataFrame(visits.toArrow())
    return materialize(visits)


def _sampled_visits(
    training: TrainingSet,
    name: str,
    optimizer: SampledMiniBatch,
    start: Sequence[float],
) -> DataFrame:
    blocked = training.with_column("block_id", compute_block_id(optimizer.blocks))
    moments_df = compute_sampled_moments(
        blocked, optimizer.epochs, optimizer.fraction, optimizer.seed, ["block_id"]
    )
    if (optimizer.epochs + 1) * optimizer.blocks > max_collectable_matrices(
        training.width + 1
    ):
        visits_df = _distributed_sampled_visits(
            materialize(moments_df), training.width, optimizer, start
        )
        return visits_df.withColumn("run", F.lit(name))
    samples = collect_moments(moments_df, training.width)
    block_sizes = {
        block: moments.n_rows
        for (sample_no, block), moments in samples.items()
        if sample_no == UNSAMPLED
    }

    weights = optimizer.initial_state(training.width, start)
    visits = []
    for epoch in range(1, optimizer.epochs + 1):
        for block, n_rows in block_sizes.items():
            if sample := samples.get((epoch, block)):
                weights = sample.descend(optimizer.learning_rate, 1, weights)
            visits.append(
                (
                    len(visits) + 1,
                    epoch,
                    block,
                    n_rows,
                    weights,
                    sample.n_rows if sample else 0,
                    name,
                )
            )
    return create_small_df(
        training.spark, visits, f"{VISIT_SCHEMA}, n_drawn bigint, run string"
    )


def _distributed_sampled_visits(
    moments_df: DataFrame,
    width: int,
    optimizer: SampledMiniBatch,
    start: Sequence[float],
) -> DataFrame:
    """Compute the visits when there are too many samples to collect, treating the whole run as a single epoch."""
    n_blocks = optimizer.blocks
    is_sample = F.col("sample_no") != UNSAMPLED
    step_maps = (
        moments_df.where(is_sample)
        .withColumn("divisor", F.expr("greatest(n_rows, 1)"))
        .select(
            F.expr(f"(sample_no - 1L) * {n_blocks} + block_id AS key"),
            "n_rows",
            mean_step_map("moments", "divisor", width, optimizer.learning_rate).alias(
                "matrix"
            ),
        )
    )
    combined_epoch = DistributedEpoch(step_maps, optimizer.epochs * n_blocks, width + 1)
    visits = combined_epoch.trace(
        moments_df.sparkSession, optimizer.initial_state(width, start), epochs=1
    ).selectExpr(
        "step",
        f"int(block_id DIV {n_blocks} + 1) AS epoch",
        f"block_id % {n_blocks} AS block_id",
        "n_rows AS n_drawn",
        "state",
    )
    return visits.join(
        moments_df.where(~is_sample).select("block_id", "n_rows"), "block_id"
    )


#: Maps each optimizer type outside ``LinearOptimizer`` to the function that computes its visits.
_VISIT_BUILDERS = {
    Adagrad: _adagrad_visits,
    Normalized: _sequential_visits,
    SerialSgd: _sequential_visits,
    SampledMiniBatch: _sampled_visits,
}


def _as_trace(
    visits: DataFrame, runs: Mapping[str, Optimizer], width: int
) -> DataFrame:
    def when_run_in(names: list[str], expr: str) -> Column:
        return F.when(F.col("run").isin(names), F.expr(expr))

    accumulator_expr = f"slice(state, {width + 1}, {width})"
    return visits.select(
        "run",
        F.expr("int(step) AS step"),
        "epoch",
        when_run_in(
            [n for n, run in runs.items() if not isinstance(run, Batch)],
            "int(block_id)",
        ).alias("block_id"),
        "n_rows",
        F.expr("n_drawn" if "n_drawn" in visits.columns else "bigint(NULL) AS n_drawn"),
        F.expr(f"slice(state, 1, {width}) AS weights"),
        when_run_in(
            [n for n, run in runs.items() if run.memory == "velocity"], accumulator_expr
        ).alias("velocity"),
        when_run_in(
            [n for n, run in runs.items() if run.memory == "squares"], accumulator_expr
        ).alias("squares"),
    )
