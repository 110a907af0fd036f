"""Jobs that compare optimizers on the same rows and blocks.

Jobs that take ``output_dir`` write the traces of all runs to a single ``weight_trace`` table, and the count of
excluded rows to ``validation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.blocks import compute_block_id
from slopewise.jobs._columns import explode_weights, split_pair
from slopewise.jobs._settings import (
    ADAGRAD,
    ALL_OPTIMIZERS,
    BATCH,
    BLOCKWISE_OPTIMIZERS,
    HIGH_RATE_BATCH,
    HIGH_LEARNING_RATE,
    FLAT_PROBE_WEIGHTS,
    MINIBATCH,
    MOMENTUM,
    NORMALIZED,
    SAMPLED_MINIBATCH,
    SGD,
)
from slopewise.operators.evaluation import (
    compute_min_mse,
    compute_centered_moments,
    with_mse,
)
from slopewise.operators.fitting import fit, last_visits
from slopewise.operators.per_key import fit_per_key
from slopewise.operators.preparation import from_columns
from slopewise.operators.racing import TrainingBudget, benchmark_optimizer
from slopewise.operators.recording import fit_and_record
from slopewise.optimizers import (
    DEFAULT_BLOCKS,
    MiniBatch,
    Momentum,
    Runs,
    SerialSgd,
    Sgd,
)
from slopewise.plans.execution import create_small_df
from slopewise.sources.line import line
from slopewise.sources.tables import read_table
from slopewise.sources.training_sets import (
    FLAT_FEATURES,
    FLAT_LABEL,
    load_flat_set,
    load_vector_set,
)
from slopewise.training_set import TrainingSet

#: The synthetic line ranges from 0 to this position, regardless of row count.
LINE_LENGTH = 1000
#: A run reaches the target when its MSE is at most this multiple of the minimum MSE.
TARGET_FACTOR = 1.1
#: An MSE below this fraction of the mean ``y^2`` is rounding error, so it meets any target.
NEGLIGIBLE_ERROR = 1e-24


def compare_optimizers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all five optimizers on the observations and rank them by final MSE."""
    runs = [
        HIGH_RATE_BATCH,
        MiniBatch(HIGH_LEARNING_RATE),
        Sgd(HIGH_LEARNING_RATE),
        Momentum(HIGH_LEARNING_RATE),
        NORMALIZED,
    ]
    final_errors_df = _compute_final_errors(
        load_flat_set(spark, data_dir), runs, output_dir
    )
    return final_errors_df.selectExpr(
        "*", "row_number() OVER (ORDER BY mse, optimizer) AS place"
    )


def compare_on_line(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all five optimizers on noise-free linear data with the same row count as the observations.

    The true weights are (3, 2), so the result isolates the effect of near collinearity on each optimizer.
    """
    n_rows = read_table(spark, data_dir, "observations").count()
    training = from_columns(
        line(spark, n_rows, length=LINE_LENGTH), FLAT_FEATURES, FLAT_LABEL
    )
    return _compute_final_errors(training, ALL_OPTIMIZERS, output_dir)


def compare_with_resampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare mini-batch descent on resampled blocks with the other four optimizers on noise-free linear data.

    The data has a feature offset of 5, and its 1,000 points repeat to match the row count of the observations. Updates
    on the last 300 points overshoot, so SGD must apply them sequentially.
    """
    n_rows = read_table(spark, data_dir, "observations").count()
    training = from_columns(
        line(spark, n_rows, offset=5, period=LINE_LENGTH), FLAT_FEATURES, FLAT_LABEL
    )
    runs = {
        run.name: run
        for run in (HIGH_RATE_BATCH, Momentum(HIGH_LEARNING_RATE), NORMALIZED)
    }
    final_errors_df = _compute_final_errors(
        training,
        {**runs, "sgd": SerialSgd(HIGH_LEARNING_RATE), "sampled": SAMPLED_MINIBATCH},
        output_dir,
    )
    return final_errors_df.selectExpr(
        "optimizer", f"{n_rows}L AS n_rows", "weight_1", "weight_2", "mse"
    )


def compare_loss_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, blocks: int = 12
) -> DataFrame:
    """Compute the MSE on all observations after each block for the four block-wise optimizers."""
    runs = [run.replace(blocks=blocks) for run in BLOCKWISE_OPTIMIZERS]
    with load_flat_set(spark, data_dir).laid_out(blocks) as training:
        loss_df = with_mse(training, fit_and_record(training, runs, output_dir))
    return loss_df.selectExpr("run AS optimizer", "step", "epoch", "block_id", "mse")


def compare_optimizers_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the MSE on the examples and the cumulative update count after each epoch for all five optimizers."""
    with load_vector_set(spark, data_dir).laid_out(DEFAULT_BLOCKS) as training:
        trace_df = with_mse(
            training, fit_and_record(training, ALL_OPTIMIZERS, output_dir)
        )
    n_updates = F.when(
        F.col("run").isin([run.name for run in ALL_OPTIMIZERS if run.per_row]),
        F.col("n_rows"),
    ).otherwise(1)
    return trace_df.groupBy(F.col("run").alias("optimizer"), "epoch").agg(
        (F.sum(n_updates) * F.col("epoch")).alias("n_updates"),
        F.max_by("mse", "step").alias("mse"),
    )


def weight_trace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the weight traces of five optimizers on the observations for plotting, one row per step and weight.

    Adagrad represents the adaptive optimizers so that all five can run in parallel.
    """
    with load_flat_set(spark, data_dir).laid_out(DEFAULT_BLOCKS) as training:
        trace_df = fit_and_record(
            training, [BATCH, MINIBATCH, SGD, MOMENTUM, ADAGRAD], output_dir
        )
    return explode_weights(trace_df, "run AS optimizer", "step", "epoch", "block_id")


def block_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one pass of each block-wise optimizer over every block of observations, from the same initial weights."""
    runs = [run.replace(epochs=1, blocks=1) for run in BLOCKWISE_OPTIMIZERS]
    training = load_flat_set(spark, data_dir).with_column(
        "block_id", compute_block_id()
    )
    models_df = fit_per_key(training, "block_id", runs, start=FLAT_PROBE_WEIGHTS)
    return models_df.select(
        F.col("run").alias("optimizer"), "block_id", "n_rows", *split_pair()
    )


def steps_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first step at which each block-wise optimizer is within ten percent of the minimum MSE."""
    with load_vector_set(spark, data_dir).laid_out(DEFAULT_BLOCKS) as training:
        trace_df = with_mse(training, fit(training, BLOCKWISE_OPTIMIZERS))
    reached_target = F.col("mse") <= TARGET_FACTOR * compute_min_mse(training)
    return trace_df.groupBy(F.col("run").alias("optimizer")).agg(
        F.min(F.when(reached_target, F.col("step"))).alias("step"),
        F.min("mse").alias("lowest_mse"),
    )


def time_to_target(
    spark: SparkSession,
    data_dir: str,
    max_passes: int = TrainingBudget.passes,
    max_epochs: int = TrainingBudget.epochs,
) -> DataFrame:
    """Benchmark how long each optimizer takes on this cluster to get within ten percent of the minimum MSE.

    Optimizers run sequentially as described in ``operators.racing``, and each reads the examples independently.
    Normalized updates run in parallel on shards. If ``reached`` is false, the row shows where the optimizer stopped.
    """
    training = load_vector_set(spark, data_dir)
    results = []
    if moments := training.moments():
        centered_moments = compute_centered_moments(training, moments.optimum()[None])
        target_mse = (
            TARGET_FACTOR * float(centered_moments.mse(centered_moments.optimum()))
            + NEGLIGIBLE_ERROR * centered_moments.label_square
        )
        budget = TrainingBudget(max_passes, max_epochs)
        results = [
            benchmark_optimizer(
                load_vector_set(spark, data_dir),
                type(run),
                centered_moments,
                target_mse,
                budget,
            )
            for run in ALL_OPTIMIZERS
        ]
    results_df = create_small_df(
        spark,
        results,
        "optimizer string, reached boolean, seconds double, epochs int, passes int, learning_rate double, mse double",
    )
    return results_df.selectExpr(
        "*", "row_number() OVER (ORDER BY reached DESC, seconds) AS place"
    )


def _compute_final_errors(
    examples: TrainingSet, runs: Runs, output_dir: str | None
) -> DataFrame:
    with examples.laid_out(DEFAULT_BLOCKS) as training:
        final_errors_df = with_mse(
            training, last_visits(fit_and_record(training, runs, output_dir))
        )
    return final_errors_df.select(F.col("run").alias("optimizer"), *split_pair(), "mse")
