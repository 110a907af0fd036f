"""Jobs that train a single model with a single optimizer.

Jobs that take ``output_dir`` write the ``weight_trace`` and ``validation`` tables. The latter counts the input rows
dropped as invalid or duplicate. If there are no valid rows, every job returns an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.jobs._columns import explode_weights, split_pair
from slopewise.jobs._settings import (
    ADAGRAD,
    BATCH,
    HIGH_RATE_BATCH,
    HIGH_LEARNING_RATE,
    MINIBATCH,
    MOMENTUM,
    NORMALIZED,
    SAMPLED_MINIBATCH,
    SGD,
)
from slopewise.operators import averaging, fitting
from slopewise.operators.convergence import (
    run_conjugate_gradient,
    descend_until_converged,
)
from slopewise.operators.evaluation import mean_squared_errors, with_mse
from slopewise.operators.preparation import from_columns
from slopewise.operators.recording import fit_and_record, report_dropped_rows
from slopewise.operators.standardization import standardize
from slopewise.optimizers import Batch
from slopewise.plans.execution import run_concurrently, create_small_df
from slopewise.sources.tables import read_table
from slopewise.sources.training_sets import (
    FLAT_FEATURES,
    FLAT_LABEL,
    load_flat_set,
    load_order_value_set,
    load_vector_set,
    load_wide_set,
)
from slopewise.storage.tables import Workspace

_VISIT_KEY_COLUMNS = ("step", "epoch", "block_id")


def fit_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the observations with full-batch gradient descent and return the weights after each epoch."""
    trace = fit_and_record(load_flat_set(spark, data_dir), HIGH_RATE_BATCH, output_dir)
    return trace.select("epoch", "n_rows", *split_pair())


def fit_minibatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the observations with one mini-batch per block and return the weights after each update."""
    trace = fit_and_record(load_flat_set(spark, data_dir), MINIBATCH, output_dir)
    return trace.select(*_VISIT_KEY_COLUMNS, "n_rows", *split_pair())


def fit_sampled_minibatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the observations with one mini-batch per block, resampled with replacement for each update."""
    trace = fit_and_record(
        load_flat_set(spark, data_dir), SAMPLED_MINIBATCH, output_dir
    )
    return trace.select(*_VISIT_KEY_COLUMNS, "n_rows", "n_drawn", *split_pair())


def fit_sgd(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the observations with sequential SGD and return the weights after each block."""
    trace = fit_and_record(load_flat_set(spark, data_dir), SGD, output_dir)
    return trace.select(*_VISIT_KEY_COLUMNS, "n_rows", *split_pair())


def fit_momentum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the observations with momentum and return the weights and velocity after each block."""
    trace = fit_and_record(load_flat_set(spark, data_dir), MOMENTUM, output_dir)
    return trace.select(
        *_VISIT_KEY_COLUMNS,
        "n_rows",
        *split_pair(),
        *split_pair("velocity", "velocity"),
    )


def fit_normalized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the observations with normalized updates and return the weights after each block."""
    trace = fit_and_record(load_flat_set(spark, data_dir), NORMALIZED, output_dir)
    return trace.select(*_VISIT_KEY_COLUMNS, "n_rows", *split_pair())


def fit_adagrad(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the observations with Adagrad and return the weights and squared-gradient sums after each block."""
    trace = fit_and_record(load_flat_set(spark, data_dir), ADAGRAD, output_dir)
    return trace.select(
        *_VISIT_KEY_COLUMNS, *split_pair(), *split_pair("squares", "squares")
    )


def fit_in_stored_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the observations with SGD in a single scan, in storage order and with partitions as blocks.

    Row ids are not read and there is no shuffle, so duplicates are not removed and the result depends on the
    file layout. Only ``weight_trace`` is written.
    """
    training = from_columns(
        read_table(spark, data_dir, "observations"),
        FLAT_FEATURES,
        FLAT_LABEL,
        row_id=None,
    )
    trace = (
        Workspace(spark, output_dir)
        .table("weight_trace")
        .replace(fitting.fit_in_stored_order(training, SGD))
    )
    return trace.select(*_VISIT_KEY_COLUMNS, "n_rows", *split_pair())


def fit_batch_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the examples with full-batch gradient descent and return the weights after each epoch."""
    return explode_weights(
        fit_and_record(load_vector_set(spark, data_dir), BATCH, output_dir), "epoch"
    )


def fit_minibatch_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the examples with one mini-batch per block and return the weights after each update."""
    return explode_weights(
        fit_and_record(load_vector_set(spark, data_dir), MINIBATCH, output_dir),
        *_VISIT_KEY_COLUMNS,
    )


def fit_sgd_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the examples with sequential SGD and return the weights after each block."""
    return explode_weights(
        fit_and_record(load_vector_set(spark, data_dir), SGD, output_dir),
        *_VISIT_KEY_COLUMNS,
    )


def fit_momentum_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the examples with momentum and return the weights and velocity after each block."""
    return explode_weights(
        fit_and_record(load_vector_set(spark, data_dir), MOMENTUM, output_dir),
        *_VISIT_KEY_COLUMNS,
        velocity=True,
    )


def fit_normalized_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the examples with normalized updates and return the weights after each block."""
    return explode_weights(
        fit_and_record(load_vector_set(spark, data_dir), NORMALIZED, output_dir),
        *_VISIT_KEY_COLUMNS,
    )


def fit_minibatch_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the wide examples with one mini-batch per block and return the final weights."""
    return explode_weights(
        fitting.last_visits(
            fit_and_record(load_wide_set(spark, data_dir), MINIBATCH, output_dir)
        )
    )


def fit_sgd_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the wide examples with sequential SGD and return the final weights."""
    return explode_weights(
        fitting.last_visits(
            fit_and_record(load_wide_set(spark, data_dir), SGD, output_dir)
        )
    )


def fit_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress order value on quantity and return the intercept, slope and MSE per epoch."""
    training = load_order_value_set(spark, data_dir)
    trace = fitting.fit(training, Batch(0.1, epochs=20))
    return with_mse(training, trace).select("epoch", *split_pair(), "mse")


def fit_until_converged(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 1e-6,
    max_epochs: int = 100_000,
) -> DataFrame:
    """Run full-batch gradient descent on the observations until the gradient is near zero, up to ``max_epochs``."""
    training = load_flat_set(spark, data_dir)
    rows = []
    if moments := training.moments():
        weights, epochs, converged = descend_until_converged(
            moments, Batch(HIGH_LEARNING_RATE, max_epochs), tolerance
        )
        rows.append(
            (epochs, converged, *weights, *mean_squared_errors(training, weights))
        )
    return create_small_df(
        spark,
        rows,
        "epochs int, converged boolean, weight_1 double, weight_2 double, mse double",
    )


def fit_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on standardized examples with an intercept (feature 0) and return weights in scaled and original units."""
    rows = []
    if standardized := standardize(load_vector_set(spark, data_dir)):
        scaled = standardized.moments.descend(learning_rate=0.05, epochs=100)
        rows = zip(
            range(len(scaled)),
            scaled,
            standardized.in_original_units(scaled),
            strict=True,
        )
    return create_small_df(
        spark, rows, "feature_no int, scaled_weight double, weight double"
    )


def fit_block_averaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SGD independently on each block of examples and return the averaged weights after each epoch."""
    training = load_vector_set(spark, data_dir)
    weight_history, _ = run_concurrently(
        spark, [lambda: averaging.fit_block_averaging(training, SGD), training.moments]
    )
    rows = zip(
        range(1, len(weight_history) + 1),
        weight_history,
        mean_squared_errors(training, weight_history),
        strict=True,
    )
    trace = create_small_df(spark, rows, "epoch int, weights array<double>, mse double")
    return explode_weights(trace, "epoch", "mse").select(
        "epoch", "feature_no", "weight", "mse"
    )


def fit_normalized_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the final weights of ``fit_normalized_vectors`` without a serial pass over the table."""
    weights, n_rows = averaging.fit_normalized_in_parallel(
        load_vector_set(spark, data_dir), NORMALIZED
    )
    rows = [
        (feature_no, n_rows, weight)
        for feature_no, weight in enumerate(weights, 1)
        if n_rows
    ]
    return create_small_df(spark, rows, "feature_no int, n_rows bigint, weight double")


def fit_wide_to_convergence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the wide examples to convergence with conjugate gradient and return the final weights and MSE.

    The MSE per epoch is written to ``epoch_errors``. The final weights are written to ``model``, along with
    a ``converged`` flag.
    """
    training = load_wide_set(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    errors, model_rows = [], []
    if moments := training.moments():
        weight_history, converged = run_conjugate_gradient(moments)
        errors = mean_squared_errors(training, weight_history)
        model_rows = [(moments.n_rows, weight_history[-1], errors[-1], converged)]
    epoch_errors = create_small_df(
        spark, enumerate(errors), "epoch int, mse double"
    ).coalesce(1)
    model = create_small_df(
        spark,
        model_rows,
        "n_rows bigint, weights array<double>, mse double, converged boolean",
    )
    stored, *_ = run_concurrently(
        spark,
        [
            lambda: workspace.table("model").replace(model),
            lambda: workspace.table("epoch_errors").replace(epoch_errors),
            lambda: report_dropped_rows(workspace, training, moments.n_rows),
        ],
    )
    return explode_weights(stored, "n_rows", "mse").select(
        "feature_no", "n_rows", "weight", "mse"
    )
