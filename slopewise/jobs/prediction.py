"""Batch prediction jobs that use stored models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.blocks import compute_block_id
from slopewise.functions.model import prediction, predict_with_row_weights
from slopewise.functions.numbers import is_finite, is_finite_vector, vector_literal
from slopewise.jobs._settings import HELD_OUT_BLOCK
from slopewise.operators.joins import as_of_join, lookup_join
from slopewise.operators.pooling import fit_pooled
from slopewise.operators.preparation import all_finite, mitigate_duplicate_skew
from slopewise.operators.selection import choose_optimizer, fit_on_blocks
from slopewise.operators.standardization import standardize
from slopewise.optimizers import DEFAULT_BLOCKS
from slopewise.plans.execution import run_concurrently, create_small_df
from slopewise.sources.tables import read_table
from slopewise.sources.training_sets import (
    FLAT_FEATURES,
    FLAT_WIDTH,
    VECTOR_WIDTH,
    to_flat_examples,
    load_flat_set,
    load_model_versions,
)
from slopewise.storage.tables import Workspace
from slopewise.training_set import TrainingSet

_PREDICTIONS_SCHEMA = "row_id bigint, held_out boolean, prediction double"


def score_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each observation with its source's model as of ``observed_at`` and write the ``scores`` table.

    Model versions with invalid weights are skipped. Scores are null if no model matches or the inputs are invalid.
    """
    observations = read_table(spark, data_dir, "observations").drop("arrived_at")
    versions = load_model_versions(spark, data_dir).drop("velocity")
    joined = as_of_join(
        mitigate_duplicate_skew(observations),
        versions,
        "source_id",
        "observed_at",
        "valid_from",
        "state_id",
    )
    predicted = F.when(
        all_finite(*FLAT_FEATURES), F.expr("v1 * weights[0] + v2 * weights[1]")
    )
    residual = F.when(is_finite("w"), predicted - F.col("w"))
    scores = joined.select(
        "row_id", "state_id", predicted.alias("prediction"), residual.alias("residual")
    )
    return Workspace(spark, output_dir).table("scores").replace(scores)


def predict_missing_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model with an intercept and predict labels for unlabeled and held-out examples.

    Features are standardized. The optimizer, learning rate and epoch count are selected by cross-validation on
    the training blocks only. The weights and hyperparameters are written to the ``model`` table, which is read
    back for prediction.
    """
    examples = read_table(spark, data_dir, "examples").where(
        is_finite_vector("features", VECTOR_WIDTH)
    )
    standardized = standardize(
        TrainingSet(examples.where(_is_training_row("label")), VECTOR_WIDTH),
        DEFAULT_BLOCKS,
    )
    if standardized is None:
        return create_small_df(spark, [], _PREDICTIONS_SCHEMA)

    optimizer = choose_optimizer(standardized.blocks)
    intercept, *weights = standardized.in_original_units(
        fit_on_blocks(standardized.blocks, optimizer)
    )
    model = create_small_df(
        spark,
        [
            (
                optimizer.name,
                optimizer.learning_rate,
                optimizer.epochs,
                standardized.moments.n_rows,
                intercept,
                weights,
            )
        ],
        "optimizer string, learning_rate double, epochs bigint, n_rows bigint, intercept double, "
        "weights array<double>",
    )

    stored_model = Workspace(spark, output_dir).table("model").replace(model).first()
    return examples.where(~_is_training_row("label")).select(
        "row_id",
        is_finite("label").alias("held_out"),
        (prediction("features", stored_model.weights) + stored_model.intercept).alias(
            "prediction"
        ),
    )


def predict_per_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict labels for unlabeled and held-out observations using each source's model.

    Per-source models are adapted from a shared model, which is also the fallback for unknown sources. The models
    are written to the ``source_models`` and ``shared_model`` tables, which are read back for prediction.
    """
    training = load_flat_set(spark, data_dir, keep=["source_id"]).where(
        _is_training_row("label")
    )
    pooled = fit_pooled(training, "source_id")
    if pooled is None:
        return create_small_df(spark, [], _PREDICTIONS_SCHEMA)

    workspace = Workspace(spark, output_dir)
    shared_model = create_small_df(spark, [(pooled.shared,)], "weights array<double>")
    fallback_model, source_models = run_concurrently(
        spark,
        [
            lambda: workspace.table("shared_model").replace(shared_model).first(),
            lambda: workspace.table("source_models").replace(pooled.models),
        ],
    )
    to_score = read_table(spark, data_dir, "observations").where(
        all_finite(*FLAT_FEATURES) & ~_is_training_row("w")
    )
    examples = to_flat_examples(to_score.dropDuplicates(["row_id"]), keep=["source_id"])
    joined = lookup_join(
        examples, source_models.select("source_id", "weights"), "source_id"
    )
    return joined.withColumn(
        "weights", F.coalesce("weights", vector_literal(fallback_model.weights))
    ).select(
        "row_id",
        is_finite("label").alias("held_out"),
        predict_with_row_weights("features", "weights", FLAT_WIDTH).alias("prediction"),
    )


def _is_training_row(label_column: str) -> Column:
    return is_finite(label_column) & (compute_block_id() != HELD_OUT_BLOCK)
