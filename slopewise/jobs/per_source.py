"""Jobs that train one model per observation source. Rows without a source are skipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.blocks import compute_block_id
from slopewise.functions.model import predict_with_row_weights
from slopewise.jobs._columns import split_pair
from slopewise.jobs._settings import (
    HIGH_RATE_BATCH,
    HELD_OUT_BLOCK,
    MOMENTUM,
    NORMALIZED,
    SGD,
)
from slopewise.operators.joins import lookup_join
from slopewise.operators.per_key import warm_start_per_key, fit_per_key
from slopewise.optimizers import Optimizer
from slopewise.plans.execution import cached
from slopewise.sources.training_sets import (
    load_latest_models,
    load_flat_set_with_source,
)
from slopewise.storage.tables import Workspace


def fit_batch_per_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one model per source with full-batch gradient descent and write it to the ``models`` table."""
    return _fit_and_store(spark, data_dir, HIGH_RATE_BATCH, output_dir)


def fit_normalized_per_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one model per source with normalized updates and write it to the ``models`` table."""
    return _fit_and_store(spark, data_dir, NORMALIZED, output_dir)


def best_optimizer_per_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train with three optimizers per source and write the model with the lowest held-out MSE to ``models``.

    A source must have both training and held-out rows. Ties are broken alphabetically by optimizer name.
    """
    observations = load_flat_set_with_source(spark, data_dir)
    training = observations.where(compute_block_id() != HELD_OUT_BLOCK)
    held_out = observations.where(compute_block_id() == HELD_OUT_BLOCK)
    runs = [SGD, MOMENTUM, NORMALIZED]
    grouped_models = fit_per_key(training, "source_id", runs).groupBy(
        "source_id", F.col("n_rows").alias("n_train")
    )
    pivoted_weights = grouped_models.pivot("run", [run.name for run in runs]).agg(
        F.max("weights")
    )

    def score_run(name: str) -> Column:
        error = predict_with_row_weights("features", name, held_out.width) - F.col(
            "label"
        )
        test_mse = F.avg(error * error).alias("test_mse")
        return F.struct(
            test_mse, F.lit(name).alias("optimizer"), F.col(name).alias("weights")
        )

    with cached(pivoted_weights) as models:
        test_groups = (
            lookup_join(held_out.rows, models, "source_id")
            .where("n_train > 0")
            .groupBy(*models.columns)
        )
        best = test_groups.agg(
            F.count("*").alias("n_test"),
            F.least(*(score_run(run.name) for run in runs)).alias("best"),
        )
        table = Workspace(spark, output_dir).table("models")
        stored = table.replace(best.select("source_id", "n_train", "n_test", "best.*"))
    return stored.select(
        "source_id", "n_train", "n_test", "optimizer", "test_mse", *split_pair()
    )


def warm_start_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warm-start from each source's stored model and run one momentum epoch over the newly arrived rows.

    The ``models`` table is initialized with the stored states, then the trained states are upserted. ``outcome``
    indicates whether a source was ``updated``, ``inserted`` (no previous state) or ``kept`` (no new rows).
    """
    table = Workspace(spark, output_dir).table("models")
    states = table.replace(
        load_latest_models(spark, data_dir).selectExpr(
            "source_id",
            "'kept' AS outcome",
            "0L AS n_rows",
            "weights",
            "velocity",
            "valid_from",
        )
    )
    observations = load_flat_set_with_source(spark, data_dir, keep=["arrived_at"])
    joined = lookup_join(
        observations.sortable(), states.select("source_id", "valid_from"), "source_id"
    )
    new_observations = observations.derive(
        joined.where("valid_from IS NULL OR arrived_at >= valid_from")
    )
    trained_models = warm_start_per_key(
        states, new_observations, "source_id", MOMENTUM.replace(epochs=1, blocks=1)
    )
    changes = trained_models.selectExpr(
        "source_id",
        "IF(had_model, 'updated', 'inserted') AS outcome",
        "n_rows",
        "weights",
        "velocity",
    )
    models = table.upsert(changes, "source_id")
    return models.select(
        "source_id",
        "outcome",
        "n_rows",
        *split_pair(),
        *split_pair("velocity", "velocity"),
    )


def _fit_and_store(
    spark: SparkSession, data_dir: str, optimizer: Optimizer, output_dir: str | None
) -> DataFrame:
    models = fit_per_key(
        load_flat_set_with_source(spark, data_dir), "source_id", optimizer
    )
    return (
        Workspace(spark, output_dir)
        .table("models")
        .replace(models)
        .select("source_id", "n_rows", *split_pair())
    )
