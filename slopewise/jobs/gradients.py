"""Jobs that compute gradients at fixed weights to inspect the intermediate results of a training step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.jobs._columns import split_pair
from slopewise.jobs._settings import (
    FLAT_PROBE_WEIGHTS,
    NORMALIZED,
    VECTOR_PROBE_WEIGHTS,
    WIDE_PROBE_WEIGHT,
)
from slopewise.operators.blocks import assign_blocks
from slopewise.operators.gradients import (
    gradient_totals,
    with_gradients,
    with_normalized_steps,
)
from slopewise.operators.sampling import with_sample_counts
from slopewise.sources.tables import read_table
from slopewise.sources.training_sets import (
    load_flat_set,
    load_vector_set,
    load_wide_set,
)


def row_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction and gradient for every example, including invalid ones."""
    examples = read_table(spark, data_dir, "examples")
    return with_gradients(examples, VECTOR_PROBE_WEIGHTS).select(
        "row_id", "prediction", "gradient"
    )


def normalized_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normalized optimizer's step size for each valid example."""
    steps_df = with_normalized_steps(
        load_vector_set(spark, data_dir).rows, VECTOR_PROBE_WEIGHTS, NORMALIZED
    )
    return steps_df.select("row_id", "gradient_norm", "rate", "step_length")


def block_gradient_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the gradients per block of examples to get the partial aggregates of one full-batch epoch."""
    totals_df = gradient_totals(
        assign_blocks(load_vector_set(spark, data_dir).rows),
        VECTOR_PROBE_WEIGHTS,
        ["block_id"],
    )
    exploded_df = totals_df.selectExpr("block_id", "n_rows", "posexplode(gradient_sum)")
    return exploded_df.selectExpr(
        "block_id", "pos + 1 AS feature_no", "n_rows", "col AS gradient_sum"
    )


def block_gradient_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean gradient per block of observations, as used in one mini-batch step."""
    totals_df = gradient_totals(
        assign_blocks(load_flat_set(spark, data_dir).rows),
        FLAT_PROBE_WEIGHTS,
        ["block_id"],
    )
    return totals_df.select(
        "block_id", "n_rows", *split_pair("gradient_mean", "gradient")
    )


def mean_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean gradient over all wide examples, returning one row per feature."""
    training = load_wide_set(spark, data_dir)
    totals_df = gradient_totals(training.rows, [WIDE_PROBE_WEIGHT] * training.width)
    exploded_df = totals_df.selectExpr("n_rows", "posexplode(gradient_mean)")
    return exploded_df.selectExpr("pos + 1 AS feature_no", "n_rows", "col AS gradient")


def sampled_mean_gradient(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate the mean gradient of the observations from a deterministic sample with replacement."""
    totals_df = gradient_totals(
        with_sample_counts(load_flat_set(spark, data_dir).rows, fraction),
        FLAT_PROBE_WEIGHTS,
        copies="copies",
    )
    return totals_df.select(
        "n_rows", "n_drawn", *split_pair("gradient_mean", "gradient")
    )
