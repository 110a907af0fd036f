"""Loaders for the training sets and stored models in the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.numbers import ColumnOrName, is_finite_vector, vector_literal
from slopewise.operators.joins import get_latest_per_key
from slopewise.operators.preparation import (
    all_finite,
    assemble,
    from_columns,
    from_vectors,
)
from slopewise.sources.tables import read_table
from slopewise.training_set import TrainingSet

#: The feature columns and the label column of flat rows.
FLAT_FEATURES = ("v1", "v2")
FLAT_LABEL = "w"

FLAT_WIDTH = len(FLAT_FEATURES)
VECTOR_WIDTH = 12
WIDE_WIDTH = 512

#: Divisors that scale order totals to roughly 1.
QUANTITY_UNIT = 100
PRICE_UNIT = 100_000


def load_flat_set(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> TrainingSet:
    """Load the deduplicated observations with finite features and label, retaining the ``keep`` columns."""
    observations = read_table(spark, data_dir, "observations")
    return from_columns(
        observations, FLAT_FEATURES, FLAT_LABEL, keep=keep, has_repeats=True
    )


def load_flat_set_with_source(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> TrainingSet:
    """Load the rows of ``load_flat_set`` that have a non-null ``source_id``, retaining that column."""
    return load_flat_set(spark, data_dir, ["source_id", *keep]).where(
        "source_id IS NOT NULL"
    )


def to_flat_examples(
    observations: DataFrame, keep: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Convert observations to examples without filtering invalid rows, retaining the ``keep`` columns."""
    return assemble(observations, FLAT_FEATURES, FLAT_LABEL, keep=keep)


def load_vector_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load the valid rows of ``examples``."""
    return from_vectors(read_table(spark, data_dir, "examples"), VECTOR_WIDTH)


def load_wide_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load the valid rows of ``wide_examples``."""
    return from_vectors(read_table(spark, data_dir, "wide_examples"), WIDE_WIDTH)


def load_order_value_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load one example per order, with an intercept term and total quantity as features and total price as label."""
    line_items = read_table(spark, data_dir, "lineitem").where(
        all_finite("l_quantity", "l_extendedprice")
    )
    orders = line_items.groupBy("l_orderkey").agg(
        (F.sum("l_quantity") / QUANTITY_UNIT).alias("quantity"),
        (F.sum("l_extendedprice") / PRICE_UNIT).alias("price"),
    )
    return TrainingSet(
        assemble(orders, [F.lit(1.0), "quantity"], "price", "l_orderkey"), width=2
    )


def load_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model versions in ``start_weights`` with valid weights, replacing invalid velocities with zeros."""
    versions = read_table(spark, data_dir, "start_weights").where(
        is_finite_vector("weights", FLAT_WIDTH)
    )
    velocity = F.when(is_finite_vector("velocity", FLAT_WIDTH), F.col("velocity"))
    return versions.withColumn(
        "velocity", velocity.otherwise(vector_literal([0.0] * FLAT_WIDTH))
    )


def load_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid model version for each source."""
    return get_latest_per_key(
        load_model_versions(spark, data_dir), "source_id", "valid_from", "state_id"
    )
