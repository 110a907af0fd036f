"""Vector arithmetic on the ``vector_pairs`` table. Each pair produces one row, even if its operands are invalid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from slopewise.functions import vectors
from slopewise.sources.tables import read_table

_OPERAND_COLUMNS = ("left_vec", "right_vec")


def vector_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the two vectors of each pair. Length mismatches are flagged and produce null."""
    return _with_mismatch_flag(
        spark, data_dir, vectors.add(*_OPERAND_COLUMNS).alias("sum_vec")
    )


def vector_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each pair's right vector from its left. Length mismatches are flagged and produce null."""
    return _with_mismatch_flag(
        spark, data_dir, vectors.subtract(*_OPERAND_COLUMNS).alias("diff_vec")
    )


def vector_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product of each pair. Length mismatches are flagged and produce null."""
    return _with_mismatch_flag(
        spark, data_dir, vectors.dot(*_OPERAND_COLUMNS).alias("dot")
    )


def vector_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each pair's left vector by its factor."""
    pairs = read_table(spark, data_dir, "vector_pairs")
    return pairs.select(
        "pair_id", vectors.scale("left_vec", "factor").alias("scaled_vec")
    )


def vector_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a zero vector and a vector filled with ``factor``, both the same length as the left vector."""
    return read_table(spark, data_dir, "vector_pairs").select(
        "pair_id",
        vectors.fill_like("left_vec").alias("zero_vec"),
        vectors.fill_like("left_vec", "factor").alias("constant_vec"),
    )


def _with_mismatch_flag(
    spark: SparkSession, data_dir: str, result: Column
) -> DataFrame:
    pairs = read_table(spark, data_dir, "vector_pairs")
    return pairs.select(
        "pair_id", vectors.length_mismatch(*_OPERAND_COLUMNS).alias("mismatch"), result
    )
