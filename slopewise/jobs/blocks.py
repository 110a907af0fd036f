"""Jobs for assigning rows to blocks and inspecting their distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.jobs._settings import SAMPLE_FRACTION
from slopewise.operators import blocks as blocking
from slopewise.operators.preparation import all_finite
from slopewise.operators.sampling import with_sample_counts
from slopewise.optimizers import DEFAULT_BLOCKS
from slopewise.plans.execution import union_all
from slopewise.sources.tables import read_table
from slopewise.sources.training_sets import (
    FLAT_FEATURES,
    FLAT_LABEL,
    load_flat_set,
    load_vector_set,
)


def preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the raw observations with the lowest row IDs, along with their block IDs."""
    preview_df = blocking.first_rows(read_table(spark, data_dir, "observations"), count)
    return blocking.assign_blocks(preview_df).select(
        "row_id", "block_id", *FLAT_FEATURES, FLAT_LABEL
    )


def assign_blocks(
    spark: SparkSession, data_dir: str, blocks: int = DEFAULT_BLOCKS
) -> DataFrame:
    """Assign a block ID to every example, including invalid ones."""
    blocked_df = blocking.assign_blocks(read_table(spark, data_dir, "examples"), blocks)
    return blocked_df.select("row_id", "block_id", "features", "label")


def repartition_blocks(
    spark: SparkSession,
    data_dir: str,
    blocks: int = DEFAULT_BLOCKS,
    partitions: int | None = None,
) -> DataFrame:
    """Repartition the valid examples evenly, sorted in training order.

    The result has exactly ``partitions`` partitions. The default is one per core, or more for a large table.
    """
    sorted_df = load_vector_set(spark, data_dir).in_visiting_order(blocks, partitions)
    return sorted_df.select("row_id", "block_id", "features", "label")


def physical_partition_report(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = (10, 12)
) -> DataFrame:
    """Repartition all observations for each given partition count and report the partition sizes.

    Round-robin partitioning keeps the result balanced regardless of data skew. An empty table returns no rows.
    """
    observations = read_table(spark, data_dir, "observations")
    partitions_before = blocking.partition_count(observations)
    ids_df = observations.select("row_id")
    sizes_df = union_all(
        blocking.partition_sizes(ids_df.repartition(n)).withColumn(
            "n_requested", F.lit(n)
        )
        for n in counts
    )
    return sizes_df.selectExpr(
        "n_requested",
        "partition_id",
        "n_rows",
        f"{partitions_before} AS partitions_before",
        "int(count(*) OVER (PARTITION BY n_requested)) AS partitions_after",
        "sum(n_rows) OVER (PARTITION BY n_requested) AS total_rows",
    ).where("total_rows > 0")


def select_block(spark: SparkSession, data_dir: str, block_id: int = 3) -> DataFrame:
    """Return the raw examples in one block."""
    return blocking.select_block(assign_blocks(spark, data_dir), block_id)


def block_count(spark: SparkSession, data_dir: str, blocks: int = 12) -> DataFrame:
    """Count the non-empty blocks of examples, which is the number of blocks processed per epoch."""
    return assign_blocks(spark, data_dir, blocks).agg(
        F.count_distinct("block_id").alias("n_blocks")
    )


def row_count(
    spark: SparkSession, data_dir: str, blocks: int = DEFAULT_BLOCKS
) -> DataFrame:
    """Count valid observations per block and in total (null block ID). These are the denominators of the means."""
    blocked_df = blocking.assign_blocks(load_flat_set(spark, data_dir).rows, blocks)
    return blocked_df.rollup("block_id").agg(F.count("*").alias("n_rows"))


def block_sizes(spark: SparkSession, data_dir: str, blocks: int = 12) -> DataFrame:
    """Count the raw, distinct and valid observations per block, along with table-level totals."""
    deduped_df = (
        read_table(spark, data_dir, "observations")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.bool_and(all_finite(*FLAT_FEATURES, FLAT_LABEL)).alias("usable"),
        )
    )
    sizes_df = (
        blocking.assign_blocks(deduped_df, blocks)
        .groupBy("block_id")
        .agg(
            F.sum("deliveries").alias("n_delivered"),
            F.count("*").alias("n_rows"),
            F.count_if("usable").alias("n_usable"),
        )
    )
    # The unpartitioned window only processes one row per block.
    return sizes_df.selectExpr(
        "*",
        "int(count(*) OVER ()) AS n_blocks",
        "sum(n_usable) OVER () AS total_usable",
    )


def pack_blocks(
    spark: SparkSession, data_dir: str, rows_per_block: int = 100
) -> DataFrame:
    """Pack valid examples into records of about ``rows_per_block`` rows. The record count scales with table size."""
    valid_df = load_vector_set(spark, data_dir).rows
    return blocking.pack_blocks(
        blocking.assign_blocks(
            valid_df, blocking.compute_block_count(valid_df.count(), rows_per_block)
        )
    )


def resample_blocks(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return the number of times each example is drawn in a deterministic sample with replacement."""
    return with_sample_counts(assign_blocks(spark, data_dir), fraction).select(
        "row_id", "block_id", "copies"
    )
