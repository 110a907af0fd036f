"""Split a table into blocks, the units that an epoch iterates over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.blocks import compute_block_id
from slopewise.optimizers import DEFAULT_BLOCKS
from slopewise.plans.execution import top_n

#: Over-fetch factor for ``first_rows``, so that one scan usually finds enough distinct ids despite duplicates.
_ID_OVERFETCH = 8


def compute_block_count(n_rows: int, rows_per_block: int) -> int:
    """Return the number of blocks needed for about ``rows_per_block`` rows each."""
    return max(1, -(-n_rows // rows_per_block))


def assign_blocks(df: DataFrame, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Add a ``block_id`` column."""
    return df.withColumn("block_id", compute_block_id(blocks))


def in_visiting_order(df: DataFrame, *leading_cols: str) -> DataFrame:
    """Sort by ``leading_cols``, then ``block_id`` and ``row_id``. A large block can span many partitions."""
    return df.orderBy(*leading_cols, "block_id", "row_id")


def partition_sizes(df: DataFrame) -> DataFrame:
    """Return ``partition_id`` and ``n_rows`` for every physical partition, including empty ones."""
    row_counts = df.select(
        F.spark_partition_id().alias("partition_id"), F.lit(1).alias("n_rows")
    )
    all_partitions = df.sparkSession.range(partition_count(df)).selectExpr(
        "int(id)", "0"
    )
    return (
        row_counts.union(all_partitions)
        .groupBy("partition_id")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def partition_count(df: DataFrame) -> int:
    """Return the number of physical partitions. This triggers any shuffles in the DataFrame's plan."""
    return df.rdd.getNumPartitions()


def select_block(df: DataFrame, block_id: int) -> DataFrame:
    """Filter to one block. If the table is stored by block, only that block's files are read."""
    return df.where(F.col("block_id") == block_id)


def pack_blocks(df: DataFrame) -> DataFrame:
    """Return one record per block: ``block_id``, ``n_rows`` and ``members``, the examples sorted by id.

    Each record must fit in a task's memory, so choose the number of blocks with ``compute_block_count``.
    """
    members = F.sort_array(F.collect_list(F.struct("row_id", "features", "label")))
    # Partial aggregation does not shrink collect_list, so repartition first and build each list only once.
    by_block = df.repartition("block_id").groupBy("block_id")
    return by_block.agg(F.count("*").alias("n_rows"), members.alias("members"))


def first_rows(df: DataFrame, count: int = 20) -> DataFrame:
    """Return one row for each of the ``count`` smallest ids.

    A top-k scan of the id column finds the cutoff id, which avoids shuffling the full table. The scan is
    repeated only if duplicates leave too few distinct ids.
    """
    ids: list[int] = []
    remaining = df.select("row_id")
    while len(ids) < count:
        smallest = top_n(remaining, count * _ID_OVERFETCH, "row_id").collect()
        ids += sorted({row.row_id for row in smallest})
        if len(smallest) < count * _ID_OVERFETCH:
            break
        remaining = remaining.where(F.col("row_id") > ids[-1])
    selected = df.where(F.col("row_id") <= ids[:count][-1]) if ids else df.limit(0)
    return selected.dropDuplicates(["row_id"]).orderBy("row_id").limit(count)
