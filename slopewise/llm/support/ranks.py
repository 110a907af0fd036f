"""Ranks and running totals within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewise.plans.execution import get_shuffle_partitions


def hash_range_bucket(spark: SparkSession, hash_col: Column | str) -> Column:
    """Bucket a 64-bit hash by its leading bits, using enough bits to spread one group evenly over all partitions."""
    return F.shiftright(hash_col, 64 - (8 * get_shuffle_partitions(spark)).bit_length())


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the preceding rows in the same group.

    Rows are ordered by ``bucket`` and then by ``order_cols``. Each bucket is summed independently and offset by the
    total of the preceding buckets, so no task processes a whole group. The input DataFrame is read twice.
    """

    def sum_preceding(
        values: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(values).over(window), F.lit(0))

    bucketed_df = df.withColumn("_stretch", bucket)
    keys = [*group_cols, "_stretch"]
    totals_df = bucketed_df.groupBy(*keys).agg(F.sum(weight).alias("_total"))
    offsets_df = totals_df.select(
        *keys, sum_preceding(F.col("_total"), group_cols, ["_stretch"]).alias("_base")
    )
    local_sums_df = bucketed_df.withColumn(
        output_col, sum_preceding(weight, keys, order_cols)
    )
    return (
        local_sums_df.join(offsets_df, keys)
        .withColumn(output_col, F.col(output_col) + F.col("_base"))
        .drop("_stretch", "_base")
    )
