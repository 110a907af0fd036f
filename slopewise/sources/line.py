"""Noise-free synthetic linear data for comparing optimizers against a known solution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The label at position t is SLOPE * t + INTERCEPT.
SLOPE = 5
INTERCEPT = 2


def line(
    spark: SparkSession,
    n_rows: int,
    offset: float = 1,
    length: int | None = None,
    period: int | None = None,
) -> DataFrame:
    """Generate rows with ``row_id`` 1 to ``n_rows``, ``v1 = t``, ``v2 = t + offset`` and the label ``w = 5t + 2``.

    The position ``t`` defaults to the row ID. ``period`` restarts it at 1 after that many rows, and ``length``
    rescales it to end at that value regardless of the row count. The two features are nearly collinear, so gradient
    descent converges to the exact weights very slowly.
    """
    row_id = F.col("id")
    index = row_id if period is None else 1 + (row_id - 1) % period
    position = (
        index.cast("double") if length is None else index * length / (period or n_rows)
    )
    return spark.range(1, n_rows + 1).select(
        row_id.alias("row_id"),
        position.alias("v1"),
        (position + offset).alias("v2"),
        (SLOPE * position + INTERCEPT).alias("w"),
    )
