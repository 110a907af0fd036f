"""Helpers for flattening vector columns in job output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_pair(vector: str = "weights", prefix: str = "weight") -> list[Column]:
    """Split a two-element vector into the columns ``<prefix>_1`` and ``<prefix>_2``."""
    return [F.expr(f"{vector}[{i}] AS {prefix}_{i + 1}") for i in range(2)]


def explode_weights(
    df: DataFrame, *keep_cols: str, velocity: bool = False
) -> DataFrame:
    """Explode ``weights`` into one row per element, with ``keep_cols``, ``feature_no`` (1-based) and ``weight``."""
    exploded_df = df.selectExpr("*", "posexplode(weights) AS (index, weight)")
    extra_cols = ["velocity[index] AS velocity"] if velocity else []
    return exploded_df.selectExpr(
        *keep_cols, "index + 1 AS feature_no", "weight", *extra_cols
    )
