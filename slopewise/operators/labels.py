"""Merge separately arriving labels into a table of examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.joins import get_latest_per_key


def merge_labels(examples: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest label update to each example, even if the new label is null.

    ``updates`` has the columns ``row_id``, ``label``, ``arrived_at`` and ``update_id``; the last two determine
    which update is latest. Updates with no matching example are ignored. ``label_version`` records the applied
    update, so the merge is idempotent and ignores stale updates.
    """
    if "label_version" not in examples.columns:
        null_version = F.lit(None).cast(
            "struct<arrived_at: timestamp, update_id: bigint>"
        )
        examples = examples.withColumn("label_version", null_version)
    latest_updates = get_latest_per_key(
        updates, "row_id", "arrived_at", "update_id"
    ).select(
        "row_id",
        F.col("label").alias("new_label"),
        F.struct("arrived_at", "update_id").alias("new_version"),
    )
    is_newer = "new_version IS NOT NULL AND (label_version IS NULL OR new_version > label_version)"
    merged = examples.join(latest_updates, "row_id", "left").withColumns(
        {
            "label": F.expr(f"IF({is_newer}, new_label, label)"),
            "label_version": F.expr(f"IF({is_newer}, new_version, label_version)"),
        }
    )
    return merged.drop("new_label", "new_version")
