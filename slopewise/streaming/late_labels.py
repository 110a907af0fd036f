"""Evaluate predictions against labels that arrive on a separate stream.

Spark's stream-stream join would send all labels for one row to a single task, and requires a watermark that drops
late rows. Instead, each micro-batch is appended to a table partitioned by arrival day and matched against the days
within the join window using a batch join, which can be salted.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.calendar import to_micros, utc_day
from slopewise.operators.joins import lookup_join
from slopewise.plans.execution import cached, union_all
from slopewise.storage.tables import LogTable, Workspace
from slopewise.streaming.runner import (
    upsert_totals,
    process_available_data,
    deduplicate_stream,
)


def monitor_late_labels(
    predictions: DataFrame,
    updates: DataFrame,
    workspace: Workspace,
    earliest: timedelta,
    latest: timedelta,
) -> DataFrame:
    """Join predictions to labels and maintain the ``daily_error`` table, keyed by the labels' UTC arrival day.

    Both streams have ``row_id`` and ``arrived_at`` and may contain duplicates. ``predictions`` also has ``prediction``;
    ``updates`` has ``update_id`` and ``label``. A label matches if it arrives between ``earliest`` and ``latest`` after
    its prediction. The result has ``arrival_day``, ``n_matched``, ``n_unmatched`` and ``mse``.
    """
    events = union_all(
        [
            predictions.selectExpr(
                "false AS is_label",
                "row_id AS id",
                "row_id",
                "arrived_at",
                "prediction",
            ),
            updates.selectExpr(
                "true AS is_label", "update_id AS id", "row_id", "arrived_at", "label"
            ),
        ]
    )
    time_cols = [
        F.unix_micros("arrived_at").alias("arrived_micros"),
        F.unix_date(utc_day("arrived_at")).alias("day"),
    ]
    arrivals = (
        deduplicate_stream(events, "id", "is_label")
        .select("*", *time_cols)
        .drop("arrived_at")
    )
    log = workspace.log("arrivals", arrivals.schema, partition_by=["day"])
    table = workspace.table(
        "daily_error",
        "arrival_day date, n_labels bigint, n_matched bigint, squared_error double",
    )
    delay_bounds = to_micros(earliest), to_micros(latest)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.repartitionByRange("day", "id"), batch_id)
        history = _read_nearby_days(
            log, batch, batch_id, max(abs(earliest), abs(latest))
        )
        rows = union_all(
            [
                batch.withColumn("is_new", F.lit(True)),
                history.withColumn("is_new", F.lit(False)),
            ]
        )
        labels = rows.where("is_label").drop("prediction")
        labeled_predictions = rows.where("NOT is_label").join(
            labels.select("row_id").distinct(), "row_id", "left_semi"
        )
        with cached(labeled_predictions):
            upsert_totals(
                table,
                _compute_batch_increments(labels, labeled_predictions, delay_bounds),
                "arrival_day",
                batch_id,
            )

    process_available_data(arrivals, table, process_batch)
    daily_metrics = table.read().withColumn(
        "mse", F.try_divide("squared_error", "n_matched")
    )
    return daily_metrics.selectExpr(
        "arrival_day", "n_matched", "n_labels - n_matched AS n_unmatched", "mse"
    )


def _read_nearby_days(
    log: LogTable, batch: DataFrame, batch_id: int, max_delay: timedelta
) -> DataFrame:
    """Read earlier batches for the days within ``max_delay`` of this batch's days, pruning all other partitions."""
    margin = math.ceil(max_delay / timedelta(days=1))
    days = {
        day + offset
        for (day,) in batch.select("day").distinct().collect()
        for offset in range(-margin, margin + 1)
    }
    return log.read(range(batch_id)).where(F.col("day").isin(days))


def _compute_batch_increments(
    labels: DataFrame, predictions: DataFrame, delay_bounds: tuple[int, int]
) -> DataFrame:
    """Compute a batch's metric increments. Labels count on arrival; matches count when their second row arrives."""
    lookup = predictions.selectExpr(
        "row_id", "prediction", "arrived_micros AS made_micros", "is_new AS just_made"
    )
    is_new_match = f"(is_new OR just_made) AND arrived_micros - made_micros BETWEEN {delay_bounds[0]} AND {delay_bounds[1]}"
    return lookup_join(labels, lookup, "row_id", spread_by="id").select(
        utc_day(F.timestamp_micros("arrived_micros")).alias("arrival_day"),
        F.expr("IF(is_new, 1, 0) AS n_labels"),
        F.expr(f"IF({is_new_match}, 1, 0) AS n_matched"),
        F.expr(f"IF({is_new_match}, pow(prediction - label, 2), 0) AS squared_error"),
    )
