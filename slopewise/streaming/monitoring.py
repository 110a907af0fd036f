"""Monitor the prediction error of stored models on a stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.calendar import to_micros, utc_hour
from slopewise.functions.model import predict_with_row_weights
from slopewise.operators.joins import lookup_join
from slopewise.plans.execution import cached
from slopewise.storage.tables import Workspace
from slopewise.streaming.runner import (
    upsert_totals,
    process_available_data,
    deduplicate_stream,
)
from slopewise.training_set import TrainingSet


def monitor_hourly_error(
    arrivals: TrainingSet,
    models: DataFrame,
    key: str,
    workspace: Workspace,
    late_after: timedelta,
) -> DataFrame:
    """Score a stream with the ``weights`` for each row's key and maintain the ``hourly_error`` table.

    The stream may be out of order and contain duplicates. Each row is counted in the UTC hour of its ``observed_at``,
    no matter how late it arrives. Rows without a model or an event time are skipped. The result has ``hour_start``,
    ``n_rows``, ``n_late``, ``bias`` and ``mse``.
    """
    delay = F.unix_micros("arrived_at") - F.unix_micros("observed_at")
    time_cols = [
        utc_hour("observed_at").alias("hour_start"),
        (delay > to_micros(late_after)).alias("is_late"),
    ]
    timestamped = arrivals.rows.where("observed_at IS NOT NULL")
    rows = deduplicate_stream(
        timestamped.select("row_id", key, "features", "label", *time_cols), "row_id"
    )
    table = workspace.table(
        "hourly_error",
        "hour_start timestamp, n_rows bigint, n_late bigint, error double, squared_error double",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        error = predict_with_row_weights("features", "weights", arrivals.width) - F.col(
            "label"
        )
        scored = (
            lookup_join(batch, weights, key)
            .where("weights IS NOT NULL")
            .withColumn("error", error)
        )
        increments = scored.selectExpr(
            "hour_start",
            "1 AS n_rows",
            "int(is_late) AS n_late",
            "error",
            "error * error AS squared_error",
        )
        upsert_totals(table, increments, "hour_start", batch_id)

    with cached(models.select(key, "weights")) as weights:
        process_available_data(rows, table, process_batch)
    return table.read().selectExpr(
        "hour_start",
        "n_rows",
        "n_late",
        "error / n_rows AS bias",
        "squared_error / n_rows AS mse",
    )
