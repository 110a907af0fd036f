"""Train a single model on a stream, updating it at the end of each arrival-time period."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from slopewise.functions.calendar import floor_micros, to_micros
from slopewise.operators.joins import get_latest_per_key
from slopewise.optimizers import Batch
from slopewise.plans.execution import create_small_df
from slopewise.plans.moments import CenteredMoments, Moments, compute_precise_moments
from slopewise.storage.tables import Workspace
from slopewise.streaming.runner import process_available_data, deduplicate_stream
from slopewise.training_set import TrainingSet

_MOMENTS_TYPE = "struct<n_rows: bigint, sums: array<double>, center: array<double>, residual_sums: array<double>>"
_TRACE_SCHEMA = (
    "start_micros bigint, revision bigint, weights array<double>, mse_before double, mse_after double, "
    f"own {_MOMENTS_TYPE}, so_far {_MOMENTS_TYPE}"
)


def fit_stream_by_period(
    arrivals: TrainingSet,
    workspace: Workspace,
    period: timedelta,
    optimizer: Batch,
    cumulative: bool,
) -> DataFrame:
    """Run ``optimizer`` after each non-empty ``arrived_at`` period, warm-starting from the current weights.

    Training uses that period's rows or, if ``cumulative``, all rows so far. The ``weight_trace`` table stores each
    period's weights and moments, so no row is read twice.

    A period is published as soon as it has rows. Additional rows, no matter how late, append a new revision of that
    period and all later ones, so each row counts exactly once. The result has the latest revisions: ``period_start``,
    ``n_new``, ``n_rows`` (cumulative), ``weights``, and ``mse_before`` and ``mse_after`` on the training rows.
    """
    width = arrivals.width
    table = workspace.log("weight_trace", _TRACE_SCHEMA)

    def read_latest_revisions() -> DataFrame:
        return get_latest_per_key(table.read(), "start_micros", "revision")

    def compute_revisions(
        period_moments: dict[int, Moments], revision: int
    ) -> list[tuple]:
        empty_moments = Moments.total([], width)
        first_start = min(period_moments)
        weights = np.zeros(width)
        cumulative_moments = empty_moments
        previous = (
            read_latest_revisions()
            .where(F.col("start_micros") < first_start)
            .orderBy(F.desc("start_micros"))
            .limit(1)
        )
        for row in previous.unionByName(
            read_latest_revisions().where(F.col("start_micros") >= first_start)
        ).collect():
            if row.start_micros < first_start:
                weights = row.weights
                cumulative_moments = _deserialize_moments(row.so_far, width)
            else:
                period_moments[row.start_micros] = period_moments.get(
                    row.start_micros, empty_moments
                ) + _deserialize_moments(row.own, width)
        rows = []
        for start in sorted(period_moments):
            cumulative_moments += period_moments[start]
            moments = cumulative_moments if cumulative else period_moments[start]
            prev_weights = weights
            weights = moments.descend(
                optimizer.learning_rate, optimizer.epochs, weights
            )
            rows.append(
                (
                    start,
                    revision,
                    weights,
                    *moments.mse([prev_weights, weights]),
                    _serialize_moments(period_moments[start]),
                    _serialize_moments(cumulative_moments),
                )
            )
        return rows

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_moments = compute_precise_moments(batch, width, "start_micros")
        table.append(
            create_small_df(
                workspace.spark,
                compute_revisions(batch_moments, batch_id) if batch_moments else [],
                _TRACE_SCHEMA,
            ).coalesce(1),
            batch_id,
        )

    start = floor_micros("arrived_at", to_micros(period)).alias("start_micros")
    process_available_data(
        deduplicate_stream(
            arrivals.rows.select("row_id", "features", "label", start), "row_id"
        ),
        table,
        process_batch,
    )
    return read_latest_revisions().selectExpr(
        "timestamp_micros(start_micros) AS period_start",
        "own.n_rows AS n_new",
        "so_far.n_rows",
        "weights",
        "mse_before",
        "mse_after",
    )


def _serialize_moments(moments: Moments) -> tuple:
    if isinstance(moments, CenteredMoments):
        return (
            moments.n_rows,
            moments.sums.ravel(),
            moments.center,
            moments.residuals.sums.ravel(),
        )
    return moments.n_rows, moments.sums.ravel(), None, None


def _deserialize_moments(row: Row, width: int) -> Moments:
    sums = np.reshape(row.sums, (width + 1, -1))
    if row.center is None:
        return Moments(row.n_rows, sums)
    residuals = Moments(row.n_rows, np.reshape(row.residual_sums, sums.shape))
    return CenteredMoments(row.n_rows, sums, np.array(row.center), residuals)
