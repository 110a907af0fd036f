"""Structured Streaming jobs over the input tables.

Each job streams directly from the table's files. A rerun with the same ``output_dir`` resumes interrupted work and
processes new files. Out-of-order rows cause the subsequent results to be recomputed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.calendar import utc_day
from slopewise.functions.model import prediction
from slopewise.functions.numbers import is_finite
from slopewise.jobs._columns import split_pair
from slopewise.jobs._settings import HIGH_RATE_BATCH, FLAT_PROBE_WEIGHTS, LEARNING_RATE
from slopewise.operators.preparation import (
    ACCEPTED,
    OUTCOME_COLUMN,
    all_finite,
    from_columns,
)
from slopewise.optimizers import Batch
from slopewise.sources.tables import stream_table
from slopewise.sources.training_sets import (
    FLAT_FEATURES,
    FLAT_LABEL,
    FLAT_WIDTH,
    load_latest_models,
    to_flat_examples,
)
from slopewise.storage.tables import Workspace
from slopewise.streaming.late_labels import monitor_late_labels
from slopewise.streaming.monitoring import monitor_hourly_error
from slopewise.streaming.online import fit_stream_per_key
from slopewise.streaming.periodic import fit_stream_by_period
from slopewise.streaming.training_table import ingest_examples
from slopewise.training_set import TrainingSet

#: Approximate input size of one micro-batch, in bytes.
BATCH_BYTES = 4 << 40


def stream_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream deduplicated observations into the ``training`` table and return counts by arrival day and block."""
    stream = stream_table(spark, data_dir, "observations", batch_bytes)
    stored = ingest_examples(
        to_flat_examples(stream, keep=["arrived_at"]),
        FLAT_WIDTH,
        Workspace(spark, output_dir),
    )
    is_accepted = F.col(OUTCOME_COLUMN) == ACCEPTED
    return stored.groupBy(utc_day("arrived_at").alias("arrival_day"), "block_id").agg(
        F.count_if(is_accepted).alias("n_stored"),
        F.count_if(~is_accepted).alias("n_quarantined"),
        F.sum(F.when(is_accepted, F.col("label"))).alias("label_sum"),
    )


def stream_hourly_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score incoming observations with their source's latest weights and return the error per event-time hour."""
    stream = _usable(
        stream_table(spark, data_dir, "observations", batch_bytes),
        "source_id",
        "observed_at",
    )
    models = load_latest_models(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return monitor_hourly_error(
        stream, models, "source_id", workspace, late_after=timedelta(hours=1)
    )


def stream_batch_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """After each arrival day, warm-start full-batch gradient descent on all data to date and publish the weights."""
    stream = _usable(stream_table(spark, data_dir, "observations", batch_bytes))
    daily = fit_stream_by_period(
        stream,
        Workspace(spark, output_dir),
        timedelta(days=1),
        HIGH_RATE_BATCH,
        cumulative=True,
    )
    arrival_day = utc_day("period_start").alias("arrival_day")
    return daily.select(
        arrival_day, "n_new", "n_rows", *split_pair(), F.col("mse_after").alias("mse")
    )


def stream_hourly_minibatch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Evaluate the model on each arrival hour's rows, then apply one mini-batch update from those rows."""
    stream = _usable(stream_table(spark, data_dir, "observations", batch_bytes))
    optimizer = Batch(LEARNING_RATE, epochs=1)
    hourly = fit_stream_by_period(
        stream,
        Workspace(spark, output_dir),
        timedelta(hours=1),
        optimizer,
        cumulative=False,
    )
    return hourly.select(
        F.expr("period_start AS hour_start"),
        F.expr("n_new AS n_rows"),
        "mse_before",
        *split_pair(),
    )


def stream_sgd_per_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Train one model per source with online SGD, scoring each incoming row before updating the weights."""
    stream = _usable(
        stream_table(spark, data_dir, "observations", batch_bytes), "source_id"
    )
    models = fit_stream_per_key(
        stream, "source_id", Workspace(spark, output_dir), LEARNING_RATE
    )
    online_mse = F.expr("squared_error / n_rows AS online_mse")
    return models.select(
        "source_id",
        "n_rows",
        F.expr("last.row_id AS last_row_id"),
        *split_pair(),
        online_mse,
    )


def stream_late_label_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Join fixed-weight predictions with late-arriving labels and return the error per day.

    The join window runs from one hour before to 72 hours after the observation's arrival.
    """
    observations = stream_table(spark, data_dir, "observations", batch_bytes).where(
        all_finite(*FLAT_FEATURES)
    )
    predictions = to_flat_examples(observations, keep=["arrived_at"]).select(
        "row_id",
        "arrived_at",
        prediction("features", FLAT_PROBE_WEIGHTS).alias("prediction"),
    )
    updates = stream_table(
        spark, data_dir, "label_updates", batch_bytes
    ).withColumnRenamed(FLAT_LABEL, "label")
    labels = updates.where(is_finite("label"))
    workspace = Workspace(spark, output_dir)
    return monitor_late_labels(
        predictions,
        labels,
        workspace,
        earliest=timedelta(hours=-1),
        latest=timedelta(hours=72),
    )


def _usable(observations: DataFrame, *keep: str) -> TrainingSet:
    return from_columns(
        observations, FLAT_FEATURES, FLAT_LABEL, keep=["arrived_at", *keep]
    )
