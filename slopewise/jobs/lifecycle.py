"""Training lifecycle jobs: run configured requests, resume interrupted runs, and retrain on label updates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.jobs._columns import explode_weights, split_pair
from slopewise.jobs._settings import HIGH_RATE_BATCH, MOMENTUM
from slopewise.operators.evaluation import mean_squared_errors
from slopewise.operators.fitting import fit_final_weights
from slopewise.operators.isolation import fit_isolated
from slopewise.operators.labels import merge_labels
from slopewise.operators.preparation import (
    OUTCOME_COLUMN,
    accepted,
    check_examples,
    with_outcome,
)
from slopewise.operators.resumable import ResumableRun
from slopewise.plans.execution import run_concurrently, create_small_df, union_all
from slopewise.sources.requests import read_requests
from slopewise.sources.tables import read_table
from slopewise.sources.training_sets import (
    FLAT_LABEL,
    FLAT_WIDTH,
    to_flat_examples,
    load_flat_set,
    load_vector_set,
)
from slopewise.storage.tables import Workspace
from slopewise.training_set import TrainingSet

logger = logging.getLogger(__name__)

#: Maximum number of requests trained in one batch.
MAX_REQUESTS_PER_BATCH = 256


def run_configured_fits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run each request in ``run_settings`` on the observations and return its status and final weights.

    The status is ``invalid``, ``diverged`` or ``done``, or ``failed`` if training raised an error. Failures are
    isolated per request. The ``runs`` table records statuses and error messages. ``weight_trace`` holds the traces of
    completed runs by ``run_id``. Requests share passes over the data, except those using the normalized optimizer.
    """
    workspace = Workspace(spark, output_dir)
    training = load_flat_set(spark, data_dir)
    valid_requests, validation_errors = read_requests(
        read_table(spark, data_dir, "run_settings")
    )
    requests = [
        (str(run_id), optimizer) for run_id, optimizer in valid_requests.items()
    ]

    results = [
        (run_id, "invalid", None, error) for run_id, error in validation_errors.items()
    ]
    traces = []
    for start in range(0, len(requests) or 1, MAX_REQUESTS_PER_BATCH):
        batch_results, trace = fit_isolated(
            training, dict(requests[start : start + MAX_REQUESTS_PER_BATCH])
        )
        results += [(int(name), *result) for name, result in batch_results.items()]
        traces.append(trace)
    for run_id, status, _, error in results:
        logger.info("run %d: %s%s", run_id, status, f" ({error})" if error else "")

    weight_trace = (
        union_all(traces)
        .select(F.col("run").cast("bigint").alias("run_id"), "*")
        .drop("run")
    )
    runs = create_small_df(
        spark,
        results,
        "run_id bigint, status string, weights array<double>, problem string",
    )
    stored, _ = run_concurrently(
        spark,
        [
            lambda: workspace.table("runs").replace(runs.coalesce(1)),
            lambda: workspace.table("weight_trace").replace(weight_trace),
        ],
    )
    return stored.select("run_id", "status", *split_pair())


def resume_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_before: tuple[int, int] = (2, 4),
) -> DataFrame:
    """Train on the examples with momentum in two attempts and return the stored trace of both.

    The first attempt stops just before the ``(epoch, block)`` in ``pause_before``. The second resumes using
    only the stored tables and produces the same result as an uninterrupted run.
    """
    workspace = Workspace(spark, output_dir)
    ResumableRun(workspace, load_vector_set(spark, data_dir), MOMENTUM).attempt(
        stop_before=tuple(pause_before)
    )
    resumed_run = ResumableRun(workspace, load_vector_set(spark, data_dir), MOMENTUM)
    resumed_run.attempt()
    return explode_weights(
        resumed_run.trace(), "step", "epoch", "block_id", "attempt", velocity=True
    )


def refit_with_late_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare models trained before and after merging ``label_updates`` into the ``training`` table.

    Rows without a valid label are quarantined. The merge accepts them once a label arrives,
    updates existing labels, and quarantines rows whose label is retracted.
    """
    table = Workspace(spark, output_dir).table(
        "training", partition_by=[OUTCOME_COLUMN]
    )
    updates = read_table(spark, data_dir, "label_updates").withColumnRenamed(
        FLAT_LABEL, "label"
    )

    def validate_and_write(examples: DataFrame) -> DataFrame:
        return table.replace(with_outcome(check_examples(examples, FLAT_WIDTH)))

    def fit_and_evaluate(stage: str, examples: DataFrame) -> list[tuple]:
        training = TrainingSet(accepted(examples), FLAT_WIDTH)
        if not training.moments():
            return []
        weights = fit_final_weights(training, HIGH_RATE_BATCH)
        return [
            (
                stage,
                training.moments().n_rows,
                *weights,
                *mean_squared_errors(training, weights),
            )
        ]

    baseline = validate_and_write(
        to_flat_examples(
            read_table(spark, data_dir, "observations").dropDuplicates(["row_id"])
        )
    )
    before = fit_and_evaluate("before", baseline)
    after = fit_and_evaluate(
        "after", validate_and_write(merge_labels(baseline, updates))
    )
    schema = "stage string, n_rows bigint, weight_1 double, weight_2 double, mse double"
    return create_small_df(spark, before + after, schema)
