"""Record a training run's weight trace and the number of input rows it dropped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.fitting import fit
from slopewise.optimizers import Runs, to_named_runs
from slopewise.plans.execution import run_concurrently, create_small_df
from slopewise.storage.tables import Workspace
from slopewise.training_set import TrainingSet

logger = logging.getLogger(__name__)

TRACE_ROWS_PER_FILE = 1_000_000


def fit_and_record(
    training: TrainingSet, runs: Runs, output_dir: str | None
) -> DataFrame:
    """Train, write the ``weight_trace`` and ``validation`` tables, and return the trace."""
    spark, workspace, runs = (
        training.spark,
        Workspace(training.spark, output_dir),
        to_named_runs(runs),
    )
    trace, _ = run_concurrently(
        spark, [lambda: fit(training, runs), training.origin.count]
    )
    trace = trace.coalesce(
        1
        + sum(run.epochs * run.visited_blocks for run in runs.values())
        // TRACE_ROWS_PER_FILE
    )

    def write_validation_report() -> None:
        first_epoch = trace.where(F.col("run") == min(runs)).where("epoch = 1")
        report_dropped_rows(
            workspace,
            training,
            first_epoch.agg(F.expr("zeroifnull(sum(n_rows))")).first()[0],
        )

    run_concurrently(
        spark,
        [
            lambda: workspace.table("weight_trace").replace(trace),
            write_validation_report,
        ],
    )
    return trace


def report_dropped_rows(
    workspace: Workspace, training: TrainingSet, n_used: int
) -> None:
    """Log the number of invalid or duplicate input rows and write it to the ``validation`` table."""
    n_read = training.origin.count()
    logger.info(
        "%s: trained on %d of %d rows, %d left out",
        workspace.root,
        n_used,
        n_read,
        n_read - n_used,
    )
    schema = "n_read bigint, n_used bigint, n_left_out bigint"
    workspace.table("validation").replace(
        create_small_df(workspace.spark, [(n_read, n_used, n_read - n_used)], schema)
    )
