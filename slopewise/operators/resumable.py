"""Checkpointed training that can stop after any block and resume in another process."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from slopewise.operators.fitting import plan_epochs, trace_epochs
from slopewise.optimizers import MiniBatch, Momentum, Sgd
from slopewise.plans.execution import union_all
from slopewise.storage.tables import Workspace
from slopewise.training_set import TrainingSet

_TRACE_SCHEMA = "step int, epoch int, block_id int, attempt int, weights array<double>, velocity array<double>, settings string"


class ResumableRun:
    """A training run whose state is persisted entirely in a workspace.

    The ``weight_trace`` table checkpoints the position and state after each completed block. No intermediate data
    derived from the examples is stored, so each attempt trains on the current input.
    """

    def __init__(
        self,
        workspace: Workspace,
        training: TrainingSet,
        optimizer: MiniBatch | Sgd | Momentum,
    ):
        self.training = training
        self.optimizer = optimizer
        self._trace = workspace.log("weight_trace", _TRACE_SCHEMA)

    def trace(self) -> DataFrame:
        """Return the weight trace of all attempts so far."""
        return self._trace.read()

    def attempt(self, stop_before: tuple[int, int] | None = None) -> None:
        """Resume from the last checkpoint and run to completion, or stop before the given ``(epoch, block_id)``."""
        run = self.optimizer
        attempt = max(self._trace.commits(), default=0) + 1
        settings = f"{run.name}, rate {run.learning_rate}, momentum {getattr(run, 'momentum', 0)}, {run.blocks} blocks"
        checkpoint = self.trace().orderBy(F.desc("step")).first() or Row(
            step=0, epoch=1, block_id=-1, weights=[], velocity=None, settings=settings
        )
        if checkpoint.settings != settings:
            raise ValueError(
                f"this run was started as {checkpoint.settings} and cannot go on as {settings}"
            )

        epoch_plan = plan_epochs(self.training, run)[run.name].reusable()
        step = checkpoint.step
        state = checkpoint.weights + (checkpoint.velocity or [])
        traces = [self.trace().limit(0)]
        end = (run.epochs + 1, 0)
        segments = _plan_segments(
            (checkpoint.epoch, checkpoint.block_id + 1),
            min(stop_before or end, end),
            run.blocks,
        )
        for epoch, epochs, start_block, end_block in segments:
            segment_plan = epoch_plan.between(start_block, end_block)
            trace = trace_epochs(
                self.training,
                {run.name: run.replace(epochs=epochs)},
                {run.name: segment_plan},
                state,
            )
            position_cols = {
                "step": F.col("step") + step,
                "epoch": F.col("epoch") + (epoch - 1),
            }
            traces.append(
                trace.withColumns(
                    {
                        **position_cols,
                        "attempt": F.lit(attempt),
                        "settings": F.lit(settings),
                    }
                )
            )
            state, n_steps = segment_plan.finish(state, epochs)
            step += n_steps
        self._trace.append(
            union_all(traces).select(traces[0].columns).hint("rebalance"), attempt
        )


def _plan_segments(
    start: tuple[int, int], stop: tuple[int, int], n_blocks: int
) -> list[tuple[int, int, int, int]]:
    """Split a half-open ``(epoch, block_id)`` range into ``(first_epoch, epochs, start_block, end_block)`` segments."""
    (first_epoch, start_block), (last_epoch, end_block) = start, stop
    if first_epoch >= last_epoch:
        return [(first_epoch, 1, start_block, end_block)] if start < stop else []
    full_epochs = (first_epoch + 1, last_epoch - first_epoch - 1, 0, n_blocks)
    segments = [
        (first_epoch, 1, start_block, n_blocks),
        full_epochs,
        (last_epoch, 1, 0, end_block),
    ]
    return [
        (epoch, epochs, low, high)
        for epoch, epochs, low, high in segments
        if epochs and low < high
    ]
