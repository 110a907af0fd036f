"""Sequential SGD and momentum, computed in parallel.

Each update multiplies the state by a matrix (a step map) that depends only on the row. Spark sorts the rows into
training order, which splits even a skewed block or key into balanced ranges. Each task composes the maps of its
range, and the partial products are composed in order. The result is reused for every epoch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.optimizers import Momentum, Sgd
from slopewise.plans.batches import (
    example_column,
    slice_batches,
    to_matrix,
    with_positions,
    without_repeats,
)
from slopewise.plans.panels import Panels, rows_per_solve
from slopewise.plans.summaries import (
    SUMMARY_SCHEMA,
    SummaryMerger,
    reduce_segments,
    build_summary_batch,
)


def compose(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Compose two stacks of step maps pairwise, applying ``earlier`` and then ``later``."""
    product = later @ earlier
    # Overflowed entries must not affect a state that is still zero, but 0 * inf would produce NaN.
    preserves_zero = ~earlier[:, :-1, -1].any(axis=1)
    product[preserves_zero, :, -1] = later[preserves_zero, :, -1]
    return product


def step_map_size(width: int, optimizers: Sequence[Sgd | Momentum]) -> int:
    """Return the step map dimension for runs that share a pass. It includes velocity if any run needs it."""
    return (
        2 * width + 1
        if any(optimizer.memory for optimizer in optimizers)
        else width + 1
    )


def build_row_step_maps(
    sorted_df: DataFrame, width: int, runs: Sequence[tuple[Sgd | Momentum, str]]
) -> DataFrame:
    """Build the step map for one pass over each group of rows, for several runs at once.

    Each run pairs an optimizer with its grouping column, and all grouping columns must have the same type.
    Within a group, rows follow the order of ``sorted_df``, and adjacent rows are deduplicated by ``row_id``.
    The result has the columns ``run_no`` (an index into ``runs``), ``key``, ``n_rows`` and ``matrix``.
    """
    size = step_map_size(width, [optimizer for optimizer, _ in runs])
    merger = SummaryMerger((size, size), compose)
    key_cols = sorted({key_col for _, key_col in runs})

    def summarize_runs(
        chunk: pa.RecordBatch, starts: np.ndarray, key_col: str, position: int
    ) -> Iterator[pa.RecordBatch]:
        panels = Panels(to_matrix(chunk["example"]), starts)
        for run_no, (optimizer, run_key_col) in enumerate(runs):
            if run_key_col == key_col:
                maps, _ = panels.solve(
                    optimizer.learning_rate, optimizer.momentum, size > width + 1
                )
                yield build_summary_batch(
                    {
                        "run_no": np.full(len(starts), run_no, np.int32),
                        "key": chunk[key_col].take(starts),
                    },
                    np.full(len(starts), position),
                    panels.stretch_lengths,
                    reduce_segments(maps, panels.first_panels, compose),
                )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, batch in with_positions(
            without_repeats(slice_batches(batches, rows_per_solve(width, size)))
        ):
            for key_col in key_cols:
                for chunk, starts in merger.stretches(batch, [key_col]):
                    yield pa.concat_batches(
                        list(summarize_runs(chunk, starts, key_col, position))
                    )

    group_cols = ["run_no", "key"]
    id_cols = ["row_id"] if "row_id" in sorted_df.columns else []
    partial_df = sorted_df.select(*key_cols, *id_cols, example_column()).mapInArrow(
        lambda batches: merger.within_task(summarize(batches), group_cols),
        f"run_no int, key {dict(sorted_df.dtypes)[key_cols[0]]}, {SUMMARY_SCHEMA}",
    )
    return merger.across_tasks(partial_df, group_cols).drop("position")


def build_online_step_maps(
    sorted_df: DataFrame, width: int, key: str, learning_rate: float
) -> DataFrame:
    """Build each key's step map for one SGD pass, along with its prequential (test-then-train) error.

    The result has the columns ``key``, ``n_rows``, ``step_map`` and ``error_form``. A pass from the state
    ``z = [b, 1]`` ends at ``step_map @ z``, and its sum of squared errors is ``z @ error_form @ z``.
    """
    merger = SummaryMerger((2, width + 1, width + 1), _compose_with_errors)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, batch in with_positions(
            slice_batches(batches, rows_per_solve(width, width + 1))
        ):
            for chunk, starts in merger.stretches(batch, [key]):
                panels = Panels(to_matrix(chunk["example"]), starts)
                maps, residuals = panels.solve(
                    learning_rate, momentum=0.0, velocity=False
                )
                maps_with_errors = np.stack([maps, residuals.mT @ residuals], axis=1)
                yield build_summary_batch(
                    {key: chunk[key].take(starts)},
                    np.full(len(starts), position),
                    panels.stretch_lengths,
                    reduce_segments(maps_with_errors, panels.first_panels, merger.join),
                )

    partial_df = sorted_df.select(key, example_column()).mapInArrow(
        lambda batches: merger.within_task(summarize(batches), [key]),
        f"`{key}` {dict(sorted_df.dtypes)[key]}, {SUMMARY_SCHEMA}",
    )
    n_cells = (width + 1) ** 2
    return merger.across_tasks(partial_df, [key]).select(
        key,
        "n_rows",
        F.slice("matrix", 1, n_cells).alias("step_map"),
        F.slice("matrix", n_cells + 1, n_cells).alias("error_form"),
    )


def _compose_with_errors(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    step_map = earlier[:, 0]
    error_form = earlier[:, 1]
    return np.stack(
        [later[:, 0] @ step_map, error_form + step_map.mT @ later[:, 1] @ step_map],
        axis=1,
    )
